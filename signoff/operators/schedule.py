"""Planned change windows that collide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.operators.sequence import running_totals

PLACE = ("repository_name", "environment")
START, END = "scheduled_start_date_time", "scheduled_end_date_time"


def schedule_conflicts(current: DataFrame, settled=("Rejection", "Cancelled")) -> DataFrame:
    """Requests whose planned window overlaps that of other requests in the same place, and how many.

    No pair is made. The windows that overlap mine are those that start before my end, less those that end
    by my start, less mine. Both numbers are running totals over the distinct instants of a place, where
    the many windows of one release evening are a single row.
    """
    planned = current.where(
        ~F.coalesce(F.col("status").isin(list(settled)), F.lit(False))
        & C.is_supplied(PLACE[0])
        & C.is_supplied(PLACE[1])
        & (F.col(START) < F.col(END))
    ).select("pr_id", *PLACE, START, END)
    edge = lambda at, started, ended: planned.select(*PLACE, F.col(at).alias("at"), F.lit(started).alias("started"), F.lit(ended).alias("ended"))
    instants = edge(START, 1, 0).union(edge(END, 0, 1)).groupBy(*PLACE, "at")
    instants = instants.agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.sum("started").alias("now"))
    totals = running_totals(instants, PLACE, "at", ["started", "ended"])
    by_end = totals.select(*PLACE, F.col("at").alias(END), (F.col("started") - F.col("now")).alias("_started"))
    by_start = totals.select(*PLACE, F.col("at").alias(START), F.col("ended").alias("_ended"))
    counted = planned.join(by_end, [*PLACE, END]).join(by_start, [*PLACE, START])
    conflicts = (F.col("_started") - F.col("_ended") - 1).cast("bigint").alias("conflicts")
    return counted.select("pr_id", *PLACE, START, END, conflicts).where("conflicts > 0")
