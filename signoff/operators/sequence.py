"""Neighbours and running totals in time order that hold for keys of any size.

A window over one key runs in one task, and a busy request or repository can hold a large share of all
rows. Here a key's rows are cut by calendar day: windows run within a day, and a second window runs over
one summary row per day. So a task holds a day of a key, or its days, never the key itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(keys: Sequence[str]) -> list[Column]:
    """Join condition on (keys, day) against a summary with prefixed names; NULL equals NULL."""
    return [F.col(k).eqNullSafe(F.col(f"_day_{k}")) for k in [*keys, "_day"]]


def _prefixed(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).alias(f"_day_{k}") for k in [*keys, "_day"]]


def nearest_value(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str, after: bool = False
) -> DataFrame:
    """Adds ``name``: the closest non-NULL ``value`` before (or ``after``) each row of the same keys.

    ``order`` begins with a timestamp that is never NULL; the columns behind it settle ties.
    """
    turn, last = (F.desc, F.min_by) if after else (F.asc, F.max_by)
    rows = rows.withColumn("_value", value).withColumn("_day", F.to_date(order[0]))
    found = F.when(F.col("_value").isNotNull(), F.struct(*order))
    days = rows.groupBy(*keys, "_day").agg(last("_value", found).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(turn("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*_prefixed(keys), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy(*keys, "_day").orderBy(*[turn(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn(name, F.last("_value", ignorenulls=True).over(within))
        .join(days, _same(keys))
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_value", "_day", "_carried", *[f"_day_{k}" for k in [*keys, "_day"]])
    )


def running_totals(rows: DataFrame, keys: Sequence[str], at: str, counts: Sequence[str]) -> DataFrame:
    """Replaces each of ``counts`` by its sum over the rows of the same keys up to and including each row.

    ``at`` is a timestamp, distinct within the keys.
    """
    rows = rows.withColumn("_day", F.to_date(at))
    to_here = Window.partitionBy(*keys, "_day").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "_day").agg(*[F.sum(c).alias(c) for c in counts])
    days = days.select(*_prefixed(keys), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_until_{c}") for c in counts])
    totals = {c: F.sum(c).over(to_here) for c in counts}
    return (
        rows.withColumns(totals)
        .join(days, _same(keys))
        .withColumns({c: F.col(c) + F.col(f"_until_{c}") for c in counts})
        .drop("_day", *[f"_until_{c}" for c in counts], *[f"_day_{k}" for k in [*keys, "_day"]])
    )
