"""Written tables that follow the dated history of requests as extracts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signoff.operators.scope import newest_extracts
from signoff.session import stable_name
from signoff.sources.ingest import table_files
from signoff.sources.kept import PART, SLOT, KeptTable
from signoff.sources.tables import REQUEST_EXTRACTS, check_schema

CURRENT = T.StructType([*REQUEST_EXTRACTS.fields, T.StructField("snapshots", T.LongType())])


def current_requests(spark: SparkSession, root: str) -> KeptTable:
    """The kept table of current requests.

    It has a row for every extract of a request. The newest one holds the request's columns and its number
    of extracts; the others hold their keys only, so that an extract that is sent again is known.
    """
    return KeptTable(spark, root, CURRENT, "pr_id")


def merge_extracts(table: KeptTable, extracts: DataFrame, files: dict[str, str] | None = None) -> list[int]:
    """Merge arriving extracts, in any order, into the table of current requests; returns the parts rewritten.

    The extract with the latest time is current, ties going to the largest id. An older one never replaces
    it, and extracts that the table knows already change nothing. ``extracts`` is read several times.
    """
    known = table.rows().select("pr_id", "extract_id")
    keys = extracts.groupBy("pr_id", "extract_id").agg(F.max("extract_date_time").alias("extract_date_time"))
    fresh = keys.join(known, ["pr_id", "extract_id"], "left_anti")
    return table.merge(fresh, lambda parts: merged_extracts(table, parts, extracts, fresh), files)


def merged_extracts(table: KeptTable, parts: list[int], extracts: DataFrame, fresh: DataFrame) -> DataFrame:
    """All rows of some parts after a merge of ``extracts``, of which the table doesn't know those in ``fresh``.

    Which extract is current is settled on keys alone. Whole extracts move between tasks once, dealt by request
    and id, and meet there with the mark of the current one and with their copies.
    """
    stored, keys = table.rows(parts), ["pr_id", "extract_id", "extract_date_time"]
    rest = [c for c in REQUEST_EXTRACTS.names if c not in keys]
    marks = newest_extracts(stored.select(*keys).unionByName(fresh.select(*keys)))
    whole = extracts.where(table.part().isin(parts)).select(*keys, F.struct(*rest).alias("_rest"))
    whole = whole.unionByName(stored.select(*keys, F.when(F.col("snapshots").isNotNull(), F.struct(*rest)).alias("_rest")))
    rows = table.deal(whole.unionByName(marks, allowMissingColumns=True)).groupBy(PART, SLOT, "pr_id", "extract_id").agg(
        F.max("extract_date_time").alias("extract_date_time"), F.max("snapshots").alias("snapshots"), F.first("_rest", ignorenulls=True).alias("_rest")
    )
    current = F.col("snapshots").isNotNull()
    return rows.select(PART, *keys, *[F.when(current, F.col("_rest")[c]).alias(c) for c in rest], "snapshots")


def current_rows(table: KeptTable) -> DataFrame:
    """One row per request: its newest extract, unchanged, and how many distinct extracts it had."""
    return table.rows().where("snapshots IS NOT NULL")


def follow_extracts(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Merge the extract files at ``source`` that are new since the last run; returns the current requests.

    If a file that was merged is gone or was refreshed, its history is another one: it gets a new table.
    """
    files = table_files(spark, source)
    table = current_requests(spark, root)
    if not table.merged.items() <= files.items():
        table = current_requests(spark, f"{root}/{stable_name(*map(str, sorted(files.items())))}")
    new = {f: state for f, state in files.items() if f not in table.merged}
    if new:
        merge_extracts(table, check_schema(spark.read.parquet(*new), REQUEST_EXTRACTS, "request_extracts"), new)
    return current_rows(table)
