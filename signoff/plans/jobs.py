"""Scheduled jobs that publish the audit reports.

Every attempt writes its reports to new folders. One small pointer file per run then names them, and
replacing that file by a rename switches all of a run's reports at once. A run that fails before the
rename leaves the earlier output as it was, and a rerun with an empty report leaves no old rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signoff.plans import reports
from signoff.session import file_system, replace_file, stable_name
from signoff.sources.tables import ChangeTables


def publish(spark: SparkSession, root: str, run: str, frames: dict[str, DataFrame]) -> None:
    """Write each report of ``frames`` to a new folder and make them the current output of ``run``."""
    attempt = uuid.uuid4().hex
    lines = []
    for report, df in frames.items():
        folder = f"{root}/data/{report}/{attempt}"
        df.write.parquet(folder)
        lines.append(json.dumps({"run": run, "report": report, "folder": folder}))
    replace_file(spark, f"{root}/current/{stable_name(run)}.json", "\n".join(lines))


def published(spark: SparkSession, root: str, report: str, schema: StructType, run: str | None = None) -> DataFrame:
    """The current rows of ``report``, of one run or of all runs."""
    fs, current = file_system(spark, f"{root}/current")
    folders = []
    if fs.exists(current):
        rows = spark.read.schema("run string, report string, folder string").json(f"{root}/current").collect()
        folders = [r["folder"] for r in rows if r["report"] == report and run in (None, r["run"])]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish_reports(spark: SparkSession, tables: ChangeTables, output_root: str, run_id: str) -> DataFrame:
    """Compute both reports over one set of tables and publish each as run ``run_id``.

    The rejection report is written in scheduled-start order: its files are
    consecutive ranges of the sort, numbered in order. Returns the written
    row count of each report.
    """
    approval = reports.approval_readiness_report(
        tables.pull_requests, tables.workers, tables.related_tickets, tables.work_documents, tables.work_tasks
    )
    rejection = reports.rejection_report(tables.pull_requests, tables.workers, tables.work_documents)
    frames = {
        "approval_readiness": approval.withColumn("run_id", F.lit(run_id)),
        "rejection": rejection.withColumn("run_id", F.lit(run_id)),
    }
    publish(spark, output_root, run_id, frames)
    counts = [(name, published(spark, output_root, name, df.schema, run_id).count()) for name, df in frames.items()]
    return spark.createDataFrame(counts, "report string, rows bigint")


def append_readiness_history(
    spark: SparkSession, tables: ChangeTables, history_path: str, run_date: dt.date
) -> DataFrame:
    """Record the approval readiness report under ``run_date``; a rerun replaces that date only.

    Returns the history rows of ``run_date``.
    """
    report = reports.approval_readiness_report(
        tables.pull_requests, tables.workers, tables.related_tickets, tables.work_documents, tables.work_tasks
    )
    dated = report.select(F.lit(run_date).cast("date").alias("run_date"), *report.columns)
    publish(spark, history_path, run_date.isoformat(), {"approval_readiness": dated})
    return published(spark, history_path, "approval_readiness", dated.schema, run_date.isoformat())
