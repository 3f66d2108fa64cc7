"""Streaming versions of the audit jobs.

Each keeps a written table equal to its batch job over everything that has
arrived, using :class:`~signoff.streaming.incremental.IncrementalResult`,
except the document load, which is a plain append stream.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.operators import checks, history, scope
from signoff.plans import reports
from signoff.sources.ingest import load_stream_to_table, stream_files, written_table
from signoff.streaming.incremental import IncrementalResult, StreamInput, directory_affected

def _by_request(df: DataFrame):
    return F.col("pr_id")


def _by_parent(df: DataFrame):
    return F.col("parent_id")


def stream_load_documents(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Append arriving work document files to the document table; returns the table."""
    target = os.path.join(root, "work_documents")
    load_stream_to_table(stream_files(spark, source, "work_documents"), target, os.path.join(root, "_checkpoint"))
    return written_table(spark, root, "work_documents")


def latest_notice_view(spark: SparkSession, sources: Mapping[str, str], root: str, buckets: int = 32) -> IncrementalResult:
    """Latest rejection notices from allowed reviewers, per request."""
    return IncrementalResult(
        spark,
        root,
        [StreamInput("work_documents", sources["work_documents"], _by_request)],
        lambda t: history.latest_allowed_notice(t["work_documents"]),
        _by_request,
        buckets,
    )


def document_checklist_view(spark, sources, root, buckets: int = 32) -> IncrementalResult:
    """The four evidence statuses per request and impact."""
    return IncrementalResult(
        spark,
        root,
        [
            StreamInput("pull_requests", sources["pull_requests"], _by_request),
            StreamInput("work_documents", sources["work_documents"], _by_request),
        ],
        lambda t: checks.document_checklist(t["pull_requests"], t["work_documents"]),
        _by_request,
        buckets,
    )


def task_checklist_view(spark, sources, root, buckets: int = 32) -> IncrementalResult:
    """The three independent-review statuses per request, author and impact."""
    return IncrementalResult(
        spark,
        root,
        [
            StreamInput("pull_requests", sources["pull_requests"], _by_request),
            StreamInput("work_tasks", sources["work_tasks"], _by_parent),
        ],
        lambda t: checks.task_checklist(t["pull_requests"], t["work_tasks"]),
        _by_request,
        buckets,
    )


def snapshot_dedup_view(spark, sources, root, buckets: int = 32) -> IncrementalResult:
    """Distinct request snapshots with copy counts."""
    return IncrementalResult(
        spark,
        root,
        [StreamInput("pull_requests", sources["pull_requests"], _by_request)],
        lambda t: scope.distinct_request_snapshots(t["pull_requests"]),
        _by_request,
        buckets,
    )


def rejection_report_view(spark, sources, root, buckets: int = 32) -> IncrementalResult:
    """The rejection report (row order is not kept in the written table)."""
    return IncrementalResult(
        spark,
        root,
        [
            StreamInput("pull_requests", sources["pull_requests"], _by_request),
            StreamInput("workers", sources["workers"], None, directory_affected),
            StreamInput("work_documents", sources["work_documents"], _by_request),
        ],
        lambda t: reports.rejection_report(t["pull_requests"], t["workers"], t["work_documents"], ordered=False),
        _by_request,
        buckets,
    )


def _notice_hour(df: DataFrame):
    return C.hour_start("submit_date_time")


def hourly_notice_counts(documents: DataFrame, notice_type: str = "Rejection Notice") -> DataFrame:
    """Rejection notices and distinct requests per clock hour of submission."""
    return (
        documents.filter((F.col("document_type") == F.lit(notice_type)) & F.col("submit_date_time").isNotNull())
        .groupBy(_notice_hour(documents).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("notices"), F.countDistinct("pr_id").alias("requests"))
    )


def hourly_notice_view(spark, sources, root, buckets: int = 32) -> IncrementalResult:
    """Notice counts per hour."""
    return IncrementalResult(
        spark,
        root,
        [StreamInput("work_documents", sources["work_documents"], _notice_hour)],
        lambda t: hourly_notice_counts(t["work_documents"]),
        lambda df: F.col("hour_start"),
        buckets,
    )


def approval_readiness_view(spark, sources, root, buckets: int = 32) -> IncrementalResult:
    """The approval readiness report."""
    return IncrementalResult(
        spark,
        root,
        [
            StreamInput("pull_requests", sources["pull_requests"], _by_request),
            StreamInput("workers", sources["workers"], None, directory_affected),
            StreamInput("related_tickets", sources["related_tickets"], _by_request),
            StreamInput("work_documents", sources["work_documents"], _by_request),
            StreamInput("work_tasks", sources["work_tasks"], _by_parent),
        ],
        lambda t: reports.approval_readiness_report(
            t["pull_requests"], t["workers"], t["related_tickets"], t["work_documents"], t["work_tasks"]
        ),
        _by_request,
        buckets,
    )
