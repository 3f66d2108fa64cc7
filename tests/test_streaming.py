"""Streams fed in pieces, out of order and across a restart end equal to the batch jobs."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from compare import spark_rows
from signoff.operators import checks, history, scope
from signoff.plans import reports
from signoff.sources.tables import TABLE_NAMES, read_table, table_path
from signoff.streaming import jobs as stream_jobs


def _split(spark, base, out, name, pieces, order_col):
    """Write a table as several files, newest rows first, so arrival runs against time."""
    df = read_table(spark, table_path(base, name), name)
    folder = os.path.join(out, name)
    parts = df.withColumn("_p", F.pmod(F.xxhash64(order_col), F.lit(pieces))).orderBy(F.desc_nulls_last(order_col))
    for i in range(pieces):
        parts.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


@pytest.fixture(scope="module")
def pieces(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = sf_dir("sf0.001")
    order = {"pull_requests": "submit_date_time", "workers": "worker_id", "related_tickets": "pr_id",
             "work_documents": "submit_date_time", "work_tasks": "task_id"}
    return base, {n: _split(spark, base, out, n, 3, order[n]) for n in TABLE_NAMES}


def _batch(spark, base, fn, *names):
    return spark_rows(fn(*[read_table(spark, table_path(base, n), n) for n in names]))


@pytest.mark.parametrize(
    "make,columns,fn,names",
    [
        (stream_jobs.latest_notice_view, history.NOTICE_COLUMNS, history.latest_allowed_notice, ("work_documents",)),
        (stream_jobs.document_checklist_view, ("pr_id", "impact", *checks.DOCUMENT_CHECKS), checks.document_checklist,
         ("pull_requests", "work_documents")),
        (stream_jobs.task_checklist_view, ("pr_id", "author_id", "impact", *checks.TASK_CHECKS), checks.task_checklist,
         ("pull_requests", "work_tasks")),
        (stream_jobs.snapshot_dedup_view, (*scope.REQUEST_COLUMNS, "copies"), scope.distinct_request_snapshots,
         ("pull_requests",)),
        (stream_jobs.rejection_report_view, reports.REJECTION_REPORT_COLUMNS,
         lambda p, w, d: reports.rejection_report(p, w, d, ordered=False), ("pull_requests", "workers", "work_documents")),
        (stream_jobs.hourly_notice_view, ("hour_start", "notices", "requests"), stream_jobs.hourly_notice_counts,
         ("work_documents",)),
        (stream_jobs.approval_readiness_view, reports.APPROVAL_REPORT_COLUMNS, reports.approval_readiness_report,
         ("pull_requests", "workers", "related_tickets", "work_documents", "work_tasks")),
    ],
    ids=["latest_notice", "document_checklist", "task_checklist", "snapshot_dedup", "rejection_report",
         "hourly_notices", "approval_readiness"],
)
def test_stream_equals_batch_after_restart(spark, pieces, make, columns, fn, names):
    base, folders = pieces
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # First run sees only some files; the rerun resumes from the checkpoints once the rest have arrived.
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live = {}
    for n, f in folders.items():
        live[n] = os.path.join(staged, n)
        os.makedirs(live[n])
        src = os.path.join(f, "part0")
        for fname in os.listdir(src):
            if fname.endswith(".parquet"):
                os.link(os.path.join(src, fname), os.path.join(live[n], "p0-" + fname))
    view = make(spark, live, root)
    for spec in view.inputs:
        spec.max_files_per_trigger = 1
    view.run_available()
    for n, f in folders.items():
        for i in (1, 2):
            src = os.path.join(f, f"part{i}")
            for fname in os.listdir(src):
                if fname.endswith(".parquet"):
                    os.link(os.path.join(src, fname), os.path.join(live[n], f"p{i}-" + fname))
    again = make(spark, live, root)
    for spec in again.inputs:
        spec.max_files_per_trigger = 1
    again.run_available()
    got = spark_rows(again.current(list(columns)))
    expected = _batch(spark, base, fn, *names)
    assert Counter(got) == Counter(expected)
    # A third run with no new files changes nothing.
    third = make(spark, live, root)
    third.run_available()
    assert Counter(spark_rows(third.current(list(columns)))) == Counter(expected)


def _flat(folder):
    flat = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in sorted(os.listdir(folder)):
        for fname in os.listdir(os.path.join(folder, part)):
            if fname.endswith(".parquet"):
                os.link(os.path.join(folder, part, fname), os.path.join(flat, f"{part}-{fname}"))
    return flat


def test_document_stream_load_keeps_copies_once(spark, pieces):
    base, folders = pieces
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = _flat(folders["work_documents"])
    first = spark_rows(stream_jobs.stream_load_documents(spark, source, root))
    second = spark_rows(stream_jobs.stream_load_documents(spark, source, root))
    expected = spark_rows(read_table(spark, table_path(base, "work_documents"), "work_documents"))
    assert Counter(first) == Counter(expected)
    assert Counter(second) == Counter(expected)


def test_stream_starts_on_an_empty_folder(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    view = stream_jobs.latest_notice_view(spark, {"work_documents": src}, root)
    view.run_available()
    assert view.current(list(history.NOTICE_COLUMNS)).count() == 0
