"""Writing jobs: exactly-once ingest, schema checks, atomic replacement of runs and dates."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conftest import sf_dir
from signoff.operators import scope
from signoff.plans import jobs
from signoff.session import qualified
from signoff.sources import ingest
from signoff.sources.tables import SchemaMismatch, load_change_tables, read_table, table_path


def test_ingest_loads_every_row_once_across_reruns(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["table_name"]: r for r in ingest.ingest_change_tables(spark, sf_dir("sf0.001"), target).collect()}
    second = {r["table_name"]: r for r in ingest.ingest_change_tables(spark, sf_dir("sf0.001"), target).collect()}
    for name, r in first.items():
        assert r["rows_read"] == r["rows_written"] == second[name]["rows_written"]
    docs = ingest.written_table(spark, target, "work_documents")
    original = read_table(spark, table_path(sf_dir("sf0.001"), "work_documents"), "work_documents")
    assert docs.exceptAll(original).count() == 0 and original.exceptAll(docs).count() == 0


def test_ingest_picks_up_new_files_only(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = read_table(spark, table_path(sf_dir("sf0.001"), "work_documents"), "work_documents")
    folder = os.path.join(src, "work_documents.parquet")
    docs.limit(100).write.parquet(os.path.join(folder))
    ingest.ingest_change_tables(spark, src, target, names=("work_documents",))
    docs.write.mode("append").parquet(folder)
    out = ingest.ingest_change_tables(spark, src, target, names=("work_documents",)).collect()[0]
    assert out["rows_written"] == out["rows_read"] == 100 + docs.count()


def test_missing_column_fails(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs = read_table(spark, table_path(sf_dir("sf0.001"), "pull_requests"), "pull_requests").drop("is_fork")
    reqs.write.parquet(os.path.join(src, "pull_requests.parquet"))
    with pytest.raises(SchemaMismatch, match="is_fork"):
        read_table(spark, os.path.join(src, "pull_requests.parquet"), "pull_requests")


def test_changed_type_fails(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs = read_table(spark, table_path(sf_dir("sf0.001"), "pull_requests"), "pull_requests")
    reqs.withColumn("is_fork", F.col("is_fork").cast("string")).write.parquet(os.path.join(src, "pull_requests.parquet"))
    with pytest.raises(SchemaMismatch, match="is_fork is string"):
        read_table(spark, os.path.join(src, "pull_requests.parquet"), "pull_requests")


def test_publish_replaces_its_own_run_only(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = load_change_tables(spark, sf_dir("sf0.001"))
    a = {r["report"]: r["rows"] for r in jobs.publish_reports(spark, tables, out, "run-a").collect()}
    again = {r["report"]: r["rows"] for r in jobs.publish_reports(spark, tables, out, "run-a").collect()}
    assert a == again and a["approval_readiness"] > 0
    jobs.publish_reports(spark, tables, out, "run-b")
    schema = "run_id string"
    written = jobs.published(spark, out, "approval_readiness", StructType.fromDDL(schema))
    counts = {r["run_id"]: r["count"] for r in written.groupBy("run_id").count().collect()}
    assert counts == {"run-a": a["approval_readiness"], "run-b": a["approval_readiness"]}


def test_history_replaces_a_rerun_date(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = load_change_tables(spark, sf_dir("sf0.001"))
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    n = jobs.append_readiness_history(spark, tables, path, d1).count()
    jobs.append_readiness_history(spark, tables, path, d2)
    assert jobs.append_readiness_history(spark, tables, path, d1).count() == n
    history = jobs.published(spark, path, "approval_readiness", StructType.fromDDL("run_date date"))
    per_date = {r["run_date"]: r["count"] for r in history.groupBy("run_date").count().collect()}
    assert per_date == {d1: n, d2: n}


def test_folder_given_as_uri_loads_fully(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = "file:" + sf_dir("sf0.001")
    for r in ingest.ingest_change_tables(spark, base, target, names=("workers", "related_tickets")).collect():
        assert r["rows_read"] == r["rows_written"] > 0


def test_late_file_with_an_old_time_is_loaded(spark):
    src, target = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    rows = read_table(spark, table_path(sf_dir("sf0.001"), "related_tickets"), "related_tickets")
    folder = os.path.join(src, "related_tickets.parquet")
    rows.coalesce(1).write.parquet(folder)
    ingest.ingest_change_tables(spark, "file:" + src, target, names=("related_tickets",))
    before = set(os.listdir(folder))
    rows.coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        os.utime(os.path.join(folder, name), (1e9, 1e9))
    out = ingest.ingest_change_tables(spark, "file:" + src, target, names=("related_tickets",)).first()
    assert out["rows_written"] == out["rows_read"] == 2 * rows.count()


def test_refreshed_extract_is_another_version(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = read_table(spark, table_path(sf_dir("sf0.001"), "workers"), "workers")
    path = os.path.join(src, "workers.parquet")
    rows.limit(5).toPandas().to_parquet(path)
    first = ingest.extract_version(spark, src, ("workers",))
    assert first == ingest.extract_version(spark, "file:" + src, ("workers",))
    rows.limit(9).toPandas().to_parquet(path)
    assert first != ingest.extract_version(spark, src, ("workers",))


def test_row_count_mismatch_fails(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    load = ingest.load_stream_to_table
    monkeypatch.setattr(ingest, "load_stream_to_table", lambda stream, *a: load(stream.filter("request_type IS NULL"), *a))
    with pytest.raises(RuntimeError, match="related_tickets"):
        ingest.ingest_change_tables(spark, sf_dir("sf0.001"), target, names=("related_tickets",))


def test_empty_rerun_replaces_and_stopped_run_keeps_the_old_output(spark):
    root = "file:" + tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows, other = spark.range(3), spark.range(10, 12)
    assert jobs.published(spark, root, "ids", rows.schema).count() == 0
    jobs.publish(spark, root, "a", {"ids": rows.limit(0)})
    assert jobs.published(spark, root, "ids", rows.schema, "a").count() == 0
    jobs.publish(spark, root, "a", {"ids": rows})
    jobs.publish(spark, root, "b", {"ids": other})
    with pytest.raises(Exception):
        # The second report fails, so neither is switched.
        jobs.publish(spark, root, "a", {"ids": other, "bad": rows.select(F.raise_error(F.lit("stop")).alias("x"))})
    assert sorted(r[0] for r in jobs.published(spark, root, "ids", rows.schema, "a").collect()) == [0, 1, 2]
    jobs.publish(spark, root, "a", {"ids": rows.limit(0)})
    assert sorted(r[0] for r in jobs.published(spark, root, "ids", rows.schema).collect()) == [10, 11]


def test_output_names_do_not_depend_on_the_working_directory(spark, monkeypatch):
    first = qualified(spark, "file:///data/extracts")
    monkeypatch.chdir("/tmp")
    assert qualified(spark, "file:///data/extracts") == qualified(spark, "/data/extracts") == first


def test_current_extract_is_the_newest_whatever_the_order(spark):
    extracts = spark.read.parquet(table_path(sf_dir("odd"), "request_extracts"))
    found = {r["pr_id"]: r for r in scope.current_extracts(extracts).collect()}
    ids, newest = {}, {}
    for r in extracts.collect():
        ids.setdefault(r["pr_id"], set()).add(r["extract_id"])
        newest[r["pr_id"]] = max(newest.get(r["pr_id"], (r["extract_date_time"], r["extract_id"])), (r["extract_date_time"], r["extract_id"]))
    assert {k: (r["extract_date_time"], r["extract_id"]) for k, r in found.items()} == newest
    assert {k: r["snapshots"] for k, r in found.items()} == {k: len(v) for k, v in ids.items()}
    again = scope.current_extracts(extracts.union(extracts.limit(20)).repartition(3)).collect()
    assert {r["pr_id"]: r for r in again} == found and len(again) == len(found)
