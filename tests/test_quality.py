"""Checks of child tables against requests."""

from builders import frame, request, task
from signoff.operators import quality


def test_sparse_keys_are_counted_in_many_tasks(spark):
    # Made-up rows: few bytes, which adaptive execution would otherwise count in one task.
    rows = [task(k, parent_id=f"PR{k % 50}") for k in range(200)] + [task(900, parent_id=None)]
    none = {n: frame(spark, n, []) for n in ("related_tickets", "work_documents")}
    requests = frame(spark, "pull_requests", [request(pr_id=f"PR{k}") for k in range(40)])
    found = quality.orphan_child_rows(requests, none["related_tickets"], none["work_documents"], frame(spark, "work_tasks", rows))
    assert {(r["table_name"], r["request_key"], r["orphan_rows"]) for r in found.collect()} == {("work_tasks", f"PR{k}", 4) for k in range(40, 50)} | {("work_tasks", None, 1)}
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
