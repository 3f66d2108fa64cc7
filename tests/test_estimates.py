"""Jobs whose results are estimates or samples, checked against brute force."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from conftest import sf_dir
from compare import spark_rows
from signoff import runs
from signoff.plans import rollups
from signoff.sources.tables import read_table, table_path


def _nearest_rank(values, p):
    values = sorted(values)
    return values[max(1, math.ceil(p * len(values))) - 1]


def test_turnaround_percentiles_within_one_percent_of_rank(spark):
    base = sf_dir("sf0.01")
    got = {r["kind"]: r for r in runs.review_turnaround_percentiles(spark, base).collect()}
    tasks = read_table(spark, table_path(base, "work_tasks"), "work_tasks").collect()
    reqs = read_table(spark, table_path(base, "pull_requests"), "pull_requests").collect()
    first = {}
    for r in reqs:
        if r["submit_date_time"] is not None:
            cur = first.get(r["pr_id"])
            first[r["pr_id"]] = r["submit_date_time"] if cur is None else min(cur, r["submit_date_time"])
    hours = defaultdict(list)
    for t in tasks:
        name, closed = t["task_name"], t["closed_date_time"]
        if name is None or closed is None or t["parent_id"] not in first:
            continue
        h = (closed - first[t["parent_id"]]).total_seconds() / 3600.0
        if name.endswith("Team Review"):
            hours["team_review"].append(h)
        if name == "Senior Team Review":
            hours["senior_team_review"].append(h)
        if name.endswith("co-driver"):
            hours["co_driver"].append(h)
    assert set(got) == set(hours)
    for kind, vals in hours.items():
        assert got[kind]["tasks"] == len(vals)
        n = len(vals)
        for p, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            lo = _nearest_rank(vals, max(p - 0.01, 1.0 / n))
            hi = _nearest_rank(vals, min(p + 0.01, 1.0))
            assert lo - 1e-9 <= got[kind][col] <= hi + 1e-9, (kind, col)


def test_distinct_authors_estimate(spark):
    base = sf_dir("sf0.1")
    got = {(r["month"], r["org"]): r["authors"] for r in runs.approx_authors_by_month(spark, base).collect()}
    reqs = read_table(spark, table_path(base, "pull_requests"), "pull_requests")
    exact = defaultdict(set)
    for r in reqs.select("submit_date_time", "author_id", "author_support_organization").collect():
        if r[0] is None or r[1] is None:
            continue
        exact[(r[0].date().replace(day=1), r[2])].add(r[1].upper())
    assert set(got) == set(exact)
    for k, s in exact.items():
        if len(s) < 100:
            assert got[k] == len(s), k
        else:
            assert abs(got[k] - len(s)) <= 0.05 * len(s), k


def test_audit_sample_is_an_exact_size_sub_multiset(spark):
    base = sf_dir("sf0.01")
    report = Counter(spark_rows(runs.approval_readiness_report(spark, base)))
    sample_df = runs.audit_sample_by_org(spark, base, n=5, seed=11)
    sample = spark_rows(sample_df)
    assert not (Counter(sample) - report), "sample is not part of the report"
    per_org = Counter(r[10] for r in report.elements())
    got_org = Counter(r[10] for r in sample)
    for org, total in per_org.items():
        assert got_org[org] == min(5, total)
    again = spark_rows(runs.audit_sample_by_org(spark, base, n=5, seed=11))
    assert Counter(again) == Counter(sample)
    other = spark_rows(runs.audit_sample_by_org(spark, base, n=5, seed=12))
    assert Counter(other) != Counter(sample)


def test_audit_sample_gives_every_row_a_fair_chance(spark):
    # Many seeds over one small group: each row's inclusion rate should be near n / rows.
    rows = [(f"PR{i}", "Org") for i in range(10)]
    df = spark.createDataFrame(
        [(pr, org, i) for i, (pr, org) in enumerate(rows)], "pr_id string, support_org string, row_key long"
    )
    hits = Counter()
    trials = 300
    for seed in range(trials):
        for r in rollups.audit_sample_by_org(df, n=3, seed=seed).collect():
            hits[r["pr_id"]] += 1
    for pr, _ in rows:
        assert 0.18 < hits[pr] / trials < 0.42, (pr, hits[pr])


def test_author_sketch_is_exact_when_small_and_close_when_large(spark):
    import datetime as dt

    from builders import frame, request

    # Made-up requests: organisation k has exactly n_k distinct authors in one month.
    sizes = list(range(1, 121)) + [500, 2000, 9000, 50000]
    base = spark.range(sum(sizes)).withColumnRenamed("id", "i")
    bounds, start = [], 0
    for k, n in enumerate(sizes):
        bounds.append((k, start, start + n))
        start += n
    spans = spark.createDataFrame(bounds, "k int, lo long, hi long")
    template = frame(spark, "pull_requests", [request(submit_date_time=dt.datetime(2025, 3, 3))])
    rows = (
        base.join(spans, (base["i"] >= spans["lo"]) & (base["i"] < spans["hi"]))
        .select(F.concat(F.lit("org"), F.col("k").cast("string")).alias("_org"), F.concat(F.lit("a"), F.col("i").cast("string")).alias("_author"))
    )
    requests = rows.crossJoin(template).withColumn("author_support_organization", F.col("_org")).withColumn(
        "author_id", F.col("_author")).select(*template.columns)
    got = {r["org"]: r["authors"] for r in rollups.approx_authors_by_month(requests).collect()}
    for k, n in enumerate(sizes):
        est = got[f"org{k}"]
        if n < 100:
            assert est == n, (n, est)
        else:
            assert abs(est - n) <= 0.05 * n, (n, est)
