"""Plan shape: filters reach the scans, nothing runs in Python, nothing multiplies rows needlessly."""

import contextlib
import io

import pytest

from conftest import sf_dir
from signoff import runs
from signoff.sql import SAME_AS, all_expected_sql

WRITING = {"change_tables_ingest", "work_documents_stream_load", "hourly_notice_counts_stream"}
BATCH_JOBS = sorted(set(all_expected_sql()) - set(SAME_AS) - WRITING) + [
    "review_turnaround_percentiles", "approx_authors_by_month", "audit_sample_by_org", "latest_rejection_notice", "latest_allowed_notice",
    "notice_ties", "rejection_report_display", "rejections_by_manager", "monthly_rejections_by_org",
    "rejections_missing_from_report",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_pair_explosion(spark, name):
    text = plan_text(getattr(runs, name)(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["approval_readiness_report", "rejection_report", "document_checklist",
                                  "task_checklist", "independent_review_coverage"])
def test_reports_use_hash_aggregation(spark, name):
    plans = {"approval_readiness_report": _approval_plan, "rejection_report": _rejection_plan}
    df = plans[name](spark) if name in plans else getattr(runs, name)(spark, sf_dir("sf0.001"))
    assert "SortAggregate" not in plan_text(df)


def _approval_plan(spark):
    from signoff.plans.reports import approval_readiness_report
    from signoff.sources.tables import load_change_tables

    t = load_change_tables(spark, sf_dir("sf0.001"))
    return approval_readiness_report(t.pull_requests, t.workers, t.related_tickets, t.work_documents, t.work_tasks)


def _rejection_plan(spark):
    from signoff.plans.reports import rejection_report
    from signoff.sources.tables import load_change_tables

    t = load_change_tables(spark, sf_dir("sf0.001"))
    return rejection_report(t.pull_requests, t.workers, t.work_documents)


def test_scope_filters_reach_the_scan(spark):
    text = plan_text(_approval_plan(spark))
    assert "EqualTo(status,Finished)" in text
    assert "EqualTo(relationship_type,Direct)" in text
    assert "In(work_info_type" in text and "EqualTo(status,Closed)" in text
    text = plan_text(_rejection_plan(spark))
    assert "EqualTo(status,Rejection)" in text and "EqualTo(document_type,Rejection Notice)" in text


def test_only_audited_requests_are_aggregated(spark):
    # Tree of the plan: children are indented further than their parents.
    plan = _approval_plan(spark)._jdf.queryExecution().executedPlan().toString().splitlines()
    for column in ("work_info_type", "assignee_id"):
        scan = next(k for k, line in enumerate(plan) if "FileScan" in line and column in line)
        above = [line for line in plan[:scan] if "HashAggregate" in line or "LeftSemi" in line]
        assert "LeftSemi" in above[-1], f"{column}: rows are aggregated before the semi join"


def test_scans_read_only_needed_columns(spark):
    text = plan_text(runs.latest_notice_time(spark, sf_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("notes" not in s and "attachment_1" not in s for s in schemas)


def test_sample_limits_rows_before_the_shuffle(spark):
    text = plan_text(runs.audit_sample_by_org(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in text
