"""Job entry points: each takes a session and the folder holding the change tables.

A folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``. Every function reads only the tables its job needs,
validates their schemas, and returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from signoff.operators import checks, conduct, directory, extracts, hierarchy, history, quality, schedule, scope
from signoff.plans import histories, jobs, mining, reports, risk, rollups
from signoff.session import checkpoint_root, qualified, stable_name, work_root
from signoff.sources import ingest
from signoff.sources.tables import TABLE_NAMES, load_change_tables, read_table, table_path
from signoff.streaming import jobs as stream_jobs


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base, name), name)


# Scope and request-level jobs


def approval_scope_requests(spark: SparkSession, base: str) -> DataFrame:
    """Distinct request snapshots the approval readiness audit covers."""
    return scope.approval_scope_requests(_t(spark, base, "pull_requests"))


def rejection_scope_requests(spark: SparkSession, base: str) -> DataFrame:
    """Rejected request rows the rejection report covers."""
    return scope.rejection_scope(_t(spark, base, "pull_requests"))


def distinct_request_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Distinct request rows with their copy counts."""
    return scope.distinct_request_snapshots(_t(spark, base, "pull_requests"))


def request_field_checks(spark: SparkSession, base: str) -> DataFrame:
    """Required-field presence per request row."""
    return scope.request_field_checks(_t(spark, base, "pull_requests"))


def effective_request_owner(spark: SparkSession, base: str) -> DataFrame:
    """Accountable person per request row."""
    return scope.effective_request_owner(_t(spark, base, "pull_requests"))


def schedule_window_labels(spark: SparkSession, base: str) -> DataFrame:
    """Planned window as display text per request row."""
    return scope.schedule_window_labels(_t(spark, base, "pull_requests"))


def component_linked_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests directly linked to a software component."""
    return scope.component_linked_requests(_t(spark, base, "pull_requests"), _t(spark, base, "related_tickets"))


# Directory jobs


def author_manager_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Author directory records and managers per request row."""
    return directory.author_manager_lookup(_t(spark, base, "pull_requests"), _t(spark, base, "workers"))


def worker_manager_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each directory record with its direct manager."""
    return directory.worker_manager_pairs(_t(spark, base, "workers"))


def duplicate_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts held by more than one directory record."""
    return directory.duplicate_accounts(_t(spark, base, "workers"))


def unresolved_authors(spark: SparkSession, base: str) -> DataFrame:
    """Authors the directory cannot resolve."""
    return directory.unresolved_authors(_t(spark, base, "pull_requests"), _t(spark, base, "workers"))


# Evidence and review checks


def _docs_job(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return fn(_t(spark, base, "pull_requests"), _t(spark, base, "work_documents"))

    run.__doc__ = fn.__doc__
    run.__name__ = fn.__name__
    return run


def _tasks_job(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return fn(_t(spark, base, "pull_requests"), _t(spark, base, "work_tasks"))

    run.__doc__ = fn.__doc__
    run.__name__ = fn.__name__
    return run


work_instruction_check = _docs_job(checks.work_instruction_check)
backout_steps_check = _docs_job(checks.backout_steps_check)
client_approval_check = _docs_job(checks.client_approval_check)
completion_proof_check = _docs_job(checks.completion_proof_check)
document_checklist = _docs_job(checks.document_checklist)
team_review_check = _tasks_job(checks.team_review_check)
senior_review_check = _tasks_job(checks.senior_review_check)
co_driver_check = _tasks_job(checks.co_driver_check)
task_checklist = _tasks_job(checks.task_checklist)
independent_review_coverage = _tasks_job(checks.independent_review_coverage)
self_review_tasks = _tasks_job(checks.self_review_tasks)


def self_managed_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose review manager is their own author, and whether the approval audit covers them."""
    return checks.self_managed_requests(_t(spark, base, "pull_requests"), _t(spark, base, "related_tickets"))


# Notice history


def latest_rejection_notice(spark: SparkSession, base: str) -> DataFrame:
    """Each request's newest rejection notices, ties kept."""
    return history.latest_rejection_notice(_t(spark, base, "work_documents"))


def latest_notice_time(spark: SparkSession, base: str) -> DataFrame:
    """Time of each request's newest rejection notice."""
    return history.latest_notice_time(_t(spark, base, "work_documents"))


def latest_allowed_notice(spark: SparkSession, base: str) -> DataFrame:
    """Newest rejection notices, when an allowed reviewer wrote them."""
    return history.latest_allowed_notice(_t(spark, base, "work_documents"))


def notice_ties(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose newest rejection notice is not unique."""
    return history.notice_ties(_t(spark, base, "work_documents"))


def latest_document_per_type(spark: SparkSession, base: str) -> DataFrame:
    """Newest document entries per request and work-info type."""
    return history.latest_document_per_type(_t(spark, base, "work_documents"))


# Reports


def report_table_path(spark: SparkSession, report: str, base: str) -> str:
    """Where a report over the tables in ``base`` is written: the session's work folder."""
    return os.path.join(work_root(spark), "tables", report, stable_name(qualified(spark, base)))


def approval_readiness_report(spark: SparkSession, base: str) -> DataFrame:
    """Compute the approval readiness report over ``base``, write it to its table and return that table."""
    report = reports.approval_readiness_report(
        _t(spark, base, "pull_requests"),
        _t(spark, base, "workers"),
        _t(spark, base, "related_tickets"),
        _t(spark, base, "work_documents"),
        _t(spark, base, "work_tasks"),
    )
    path = report_table_path(spark, "approval_readiness_report", base)
    jobs.publish(spark, path, "latest", {"report": report})
    return jobs.published(spark, path, "report", report.schema)


def rejection_report(spark: SparkSession, base: str) -> DataFrame:
    """Compute the rejection report over ``base`` and write it to its table, in scheduled-start order.

    The table's files hold consecutive ranges of the sort. Reading files back
    does not keep row order, so the ordered rows are checkpointed once, then written and returned.
    """
    report = reports.rejection_report(
        _t(spark, base, "pull_requests"), _t(spark, base, "workers"), _t(spark, base, "work_documents")
    )
    checkpoint_root(spark)
    report = report.checkpoint()
    jobs.publish(spark, report_table_path(spark, "rejection_report", base), "latest", {"report": report})
    return report


# Data quality


def orphan_child_rows(spark: SparkSession, base: str) -> DataFrame:
    """Child rows whose request key matches no request."""
    pr, tk, wd, wt = (_t(spark, base, n) for n in ("pull_requests", "related_tickets", "work_documents", "work_tasks"))
    return quality.orphan_child_rows(pr, tk, wd, wt)


def request_child_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per request: tickets, documents, tasks and the naive join size."""
    pr, tk, wd, wt = (_t(spark, base, n) for n in ("pull_requests", "related_tickets", "work_documents", "work_tasks"))
    return quality.request_child_counts(pr, tk, wd, wt)


def invalid_schedule_windows(spark: SparkSession, base: str) -> DataFrame:
    """Request windows that are missing or end before they start."""
    return quality.invalid_schedule_windows(_t(spark, base, "pull_requests"))


def documents_before_submission(spark: SparkSession, base: str) -> DataFrame:
    """Documents dated before their request was submitted."""
    return quality.documents_before_submission(_t(spark, base, "pull_requests"), _t(spark, base, "work_documents"))


def account_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """Accounts written in several spellings across the tables."""
    return quality.account_case_variants(
        _t(spark, base, "workers"), _t(spark, base, "pull_requests"), _t(spark, base, "work_tasks"),
        _t(spark, base, "work_documents"),
    )


def near_miss_values(spark: SparkSession, base: str) -> DataFrame:
    """Values that miss the audit vocabulary only by case or blanks."""
    names = ("pull_requests", "related_tickets", "work_documents", "work_tasks")
    return quality.near_miss_values({n: _t(spark, base, n) for n in names})


def attachment_presence(spark: SparkSession, base: str) -> DataFrame:
    """Per document: whether and how many attachment slots hold a file."""
    return quality.attachment_presence(_t(spark, base, "work_documents"))


def failing_evidence_documents(spark: SparkSession, base: str) -> DataFrame:
    """Evidence documents that fail their check on their own, with the reason."""
    return quality.failing_evidence_documents(_t(spark, base, "work_documents"))


def approval_wording_near_misses(spark: SparkSession, base: str) -> DataFrame:
    """Client approvals whose wording nearly matches the required phrase."""
    return quality.approval_wording_near_misses(_t(spark, base, "work_documents"))


def evidence_first_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Per request: when each kind of evidence first passed its check."""
    return quality.evidence_first_arrival(_t(spark, base, "work_documents"))


def evidence_after_start(spark: SparkSession, base: str) -> DataFrame:
    """Evidence that first qualified only after the change's scheduled start."""
    return quality.evidence_after_start(_t(spark, base, "pull_requests"), _t(spark, base, "work_documents"))


def change_table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row counts, missing keys and repeated rows per change table."""
    return quality.change_table_profile({n: _t(spark, base, n) for n in TABLE_NAMES})


# Roll-ups


def _approval(spark: SparkSession, base: str, **kw) -> DataFrame:
    return reports.approval_readiness_report(
        *(_t(spark, base, n) for n in ("pull_requests", "workers", "related_tickets", "work_documents", "work_tasks")),
        **kw,
    )


def _rejection(spark: SparkSession, base: str, **kw) -> DataFrame:
    return reports.rejection_report(
        _t(spark, base, "pull_requests"), _t(spark, base, "workers"), _t(spark, base, "work_documents"), **kw
    )


def readiness_gap_summary(spark: SparkSession, base: str) -> DataFrame:
    """Approval report rows per organisation, check and status."""
    return rollups.readiness_gap_summary(_approval(spark, base))


def approval_ready_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose every approval report row is ready."""
    return rollups.approval_ready_requests(_approval(spark, base))


def approval_report_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Requests on several approval report rows, and why."""
    return rollups.approval_report_repeats(_approval(spark, base))


def rejections_by_manager(spark: SparkSession, base: str) -> DataFrame:
    """Rejection report rows per author's manager."""
    return rollups.rejections_by_manager(_rejection(spark, base, ordered=False))


def monthly_rejections_by_org(spark: SparkSession, base: str) -> DataFrame:
    """Rejected and reported requests per month and organisation."""
    carried = _rejection(spark, base, ordered=False, carry=("submit_date_time", "author_support_organization"))
    return rollups.monthly_rejections_by_org(_t(spark, base, "pull_requests"), carried)


def rejection_rate_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Share of decided requests rejected, per support group."""
    return rollups.rejection_rate_by_group(_t(spark, base, "pull_requests"))


def reviewer_workload(spark: SparkSession, base: str) -> DataFrame:
    """Tasks held, closed and passed per reviewer."""
    return rollups.reviewer_workload(_t(spark, base, "work_tasks"))


def notice_submitter_activity(spark: SparkSession, base: str) -> DataFrame:
    """Rejection notices per submitter, and whether the report accepts them."""
    return rollups.notice_submitter_activity(_t(spark, base, "work_documents"))


def review_turnaround_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile hours to close each kind of review."""
    return rollups.review_turnaround_percentiles(_t(spark, base, "pull_requests"), _t(spark, base, "work_tasks"))


def approx_authors_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct authors per month and organisation."""
    return rollups.approx_authors_by_month(_t(spark, base, "pull_requests"))


def busiest_requests(spark: SparkSession, base: str) -> DataFrame:
    """The twenty requests with the most work documents."""
    return rollups.busiest_requests(_t(spark, base, "work_documents"), _t(spark, base, "work_tasks"))


def scope_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Requests and rows left after each scope condition of both reports."""
    return rollups.scope_funnel(spark, _t(spark, base, "pull_requests"), _t(spark, base, "related_tickets"))


def rejections_missing_from_report(spark: SparkSession, base: str) -> DataFrame:
    """In-scope rejected requests the rejection report leaves out, and why."""
    return rollups.rejections_missing_from_report(_t(spark, base, "pull_requests"), _t(spark, base, "work_documents"))


def audit_sample_by_org(spark: SparkSession, base: str, n: int = 25, seed: int = 7) -> DataFrame:
    """A seeded random sample of up to ``n`` approval report rows per organisation."""
    return rollups.audit_sample_by_org(_approval(spark, base, with_row_key=True), n=n, seed=seed)


# Hierarchy


def management_chain(spark: SparkSession, base: str) -> DataFrame:
    """Each worker's chain to the top: depth, last record, and how it ends."""
    return hierarchy.management_chain(_t(spark, base, "workers"))


def readiness_by_management_chain(spark: SparkSession, base: str) -> DataFrame:
    """Approval readiness rolled up every level of management."""
    return hierarchy.readiness_by_management_chain(
        _approval(spark, base), _t(spark, base, "workers"), rollups.all_checks_ok()
    )


# Jobs that write tables


def change_tables_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the five change extracts in ``base`` into tables under the session's work folder."""
    # Refreshed extracts are another version, loaded into tables of their own.
    target = os.path.join(work_root(spark), "ingest", ingest.extract_version(spark, base))
    return ingest.ingest_change_tables(spark, base, target)


def audit_reports_run(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Publish both reports over the tables in ``base`` as one run (rerunning replaces it)."""
    output = os.path.join(work_root(spark), "reports")
    tables = load_change_tables(spark, base)
    return jobs.publish_reports(spark, tables, output, run_id or stable_name(qualified(spark, base)))


def readiness_history_append(spark: SparkSession, base: str, run_date: dt.date | None = None) -> DataFrame:
    """Add today's (or ``run_date``'s) approval readiness report to the history table."""
    history = os.path.join(work_root(spark), "readiness_history", stable_name(qualified(spark, base)))
    tables = load_change_tables(spark, base)
    return jobs.append_readiness_history(spark, tables, history, run_date or dt.datetime.now(dt.timezone.utc).date())


# Streams: each processes every file present, then returns its written table.


def _stream_root(spark: SparkSession, job: str, base: str) -> str:
    return os.path.join(work_root(spark), "streams", job, stable_name(qualified(spark, base)))


def _sources(base: str) -> dict[str, str]:
    return {n: table_path(base, n) for n in TABLE_NAMES}


def _view_job(job: str, make, columns, doc: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        view = make(spark, _sources(base), _stream_root(spark, job, base))
        view.run_available()
        return view.current(list(columns))

    run.__name__ = job
    run.__doc__ = doc
    return run


def work_documents_stream_load(spark: SparkSession, base: str) -> DataFrame:
    """Append the work document files in ``base`` to a document table, exactly once each."""
    return stream_jobs.stream_load_documents(
        spark, table_path(base, "work_documents"), _stream_root(spark, "work_documents_stream_load", base)
    )


latest_notice_stream = _view_job("latest_notice_stream", stream_jobs.latest_notice_view, history.NOTICE_COLUMNS,
    "Keep each request's latest allowed rejection notices current as work documents stream in.",
)
document_checklist_stream = _view_job(
    "document_checklist_stream",
    stream_jobs.document_checklist_view,
    ("pr_id", "impact", *checks.DOCUMENT_CHECKS),
    "Keep the four evidence statuses per request current as requests and documents stream in.",
)
task_checklist_stream = _view_job(
    "task_checklist_stream", stream_jobs.task_checklist_view, ("pr_id", "author_id", "impact", *checks.TASK_CHECKS),
    "Keep the three independent-review statuses current as requests and tasks stream in.",
)
request_snapshot_stream_dedup = _view_job(
    "request_snapshot_stream_dedup", stream_jobs.snapshot_dedup_view, (*scope.REQUEST_COLUMNS, "copies"),
    "Collapse streamed request extracts into distinct snapshots with their copy counts.",
)
rejection_report_stream = _view_job(
    "rejection_report_stream", stream_jobs.rejection_report_view, reports.REJECTION_REPORT_COLUMNS,
    "Keep the rejection report current as requests, directory records and documents stream in.",
)
hourly_notice_counts_stream = _view_job(
    "hourly_notice_counts_stream", stream_jobs.hourly_notice_view, ("hour_start", "notices", "requests"),
    "Keep rejection notice counts per submission hour current as documents stream in, late rows included.",
)
approval_readiness_incremental = _view_job(
    "approval_readiness_incremental", stream_jobs.approval_readiness_view, reports.APPROVAL_REPORT_COLUMNS,
    "Keep a written approval readiness table current as all five tables stream in.",
)


# Text and model jobs


def notice_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of near-copy rejection notices with their Jaccard similarity."""
    return mining.notice_near_duplicates(_t(spark, base, "work_documents"))


def rejection_notice_topics(spark: SparkSession, base: str) -> DataFrame:
    """Recurring rejection reasons found by a topic model over notice texts."""
    return mining.rejection_notice_topics(_t(spark, base, "work_documents"))


def rejection_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    """Rejection risk of each open request, from a model trained on earlier decisions."""
    return risk.rejection_risk_scores(
        _t(spark, base, "request_extracts"), request_current_snapshot(spark, base), _t(spark, base, "work_documents"), _t(spark, base, "work_tasks")
    )


# History of requests


def request_current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Merge arriving extracts into the written table of current requests, and return it."""
    root = os.path.join(work_root(spark), "current_requests", stable_name(qualified(spark, base)))
    return histories.follow_extracts(spark, table_path(base, "request_extracts"), root)


def schedule_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Requests planned in the same place at overlapping times."""
    return schedule.schedule_conflicts(request_current_snapshot(spark, base))


def readiness_at_approval(spark: SparkSession, base: str) -> DataFrame:
    """Evidence and reviews in place when each finished change was approved."""
    return extracts.readiness_at_approval(*[_t(spark, base, n) for n in ("request_extracts", "work_documents", "work_tasks")])


def readiness_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The approval readiness audit as it stood at every past month end."""
    names = ("request_extracts", "related_tickets", "work_documents", "work_tasks")
    return extracts.readiness_backfill(*[_t(spark, base, n) for n in names])


def stale_evidence_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests rescheduled after their newest evidence was filed."""
    return extracts.stale_evidence_requests(_t(spark, base, "request_extracts"), _t(spark, base, "work_documents"))


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often requests step from status to status, and how long they waited."""
    return extracts.status_transitions(_t(spark, base, "request_extracts"))


# Signs of evaded controls


def failed_reviews_passed_by_another(spark: SparkSession, base: str) -> DataFrame:
    """Failed reviews that a different reviewer later passed."""
    return conduct.failed_reviews_passed_by_another(_t(spark, base, "work_tasks"))


def reciprocal_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """People who sign off each other's changes."""
    return conduct.reciprocal_reviewers(_t(spark, base, "pull_requests"), _t(spark, base, "work_tasks"))


def backdated_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews dated before an approval but recorded after it."""
    return conduct.backdated_reviews(_t(spark, base, "request_extracts"), _t(spark, base, "task_extracts"))


def boilerplate_notices(spark: SparkSession, base: str) -> DataFrame:
    """Rejection texts that are used again and again."""
    return conduct.boilerplate_notices(_t(spark, base, "work_documents"))


# Reports under their display headers


def approval_readiness_display(spark: SparkSession, base: str) -> DataFrame:
    """The approval readiness report with its display headers ("PR ID", "Co-Driver", ...)."""
    return reports.with_headers(_approval(spark, base), reports.APPROVAL_REPORT_HEADERS)


def rejection_report_display(spark: SparkSession, base: str) -> DataFrame:
    """The rejection report with its display headers ("PR ID", "HR Manager", ...), in scheduled-start order."""
    return reports.with_headers(_rejection(spark, base), reports.REJECTION_REPORT_HEADERS)
