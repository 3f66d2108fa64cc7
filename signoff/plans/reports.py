"""The two audit reports.

Approval readiness: for each in-scope finished request awaiting approval,
which required fields, documents and independent reviews are present,
missing or waived. One row per distinct request snapshot and distinct
manager account of its author, so rows can look identical when they differ
only in columns that are not shown (such as the template).

Rejections: each rejected request in scope with its latest rejection notice
from an allowed reviewer and the author's manager, in scheduled-start order.
Rows are never deduplicated: request copies x directory matches x tied
notices.

Plan shape (approval readiness): scoped distinct requests, semi-joined to
qualifying ticket links, then left-joined one-to-one to (a) distinct
(account, manager account) pairs, (b) per-request document flags,
(c) per-request review counts and (d) the author's own review counts.
Nothing multiplies children by each other, and every aggregate is a hash
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.operators import checks as K
from signoff.operators.directory import directory_by_account, lookup_account
from signoff.operators.history import latest_allowed_notice, order_chronologically
from signoff.operators.scope import (
    APPROVAL_SCOPE_COLUMNS,
    approval_scope,
    distinct_requests,
    rejection_scope,
    require_link,
)
from signoff.policy import APPROVAL, REJECTION, ApprovalPolicy, RejectionPolicy

APPROVAL_REPORT_COLUMNS: tuple[str, ...] = (
    "pr_id",
    "impact",
    "status",
    "awaiting_approval",
    "scheduled_start_date",
    "scheduled_end_date",
    "author_id",
    "manager_id",
    "notes",
    "support_group",
    "support_org",
    "change_review",
    "repository",
    "work_instruction",
    "backout_steps",
    "client_approval",
    "proof_of_completion",
    "team_review",
    "senior_team_review",
    "co_driver",
    "location",
)

# The eleven status columns of the approval readiness report.
READINESS_CHECKS: tuple[str, ...] = (
    "notes",
    "change_review",
    "repository",
    "location",
    "work_instruction",
    "backout_steps",
    "client_approval",
    "proof_of_completion",
    "team_review",
    "senior_team_review",
    "co_driver",
)

# Display headers of the approval readiness report, by column.
APPROVAL_REPORT_HEADERS: dict[str, str] = {
    "pr_id": "PR ID",
    "impact": "Impact",
    "status": "Status",
    "awaiting_approval": "Awaiting Approval",
    "scheduled_start_date": "Scheduled Start Date",
    "scheduled_end_date": "Scheduled End Date",
    "author_id": "Author ID",
    "manager_id": "Manager ID",
    "notes": "Notes",
    "support_group": "Support Group",
    "support_org": "Support Org",
    "change_review": "Change Review",
    "repository": "Repository",
    "work_instruction": "Work Instruction",
    "backout_steps": "Backout Steps",
    "client_approval": "Client Approval",
    "proof_of_completion": "Proof of Completion",
    "team_review": "Team Review",
    "senior_team_review": "Senior Team Review",
    "co_driver": "Co-Driver",
    "location": "Location",
}

REJECTION_REPORT_COLUMNS: tuple[str, ...] = (
    "pr_id",
    "impact",
    "summary",
    "author",
    "author_id",
    "author_support_group",
    "author_support_org",
    "hr_manager",
    "manager_id",
    "scheduled_start_date",
    "scheduled_end_date",
    "rejection_notice",
)

# Display headers of the rejection report, by column.
REJECTION_REPORT_HEADERS: dict[str, str] = {
    "pr_id": "PR ID",
    "impact": "Impact",
    "summary": "Summary",
    "author": "Author",
    "author_id": "Author ID",
    "author_support_group": "Author Support Group",
    "author_support_org": "Author Support Org",
    "hr_manager": "HR Manager",
    "manager_id": "Manager ID",
    "scheduled_start_date": "Scheduled Start Date",
    "scheduled_end_date": "Scheduled End Date",
    "rejection_notice": "Rejection Notice",
}


def readiness_base(requests: DataFrame, tickets: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Distinct in-scope request snapshots that have a qualifying ticket link.

    The semi join runs before deduplication (it never repeats a row), so the
    deduplication reuses the request-key partitioning of the join instead of
    shuffling the snapshots a second time.
    """
    linked = require_link(approval_scope(requests, policy), tickets, policy)
    return distinct_requests(linked, APPROVAL_SCOPE_COLUMNS)


def author_managers(workers: DataFrame) -> DataFrame:
    """Distinct (upper-cased account, manager account) pairs of the directory."""
    return directory_by_account(workers).select("account_key", "manager_account").distinct()


def approval_readiness_report(
    requests: DataFrame,
    workers: DataFrame,
    tickets: DataFrame,
    documents: DataFrame,
    tasks: DataFrame,
    policy: ApprovalPolicy = APPROVAL,
    with_row_key: bool = False,
) -> DataFrame:
    """The approval readiness report (21 columns, unordered).

    With ``with_row_key`` a 22nd column ``row_key`` identifies each row by
    all of its hidden and shown inputs, so rows that look identical can still
    be told apart (used for sampling).
    """
    base = readiness_base(requests, tickets, policy)
    # Request-keyed joins first, while the base is partitioned by request; the author-keyed lookup last.
    # Where the audited keys are small enough to broadcast, the optimizer moves both semi joins below the
    # aggregates, so only audited requests' rows are aggregated. Beyond that size the aggregates come first
    # and shrink each request to a row per task before anything is shuffled.
    audited = approval_scope(requests, policy).select("pr_id")
    joined = K.attach_documents(base, K.document_flags(documents, policy).join(audited, "pr_id", "left_semi"))
    joined = K.attach_tasks(joined, tasks, policy, only=audited)
    joined = lookup_account(joined, author_managers(workers))
    docs = K.document_statuses(policy)
    revs = K.task_statuses(policy)
    sentinel = policy.sentinel
    out = [
        F.col("pr_id"),
        F.col("impact"),
        F.col("status"),
        F.col("awaiting_approval"),
        C.format_timestamp("scheduled_start_date_time").alias("scheduled_start_date"),
        C.format_timestamp("scheduled_end_date_time").alias("scheduled_end_date"),
        C.effective_owner("author_id", "review_manager_id", sentinel).alias("author_id"),
        C.mask_unless_supplied("manager_account", "author_id", sentinel).alias("manager_id"),
        C.text_presence("description", policy.min_description_exclusive).alias("notes"),
        F.col("author_support_group").alias("support_group"),
        F.col("author_support_organization").alias("support_org"),
        C.field_presence("reason_for_review", sentinel).alias("change_review"),
        C.field_presence("repository_name", sentinel).alias("repository"),
        docs["work_instruction"].alias("work_instruction"),
        docs["backout_steps"].alias("backout_steps"),
        docs["client_approval"].alias("client_approval"),
        docs["proof_of_completion"].alias("proof_of_completion"),
        revs["team_review"].alias("team_review"),
        revs["senior_team_review"].alias("senior_team_review"),
        revs["co_driver"].alias("co_driver"),
        C.field_presence("environment", sentinel).alias("location"),
    ]
    if with_row_key:
        # The hash skips NULLs, so where they stand is hashed as well.
        key = [*APPROVAL_SCOPE_COLUMNS, "manager_account"]
        out.append(F.xxhash64(*key, *[F.col(c).isNull() for c in key]).alias("row_key"))
    return joined.select(*out)


def rejection_report(
    requests: DataFrame,
    workers: DataFrame,
    documents: DataFrame,
    policy: RejectionPolicy = REJECTION,
    ordered: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The rejection report (12 columns), ordered by raw scheduled start, NULLs last.

    ``carry`` appends request columns (under a ``request_`` prefix) so
    roll-ups can group report rows by the request row they came from.
    """
    scoped = rejection_scope(requests, policy)
    notices = latest_allowed_notice(documents, policy).select("pr_id", F.col("notice").alias("_notice"))
    directory = directory_by_account(workers).select(
        "account_key", "manager_account", "manager_first_name", "manager_last_name"
    )
    joined = lookup_account(scoped.join(notices, "pr_id", "inner"), directory)
    if ordered:
        joined = order_chronologically(joined, "scheduled_start_date_time", ("pr_id", "_notice", "manager_account"))
    return joined.select(
        "pr_id",
        "impact",
        "summary",
        "author",
        "author_id",
        "author_support_group",
        F.col("author_support_organization").alias("author_support_org"),
        C.display_name("manager_first_name", "manager_last_name").alias("hr_manager"),
        F.col("manager_account").alias("manager_id"),
        C.format_timestamp("scheduled_start_date_time").alias("scheduled_start_date"),
        C.format_timestamp("scheduled_end_date_time").alias("scheduled_end_date"),
        F.col("_notice").alias("rejection_notice"),
        *[F.col(c).alias(f"request_{c}") for c in carry],
    )


def with_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename report columns to their display headers."""
    return df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])
