"""Scope filters over requests, and request-level deduplication.

Filters are plain column predicates, so Catalyst pushes them into the Parquet
scan. Every test is exact (case, blanks and Unicode matter) and follows SQL
three-valued logic: a NULL in any tested column drops the row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.policy import APPROVAL, REJECTION, ApprovalPolicy, RejectionPolicy
from signoff.sources.tables import PULL_REQUESTS

# The request columns the approval audit carries: all but summary and change_class.
APPROVAL_SCOPE_COLUMNS: tuple[str, ...] = (
    "pr_id",
    "author_id",
    "description",
    "reason_for_review",
    "repository_name",
    "scheduled_start_date_time",
    "scheduled_end_date_time",
    "environment",
    "impact",
    "submit_date_time",
    "author",
    "author_support_group",
    "author_support_organization",
    "review_manager",
    "review_manager_id",
    "status",
    "template_name",
    "is_fork",
    "awaiting_approval",
)

REQUEST_COLUMNS: tuple[str, ...] = tuple(PULL_REQUESTS.fieldNames())


def filter_equals(df: DataFrame, values_by_col: Mapping[str, object]) -> DataFrame:
    """Keep rows where every named column equals its value exactly."""
    return df.filter(C.equals_all(values_by_col))


def filter_allowed(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Keep rows whose value is in the allow-list."""
    return df.filter(C.is_allowed(col, values))


def filter_excluded(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Drop rows whose value is in the deny-list, and rows where it is NULL."""
    return df.filter(C.is_not_excluded(col, values))


def filter_after(df: DataFrame, col: str, cutoff) -> DataFrame:
    """Keep rows strictly after the cutoff."""
    return df.filter(C.is_after(col, cutoff))


def approval_conditions(policy: ApprovalPolicy = APPROVAL) -> list[tuple[str, Column]]:
    """The approval audit's scope tests in order, each named by the column it reads."""
    return [
        ("status", F.col("status") == F.lit(policy.status)),
        ("submit_date_time", C.is_after("submit_date_time", policy.submitted_after)),
        ("is_fork", F.col("is_fork") == F.lit(policy.is_fork)),
        ("impact", C.is_allowed("impact", policy.impacts)),
        ("author_support_organization", C.is_allowed("author_support_organization", policy.organisations)),
        ("author_support_group", C.is_not_excluded("author_support_group", policy.excluded_groups)),
        ("change_class", F.col("change_class") == F.lit(policy.change_class)),
        ("awaiting_approval", F.col("awaiting_approval") == F.lit(policy.awaiting_approval)),
    ]


def rejection_conditions(policy: RejectionPolicy = REJECTION) -> list[tuple[str, Column]]:
    """The rejection report's scope tests in order, each named by the column it reads."""
    return [
        ("status", F.col("status") == F.lit(policy.status)),
        ("author_support_organization", C.is_allowed("author_support_organization", policy.organisations)),
        ("author_support_group", C.is_not_excluded("author_support_group", policy.excluded_groups)),
        ("author_id", C.is_not_excluded("author_id", policy.excluded_authors)),
        ("submit_date_time", C.is_after("submit_date_time", policy.submitted_after)),
    ]


def _all_of(conditions: list[tuple[str, Column]]) -> Column:
    cond = F.lit(True)
    for _, c in conditions:
        cond = cond & c
    return cond


def approval_condition(policy: ApprovalPolicy = APPROVAL) -> Column:
    """All of the approval audit's row-level scope tests, as one predicate."""
    return _all_of(approval_conditions(policy))


def approval_scope(requests: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Request rows the approval audit covers (repeats kept)."""
    return requests.filter(approval_condition(policy))


def rejection_scope(requests: DataFrame, policy: RejectionPolicy = REJECTION) -> DataFrame:
    """Request rows the rejection report covers, repeated rows kept, columns unchanged."""
    return requests.filter(_all_of(rejection_conditions(policy)))


def distinct_requests(df: DataFrame, cols: Sequence[str] = APPROVAL_SCOPE_COLUMNS) -> DataFrame:
    """Distinct rows over the given columns, NULL equal to NULL."""
    return df.select(*cols).distinct()


def approval_scope_requests(requests: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Distinct request snapshots in approval scope, over the 19 columns the audit carries."""
    return distinct_requests(approval_scope(requests, policy), APPROVAL_SCOPE_COLUMNS)


def distinct_request_snapshots(requests: DataFrame) -> DataFrame:
    """One row per distinct request row over all columns, with the number of copies.

    A grouped count: partial aggregation collapses copies inside each map task,
    so a heavily repeated row never reaches one reducer as many rows.
    """
    cols = list(REQUEST_COLUMNS)
    return requests.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


def newest_extracts(keys: DataFrame) -> DataFrame:
    """Per request the id and time of its latest extract, ties going to the largest id; ``snapshots`` counts its extracts.

    ``keys`` has a row (pr_id, extract_id, extract_date_time) for every extract, without copies.
    """
    last = F.max(F.struct("extract_date_time", "extract_id")).alias("_last")
    return keys.groupBy("pr_id").agg(last, F.count("*").alias("snapshots")).select("pr_id", "_last.*", "snapshots")


def current_extracts(extracts: DataFrame) -> DataFrame:
    """Per request its latest extract, unchanged, and how many extracts it had.

    The arrival order does not matter and extracts that are sent again change nothing.
    """
    extracts = extracts.dropDuplicates(["pr_id", "extract_id"])
    newest = newest_extracts(extracts.select("pr_id", "extract_id", "extract_date_time")).drop("extract_date_time")
    return extracts.join(newest, ["pr_id", "extract_id"]).select(*extracts.columns, "snapshots")


def qualifying_links(tickets: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Ticket rows that link a request directly to a software component."""
    return tickets.filter(
        (F.col("request_type") == F.lit(policy.link_request_type))
        & (F.col("relationship_type") == F.lit(policy.link_relationship_type))
    )


def require_link(requests: DataFrame, tickets: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Keep requests with at least one qualifying link (a semi join: no fan-out).

    Linked keys are deduplicated first, so a request with very many links
    reaches the join as one row.
    """
    linked = qualifying_links(tickets, policy).select("pr_id").distinct()
    return requests.join(linked, "pr_id", "left_semi")


def component_linked_requests(
    requests: DataFrame, tickets: DataFrame, policy: ApprovalPolicy = APPROVAL
) -> DataFrame:
    """Requests with a direct software-component link, and how many such links each has."""
    links = (
        qualifying_links(tickets, policy)
        .groupBy("pr_id")
        .agg(F.count(F.lit(1)).alias("qualifying_links"))
    )
    return links.join(requests.select("pr_id"), "pr_id", "left_semi")


def request_field_checks(requests: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Per request row: is the description long enough, and are the required fields supplied."""
    return requests.select(
        "pr_id",
        C.text_presence("description", policy.min_description_exclusive).alias("notes"),
        C.field_presence("reason_for_review", policy.sentinel).alias("change_review"),
        C.field_presence("repository_name", policy.sentinel).alias("repository"),
        C.field_presence("environment", policy.sentinel).alias("location"),
    )


def effective_request_owner(requests: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Per request row: the author, or the review manager when the author is not supplied."""
    return requests.select(
        "pr_id",
        "author_id",
        C.effective_owner("author_id", "review_manager_id", policy.sentinel).alias("owner_id"),
    )


def schedule_window_labels(requests: DataFrame) -> DataFrame:
    """Per request row: the planned window as display text."""
    return requests.select(
        "pr_id",
        C.format_timestamp("scheduled_start_date_time").alias("scheduled_start_date"),
        C.format_timestamp("scheduled_end_date_time").alias("scheduled_end_date"),
    )


def label_columns(df: DataFrame, labels: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Project, order and rename columns for display."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(label) for c, label in labels])
