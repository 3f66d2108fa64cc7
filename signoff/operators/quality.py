"""Data-quality views over the change extracts.

These explain why rows silently fall out of the audit: child rows pointing
at unknown requests, vocabulary that misses only by case or blanks, account
spellings that case-sensitive checks treat as different people, evidence
that fails its check, and back-dated documents. Every job aggregates or
deduplicates each table on its own key before joining, so the shuffles
carry per-key counts rather than raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.operators.checks import DOCUMENT_CHECKS, document_conditions
from signoff.policy import APPROVAL, REJECTION, ApprovalPolicy, RejectionPolicy
from signoff.sources.tables import KEY_COLUMNS


def child_rows_by_key(requests: DataFrame, tickets: DataFrame, documents: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per request key, NULL included: its rows in ``requests`` and in each child table.

    Keys are short and compress well, so their bytes say little about the memory that counting them takes.
    They are dealt over a fixed number of tasks, which adaptive execution does not merge into a few.
    """
    tables = {"requests": (requests, "pr_id"), "related_tickets": (tickets, "pr_id"), "work_documents": (documents, "pr_id"), "work_tasks": (tasks, "parent_id")}
    rows = [df.select(F.col(key).alias("request_key"), F.lit(name).alias("_table")) for name, (df, key) in tables.items()]
    width = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = reduce(DataFrame.unionByName, rows).repartition(width, "request_key")
    return dealt.groupBy("request_key").agg(*[F.count_if(F.col("_table") == name).alias(name) for name in tables])


def orphan_child_rows(requests: DataFrame, tickets: DataFrame, documents: DataFrame, tasks: DataFrame) -> DataFrame:
    """Child rows whose request key matches no request, counted per table and key (NULL is one key)."""
    keys = child_rows_by_key(requests, tickets, documents, tasks)
    orphans = keys.where((F.col("requests") == 0) | F.col("request_key").isNull())
    counts = [F.struct(F.lit(c).alias("table_name"), F.col(c).alias("orphan_rows")) for c in ("related_tickets", "work_documents", "work_tasks")]
    found = orphans.select("request_key", F.explode(F.array(*counts)).alias("_found")).where("_found.orphan_rows > 0")
    return found.select("_found.table_name", "request_key", "_found.orphan_rows")


def request_child_counts(requests: DataFrame, tickets: DataFrame, documents: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per request: child rows in each table, and the rows a naive join of all three would make."""
    keys = child_rows_by_key(requests, tickets, documents, tasks).where("requests > 0")
    # A NULL key joins to nothing.
    tables = {"tickets": "related_tickets", "documents": "work_documents", "tasks": "work_tasks"}
    joined = keys.select(F.col("request_key").alias("pr_id"), *[F.when(F.col("request_key").isNotNull(), F.col(t)).alias(c) for c, t in tables.items()])
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("tickets", "documents", "tasks")}
    product = F.greatest(n["tickets"], F.lit(1)) * F.greatest(n["documents"], F.lit(1)) * F.greatest(
        n["tasks"], F.lit(1)
    )
    return joined.select(
        "pr_id",
        n["tickets"].alias("tickets"),
        n["documents"].alias("documents"),
        n["tasks"].alias("tasks"),
        product.alias("joined_rows"),
    )


def invalid_schedule_windows(requests: DataFrame) -> DataFrame:
    """Distinct request windows that are missing a time or end before they start."""
    start, end = F.col("scheduled_start_date_time"), F.col("scheduled_end_date_time")
    problem = F.when(start.isNull() | end.isNull(), F.lit("missing")).when(end < start, F.lit("end_before_start"))
    return (
        requests.select("pr_id", "scheduled_start_date_time", "scheduled_end_date_time")
        .distinct()
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )


def documents_before_submission(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct documents dated strictly before their request's earliest submission."""
    submitted = (
        requests.filter(F.col("submit_date_time").isNotNull())
        .groupBy("pr_id")
        .agg(F.min("submit_date_time").alias("request_submitted"))
    )
    docs = (
        documents.filter(F.col("submit_date_time").isNotNull())
        .select("doc_id", "pr_id", F.col("submit_date_time").alias("document_submitted"))
        .distinct()
    )
    return (
        docs.join(submitted, "pr_id", "inner")
        .filter(F.col("document_submitted") < F.col("request_submitted"))
        .select(
            "doc_id",
            "pr_id",
            "document_submitted",
            "request_submitted",
            F.timestamp_diff("SECOND", F.col("document_submitted"), F.col("request_submitted")).alias("lead_seconds"),
        )
    )


def account_case_variants(workers: DataFrame, requests: DataFrame, tasks: DataFrame, documents: DataFrame) -> DataFrame:
    """Accounts written in several exact spellings across the directory, authors, assignees and submitters."""
    sources = [
        workers.select(F.col("account").alias("v")),
        requests.select(F.col("author_id").alias("v")),
        tasks.select(F.col("assignee_id").alias("v")),
        documents.select(F.col("submitter").alias("v")),
    ]
    values = None
    for s in sources:
        d = s.filter(F.col("v").isNotNull()).distinct()
        values = d if values is None else values.unionByName(d)
    return (
        values.distinct()
        .groupBy(C.normalize_account("v").alias("account_upper"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sort_array(F.collect_list("v")).alias("spelling_list"))
        .filter(F.col("spellings") >= 2)
    )


def audit_vocabulary(approval: ApprovalPolicy = APPROVAL, rejection: RejectionPolicy = REJECTION) -> dict:
    """The exact words each audited column is compared with, by (table, column)."""
    d, t = approval.documents, approval.tasks
    orgs = list(dict.fromkeys([*approval.organisations, *rejection.organisations]))
    return {
        ("pull_requests", "status"): [approval.status, rejection.status],
        ("pull_requests", "impact"): list(approval.impacts),
        ("pull_requests", "change_class"): [approval.change_class],
        ("pull_requests", "awaiting_approval"): [approval.awaiting_approval],
        ("pull_requests", "author_support_organization"): orgs,
        ("related_tickets", "request_type"): [approval.link_request_type],
        ("related_tickets", "relationship_type"): [approval.link_relationship_type],
        ("work_documents", "work_info_type"): [
            d.work_instruction_type,
            d.backout_steps_type,
            d.client_approval_type,
            d.completion_proof_type,
        ],
        ("work_documents", "document_type"): [rejection.notice_type],
        ("work_tasks", "status"): [t.closed_status],
        ("work_tasks", "status_reason"): [t.success_reason],
    }


def _folded(c: Column) -> Column:
    return F.lower(C.strip_white_space(c))


def near_miss_values(tables: Mapping[str, DataFrame], vocabulary: Mapping | None = None) -> DataFrame:
    """Values that miss the audit vocabulary only by case or surrounding white space, with row counts.

    Each table is scanned once: its audited columns are unpivoted into
    (column, value) rows and counted together, so the vocabulary test runs
    on distinct values only.
    """
    vocabulary = vocabulary or audit_vocabulary()
    by_table: dict[str, list[str]] = {}
    for table, column in vocabulary:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        counts = (
            tables[table]
            .select(*columns)
            .unpivot([], columns, "column_name", "value")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        folded = _folded(F.col("value"))
        branches, exact = [], F.lit(False)
        for column in columns:
            words = vocabulary[(table, column)]
            is_col = F.col("column_name") == F.lit(column)
            exact = exact | (is_col & F.col("value").isin(list(words)))
            branches += [(is_col & (folded == F.lit(w.strip().lower())), w) for w in words]
        parts.append(
            counts.filter(~exact)
            .withColumn("canonical", C.case_label(branches))
            .filter(F.col("canonical").isNotNull())
            .select(F.lit(table).alias("table_name"), "column_name", "value", "canonical", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attachment_presence(documents: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Per distinct document: does any attachment slot hold a file, and how many do."""
    d = policy.documents
    return documents.select(
        "doc_id",
        "pr_id",
        C.any_attachment(d.attachment_columns, d.sentinel).alias("has_attachment"),
        C.filled_slots(d.attachment_columns, d.sentinel).alias("filled_slots"),
    ).distinct()


def failing_evidence_documents(documents: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Evidence documents that would not satisfy their check on their own, with the reason."""
    d = policy.documents
    kind, notes = F.col("work_info_type"), F.col("notes")
    attached = C.any_attachment(d.attachment_columns, d.sentinel)
    text_kinds = kind.isin(d.work_instruction_type, d.backout_steps_type)
    reason = C.case_label(
        [
            (text_kinds & ~attached & notes.isNull(), "no_notes"),
            (text_kinds & ~attached & (C.text_length(notes) <= F.lit(d.min_notes_exclusive)), "notes_too_short"),
            (
                (kind == F.lit(d.client_approval_type))
                & ~F.coalesce(notes.startswith(d.client_approval_prefix), F.lit(False)),
                "no_approval_wording",
            ),
            ((kind == F.lit(d.completion_proof_type)) & ~attached & notes.isNull(), "no_notes"),
            ((kind == F.lit(d.completion_proof_type)) & ~attached & (notes == F.lit(d.proof_placeholder)), "placeholder"),
        ]
    )
    evidence = [d.work_instruction_type, d.backout_steps_type, d.client_approval_type, d.completion_proof_type]
    return (
        documents.filter(kind.isin(evidence))
        .select("doc_id", "pr_id", "work_info_type", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def approval_wording_near_misses(documents: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Client approvals whose wording matches the required phrase only after folding case and white space."""
    d = policy.documents
    notes = F.col("notes")
    folded = F.lower(C.collapse_white_space(notes))
    return (
        documents.filter(
            (F.col("work_info_type") == F.lit(d.client_approval_type))
            & notes.isNotNull()
            & ~notes.startswith(d.client_approval_prefix)
            & folded.startswith(d.client_approval_prefix.lower())
        )
        .select("doc_id", "pr_id", "notes")
        .distinct()
    )


def evidence_first_arrival(documents: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Per request: when each kind of evidence first arrived in a form that passes its check."""
    conds = document_conditions(policy)
    any_ok = F.lit(False)
    for c in DOCUMENT_CHECKS:
        any_ok = any_ok | conds[c]
    return (
        documents.filter(any_ok)
        .groupBy("pr_id")
        .agg(*[F.min(F.when(conds[c], F.col("submit_date_time"))).alias(f"{c}_at") for c in DOCUMENT_CHECKS])
    )


def evidence_after_start(requests: DataFrame, documents: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Evidence that first passed its check only after the change was scheduled to start.

    One row per distinct (request, scheduled start) and evidence kind whose
    earliest qualifying document is strictly later than the start; evidence
    filed after work began cannot have informed the approval.
    """
    first = evidence_first_arrival(documents, policy)
    starts = (
        requests.filter(F.col("scheduled_start_date_time").isNotNull())
        .select("pr_id", "scheduled_start_date_time")
        .distinct()
    )
    kinds = F.array(
        *[F.struct(F.lit(c).alias("evidence"), F.col(f"{c}_at").alias("first_qualified_at")) for c in DOCUMENT_CHECKS]
    )
    long = first.select("pr_id", F.explode(kinds).alias("k")).select("pr_id", "k.evidence", "k.first_qualified_at")
    return (
        starts.join(long, "pr_id")
        .filter(F.col("first_qualified_at") > F.col("scheduled_start_date_time"))
        .select(
            "pr_id",
            "scheduled_start_date_time",
            "evidence",
            "first_qualified_at",
            F.timestamp_diff("SECOND", F.col("scheduled_start_date_time"), F.col("first_qualified_at")).alias(
                "late_seconds"
            ),
        )
    )


def change_table_profile(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = KEY_COLUMNS,
                         order: Sequence[str] | None = None) -> DataFrame:
    """Per table: rows, rows with a NULL key, repeated rows and distinct keys."""
    parts = []
    for name in order or list(keys):
        df, key = tables[name], keys[name]
        # One grouping over all columns gives both the distinct rows and, summed, the row counts.
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.sum("_n").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("_distinct_rows"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.countDistinct(key).alias("distinct_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                "null_keys",
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
                "distinct_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
