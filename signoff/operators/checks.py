"""Evidence and independent-review checks.

Each check asks whether *some single* child row meets all of its
conditions. Child tables are rolled up per request key *before* they meet
the requests, so a request with many tickets, documents and tasks never
multiplies into their product, and a request holding a large share of all
documents collapses to one row per map task in the partial aggregate.

Document checks become one boolean per request (``bool_or``). Review checks
must also hold "assignee differs from the author", which depends on the
requesting row. Instead of joining tasks to authors, each review check is
counted twice: qualifying tasks with an assignee per request, and
qualifying tasks per (request, assignee). The author's own count is then a
one-to-one lookup on (request, author), and an independent review exists
exactly when the first count exceeds the second. All aggregates are
fixed-width counts, so the plan stays a partial + final hash aggregate
followed by one-to-one joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.operators import scope
from signoff.policy import APPROVAL, ApprovalPolicy

DOCUMENT_CHECKS: tuple[str, ...] = ("work_instruction", "backout_steps", "client_approval", "proof_of_completion")
TASK_CHECKS: tuple[str, ...] = ("team_review", "senior_team_review", "co_driver")


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def document_conditions(policy: ApprovalPolicy = APPROVAL) -> dict[str, Column]:
    """Per document: does this row on its own satisfy each evidence check."""
    d = policy.documents
    attached = C.any_attachment(d.attachment_columns, d.sentinel)
    long_notes = C.text_length("notes") > F.lit(d.min_notes_exclusive)
    kind = F.col("work_info_type")
    return {
        "work_instruction": _true((kind == F.lit(d.work_instruction_type)) & (long_notes | attached)),
        "backout_steps": _true((kind == F.lit(d.backout_steps_type)) & (long_notes | attached)),
        "client_approval": _true(
            (kind == F.lit(d.client_approval_type)) & F.col("notes").startswith(d.client_approval_prefix)
        ),
        "proof_of_completion": _true(
            (kind == F.lit(d.completion_proof_type))
            & (C.non_placeholder("notes", d.proof_placeholder) | attached)
        ),
    }


def task_conditions(policy: ApprovalPolicy = APPROVAL) -> dict[str, Column]:
    """Per task: does this row meet each review check's own conditions (independence aside)."""
    t = policy.tasks
    name, status, reason = F.col("task_name"), F.col("status"), F.col("status_reason")
    closed = status == F.lit(t.closed_status)
    success = reason == F.lit(t.success_reason)
    return {
        "team_review": _true(name.endswith(t.team_review_suffix) & closed & success),
        "senior_team_review": _true((name == F.lit(t.senior_review_name)) & closed & success),
        "co_driver": _true(name.endswith(t.co_driver_suffix) & closed),
    }


def document_flags(documents: DataFrame, policy: ApprovalPolicy = APPROVAL, checks=DOCUMENT_CHECKS) -> DataFrame:
    """One boolean per evidence check, for each request key with a document of an evidence type."""
    d = policy.documents
    types = [d.work_instruction_type, d.backout_steps_type, d.client_approval_type, d.completion_proof_type]
    conds = document_conditions(policy)
    evidence = documents.filter(F.col("work_info_type").isin(types))
    return evidence.groupBy("pr_id").agg(*[F.bool_or(conds[c]).alias(c) for c in checks])


def task_counts_by_assignee(tasks: DataFrame, policy: ApprovalPolicy = APPROVAL, checks=TASK_CHECKS) -> DataFrame:
    """Per (request key, assignee) with a closed task: qualifying tasks per review check (NULL assignees dropped)."""
    conds = task_conditions(policy)
    return (
        tasks.filter(F.col("assignee_id").isNotNull() & (F.col("status") == F.lit(policy.tasks.closed_status)))
        .groupBy(F.col("parent_id").alias("_own_pr"), F.col("assignee_id").alias("_own_assignee"))
        .agg(*[F.count_if(conds[c]).alias(f"{c}_own") for c in checks])
    )


def task_counts(tasks: DataFrame, policy: ApprovalPolicy = APPROVAL, checks=TASK_CHECKS,
                by_assignee: DataFrame | None = None) -> DataFrame:
    """One row per request key: qualifying tasks that have an assignee, per review check.

    Summed from the per-(request, assignee) counts, so the task table is
    scanned and shuffled once for both.
    """
    own = by_assignee if by_assignee is not None else task_counts_by_assignee(tasks, policy, checks)
    return own.groupBy(F.col("_own_pr").alias("pr_id")).agg(
        *[F.sum(f"{c}_own").cast("bigint").alias(f"{c}_n") for c in checks]
    )


def independent_review(author: Column, qualifying: Column, by_author: Column) -> Column:
    """True when some qualifying task's assignee differs from the author (both non-NULL, exact compare)."""
    return _true(author.isNotNull() & (F.coalesce(qualifying, F.lit(0)) > F.coalesce(by_author, F.lit(0))))


def attach_documents(requests: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join per-request document flags, keeping requests that have no documents."""
    return requests.join(flags, "pr_id", "left")


def attach_tasks(
    requests: DataFrame, tasks: DataFrame, policy: ApprovalPolicy = APPROVAL, checks=TASK_CHECKS,
    author: str = "author_id", only: DataFrame | None = None,
) -> DataFrame:
    """Left join per-request task counts and the author's own counts, keeping requests without tasks.

    ``only`` names the request keys (pr_id) whose tasks can matter, where these are few.
    """
    own = task_counts_by_assignee(tasks, policy, checks)
    if only is not None:
        own = own.join(only.withColumnRenamed("pr_id", "_own_pr"), "_own_pr", "left_semi")
    counted = requests.join(task_counts(tasks, policy, checks, own), "pr_id", "left")
    on = (F.col("pr_id") == F.col("_own_pr")) & (F.col(author) == F.col("_own_assignee"))
    return counted.join(own, on, "left").drop("_own_pr", "_own_assignee")


def document_statuses(policy: ApprovalPolicy = APPROVAL, checks=DOCUMENT_CHECKS) -> dict[str, Column]:
    """Status columns from joined document flags; waivers apply after the join."""
    waived = F.col("impact") == F.lit(policy.documents.waived_impact)
    out = {}
    for c in checks:
        flag = _true(F.col(c))
        out[c] = C.waivable_status(flag, waived) if c == "client_approval" else C.status_of(flag)
    return out


def task_statuses(policy: ApprovalPolicy = APPROVAL, checks=TASK_CHECKS, author: str = "author_id") -> dict[str, Column]:
    """Status columns from joined task counts; waivers apply after the join."""
    waived = F.col("impact") == F.lit(policy.tasks.waived_impact)
    out = {}
    for c in checks:
        ok = independent_review(F.col(author), F.col(f"{c}_n"), F.col(f"{c}_own"))
        out[c] = C.waivable_status(ok, waived) if c == "co_driver" else C.status_of(ok)
    return out


def checklist_rollup(requests: DataFrame, documents: DataFrame, keys, checks, policy: ApprovalPolicy = APPROVAL):
    """Distinct request keys with one status column per evidence check."""
    base = requests.select(*keys).distinct()
    flags = document_flags(documents, policy, checks)
    statuses = document_statuses(policy, checks)
    return attach_documents(base, flags).select(*keys, *[statuses[c].alias(c) for c in checks])


def review_rollup(requests: DataFrame, tasks: DataFrame, keys, checks, policy: ApprovalPolicy = APPROVAL):
    """Distinct request keys with one status column per review check."""
    base = requests.select(*keys).distinct()
    statuses = task_statuses(policy, checks)
    return attach_tasks(base, tasks, policy, checks).select(*keys, *[statuses[c].alias(c) for c in checks])


def work_instruction_check(requests, documents, policy: ApprovalPolicy = APPROVAL):
    """Per request: is a usable work instruction on file."""
    return checklist_rollup(requests, documents, ["pr_id"], ["work_instruction"], policy)


def backout_steps_check(requests, documents, policy: ApprovalPolicy = APPROVAL):
    """Per request: are usable backout steps on file."""
    return checklist_rollup(requests, documents, ["pr_id"], ["backout_steps"], policy)


def client_approval_check(requests, documents, policy: ApprovalPolicy = APPROVAL):
    """Per request and impact: is client approval recorded, or waived for medium impact."""
    return checklist_rollup(requests, documents, ["pr_id", "impact"], ["client_approval"], policy)


def completion_proof_check(requests, documents, policy: ApprovalPolicy = APPROVAL):
    """Per request: is proof of completion on file rather than the template placeholder."""
    return checklist_rollup(requests, documents, ["pr_id"], ["proof_of_completion"], policy)


def document_checklist(requests, documents, policy: ApprovalPolicy = APPROVAL):
    """Per request and impact: all four evidence statuses."""
    return checklist_rollup(requests, documents, ["pr_id", "impact"], list(DOCUMENT_CHECKS), policy)


def team_review_check(requests, tasks, policy: ApprovalPolicy = APPROVAL):
    """Per request and author: did an independent team review close successfully."""
    return review_rollup(requests, tasks, ["pr_id", "author_id"], ["team_review"], policy)


def senior_review_check(requests, tasks, policy: ApprovalPolicy = APPROVAL):
    """Per request and author: did an independent senior team review close successfully."""
    return review_rollup(requests, tasks, ["pr_id", "author_id"], ["senior_team_review"], policy)


def co_driver_check(requests, tasks, policy: ApprovalPolicy = APPROVAL):
    """Per request, author and impact: did an independent co-driver close, or is it waived."""
    return review_rollup(requests, tasks, ["pr_id", "author_id", "impact"], ["co_driver"], policy)


def task_checklist(requests, tasks, policy: ApprovalPolicy = APPROVAL):
    """Per request, author and impact: all three independent-review statuses."""
    return review_rollup(requests, tasks, ["pr_id", "author_id", "impact"], list(TASK_CHECKS), policy)


def independent_review_coverage(requests: DataFrame, tasks: DataFrame, policy: ApprovalPolicy = APPROVAL):
    """Per request and author: closed tasks, and how many of them were done by someone else or by the author.

    Tasks are counted per request and per (request, assignee) first; the
    author's own count is then a one-to-one lookup, so nothing fans out.
    """
    closed = tasks.filter(F.col("status") == F.lit(policy.tasks.closed_status))
    per_request = closed.groupBy(F.col("parent_id").alias("pr_id")).agg(
        F.count(F.lit(1)).alias("closed_tasks"), F.count("assignee_id").alias("_assigned")
    )
    per_assignee = (
        closed.filter(F.col("assignee_id").isNotNull())
        .groupBy(F.col("parent_id").alias("_pid"), F.col("assignee_id").alias("_aid"))
        .agg(F.count(F.lit(1)).alias("_own"))
    )
    base = requests.select("pr_id", "author_id").distinct()
    joined = base.join(per_request, "pr_id", "left").join(
        per_assignee, (F.col("pr_id") == F.col("_pid")) & (F.col("author_id") == F.col("_aid")), "left"
    )
    own = F.coalesce(F.col("_own"), F.lit(0)).cast("bigint")
    assigned = F.coalesce(F.col("_assigned"), F.lit(0)).cast("bigint")
    return joined.select(
        "pr_id",
        "author_id",
        F.coalesce(F.col("closed_tasks"), F.lit(0)).cast("bigint").alias("closed_tasks"),
        F.when(F.col("author_id").isNull(), F.lit(0).cast("bigint")).otherwise(assigned - own).alias(
            "independent_closed"
        ),
        own.alias("self_closed"),
    )


def self_review_tasks(requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tasks assigned to their request's own author, matched case-insensitively.

    Requests are first reduced to their distinct author spellings per
    (request, upper-cased author); each task then finds at most one such row.
    """
    spellings = (
        requests.filter(F.col("author_id").isNotNull())
        .groupBy(F.col("pr_id").alias("_pid"), C.normalize_account("author_id").alias("_akey"))
        .agg(F.collect_set("author_id").alias("_spellings"))
    )
    live = tasks.filter(F.col("assignee_id").isNotNull())
    matched = live.join(
        spellings,
        (live["parent_id"] == spellings["_pid"]) & (C.normalize_account(live["assignee_id"]) == spellings["_akey"]),
        "inner",
    )
    return matched.select(
        "task_id",
        "parent_id",
        "task_name",
        "status",
        "assignee_id",
        F.when(F.array_contains("_spellings", F.col("assignee_id")), F.lit("EXACT"))
        .otherwise(F.lit("CASE_ONLY"))
        .alias("match"),
    )


def self_managed_requests(requests: DataFrame, tickets: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Requests whose review manager is their own author, matched case-insensitively.

    The approval chain then has no second person at the manager level, the
    same segregation-of-duties gap as a self-assigned review task. One row per
    distinct (request, status, author, review manager), with whether the
    spellings match exactly and whether any such snapshot is in the approval
    audit's scope. The self-managed filter runs first, so only those few rows
    meet the link keys.
    """
    both = C.is_supplied("author_id", policy.sentinel) & C.is_supplied("review_manager_id", policy.sentinel)
    own = requests.filter(
        both & (C.normalize_account("author_id") == C.normalize_account("review_manager_id"))
    ).withColumn("_in_scope", F.coalesce(scope.approval_condition(policy), F.lit(False)))
    linked = scope.qualifying_links(tickets, policy).select("pr_id").distinct().withColumn("_linked", F.lit(True))
    return (
        own.join(linked, "pr_id", "left")
        .groupBy(
            "pr_id",
            "status",
            "author_id",
            "review_manager_id",
            F.when(F.col("author_id") == F.col("review_manager_id"), F.lit("EXACT"))
            .otherwise(F.lit("CASE_ONLY"))
            .alias("match"),
        )
        .agg(F.bool_or(F.col("_in_scope") & F.coalesce(F.col("_linked"), F.lit(False))).alias("in_approval_scope"))
    )

