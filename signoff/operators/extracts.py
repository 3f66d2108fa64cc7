"""Questions to the dated history of requests: what changed, when, and what was on file at that time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.operators.checks import (
    DOCUMENT_CHECKS, TASK_CHECKS, document_conditions, document_statuses, task_conditions,
)
from signoff.operators.quality import evidence_first_arrival
from signoff.operators.scope import approval_condition, qualifying_links
from signoff.operators.sequence import nearest_value
from signoff.policy import APPROVAL, MISSING, ApprovalPolicy

# Extracts of a request follow one another by time, then by id.
ORDER = ("extract_date_time", "extract_id")
START, END = "scheduled_start_date_time", "scheduled_end_date_time"


def distinct_extracts(extracts: DataFrame, *columns: str) -> DataFrame:
    """Each extract once, with its keys and the named columns; extracts that are sent again are copies."""
    return extracts.select("pr_id", *ORDER, *columns).dropDuplicates(["pr_id", "extract_id"])


def with_previous(extracts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``previous``: the named columns of the request's extract before; NULL for its first one."""
    return nearest_value(extracts, ["pr_id"], ORDER, F.struct(*columns), "previous")


def approvals(extracts: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Extracts with which a finished request stopped waiting for approval: (extract_id, pr_id, approved_at, author_id, impact)."""
    steps = with_previous(distinct_extracts(extracts, "status", "awaiting_approval", "author_id", "impact"), ["awaiting_approval"])
    approved = (
        (F.col("status") == policy.status)
        & (F.col("awaiting_approval") == "No")
        & (F.col("previous.awaiting_approval") == policy.awaiting_approval)
    )
    return steps.where(approved).select("extract_id", "pr_id", F.col(ORDER[0]).alias("approved_at"), "author_id", "impact")


def first_reviews(tasks: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Per request and review check: when a qualifying review first closed, by whom, and when first by anyone else.

    The first review by someone other than a given author is then one of two values, whoever the author is.
    """
    conditions = task_conditions(policy)
    closed = tasks.where(F.col("closed_date_time").isNotNull() & F.col("assignee_id").isNotNull())
    people = closed.groupBy(F.col("parent_id").alias("pr_id"), "assignee_id").agg(
        *[F.min(F.when(conditions[c], F.col("closed_date_time"))).alias(c) for c in TASK_CHECKS]
    )
    first = people.groupBy("pr_id").agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("at"), F.col("assignee_id").alias("by")))).alias(f"{c}_first") for c in TASK_CHECKS]
    )
    others = people.join(first, "pr_id").groupBy("pr_id").agg(
        *[F.min(F.when(F.col("assignee_id") != F.col(f"{c}_first.by"), F.col(c))).alias(f"{c}_other") for c in TASK_CHECKS]
    )
    return first.join(others, "pr_id")


def readiness_as_of(
    moments: DataFrame, at: str, documents: DataFrame, tasks: DataFrame, policy: ApprovalPolicy = APPROVAL, included: bool = True
) -> DataFrame:
    """Adds the seven statuses of each row's request as they stood at its time ``at``, and how many are missing.

    ``moments`` has pr_id, author_id and impact. A check is passed from the first time that some document or
    independent review passes it, so one earliest time per request and check answers for every moment. Rows
    dated exactly ``at`` count if ``included``. Undated ones never do.
    """
    by = lambda time: (time <= F.col(at)) if included else (time < F.col(at))
    joined = moments.join(evidence_first_arrival(documents, policy), "pr_id", "left").join(first_reviews(tasks, policy), "pr_id", "left")
    joined = joined.withColumns({c: by(F.col(f"{c}_at")) for c in DOCUMENT_CHECKS})
    statuses = document_statuses(policy)
    for c in TASK_CHECKS:
        own = F.col("author_id") == F.col(f"{c}_first.by")
        independent = by(F.when(own, F.col(f"{c}_other")).when(~own, F.col(f"{c}_first.at")))
        waived = F.col("impact") == policy.tasks.waived_impact
        statuses[c] = C.waivable_status(independent, waived) if c == "co_driver" else C.status_of(independent)
    missing = sum((F.col(c) == MISSING).cast("int") for c in statuses)
    return joined.select(*moments.columns, *[s.alias(c) for c, s in statuses.items()]).withColumn("missing", missing)


def readiness_at_approval(extracts: DataFrame, documents: DataFrame, tasks: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Which evidence and independent reviews were in place at the moment each finished change was approved."""
    return readiness_as_of(approvals(extracts, policy), "approved_at", documents, tasks, policy).drop("author_id", "impact")


def readiness_backfill(
    extracts: DataFrame, tickets: DataFrame, documents: DataFrame, tasks: DataFrame, policy: ApprovalPolicy = APPROVAL
) -> DataFrame:
    """The approval readiness audit as it stood at the start of every month that the history covers.

    An extract holds for the months that begin after it and not after the request's next extract. Links
    carry no date and count for all months.
    """
    scope = ("status", "submit_date_time", "is_fork", "impact", "author_support_organization", "author_support_group",
             "change_class", "awaiting_approval", "author_id")
    states = nearest_value(distinct_extracts(extracts, *scope), ["pr_id"], ORDER, F.col(ORDER[0]), "until", after=True)
    linked = qualifying_links(tickets, policy).select("pr_id").distinct()
    states = states.where(approval_condition(policy)).join(linked, "pr_id", "left_semi")
    end = F.lit(extracts.agg(F.max(ORDER[0])).first()[0]).cast("timestamp_ntz")
    month = lambda c: F.trunc(F.to_date(c), "month")
    months = F.sequence(F.add_months(month(ORDER[0]), 1), month("last"), F.expr("interval 1 month"))
    # No month begins between two extracts of the same one; the sequence would run backwards.
    some = F.add_months(month(ORDER[0]), 1) <= month("last")
    dated = (
        states.withColumn("last", F.coalesce("until", end))
        .where(some)
        .select(F.explode(months).alias("as_of"), "pr_id", "author_id", "impact")
    )
    return readiness_as_of(dated, "as_of", documents, tasks, policy, included=False).drop("author_id", "impact")


def stale_evidence_requests(extracts: DataFrame, documents: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Requests whose planned window last changed after their newest qualifying evidence was filed."""
    steps = with_previous(distinct_extracts(extracts, START, END), [START, END])
    same = F.col(START).eqNullSafe(F.col(f"previous.{START}")) & F.col(END).eqNullSafe(F.col(f"previous.{END}"))
    changes = steps.where(F.col("previous").isNotNull() & ~same).groupBy("pr_id")
    last = changes.agg(F.max_by(F.struct(F.col(ORDER[0]).alias("window_changed_at"), START, END), F.struct(*ORDER)).alias("change"))
    qualifies = F.lit(False)
    for condition in document_conditions(policy).values():
        qualifies = qualifies | condition
    newest = documents.where(qualifies).groupBy("pr_id").agg(F.max("submit_date_time").alias("newest_evidence_at"))
    return last.select("pr_id", "change.*").join(newest, "pr_id").where("newest_evidence_at < window_changed_at")


def status_transitions(extracts: DataFrame) -> DataFrame:
    """How often requests step from one status to another, and the median hours they spent before the step."""
    steps = with_previous(distinct_extracts(extracts, "status"), ["status"])
    entered = F.col("previous").isNull() | ~F.col("status").eqNullSafe(F.col("previous.status"))
    steps = nearest_value(steps, ["pr_id"], ORDER, F.when(entered, F.col(ORDER[0])), "since").where(entered & F.col("previous").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("since"), F.col(ORDER[0]))
    steps = steps.select("pr_id", F.col("previous.status").alias("from_status"), F.col("status").alias("to_status"), (micros / 3.6e9).alias("hours"))
    return steps.groupBy("from_status", "to_status").agg(
        F.count("*").alias("steps"),
        F.countDistinct("pr_id").alias("requests"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("median_hours"),
    )
