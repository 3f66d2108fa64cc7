"""Signs that reviewers evade controls: repeated reviews, mutual sign-offs, back-dated reviews, stock texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.operators.checks import task_conditions
from signoff.operators.extracts import approvals
from signoff.operators.history import rejection_notices
from signoff.operators.sequence import nearest_value
from signoff.policy import APPROVAL, REJECTION, ApprovalPolicy, RejectionPolicy


def _closed_review(policy: ApprovalPolicy) -> Column:
    t = policy.tasks
    name = F.col("task_name")
    return (F.col("status") == t.closed_status) & (name.endswith(t.team_review_suffix) | name.endswith(t.co_driver_suffix))


def failed_reviews_passed_by_another(tasks: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Failed reviews with the earliest later pass of the same review by a different reviewer.

    The next pass after a failure either is by someone else, or is by the same reviewer; then the answer is
    the next pass by anyone but that reviewer, which every pass knows beforehand. So no failure is paired
    with more than one pass.
    """
    review, order = ["parent_id", "task_name"], ["at", "failed", "task_id"]
    usable = _closed_review(policy) & C.is_supplied("assignee_id", policy.sentinel) & F.col("closed_date_time").isNotNull()
    closed = tasks.where(usable & F.col("status_reason").isin(policy.tasks.success_reason, "Failed")).select(
        *review, "task_id", F.col("assignee_id").alias("by"), F.col("closed_date_time").alias("at"),
        # Passes at the very time of a failure stand before it, so they don't follow it.
        (F.col("status_reason") == "Failed").alias("failed"), C.normalize_account("assignee_id").alias("person"),
    )
    who = F.struct("task_id", "by", "at", "person")
    passes = nearest_value(closed.where("not failed"), review, order, who, "next", after=True)
    other = F.when(F.col("next.person") != F.col("person"), F.col("next"))
    passes = nearest_value(passes.withColumn("other", other), review, order, F.col("other"), "later", after=True)
    passes = passes.select(*closed.columns, F.coalesce("other", "later").alias("other"))
    both = passes.unionByName(closed.where("failed"), allowMissingColumns=True)
    answered = nearest_value(both, review, order, F.when(~F.col("failed"), F.struct(who.alias("pass"), "other")), "next", after=True)
    answer = F.when(F.col("next.pass.person") != F.col("person"), F.col("next.pass")).otherwise(F.col("next.other"))
    return answered.where("failed").withColumn("answer", answer).where("answer IS NOT NULL").select(
        F.col("task_id").alias("failed_task_id"), *review, F.col("by").alias("failed_by"), F.col("at").alias("failed_at"),
        F.col("answer.task_id").alias("passed_task_id"), F.col("answer.by").alias("passed_by"), F.col("answer.at").alias("passed_at"),
    )


def reciprocal_reviewers(requests: DataFrame, tasks: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Pairs of people who each signed off a review on a change of the other, with the number of reviews.

    Sign-offs are counted per (reviewer, author) first. An edge then meets only its own reverse, so a
    reviewer of very many changes never gathers in one task.
    """
    person = lambda c: F.when(C.normalize_account(c) != policy.sentinel, C.normalize_account(c))
    authors = requests.select(F.col("pr_id").alias("parent_id"), person("author_id").alias("author")).where("author IS NOT NULL").distinct()
    passed = tasks.where(_closed_review(policy) & (F.col("status_reason") == policy.tasks.success_reason))
    signed = passed.select("task_id", "parent_id", person("assignee_id").alias("reviewer")).where("reviewer IS NOT NULL")
    edges = signed.join(authors, "parent_id").where("reviewer <> author").groupBy("reviewer", "author").agg(F.countDistinct("task_id").alias("n"))
    there = edges.where("reviewer < author").select(F.col("reviewer").alias("account_a"), F.col("author").alias("account_b"), F.col("n").alias("a_for_b"))
    back = edges.where("reviewer > author").select(F.col("author").alias("account_a"), F.col("reviewer").alias("account_b"), F.col("n").alias("b_for_a"))
    return there.join(back, ["account_a", "account_b"])


def backdated_reviews(extracts: DataFrame, task_extracts: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Independent reviews dated by a change's approval but first recorded after it.

    The histories of a task shrink to the first record of each closing time and assignee before they meet
    the approvals.
    """
    meets = F.lit(False)
    for condition in task_conditions(policy).values():
        meets = meets | condition
    recorded = (
        task_extracts.where(meets & F.col("closed_date_time").isNotNull() & F.col("assignee_id").isNotNull())
        .groupBy(F.col("parent_id").alias("pr_id"), "task_id", F.col("closed_date_time").alias("closed_at"), "assignee_id")
        .agg(F.min("extract_date_time").alias("recorded_at"))
    )
    independent = approvals(extracts, policy).join(recorded, "pr_id").where("assignee_id <> author_id AND closed_at <= approved_at")
    first = independent.groupBy(F.col("extract_id").alias("approval_extract_id"), "pr_id", "approved_at", "task_id", "closed_at")
    return first.agg(F.min("recorded_at").alias("recorded_at")).where("recorded_at > approved_at")


def boilerplate_notices(documents: DataFrame, policy: RejectionPolicy = REJECTION) -> DataFrame:
    """Rejection texts that at least two notices share, whatever their case and spacing, and who used them when."""
    text = F.trim(F.regexp_replace(F.lower("notice"), r"[ \t\r\n]+", " "))
    notices = rejection_notices(documents, policy).select("doc_id", "pr_id", "submitter", "submit_date_time", text.alias("notice_text"))
    return (
        notices.where("notice_text <> ''")
        .dropDuplicates(["doc_id"])
        .groupBy("notice_text")
        .agg(
            F.count("*").alias("notices"),
            F.countDistinct("pr_id").alias("requests"),
            F.countDistinct(C.normalize_account("submitter")).alias("submitters"),
            F.min("submit_date_time").alias("first_at"),
            F.max("submit_date_time").alias("last_at"),
        )
        .where("notices > 1")
    )
