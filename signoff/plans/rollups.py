"""Roll-ups over the reports and the raw tables.

They summarise where evidence is missing, who is rejected and why requests
fall out of scope. Each groups by a low-cardinality key (organisation,
month, manager, reviewer) with partial aggregation, so hot keys collapse in
the map tasks; exact distinct counts expand into a two-level aggregation
that does the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signoff.functions import columns as C
from signoff.operators.history import latest_allowed_notice, latest_rejection_notice, rejection_notices
from signoff.operators.scope import approval_conditions, qualifying_links, rejection_conditions, rejection_scope
from signoff.plans.reports import APPROVAL_REPORT_HEADERS, READINESS_CHECKS
from signoff.policy import APPROVAL, NOT_REQUIRED, PRESENT, REJECTION, ApprovalPolicy, RejectionPolicy

_OK = [PRESENT, NOT_REQUIRED]


def all_checks_ok() -> F.Column:
    """True when every readiness check of a report row is present or not required."""
    cond = F.lit(True)
    for c in READINESS_CHECKS:
        cond = cond & F.coalesce(F.col(c).isin(_OK), F.lit(False))
    return cond


def readiness_gap_summary(report: DataFrame) -> DataFrame:
    """Report rows per support organisation, check and status."""
    labelled = report.select(
        "support_org", *[F.col(c).alias(APPROVAL_REPORT_HEADERS[c]) for c in READINESS_CHECKS]
    )
    long = labelled.unpivot(
        ["support_org"], [APPROVAL_REPORT_HEADERS[c] for c in READINESS_CHECKS], "check", "status"
    )
    return long.groupBy("support_org", "check", "status").agg(F.count(F.lit(1)).alias("report_rows"))


def approval_ready_requests(report: DataFrame) -> DataFrame:
    """Requests whose every report row has each check present or not required."""
    return (
        report.groupBy("pr_id")
        .agg(F.count(F.lit(1)).alias("report_rows"), F.bool_and(all_checks_ok()).alias("_ready"))
        .filter(F.col("_ready"))
        .select("pr_id", "report_rows")
    )


def approval_report_repeats(report: DataFrame) -> DataFrame:
    """Requests on more than one report row: how many rows, managers and identical-looking rows."""
    distinct_rows = report.groupBy(*report.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("pr_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("report_rows"),
            (F.countDistinct("manager_id") + F.max(F.col("manager_id").isNull().cast("int"))).cast("bigint").alias(
                "manager_ids"
            ),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .filter(F.col("report_rows") > 1)
        .select("pr_id", "report_rows", "manager_ids", (F.col("report_rows") - F.col("_distinct")).alias("identical_rows"))
    )


def rejections_by_manager(report: DataFrame) -> DataFrame:
    """Rejection report rows and distinct requests per author's manager (NULL is one group)."""
    return report.groupBy("manager_id").agg(
        F.max("hr_manager").alias("hr_manager"),
        F.countDistinct("pr_id").alias("rejected_requests"),
        F.count(F.lit(1)).alias("report_rows"),
    )


def monthly_rejections_by_org(
    requests: DataFrame, report_with_requests: DataFrame, policy: RejectionPolicy = REJECTION
) -> DataFrame:
    """Rejected requests per submission month and organisation, and how many reach the report.

    ``report_with_requests`` is the rejection report carrying its request
    row's ``submit_date_time`` and ``author_support_organization``.
    """
    scoped = rejection_scope(requests, policy).select(
        C.month_start("submit_date_time").alias("month"),
        F.col("author_support_organization").alias("org"),
        "pr_id",
    )
    rejected = scoped.groupBy("month", "org").agg(F.countDistinct("pr_id").alias("rejected_requests"))
    reported = report_with_requests.groupBy(
        C.month_start("request_submit_date_time").alias("month"),
        F.col("request_author_support_organization").alias("org"),
    ).agg(F.countDistinct("pr_id").alias("reported_requests"), F.count(F.lit(1)).alias("report_rows"))
    joined = rejected.join(reported, ["month", "org"], "left")
    return joined.select(
        "month",
        "org",
        "rejected_requests",
        F.coalesce(F.col("reported_requests"), F.lit(0)).cast("bigint").alias("reported_requests"),
        F.coalesce(F.col("report_rows"), F.lit(0)).cast("bigint").alias("report_rows"),
    )


def rejection_rate_by_group(
    requests: DataFrame, approval: ApprovalPolicy = APPROVAL, rejection: RejectionPolicy = REJECTION
) -> DataFrame:
    """Per support group: distinct finished and rejected requests, and the rejection share."""
    fin, rej = approval.status, rejection.status
    decided = requests.filter(F.col("status").isin(fin, rej))
    counts = decided.groupBy(F.col("author_support_group").alias("support_group")).agg(
        F.countDistinct(F.when(F.col("status") == F.lit(fin), F.col("pr_id"))).alias("finished"),
        F.countDistinct(F.when(F.col("status") == F.lit(rej), F.col("pr_id"))).alias("rejected"),
    )
    return counts.withColumn(
        "rejection_rate", (F.col("rejected") / (F.col("finished") + F.col("rejected"))).cast("double")
    )


def reviewer_workload(tasks: DataFrame, policy: ApprovalPolicy = APPROVAL) -> DataFrame:
    """Per reviewer (upper-cased assignee): tasks held, closed, passed, requests and last close."""
    t = policy.tasks
    closed = F.col("status") == F.lit(t.closed_status)
    success = closed & (F.col("status_reason") == F.lit(t.success_reason))
    return (
        tasks.filter(F.col("assignee_id").isNotNull())
        .groupBy(C.normalize_account("assignee_id").alias("assignee_upper"))
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.count_if(F.coalesce(closed, F.lit(False))).alias("closed"),
            F.count_if(F.coalesce(success, F.lit(False))).alias("successful"),
            F.countDistinct("parent_id").alias("requests"),
            F.max("closed_date_time").alias("last_closed"),
        )
    )


def notice_submitter_activity(documents: DataFrame, policy: RejectionPolicy = REJECTION) -> DataFrame:
    """Per notice submitter: notices, requests, whether the report accepts them, first and last time."""
    return (
        rejection_notices(documents, policy)
        .groupBy("submitter")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.countDistinct("pr_id").alias("requests"),
            F.min("submit_date_time").alias("first_at"),
            F.max("submit_date_time").alias("last_at"),
        )
        .select(
            "submitter",
            "notices",
            "requests",
            F.coalesce(F.col("submitter").isin(list(policy.allowed_submitters)), F.lit(False)).alias("allowed"),
            "first_at",
            "last_at",
        )
    )


def review_turnaround_percentiles(
    requests: DataFrame, tasks: DataFrame, policy: ApprovalPolicy = APPROVAL, accuracy: int = 10000
) -> DataFrame:
    """Median and 90th-percentile hours from request submission to review close, per review kind.

    Percentiles are estimated with Spark's mergeable quantile summaries
    (``percentile_approx``); ``accuracy`` bounds the rank error to
    ``1 / accuracy`` of the tasks, far inside one percent.
    """
    t = policy.tasks
    name = F.col("task_name")
    kinds = F.filter(
        F.array(
            F.when(name.endswith(t.team_review_suffix), F.lit("team_review")),
            F.when(name == F.lit(t.senior_review_name), F.lit("senior_team_review")),
            F.when(name.endswith(t.co_driver_suffix), F.lit("co_driver")),
        ),
        lambda k: k.isNotNull(),
    )
    submitted = (
        requests.filter(F.col("submit_date_time").isNotNull())
        .groupBy(F.col("pr_id").alias("parent_id"))
        .agg(F.min("submit_date_time").alias("_submitted"))
    )
    timed = (
        tasks.filter(F.col("closed_date_time").isNotNull())
        .select("parent_id", "closed_date_time", F.explode(kinds).alias("kind"))
        .join(submitted, "parent_id", "inner")
        .withColumn(
            "hours",
            F.timestamp_diff("MICROSECOND", F.col("_submitted"), F.col("closed_date_time")).cast("double") / 3.6e9,
        )
    )
    return timed.groupBy("kind").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.percentile_approx("hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours"),
    )


def approx_authors_by_month(requests: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct (upper-cased) authors per submission month and organisation.

    Uses mergeable HLL sketches: partial sketches per map task are unioned
    per group, so the shuffle carries fixed-size sketches however many rows a
    group holds. Small groups are counted exactly by the sketch's list mode.
    """
    return (
        requests.filter(F.col("submit_date_time").isNotNull() & F.col("author_id").isNotNull())
        .groupBy(C.month_start("submit_date_time").alias("month"), F.col("author_support_organization").alias("org"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(C.normalize_account("author_id"), lg_config_k)).alias("authors"))
    )


def busiest_requests(documents: DataFrame, tasks: DataFrame, top: int = 20) -> DataFrame:
    """The requests with the most work documents (ties by request key), with their task counts.

    The top-k is a per-partition top-k followed by a merge of ``top`` rows per
    partition; only those few keys are then looked up in the task table.
    """
    ranked = (
        documents.groupBy("pr_id")
        .agg(F.count(F.lit(1)).alias("documents"))
        .orderBy(F.desc("documents"), F.asc("pr_id"))
        .limit(top)
    )
    task_counts = (
        tasks.join(ranked.select(F.col("pr_id").alias("parent_id")), "parent_id", "left_semi")
        .groupBy(F.col("parent_id").alias("pr_id"))
        .agg(F.count(F.lit(1)).alias("tasks"))
    )
    order = Window.orderBy(F.desc("documents"), F.asc("pr_id"))
    return ranked.join(task_counts, "pr_id", "left").select(
        F.row_number().over(order).cast("int").alias("position"),
        "pr_id",
        "documents",
        F.coalesce(F.col("tasks"), F.lit(0)).cast("bigint").alias("tasks"),
    )


def _level(conditions) -> F.Column:
    """Number of leading conditions a row passes (NULL counts as failing)."""
    expr = None
    for i, (_, cond) in enumerate(conditions):
        failed = ~F.coalesce(cond, F.lit(False))
        expr = F.when(failed, F.lit(i)) if expr is None else expr.when(failed, F.lit(i))
    return expr.otherwise(F.lit(len(conditions)))


LINK_STEP_NAME = "related_tickets"


def scope_funnel(
    spark: SparkSession,
    requests: DataFrame,
    tickets: DataFrame,
    approval: ApprovalPolicy = APPROVAL,
    rejection: RejectionPolicy = REJECTION,
) -> DataFrame:
    """Requests and rows left after each successive scope condition of both reports."""
    a_conds, r_conds = approval_conditions(approval), rejection_conditions(rejection)
    linked = qualifying_links(tickets, approval).select(F.col("pr_id").alias("_linked")).distinct()
    a_level = _level(a_conds)
    leveled = (
        requests.select("pr_id", a_level.alias("_a"), _level(r_conds).alias("_r"))
        .join(linked, F.col("pr_id") == F.col("_linked"), "left")
        .select(
            "pr_id",
            (F.col("_a") + ((F.col("_a") == F.lit(len(a_conds))) & F.col("_linked").isNotNull()).cast("int")).alias(
                "approval"
            ),
            F.col("_r").alias("rejection"),
        )
    )
    per_request = leveled.groupBy("pr_id").agg(F.max("approval").alias("approval"), F.max("rejection").alias("rejection"))

    def cumulative(df: DataFrame, measure: str) -> DataFrame:
        parts = []
        for report in ("approval", "rejection"):
            by_level = df.groupBy(F.col(report).alias("_lvl")).agg(F.count(F.lit(1)).alias("_n"))
            parts.append(
                by_level.select(F.lit(report).alias("report"), F.explode(F.sequence(F.lit(0), "_lvl")).alias("step"), "_n")
            )
        both = parts[0].unionByName(parts[1])
        return both.groupBy("report", "step").agg(F.sum("_n").cast("bigint").alias(measure))

    steps = [("approval", 0, "all")] + [("approval", i + 1, n) for i, (n, _) in enumerate(a_conds)]
    steps += [("approval", len(a_conds) + 1, LINK_STEP_NAME), ("rejection", 0, "all")]
    steps += [("rejection", i + 1, n) for i, (n, _) in enumerate(r_conds)]
    schema = T.StructType(
        [T.StructField("report", T.StringType()), T.StructField("step", T.IntegerType()), T.StructField("condition", T.StringType())]
    )
    dims = spark.createDataFrame(steps, schema)
    out = dims.join(cumulative(per_request, "requests"), ["report", "step"], "left").join(
        cumulative(leveled, "rows"), ["report", "step"], "left"
    )
    return out.select(
        "report",
        "step",
        "condition",
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def rejections_missing_from_report(
    requests: DataFrame, documents: DataFrame, policy: RejectionPolicy = REJECTION
) -> DataFrame:
    """In-scope rejected requests the report leaves out, and why."""
    scoped = rejection_scope(requests, policy).select("pr_id").distinct()
    reported = latest_allowed_notice(documents, policy).select("pr_id").distinct()
    latest = latest_rejection_notice(documents, policy).groupBy("pr_id").agg(
        F.min("submitter").alias("latest_submitter"), F.lit(True).alias("_has")
    )
    missing = scoped.join(reported, "pr_id", "left_anti").join(latest, "pr_id", "left")
    return missing.select(
        "pr_id",
        F.when(F.col("_has").isNull(), F.lit("no_notice")).otherwise(F.lit("latest_not_allowed")).alias("reason"),
        "latest_submitter",
    )


def audit_sample_by_org(report_with_keys: DataFrame, n: int = 25, seed: int = 7) -> DataFrame:
    """Up to ``n`` report rows per support organisation, drawn uniformly without replacement.

    Each row gets a seeded hash of its identifying key as a random priority
    and the ``n`` smallest are kept per organisation. The window is a
    row-number limit, which Spark splits into a per-partition top-``n``
    before the shuffle, so a large organisation never sends all its rows to
    one task. Same seed and input give the same sample.
    """
    priority = F.xxhash64(F.col("row_key"), F.lit(seed))
    ranked = report_with_keys.withColumn("_p", priority).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("support_org").orderBy("_p", "row_key"))
    )
    cols = [c for c in report_with_keys.columns if c != "row_key"]
    return ranked.filter(F.col("_rank") <= n).select(*cols)
