"""How likely an open request is to be rejected, from what was known when it was first recorded.

No feature looks past that moment: requests are described by their first extract, evidence and reviews count
only if dated by then, and a support group's record holds the decisions made before. So rows that arrive
later change no feature, and a model can be judged on requests that came after those it learned from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.operators.extracts import ORDER, readiness_as_of
from signoff.operators.sequence import nearest_value, running_totals
from signoff.policy import APPROVAL, PRESENT, REJECTION
from signoff.session import checkpoint_root

CATEGORICAL = ("impact", "author_support_organization", "author_support_group", "change_class")
NUMERIC = (
    "is_fork", "description_chars", "fields_missing", "lead_hours", "window_hours",
    "evidence_present", "group_decisions", "group_rejection_rate",
)
GROUP = "author_support_group"
OPEN = ("Draft", "In Review", "Scheduled")


def first_records(extracts: DataFrame) -> DataFrame:
    """Per request its first extract, the time ``at`` of it, and when and how the request was first decided."""
    hours = lambda a, b: F.coalesce(F.timestamp_diff("MINUTE", F.col(a), F.col(b)) / 60, F.lit(0.0))
    missing = sum((~C.is_supplied(c)).cast("int") for c in ("reason_for_review", "repository_name", "environment"))
    known = F.struct(
        "author_id", *[F.coalesce(c, F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.coalesce("is_fork", F.lit(0)).alias("is_fork"),
        F.coalesce(F.char_length("description"), F.lit(0)).alias("description_chars"),
        missing.alias("fields_missing"),
        hours("submit_date_time", "scheduled_start_date_time").alias("lead_hours"),
        hours("scheduled_start_date_time", "scheduled_end_date_time").alias("window_hours"),
    )
    decided = F.when(F.col("status").isin(APPROVAL.status, REJECTION.status), F.struct(*ORDER))
    first = extracts.groupBy("pr_id").agg(
        F.min(ORDER[0]).alias("at"), F.min_by(known, F.struct(*ORDER)).alias("known"),
        F.min(decided)[ORDER[0]].alias("decided_at"), F.min_by("status", decided).alias("decision"),
    )
    return first.select("pr_id", "at", "decided_at", (F.col("decision") == REJECTION.status).cast("double").alias("label"), "known.*")


def group_record(requests: DataFrame) -> DataFrame:
    """Adds how many of its support group's requests were decided before ``at``, and the share rejected."""
    decisions = requests.where("decided_at IS NOT NULL").groupBy(GROUP, F.col("decided_at").alias("at"))
    decisions = decisions.agg(F.count("*").alias("decided"), F.sum("label").cast("long").alias("rejected"))
    totals = running_totals(decisions, [GROUP], "at", ["decided", "rejected"])
    # At one instant requests stand before decisions, which so don't count for them.
    events = requests.withColumn("kind", F.lit(0)).unionByName(totals.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    so_far = F.when(F.col("kind") == 1, F.struct("decided", "rejected"))
    found = nearest_value(events, [GROUP], ["at", "kind", "pr_id"], so_far, "record").where("kind = 0")
    decided, rejected = (F.coalesce(F.col(f"record.{c}"), F.lit(0)) for c in ("decided", "rejected"))
    return found.select(*requests.columns, F.log1p(decided).alias("group_decisions"), ((rejected + 1) / (decided + 4)).alias("group_rejection_rate"))


def request_features(extracts: DataFrame, documents: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per request: pr_id, at, decided_at, label (1 if rejected, NULL if undecided) and the features."""
    known = readiness_as_of(group_record(first_records(extracts)), "at", documents, tasks)
    checks = [c for c in known.columns[known.columns.index("group_rejection_rate") + 1 :] if c != "missing"]
    present = sum((F.col(c) == PRESENT).cast("int") for c in checks).alias("evidence_present")
    numbers = [F.col(c).cast("double").alias(c) for c in NUMERIC if c != "evidence_present"]
    return known.select("pr_id", "at", "decided_at", "label", *CATEGORICAL, *numbers, present.cast("double").alias("evidence_present"))


def risk_model(features: DataFrame, learned: float = 0.8):
    """(fitted model, its accuracy on later requests).

    It learns from requests decided in the first ``learned`` part of the history and is judged on those first
    recorded after it. Accuracy is the chance that a rejected request gets a higher score than an approved
    one; it is None if there are no later decisions of both kinds.
    """
    decided = features.where("label IS NOT NULL").withColumn("second", F.unix_timestamp(F.col("at").cast("timestamp")))
    cut = F.lit(decided.agg(F.percentile_approx("second", learned)).first()[0])
    past = decided.where(F.unix_timestamp(F.col("decided_at").cast("timestamp")) <= cut)
    if not past.take(1):
        past = decided
    columns = lambda suffix: [f"{c}_{suffix}" for c in CATEGORICAL]
    stages = [
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=columns("ix"), handleInvalid="keep"),
        OneHotEncoder(inputCols=columns("ix"), outputCols=columns("oh"), handleInvalid="keep"),
        VectorAssembler(inputCols=[*columns("oh"), *NUMERIC], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(past)
    later = decided.where(F.col("second") > cut)
    both = later.agg(F.countDistinct("label")).first()[0] == 2
    return model, BinaryClassificationEvaluator().evaluate(model.transform(later)) if both else None


def rejection_risk_scores(extracts: DataFrame, current: DataFrame, documents: DataFrame, tasks: DataFrame, open_statuses=OPEN) -> DataFrame:
    """(pr_id, status, rejection_risk, model_accuracy) of every request that is open by its current row.

    The features are checkpointed once, since fitting makes several passes over them.
    """
    checkpoint_root(extracts.sparkSession)
    features = request_features(extracts, documents, tasks).checkpoint()
    undecided = features.join(current.where(F.col("status").isin(list(open_statuses))).select("pr_id", "status"), "pr_id")
    if not features.where("label IS NOT NULL").take(1):
        return undecided.selectExpr("pr_id", "status", "CAST(NULL AS DOUBLE) AS rejection_risk", "CAST(NULL AS DOUBLE) AS model_accuracy")
    model, accuracy = risk_model(features)
    risk = F.element_at(vector_to_array("probability"), 2).alias("rejection_risk")
    return model.transform(undecided).select("pr_id", "status", risk, F.lit(accuracy).cast("double").alias("model_accuracy"))
