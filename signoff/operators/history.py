"""Latest-entry selection over timestamped document history.

"Latest" keeps ties: every row whose time equals its key's greatest time.
It is computed as a grouped maximum joined back on (key, time) rather than
as a window. The maximum is a partial + final hash aggregate, so a request
holding a large share of all documents collapses to one row per map task
before the shuffle, and the join back is keyed on the time as well, so that
request's rows spread over many partitions instead of one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signoff.policy import REJECTION, RejectionPolicy

NOTICE_COLUMNS: tuple[str, ...] = ("pr_id", "document_type", "submit_date_time", "notice", "submitter")


def latest_timestamp(df: DataFrame, keys: Sequence[str], ts: str, where: Column | None = None,
                     alias: str | None = None) -> DataFrame:
    """Greatest non-NULL time per key (optionally over rows meeting ``where``)."""
    if where is not None:
        df = df.filter(where)
    return df.filter(F.col(ts).isNotNull()).groupBy(*keys).agg(F.max(ts).alias(alias or ts))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows whose time equals the greatest time of their key; ties and copies kept.

    Rows with a NULL key or a NULL time never qualify.
    """
    live = df.filter(F.col(ts).isNotNull())
    for k in keys:
        live = live.filter(F.col(k).isNotNull())
    newest = live.groupBy(*keys).agg(F.max(ts).alias(ts))
    return live.join(newest, [*keys, ts], "left_semi").select(*df.columns)


def rejection_notices(documents: DataFrame, policy: RejectionPolicy = REJECTION) -> DataFrame:
    """Documents of the rejection-notice type (exact match)."""
    return documents.filter(F.col("document_type") == F.lit(policy.notice_type))


def latest_rejection_notice(documents: DataFrame, policy: RejectionPolicy = REJECTION) -> DataFrame:
    """Each request's newest rejection notices, ties and repeats kept; the submitter is not considered."""
    notices = rejection_notices(documents, policy).select(*NOTICE_COLUMNS)
    return latest_per_key(notices, ["pr_id"], "submit_date_time")


def latest_notice_time(documents: DataFrame, policy: RejectionPolicy = REJECTION) -> DataFrame:
    """Time of each request's newest rejection notice."""
    return latest_timestamp(
        rejection_notices(documents, policy), ["pr_id"], "submit_date_time", alias="latest_submit_date_time"
    )


def latest_allowed_notice(documents: DataFrame, policy: RejectionPolicy = REJECTION) -> DataFrame:
    """The newest notices of each request, kept only where an allowed reviewer wrote them.

    The newest notice is chosen over all submitters first, so a newer notice
    from an unlisted reviewer removes the request.
    """
    latest = latest_rejection_notice(documents, policy)
    return latest.filter(F.col("submitter").isin(list(policy.allowed_submitters)))


def notice_ties(documents: DataFrame, policy: RejectionPolicy = REJECTION) -> DataFrame:
    """Requests whose newest rejection notice is not unique."""
    return (
        latest_rejection_notice(documents, policy)
        .groupBy("pr_id")
        .agg(F.count(F.lit(1)).alias("tied_rows"), F.countDistinct("notice").alias("distinct_notices"))
        .filter(F.col("tied_rows") >= 2)
    )


def latest_document_per_type(documents: DataFrame) -> DataFrame:
    """For each request and work-info type, the newest document entries, ties and copies kept."""
    return latest_per_key(documents, ["pr_id", "work_info_type"], "submit_date_time")


def order_chronologically(df: DataFrame, ts: str, tie_breakers=()) -> DataFrame:
    """Global ascending sort on a timestamp, NULLs last (a sampled range shuffle).

    ``tie_breakers`` order rows with equal times; they also let the range
    partitioner split a time shared by very many rows across tasks.
    """
    return df.orderBy(F.asc_nulls_last(ts), *[F.asc_nulls_last(c) for c in tie_breakers])
