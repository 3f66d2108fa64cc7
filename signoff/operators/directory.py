"""HR directory lookups: author to worker record, worker to manager.

The directory joins on the upper-cased account because request systems and
HR spell accounts differently. Only one management hop is followed here; the
full chain is in :mod:`signoff.operators.hierarchy`.

No join is forced to broadcast. The directory is usually small, and Spark
(statically from file sizes, and again at runtime under adaptive execution)
broadcasts it only once its measured size is under the broadcast threshold;
beyond that the join stays a sort-merge join, whose skewed partitions
adaptive execution splits (many requests share one author).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signoff.functions import columns as C


def resolve_manager(workers: DataFrame) -> DataFrame:
    """Every directory record with its direct manager's record (one hop, left join).

    Columns: worker_id, account, manager_worker_id, first_name, last_name,
    manager_account, manager_first_name, manager_last_name.
    """
    w = workers.select("worker_id", "account", "manager_worker_id", "first_name", "last_name")
    m = workers.select(
        F.col("worker_id").alias("_mid"),
        F.col("account").alias("manager_account"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
    )
    return w.join(m, w["manager_worker_id"] == m["_mid"], "left").drop("_mid")


def worker_manager_pairs(workers: DataFrame) -> DataFrame:
    """Each directory record with its direct manager's account and display name."""
    return resolve_manager(workers).select(
        "worker_id",
        "account",
        "manager_worker_id",
        "manager_account",
        C.display_name("manager_first_name", "manager_last_name").alias("manager_name"),
    )


def directory_by_account(workers: DataFrame) -> DataFrame:
    """Directory records keyed by upper-cased account, with their managers; NULL accounts dropped."""
    return (
        resolve_manager(workers)
        .filter(F.col("account").isNotNull())
        .withColumn("account_key", C.normalize_account("account"))
    )


def lookup_account(df: DataFrame, directory: DataFrame, account_col: str = "author_id") -> DataFrame:
    """Left join rows to directory records whose upper-cased account equals the column upper-cased.

    ``directory`` must carry ``account_key`` (see :func:`directory_by_account`).
    Rows without a match keep NULL directory fields; a NULL account never matches.
    """
    return df.join(directory, C.normalize_account(F.col(account_col)) == directory["account_key"], "left")


def author_manager_lookup(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Per request row and matching directory record: the record and its manager's account."""
    directory = directory_by_account(workers).select(
        "account_key", "worker_id", "manager_worker_id", "manager_account"
    )
    return lookup_account(requests.select("pr_id", "author_id"), directory).select(
        "pr_id", "author_id", "worker_id", "manager_worker_id", "manager_account"
    )


def duplicate_accounts(workers: DataFrame) -> DataFrame:
    """Accounts (upper-cased) held by two or more directory records."""
    return (
        workers.filter(F.col("account").isNotNull())
        .groupBy(C.normalize_account("account").alias("account_upper"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("manager_worker_id").alias("distinct_managers"),
        )
        .filter(F.col("records") >= 2)
    )


def unresolved_authors(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Author IDs no directory account matches case-insensitively, with their request counts."""
    accounts = (
        workers.filter(F.col("account").isNotNull())
        .select(C.normalize_account("account").alias("account_key"))
        .distinct()
    )
    authors = (
        requests.filter(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.countDistinct("pr_id").alias("requests"))
    )
    return authors.join(
        accounts, C.normalize_account(authors["author_id"]) == accounts["account_key"], "left_anti"
    )
