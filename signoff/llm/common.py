"""Helpers the operators share: stored intermediate tables, running totals and connected components."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signoff.session import checkpoint_root

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def new_folder(spark: SparkSession) -> str:
    """A fresh path under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the session's shared checkpoint folder, and read back.

    It cuts the lineage like a checkpoint does, survives lost executors, and gives the planner the
    table's true size, so that small tables are broadcast and large ones are not.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def others(df: DataFrame, *apart: str) -> Column:
    """All columns but ``apart`` as the struct ``row``, in which no name clashes with a working column."""
    return F.struct(F.lit(None).alias(""), *[F.col(f"`{c}`") for c in df.columns if c not in apart]).alias("row")


def restored(names: list[str], **apart: Column) -> list[Column]:
    """The columns ``names`` again, from ``row`` and those that stood apart."""
    return [apart.get(c, F.col("row")[c]).alias(c) for c in names]


def count_words(text: Column) -> Column:
    """Words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_start(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str, bits: int = 12) -> DataFrame:
    """Adds the sum of ``value`` over the rows of the same ``keys`` that come before each row.

    The order is that of ``order``'s hash, then ``order`` itself: random, but the same in every run.
    A key's rows are cut by the first ``bits`` bits of the hash. Totals of the cuts give each cut its
    start and a window runs within a cut only, so a key that holds most rows spreads over 2**bits tasks.
    """
    cut, hashed = f"{name}_cut", f"{name}_hash"
    df = df.withColumn(hashed, F.xxhash64(*order)).withColumn(cut, F.shiftrightunsigned(hashed, 64 - bits).cast("int"))
    totals = df.groupBy(*keys, cut).agg(F.sum(value).alias(name))
    before = Window.partitionBy(*keys).orderBy(cut).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.col(cut).alias(f"{cut}_of"), F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_start"))
    within = Window.partitionBy(*keys, cut).orderBy(hashed, *order).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(k).eqNullSafe(F.col(f"{name}_{k}")) for k in keys] + [F.col(cut) == F.col(f"{cut}_of")]
    return (
        df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(starts, same)
        .withColumn(name, F.col(name) + F.col(f"{name}_start"))
        .drop(cut, hashed, f"{cut}_of", f"{name}_start", *[f"{name}_{k}" for k in keys])
    )


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is the smallest id reachable.

    Each round ties all neighbours of an id to the smallest id around it, first from above, then from
    below, until every component is a star. Rounds grow with the logarithm of a component's size. Only
    a count and a checksum reach the driver.
    """
    pairs = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    )
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        root = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(root, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(down.union(root).distinct())
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        pairs.select("v", F.col("v").alias("w")).distinct()
    )


def linked_roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels of the rows and columns of a link matrix; two of them are equal if links join them."""
    rows, columns = np.arange(linked.shape[0]), linked.shape[0] + np.arange(linked.shape[1])
    far = sum(linked.shape)
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, far).min(axis=1, initial=far))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], far).min(axis=0, initial=far))
        if np.array_equal(new_rows, rows) and np.array_equal(new_columns, columns):
            return rows, columns
        rows, columns = new_rows, new_columns


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The consecutive rows of equal ``key`` in a stream that is sorted by it, one table per key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(values):
            continue
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if held and (k or held[-1].column(key)[0].as_py() != values[0]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
