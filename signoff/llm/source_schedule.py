"""Mixes sources to target weights with a low-discrepancy schedule.

Each source's documents are laid end to end in a fixed random order and cut into blocks of equal
words. Slot ``n`` of the mix takes the ``n``-th golden-ratio point, maps it through the cumulative
weights to a source, and gets that source's next block. Any stretch of the mix therefore holds every
source close to its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signoff.llm.common import count_words, others, restored, running_start, stored

GOLDEN = 0.6180339887498949
# Slots that one task ranks; the schedule is ranked in chunks of this many.
CHUNK = 1 << 16
# Equal cells of the unit line, by which points find the source whose stretch they fall in. A power of two, so
# that scaling is exact.
CELLS = 1 << 10


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float = 3.0) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess is shared again by weight."""
    target = [0.0] * len(sizes)
    free = [k for k, size in enumerate(sizes) if size]
    left = float(total)
    while free:
        weight = sum(weights[k] for k in free)
        over = [k for k in free if left * weights[k] / weight > most * sizes[k]]
        if not over:
            for k in free:
                target[k] = left * weights[k] / weight
            break
        for k in over:
            target[k] = most * sizes[k]
            left -= target[k]
        free = [k for k in free if k not in over]
    return target


def source_targets(sized: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and its stretch ``low``..``high`` of the unit line.

    The driver reads the list of sources, a row each, and writes it as a table, so that joins with it are
    planned by its true size.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))  # strings compare by code point
    sizes = [r["size"] for r in rows]
    target = capped_targets(sizes, [weights[k % len(weights)] for k in range(len(rows))], sum(sizes))
    out, at, total = [], 0.0, sum(target) or 1.0
    for r, words in zip(rows, target):
        out.append((r["source"], r["size"], words, round(words), at, at + words / total))
        at += words / total
    return stored(sized.sparkSession.createDataFrame(out, "source string, source_size long, target double, quota long, low double, high double"))


def slot_schedule(targets: DataFrame, total: int, block: int) -> DataFrame:
    """(slot, source, rank): which block of which source each place of the mix takes.

    The points leave a source a few blocks short at most; closing slots behind them carry what is left
    of its quota, so every source gives exactly its quota.
    """
    spark = targets.sparkSession
    slots = total // block
    point = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * F.lit(GOLDEN) % 1.0).alias("point"))
    point = point.withColumn("cell", F.floor(F.col("point") * CELLS))
    stretches = targets.select("source", "quota", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    drawn = point.join(stretches, "cell").where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
    drawn = drawn.select("slot", "source", "quota", F.floor(F.col("slot") / CHUNK).alias("chunk"))
    counts = drawn.groupBy("source", "quota", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("source").alias("of"), F.col("chunk").alias("in"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "chunk").orderBy("slot")
    ranked = drawn.withColumn("k", F.row_number().over(within) - 1).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("in"))
    )
    ranked = ranked.select("slot", "source", (F.col("start") + F.col("k")).alias("rank"), "quota").where(F.col("rank") * block < F.col("quota"))
    given = counts.groupBy("source").agg(F.sum("n").alias("n")).withColumnRenamed("source", "of")
    closing = (
        targets.join(given, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", F.coalesce("n", F.lit(0)).alias("n"), F.ceil(F.col("quota") / block).alias("needed"))
        .where("needed > n")
        .select((F.lit(slots) + F.col("n")).alias("slot"), "source", F.explode(F.sequence("n", F.col("needed") - 1)).alias("rank"))
    )
    return ranked.select("slot", "source", "rank").union(closing)


def mixed_pieces(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), block: int = 4096) -> tuple[DataFrame, DataFrame]:
    """(sized documents with their source's figures, pieces of the mix).

    A piece (``_row``, ``slot``, ``first_word``, ``words``) is what one slot takes of one document.
    A source that must give more than it has is read again from its start, so no document is taken more
    often than its source.
    """
    # A document is known by its content, since ids may be missing or repeated; equal rows get numbers.
    same = Window.partitionBy("_key").orderBy("_key")
    sized = documents.withColumn("size", count_words(F.col("text"))).withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    sized = stored(sized.drop("text").withColumn("_row", F.struct("_key", F.row_number().over(same).alias("copy"))))
    targets = source_targets(sized, weights)
    total = sized.agg(F.sum("size")).first()[0] or 0
    placed = running_start(sized.where("size > 0").select("_row", "source", "size"), ["source"], ["_row"], F.col("size"), "at")
    placed = placed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    turns = placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.floor(F.col("quota") / F.col("source_size")))))
    start: Column = F.col("turn") * F.col("source_size") + F.col("at")
    spans = turns.select("_row", "source", start.alias("start"), F.least(start + F.col("size"), "quota").alias("end")).where("start < end")
    cut = spans.withColumn("rank", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
    slots = slot_schedule(targets, total, block).withColumnRenamed("source", "of").withColumnRenamed("rank", "nth")
    low, high = F.greatest("start", F.col("rank") * block), F.least("end", (F.col("rank") + 1) * block)
    pieces = cut.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("rank") == F.col("nth"))).select(
        "_row", "slot", (low - F.col("start")).alias("first_word"), (high - low).alias("words")
    )
    figures = targets.select(F.col("source").alias("of"), "source_size", "target")
    return sized.join(figures, F.col("source").eqNullSafe(F.col("of"))).drop("of", "_key"), pieces


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), block: int = 4096) -> DataFrame:
    """Every document with ``size``, its source's ``source_size`` and ``target``, and the words ``taken``.

    Repeats count in ``taken``. Texts that are null or have no word have size 0 and are never taken.
    """
    rows = documents.select("doc_id", "source", "text")
    sized, pieces = mixed_pieces(rows, weights, block)
    taken = pieces.groupBy("_row").agg(F.sum("words").alias("words"))
    return sized.join(taken, "_row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken")
    )


def repeat_documents(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), block: int = 4096) -> DataFrame:
    """The mix in whole documents: each as often as it begins in the mix, which may be never.

    Rows that repeat one another share their number of repeats, rounded up.
    """
    _, pieces = mixed_pieces(documents.select("doc_id", "source", "text"), weights, block)
    begins = pieces.where("first_word = 0").groupBy(F.col("_row._key").alias("_key"))
    times = begins.agg(F.ceil(F.count("*") / F.count_distinct("_row.copy")).cast("int").alias("_times"))
    keyed = documents.select(others(documents), F.xxhash64("doc_id", "source", "text").alias("_key"))
    repeated = keyed.join(times.hint("merge"), "_key").select("row", F.explode(F.sequence(F.lit(1), "_times")))
    return repeated.select(*restored(documents.columns))
