"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of a vector, span a product grid of cells. Every vector is stored in
its nearest cell and visits further cells in order of distance, until a pair at the similarity
threshold would be found with the target recall. Every pair that meets in a cell is verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signoff.llm.common import components, linked_roots, stored

# Vectors that the codebooks are fitted on; all vectors are indexed.
TRAINING_VECTORS = 20_000
# Vectors per cell that the grid is sized for, and the most that a task holds of one cell.
CELL_VECTORS, BLOCK_VECTORS = 200, 2048
VISITORS = 1024


def codebook(vectors: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of ``vectors``; the start is a fixed random choice."""
    centres = vectors[np.random.default_rng(3).permutation(len(vectors))[:codes]].copy()
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * vectors @ centres.T, axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], cells: int) -> np.ndarray:
    """The ``cells`` nearest grid cells of each vector, nearest first.

    A cell that is i-th by one half and j-th by the other has (i + 1)(j + 1) - 1 cells before it, which
    leaves few combinations to sort.
    """
    half = vectors.shape[1] // 2
    distances, codes = [], []
    for part, book in zip((vectors[:, :half], vectors[:, half:]), books):
        d = (part**2).sum(1)[:, None] + (book**2).sum(1) - 2 * part @ book.T
        order = np.argsort(d, axis=1, kind="stable")[:, :cells]
        codes.append(order)
        distances.append(np.take_along_axis(d, order, axis=1))
    i, j = np.array([(a, b) for a in range(codes[0].shape[1]) for b in range(min(codes[1].shape[1], cells // (a + 1)))]).T
    first = np.argsort(distances[0][:, i] + distances[1][:, j], axis=1, kind="stable")[:, :cells]
    return np.take_along_axis(codes[0][:, i] * len(books[1]) + codes[1][:, j], first, axis=1)


def cells_for_recall(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> int:
    """Cells to visit so that a partner at exactly ``cosine`` is met with probability ``recall``.

    Partners are made by turning sample vectors in random directions; closer partners are met more often.
    """
    aside = np.random.default_rng(4).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(1, keepdims=True) * vectors
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    own = nearest_cells(cosine * vectors + math.sqrt(1 - cosine**2) * aside, books, 1)
    grid = len(books[0]) * len(books[1])
    cells = 1
    while cells < grid and (nearest_cells(vectors, books, cells) == own).any(axis=1).mean() < recall:
        cells = min(grid, cells + max(1, cells // 4))
    return cells


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: how many others are as similar as ``cosine``.

    Vectors of each length have an index of their own. Equal vectors are compared once and counted each, so
    repeated rows link with one another. Vectors that are null, empty or zero, or hold null or non-finite
    parts, link with nothing; so do rows without an id. Other columns are ignored, and an empty table gives
    an empty result.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    alone = rows.where(~usable)
    found = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    good = rows.where(usable)
    for r in good.select(F.size("v").alias("length")).distinct().orderBy("length").collect():
        same = good.where(F.size("v") == r["length"])
        if r["length"] == 1:  # the index halves its vectors; a zero changes no cosine
            same = same.withColumn("v", F.concat("v", F.array(F.lit(0.0))))
        found = found.union(links_of_length(same, max(2, r["length"]), cosine, recall))
    return found


def links_of_length(good: DataFrame, length: int, cosine: float, recall: float) -> DataFrame:
    """The same for usable vectors ``v`` of one length."""
    distinct = stored(good.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    n = distinct.count()
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)

    def scaled(x: np.ndarray) -> np.ndarray:
        """Unit vectors in double precision; squares of very large or small parts stay finite."""
        x = x.astype(np.float64).reshape(-1, length)
        return unit(x / np.abs(x).max(axis=1, keepdims=True))

    sample = distinct.select("v").sample(min(1.0, TRAINING_VECTORS / n), seed=2).toArrow().column("v").combine_chunks()
    sample = scaled(sample.flatten().to_numpy()) if len(sample) else np.eye(length)[:1]
    codes, half = max(2, min(1024, math.isqrt(n // CELL_VECTORS))), length // 2
    books = codebook(sample[:, :half], codes), codebook(sample[:, half:], codes)
    visits = cells_for_recall(sample[:2000], books, cosine, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, VISITORS):
                part = batch.slice(at, VISITORS)
                near = nearest_cells(scaled(part.column("v").flatten().to_numpy()), books, visits)
                ends = pa.array(np.arange(len(near) + 1) * near.shape[1], pa.int32())
                cells = pa.ListArray.from_arrays(ends, pa.array(near.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, cells], ["id", "copies", "v", "cells"])

    # Vectors travel as they were given, often in single precision, and are scaled where they are compared.
    columns = distinct.select("id", "copies", "v")
    placed = stored(columns.mapInArrow(assign, columns.withColumn("cells", F.lit(None).cast("array<int>")).schema))
    home = F.get("cells", F.lit(0))
    blocks = placed.groupBy(home.alias("cell")).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    # Stored vectors are dealt over their cell's blocks, and each visitor goes to all of them.
    stored_rows = placed.withColumn("cell", home).join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    visitors = placed.withColumn("cell", F.explode("cells")).join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = lambda df, visitor: df.select(F.xxhash64("cell", "block").alias("key"), F.lit(visitor).alias("visitor"), "id", "copies", "v", "cells")
    dealt = columns(stored_rows, 0).union(columns(visitors, 1)).repartition("key").sortWithinPartitions("key", "visitor")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            keys, visitor = batch.column("key").to_numpy(), batch.column("visitor").to_numpy()
            ids, copies = batch.column("id").to_numpy(), batch.column("copies").to_numpy()
            x = scaled(batch.column("v").flatten().to_numpy())
            near = batch.column("cells").flatten().to_numpy().reshape(len(ids), -1)
            change = np.flatnonzero((np.diff(keys) != 0) | (np.diff(visitor) != 0)) + 1
            for a, b in zip([0, *change], [*change, len(ids)]):
                if keys[a] != key:
                    key, held = keys[a], []
                if not visitor[a]:
                    held.append((ids[a:b], copies[a:b], x[a:b], near[a:b]))
                    continue
                if len(held) > 1:
                    held = [tuple(map(np.concatenate, zip(*held)))]
                for start in range(a, b, VISITORS):
                    s = slice(start, min(b, start + VISITORS))
                    yield links_between((ids[s], copies[s], x[s], near[s]), held[0])

    def links_between(guests: tuple, hosts: tuple) -> pa.RecordBatch:
        (q, q_copies, q_x, q_near), (s, s_copies, s_x, s_near) = guests, hosts
        link = (q_x @ s_x.T >= cosine) & (q[:, None] != s)
        count_q = link @ s_copies
        # A stored vector that visits the guest's cell too counts the pair there.
        one_way = np.zeros_like(link)
        i, j = np.nonzero(link & (q_near[:, :1] != s_near[:, 0]))
        one_way[i, j] = ~(s_near[j] == q_near[i, :1]).any(axis=1)
        count_s = q_copies @ one_way
        a, b = linked_roots(link)
        ids, label, count = np.concatenate([q, s]), np.concatenate([a, b]), np.concatenate([count_q, count_s])
        some = np.concatenate([link.any(axis=1), link.any(axis=0)])
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[label][some]), pa.array(count[some].astype(np.int64))], ["a", "b", "n"])

    found = stored(dealt.mapInArrow(compare, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found)
    known = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("v").alias("w"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component")
    )
    return good.join(known, F.col("v") == F.col("w")).select(
        "vec_id", F.col("n").alias("n_links"), F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept")
    )
