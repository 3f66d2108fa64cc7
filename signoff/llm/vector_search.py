"""Nearest neighbours by a block matrix join.

Queries and candidates meet in blocks. Products of 8-bit codes give every cosine up to a proven error.
Pairs that could still be among a query's nearest are computed again from the original vectors in double
precision, and go to the query's heap. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signoff.llm.common import stored

# Bytes of query vectors (in double precision) that a task holds, and rows of the tiles that it multiplies.
QUERY_BYTES = 32 << 20
QUERY_TILE, CANDIDATE_TILE = 1024, 4096
# Pairs times components that are computed again at once.
EXACT_CELLS = 1 << 22
NO_ID = np.iinfo(np.int64).max


class Vectors:
    """Vectors with their 8-bit codes and the distance of each from what its code stands for."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # A power of two changes no cosine, and squares stay finite.
        _, power = np.frexp(np.abs(vectors).max(axis=1))
        self.ids, self.vectors = ids, np.ldexp(vectors, -power[:, None])
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        unit = self.vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        codes = np.rint(unit / self.scale[:, None])
        self.error = np.linalg.norm(unit - codes * self.scale[:, None], axis=1)
        self.codes = codes.astype(np.int8)

    def tile(self, start: int, rows: int) -> Vectors:
        part = object.__new__(Vectors)
        part.__dict__ = {name: value[start : start + rows] for name, value in self.__dict__.items()}
        return part


def cosine_bounds(queries: Vectors, candidates: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """(estimated cosines, greatest error) of all pairs, from the codes alone."""
    # Products of codes add up exactly in single precision for up to 1040 components.
    kind = np.float32 if queries.codes.shape[1] <= 1040 else np.float64
    product = queries.codes.astype(kind) @ candidates.codes.T.astype(kind)
    product *= queries.scale.astype(kind)[:, None]
    product *= candidates.scale.astype(kind)
    error = queries.error[:, None] + candidates.error + queries.error[:, None] * candidates.error
    return product, error.astype(kind) + kind(1e-6)


def exact_cosines(queries: Vectors, candidates: Vectors, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Cosines of the pairs (q, c) in double precision."""
    out, step = np.empty(len(q)), max(1, EXACT_CELLS // queries.vectors.shape[1])
    for at in range(0, len(q), step):
        i, j = q[at : at + step], c[at : at + step]
        out[at : at + step] = (queries.vectors[i] * candidates.vectors[j]).sum(axis=1) / (queries.norms[i] * candidates.norms[j])
    return out


class Heaps:
    """The ``k`` nearest candidates that each query has met."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full((len(queries.ids), k), NO_ID)

    def meet(self, candidates: Vectors) -> None:
        for start in range(0, len(self.queries.ids), QUERY_TILE):
            for other in range(0, len(candidates.ids), CANDIDATE_TILE):
                self._meet(start, candidates.tile(other, CANDIDATE_TILE))

    def _meet(self, start: int, candidates: Vectors) -> None:
        queries = self.queries.tile(start, QUERY_TILE)
        rows = slice(start, start + len(queries.ids))
        estimate, error = cosine_bounds(queries, candidates)
        own = queries.ids[:, None] == candidates.ids
        least = self.scores[rows, -1].copy()
        if np.isinf(least).any() and len(candidates.ids) > self.k:
            surely = np.where(own, -np.inf, estimate - error)
            least = np.maximum(least, np.partition(surely, -self.k, axis=1)[:, -self.k])
        q, c = np.nonzero((estimate + error >= least[:, None]) & ~own)
        scores = exact_cosines(queries, candidates, q, c)
        better = scores >= self.scores[rows, -1][q]
        q, c, scores = q[better], c[better], scores[better]

        n = len(queries.ids)
        query = np.append(np.repeat(np.arange(n), self.k), q)
        score = np.append(self.scores[rows].ravel(), scores)
        ids = np.append(self.ids[rows].ravel(), candidates.ids[c])
        order = np.lexsort((ids, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        first = order[place < self.k]
        self.scores[rows], self.ids[rows] = score[first].reshape(n, self.k), ids[first].reshape(n, self.k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest cosine to each query, ties by vec_id.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries by vec_id. A query isn't its own
    neighbour. Vectors that are null, empty or zero, or hold null or non-finite parts, take no part, and
    neither do rows without an id. Only vectors of equal length are compared. Repeated rows count once; an
    id with several vectors has a ranking for each. Other columns are ignored. An empty table gives an
    empty result.
    """
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select("vec_id", F.col("embedding").alias("v"))
    usable = stored(rows.where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)))
    asked = usable.where(is_query).distinct()
    # Of equal vectors only the smallest ids can be among the nearest: k, and the query's own.
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    offered = usable.distinct().withColumn("place", place).where(F.col("place") <= k + 1).drop("place")

    # A query goes to `groups` cells and a candidate to `blocks`. There are about fifty candidates a query,
    # so up to 48 groups for each block copy no more queries than candidates.
    size = F.size("v").alias("size")
    block_rows = F.greatest(F.lit(1), F.floor(QUERY_BYTES / (8 * F.col("size"))))
    blocks = F.ceil(F.col("queries") / block_rows).cast("int")
    grid = stored(
        usable.groupBy(size).agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries")).where("queries > 0")
        .select("size", blocks.alias("blocks"), F.least(F.ceil(F.col("n") / CANDIDATE_TILE), 48 * blocks).cast("int").alias("groups"))
    )
    one_of = lambda count: F.pmod(F.xxhash64("vec_id", "v"), count).cast("int")
    each_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    placed = lambda df: df.withColumn("size", F.size("v")).join(grid, "size")
    cells = lambda df, role: df.select(F.xxhash64("size", "block", "group").alias("key"), F.lit(role).alias("role"), "vec_id", F.xxhash64("vec_id", "v").alias("row"), "v")
    queries = placed(asked).withColumn("block", one_of("blocks")).withColumn("group", each_of("groups"))
    candidates = placed(offered).withColumn("group", one_of("groups")).withColumn("block", each_of("blocks"))
    count = grid.agg(F.sum(F.col("blocks").cast("long") * F.col("groups"))).first()[0] or 1
    dealt = cells(queries, 0).union(cells(candidates, 1)).repartition(count, "key").sortWithinPartitions("key", "role")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, asked, heaps = None, [], None
        for batch in batches:
            keys, role = batch.column("key").to_numpy(), batch.column("role").to_numpy()
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(role) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if a == b:
                    continue
                if keys[a] != key:
                    yield from result(heaps, asked)
                    key, asked, heaps = keys[a], [], None
                part = batch.slice(a, b - a)
                if not role[a]:
                    asked.append(part)
                elif asked:
                    heaps = heaps or Heaps(read(asked), k)
                    heaps.meet(read([part]))
        yield from result(heaps, asked)

    def read(parts: list[pa.RecordBatch]) -> Vectors:
        ids = np.concatenate([p.column("vec_id").to_numpy() for p in parts])
        flat = np.concatenate([p.column("v").flatten().to_numpy() for p in parts])
        return Vectors(ids, flat.astype(np.float64).reshape(len(ids), -1))

    def result(heaps: Heaps | None, asked: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if heaps:
            row = np.concatenate([p.column("row").to_numpy() for p in asked])
            held = heaps.scores > -np.inf
            columns = [np.repeat(x, k)[held.ravel()] for x in (heaps.queries.ids, row)] + [heaps.ids[held], heaps.scores[held]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "row", "vec_id", "score"])

    found = dealt.mapInArrow(search, "query_id long, row long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
