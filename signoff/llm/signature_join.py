"""Finds groups of near-duplicate texts: an exact Jaccard join on word shingles by signature trees.

Texts that share a band of minimum hashes fall into the same tree. A tree's nodes hold the OR of their
texts' token bitmaps and the range of their set sizes. Two trees' nodes, or those of one tree, are
traversed together, and pairs whose greatest possible overlap is too small are pruned with all that
stands below them. What is left is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signoff.llm.common import components, linked_roots, runs_of, stored
from signoff.llm.terms import slices

MIX = np.uint64(0x9E3779B97F4A7C15)
ROWS_PER_BAND = 5
# The chance that a pair exactly at the threshold shares no band.
MISSED = 1e-7
FANOUT = 8
# Texts and shingles that one tree holds; a larger group is dealt over several trees.
TREE_TEXTS, TREE_SHINGLES = 1024, 2_000_000
# Documents and bytes of text that are sketched at once; a longer text is sketched alone.
SLICE_DOCUMENTS, SLICE_BYTES = 1000, 2 << 20


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text with fewer words is one shingle, without any none."""
    found = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space parts words
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if len(h) < words:
        return np.array([xxhash.xxh3_64_intdigest(h.tobytes())] if len(h) else [], np.uint64)
    s = h[: len(h) - words + 1].copy()
    for k in range(1, words):
        s = s * MIX + h[k : len(h) - words + 1 + k]
        s ^= s >> np.uint64(29)
    return np.unique(s * MIX)


def band_count(threshold: float) -> int:
    return math.ceil(math.log(MISSED) / math.log1p(-(threshold**ROWS_PER_BAND)))


def sketches(documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """Per document its set size ``n``, the set's 128-bit digest ``lo``, ``hi`` and its bands' hashes."""
    bands = band_count(threshold)
    random = np.random.default_rng(11)
    turn, odd = random.integers(0, 2**32, (2, bands * ROWS_PER_BAND, 1), dtype=np.uint32)
    odd |= np.uint32(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_DOCUMENTS, SLICE_BYTES)):
            n, lo, hi, keys = [], [], [], []
            for text in batch.column(1).to_pylist():
                s = shingle_set(text, words)
                n.append(len(s))
                digest = xxhash.xxh3_128_intdigest(s.tobytes())
                lo.append((digest & (2**64 - 1)) - 2**63)
                hi.append((digest >> 64) - 2**63)
                low = np.full(len(odd), 2**32 - 1, np.uint32)
                x = (s >> np.uint64(32)).astype(np.uint32)
                for k in range(0, len(x), 1024):
                    np.minimum(low, ((x[k : k + 1024] ^ turn) * odd).min(axis=1), out=low)
                low = low.reshape(bands, ROWS_PER_BAND)
                keys.append([xxhash.xxh3_64_intdigest(b.tobytes(), seed=k) - 2**63 for k, b in enumerate(low)] if len(s) else [])
            arrays = [batch.column(0), pa.array(n, pa.int64()), pa.array(lo, pa.int64()), pa.array(hi, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "lo", "hi", "bands"])

    return documents.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n long, lo long, hi long, bands array<long>")


def bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    out = np.zeros((len(sets), bits // 64), np.uint64)
    for row, s in zip(out, sets):
        place = (s % np.uint64(bits)).astype(np.int64)
        np.bitwise_or.at(row, place >> 6, np.uint64(1) << (place & 63).astype(np.uint64))
    return out


def tree(bits: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels from texts to root: OR-ed bitmaps, least and greatest set size, most tokens beyond the bits."""
    level = (bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))
    levels = [level]
    while len(level[0]) > 1:
        at = np.arange(0, len(level[0]), FANOUT)
        folds = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        level = tuple(f.reduceat(x, at, axis=0) for f, x in zip(folds, level))
        levels.append(level)
    return levels


def possible_pairs(left: list, right: list, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Traverses two trees from their roots and returns the text pairs that no bound rules out.

    Common tokens set common bits, but for those that share a bit with another token of their text.
    """
    depth = max(len(left), len(right))
    left, right = ([*t, *[t[-1]] * (depth - len(t))] for t in (left, right))
    i = j = np.zeros(1, np.int64)
    for k in range(depth - 1, -1, -1):
        if k < depth - 1:
            step = np.arange(FANOUT)
            a = i[:, None] if left[k] is left[k + 1] else i[:, None] * FANOUT + step
            b = j[:, None] if right[k] is right[k + 1] else j[:, None] * FANOUT + step
            i, j = (x.ravel() for x in np.broadcast_arrays(a[:, :, None], b[:, None, :]))
            there = (i < len(left[k][0])) & (j < len(right[k][0]))
            i, j = i[there], j[there]
        (bits, low, high, spare), (bits2, low2, high2, spare2) = left[k], right[k]
        keep = (threshold * low[i] <= high2[j]) & (threshold * low2[j] <= high[i])
        i, j = i[keep], j[keep]
        most = np.concatenate([np.bitwise_count(bits[i[c : c + 65536]] & bits2[j[c : c + 65536]]).sum(axis=1, dtype=np.int64) for c in range(0, len(i), 65536)] or [i])
        keep = most + np.minimum(spare[i], spare2[j]) >= threshold * np.maximum(low[i], low2[j])
        i, j = i[keep], j[keep]
    return i, j


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, as products of 0/1 matrices over the tokens that both sides have."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def cells(side: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        tokens, rows = np.concatenate(side), np.repeat(np.arange(len(side)), list(map(len, side)))
        hit = np.isin(tokens, common)
        rows, places = rows[hit], np.searchsorted(common, tokens[hit])
        order = np.argsort(places, kind="stable")
        return rows[order], places[order]

    sides = cells(left), cells(right)
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 4096):
        parts = []
        for (r, p), size in zip(sides, total.shape):
            lo, hi = np.searchsorted(p, (start, start + 4096))
            m = np.zeros((size, min(4096, len(common) - start)), np.float32)
            m[r[lo:hi], p[lo:hi] - start] = 1
            parts.append(m)
        total += parts[0] @ parts[1].T
    return total


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which texts of two trees have an intersection of at least ``percent`` of their union."""
    sizes = [np.array(list(map(len, s)), np.int64) for s in (left, right)]
    bits = 1 << max(6, int(4 * np.median(np.concatenate(sizes))).bit_length())
    order = [np.lexsort(([s[0] for s in side], n)) for side, n in zip((left, right), sizes)]
    trees = [tree(bitmaps([side[k] for k in o], bits), n[o]) for side, o, n in zip((left, right), order, sizes)]
    i, j = possible_pairs(*trees, percent / 100)
    i, j = order[0][i], order[1][j]
    out = np.zeros((len(left), len(right)), bool)
    if len(i) <= 2 * (len(left) + len(right)):
        common = np.array([len(np.intersect1d(left[a], right[b], assume_unique=True)) for a, b in zip(i, j)], np.int64)
    else:
        common = overlaps(left, right)[i, j].astype(np.int64)
    out[i, j] = 100 * common >= percent * (sizes[0][i] + sizes[1][j] - common)
    return out


def tree_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Adds to each text the tree pairs it takes part in: (pair, side).

    A group that fits is one tree, compared with itself. A larger one is dealt over trees by set size
    and hash, and only trees whose sizes can match are paired.
    """
    size = F.floor(F.log(F.col("n")) / -math.log(threshold)).cast("int")
    sized = members.withColumn("size", size)
    parts = lambda: F.ceil(F.greatest(F.count("*") / TREE_TEXTS, F.sum("n") / TREE_SHINGLES)).cast("int")
    whole = sized.groupBy("group").agg(parts().alias("all_parts"))
    classes = sized.groupBy("group", "size").agg(parts().alias("parts")).join(whole, "group")
    classes = stored(classes.select("group", "size", F.when(F.col("all_parts") == 1, 0).otherwise(F.col("parts")).alias("parts")))
    # No parts: the whole group is tree 0 of size class -1.
    trees = classes.select(
        "group", F.when(F.col("parts") == 0, -1).otherwise(F.col("size")).alias("size"), F.explode(F.sequence(F.lit(0), F.greatest("parts", F.lit(1)) - 1)).alias("part")
    ).distinct()
    other = trees.select("group", F.col("size").alias("size2"), F.col("part").alias("part2"))
    near = ((F.col("size2") == F.col("size")) & (F.col("part2") >= F.col("part"))) | (F.col("size2") == F.col("size") + 1)
    pairs = trees.join(other, "group").where(near)
    pairs = pairs.withColumn("pair", F.xxhash64("group", "size", "part", "size2", "part2"))
    one = F.col("part2").eqNullSafe(F.col("part")) & (F.col("size2") == F.col("size"))
    sides = pairs.select("group", "size", "part", F.struct("pair", F.lit(0).alias("side")).alias("p")).union(
        pairs.where(~one).select("group", "size2", "part2", F.struct("pair", F.lit(1).alias("side")).alias("p"))
    )
    sides = sides.groupBy("group", "size", "part").agg(F.collect_list("p").alias("pairs"))
    placed = sized.join(classes, ["group", "size"]).withColumns(
        {
            "size": F.when(F.col("parts") == 0, -1).otherwise(F.col("size")),
            "part": F.when(F.col("parts") == 0, 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.greatest("parts", F.lit(1))).cast("int")),
        }
    )
    return placed.join(sides, ["group", "size", "part"]).select("doc_id", "pairs")


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document: the smallest id that links lead to.

    Two documents link when they share at least ``percent`` of all their distinct ``words``-word
    shingles. ASCII capitals count as small letters. Null and blank texts have no shingle and no link;
    rows without an id have no component. Repeated rows are returned each.
    """
    threshold = percent / 100
    rows = documents.select("doc_id", "text")
    sketched = stored(sketches(rows, words, threshold))
    usable = sketched.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    # Equal sets are one text from here on, so copies cost nothing further.
    sets = stored(usable.groupBy("lo", "hi").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n")))
    banded = usable.join(sets, ["lo", "hi", "doc_id"], "left_semi").select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    groups = components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    members = stored(sets.join(groups.select(F.col("id").alias("doc_id"), F.col("component").alias("group")), "doc_id"))
    placed = stored(tree_pairs(members, threshold))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [shingle_set(t, words).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("pairs"), pa.array(found, pa.binary())], ["doc_id", "pairs", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs_of(batches, "pair"):
            ids, side = run["doc_id"].to_numpy(), run["side"].to_numpy()
            tokens = [np.frombuffer(t.as_buffer(), np.uint64) for t in run["tokens"].combine_chunks()]
            left = np.flatnonzero(side == 0)
            right = np.flatnonzero(side == 1) if side.any() else left
            if not len(left) or len(run) < 2:
                continue
            a, b = linked_roots(linked([tokens[k] for k in left], [tokens[k] for k in right], percent))
            every, label = np.concatenate([ids[left], ids[right]]), np.concatenate([a, b])
            root = every[label]
            yield pa.RecordBatch.from_arrays([pa.array(every[root != every]), pa.array(root[root != every])], ["a", "b"])

    # Rows that share an id share their links. The table of candidates grows with the corpus, so it is
    # never broadcast.
    texts = rows.join(placed.hint("merge"), "doc_id").mapInArrow(read_sets, "doc_id long, pairs array<struct<pair: long, side: int>>, tokens binary")
    dealt = texts.select("doc_id", "tokens", F.inline("pairs")).repartition("pair").sortWithinPartitions("pair")
    links = components(dealt.mapInArrow(compare, "a long, b long"))
    known = sets.join(links.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("lo", "hi", F.coalesce("component", "doc_id").alias("found"))
    return sketched.join(known, ["lo", "hi"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id")
    )
