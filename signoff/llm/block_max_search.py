"""Ranked lexical search by Block-Max MaxScore over an index in shards.

A shard holds a few thousand documents. Each of its posting lists is cut into blocks, and every block
keeps its greatest impact. For a query, the lists whose greatest scores together can't reach the k-th
best score so far are non-essential: their documents are no candidates by themselves. Candidates from
the other lists are rejected by the block maxima of the non-essential ones, and only blocks that still
hold a candidate are unpacked. Every task merges its shards' heaps, and one window merges the tasks'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signoff.llm.common import runs_of, stored
from signoff.llm.terms import LETTERS_AND_DIGITS, folded, slices

BLOCK = 64
# A posting is a document's number in its shard (12 bits) above its impact (20 bits, below a million).
IMPACT_BITS = 20
IMPACT = np.uint32((1 << IMPACT_BITS) - 1)
# Queries that one pass over a shard answers together.
QUERY_BLOCK = 256
# Query terms of up to so many bytes travel with the tasks, so that only their lists are built.
FILTER_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max
INDEX = "shard long, term string, size long, top long, postings binary, blocks binary, ids array<long>"


def corpus_figures(documents: DataFrame) -> tuple[int, int]:
    """(documents with a term, all their terms)."""
    n = F.regexp_count("text", F.lit(LETTERS_AND_DIGITS)).cast("long")
    row = documents.select(n.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    return row[0], row[1]


def posting_lists(documents: DataFrame, figures: tuple[int, int], wanted: pa.Array | None = None) -> DataFrame:
    """The index: a row per shard and term, and one per shard with the empty term for its documents' ids.

    ``wanted`` limits it to some terms. A document's impact for a term rises with the term's occurrences
    there and falls with the document's length.
    """
    with_terms, all_terms = figures

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                shard += 1
                yield from shard_rows(shard, part)

    def shard_rows(shard: int, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cut = pc.ascii_split_whitespace(folded(part.column("text"), digits=True))
        terms = cut.flatten()
        document = np.repeat(np.arange(len(part)), pc.list_value_length(cut).to_numpy())
        real = pc.greater(pc.binary_length(terms), 0).to_numpy(zero_copy_only=False)
        length = np.bincount(document[real], minlength=len(part))
        known = wanted if wanted is not None else terms.filter(pa.array(real)).unique()
        code = pc.fill_null(pc.index_in(terms, value_set=known.cast(terms.type)), -1).to_numpy()
        held = real & (code >= 0)
        pair, count = np.unique(code[held].astype(np.int64) << 12 | document[held], return_counts=True)
        code, document = pair >> 12, pair & 4095
        slowness = 75 + 25 * length * with_terms // max(all_terms, 1)
        impact = 10**9 * count // (1000 * count + 12 * slowness[document])
        postings = (document << IMPACT_BITS | impact).astype("<u4")

        starts = np.flatnonzero(np.diff(code, prepend=-1))
        sizes = np.diff(starts, append=len(code))
        cuts = np.flatnonzero((np.arange(len(code)) - np.repeat(starts, sizes)) % BLOCK == 0)
        last = np.append(cuts[1:], len(code)) - 1
        blocks = (document[last] << IMPACT_BITS | np.maximum.reduceat(impact, cuts)).astype("<u4") if len(cuts) else postings
        ids = part.column("doc_id").cast(pa.int64()).fill_null(NO_ID)
        count = len(starts)
        yield from pa.Table.from_arrays(
            [
                pa.array(np.full(count + 1, shard)),
                pa.concat_arrays([known.take(pa.array(code[starts])).cast(pa.string()), pa.array([""])]),
                pa.array(np.append(sizes, 0)),
                pa.array(np.append(np.maximum.reduceat(impact, starts) if count else [], 0).astype(np.int64)),
                packed(postings, starts),
                packed(blocks, np.searchsorted(cuts, starts)),
                pa.ListArray.from_arrays(pa.array(np.append(np.zeros(count + 1), len(part)), pa.int32()), ids),
            ],
            ["shard", "term", "size", "top", "postings", "blocks", "ids"],
        ).to_batches(2000)

    def packed(words: np.ndarray, starts: np.ndarray) -> pa.Array:
        """Binary values that begin at ``starts``, and an empty one."""
        offsets = 4 * np.concatenate([starts, [len(words)] * 2])
        return pa.BinaryArray.from_buffers(pa.binary(), len(starts) + 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words)])

    return documents.select("doc_id", "text").mapInArrow(build, INDEX)


def shard_scores(lists: list[tuple], weights: np.ndarray, documents: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, scores) of all documents of a shard that score at least ``least``, and above 0.

    ``lists`` holds (postings, blocks, greatest impact); a document's score is the sum of weight times impact.
    """
    bounds = weights * np.array([top for _, _, top in lists])
    order = np.argsort(bounds, kind="stable")
    reach = np.cumsum(bounds[order])
    essential = int(np.searchsorted(reach, least))
    scores = np.zeros(documents, np.int64)
    for i in order[essential:]:
        postings = lists[i][0]
        scores[postings >> IMPACT_BITS] += weights[i] * (postings & IMPACT)
    found = np.flatnonzero(scores)
    for at in range(essential - 1, -1, -1):
        postings, blocks, _ = lists[order[at]]
        weight, rest = weights[order[at]], reach[at] - bounds[order[at]]
        block = np.searchsorted(blocks >> IMPACT_BITS, found)
        most = np.append(weight * (blocks & IMPACT), 0)[block]  # 0 behind the last block
        keep = scores[found] + most + rest >= least
        found, block = found[keep], block[keep]
        if not len(found):
            break
        places = (np.unique(block[block < len(blocks)])[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        some = postings[places[places < len(postings)]]
        scores[some >> IMPACT_BITS] += weight * (some & IMPACT)
    found = found[scores[found] >= max(least, 1)]
    return found, scores[found]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by id."""
    first = np.lexsort((ids, -scores))[:k]
    return ids[first], scores[first]


def query_terms(queries: DataFrame) -> DataFrame:
    """(block, term, items): which queries of a block hold a term, and how often. ``queries``: item, text."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = queries.select("item", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS_AND_DIGITS), F.lit(0))).alias("term"))
    times = terms.groupBy("item", "term").agg(F.count("*").alias("times"))
    return times.groupBy(F.floor(F.col("item") / QUERY_BLOCK).alias("block"), "term").agg(F.collect_list(F.struct("item", "times")).alias("items"))


def ranked_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each query, ties by doc_id.

    ``documents`` has doc_id and text, ``queries`` has item_id and text; other columns are ignored. Texts
    are read whole. A null or empty text has no terms: it is never found, and finds nothing. Repeated rows
    are documents and queries of their own. Documents without an id come last among equals. Empty tables
    give an empty result.
    """
    items = stored(queries.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"))
    asked = stored(query_terms(items))
    figures = corpus_figures(documents)
    distinct = asked.select("term").distinct()
    small = (distinct.agg(F.sum(F.octet_length("term") + 4)).first()[0] or 0) <= FILTER_BYTES
    wanted = distinct.toArrow().column("term").combine_chunks() if small else None
    lists = posting_lists(documents, figures, wanted)
    index = stored(lists if small else lists.join(distinct.union(distinct.sparkSession.sql("SELECT ''")), "term", "left_semi").select(*lists.columns))

    held = index.groupBy("term").agg(F.sum("size").alias("held"))
    weight = F.floor(1000 * F.log((2 * F.lit(figures[0]) + 2) / (2 * F.col("held") + 1)))
    weighted = asked.join(held, "term").select("block", "term", weight.alias("weight"), "items")
    # The ids of a shard's documents go to every block of queries.
    ids = asked.select("block", F.lit("").alias("term")).distinct().selectExpr("*", "0L AS weight", "CAST(NULL AS array<struct<item:long,times:long>>) AS items")
    dealt = (
        index.join(weighted.unionByName(ids), "term")
        .withColumn("key", F.xxhash64("block", "shard"))
        .select("key", "block", "term", "weight", "items", "top", "postings", "blocks", "ids")
        .repartition("key")
        .sortWithinPartitions("block", "key", "term")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        at = None
        for shard in runs_of(batches, "key"):
            if at != (block := shard.column("block")[0].as_py()):
                yield from result(heaps)
                heaps, at = {}, block
            search_shard(shard.combine_chunks().to_batches(), heaps)
        yield from result(heaps)

    def search_shard(parts: list[pa.RecordBatch], heaps: dict) -> None:
        (shard,) = parts  # sorted by term, so that the first row has the ids
        names = shard.column("ids")[0].values.to_numpy()
        words = lambda column: [np.frombuffer(v.as_buffer(), "<u4") for v in shard.column(column)]
        lists = list(zip(words("postings"), words("blocks"), shard.column("top").to_pylist()))
        users = shard.column("items")
        row = np.repeat(np.arange(len(shard)), pc.fill_null(pc.list_value_length(users), 0).to_numpy())
        item, times = (users.flatten().field(k).to_numpy() for k in (0, 1))
        weight = shard.column("weight").to_numpy()[row] * times
        order = np.argsort(item, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
            if not len(mine):
                continue
            ids, scores = heaps.get(item[mine[0]], (np.empty(0, np.int64),) * 2)
            least = scores[-1] if len(scores) == k else 0
            found, more = shard_scores([lists[r] for r in row[mine]], weight[mine], len(names), least)
            heaps[item[mine[0]]] = best(np.append(ids, names[found]), np.append(scores, more), k)

    def result(heaps: dict) -> Iterator[pa.RecordBatch]:
        for item, (ids, scores) in heaps.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    found = dealt.mapInArrow(search, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    top = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.join(items.select("item", "item_id"), "item").select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
