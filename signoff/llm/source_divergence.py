"""Audits how far the sources of a language diverge in their words.

Terms are counted in packed form. One of up to eight bytes is one 64-bit word, one of up to sixteen is
two, and such words are radix-sorted and counted by runs. Longer terms are sorted as bytes, in buckets by
length. All arithmetic is on whole numbers, so results are the same on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signoff.llm.common import stored
from signoff.llm.terms import folded, slices

# Terms of a language that are compared in one group, and cells of a comparison that are held at once.
TERM_BLOCK, CELLS = 16384, 1 << 19
COUNTS = "lang string, source string, head long, tail long, long_term string, n long, documents long"
TERM = ["head", "tail", "long_term"]


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by unsigned words, the last of them first: 16 bits a pass."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 8 * word.itemsize, 16):
            digit = (word >> word.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def packed_word(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """Eight bytes of each term from its byte ``first`` on, high byte first, zeros behind its end."""
    word = np.zeros(len(starts), np.uint64)
    for k in range(first, first + 8):
        word = word << np.uint64(8) | np.where(k < lengths, letters[starts + k], 0).astype(np.uint64)
    return word


def term_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, lengths, text numbers) of the terms of folded texts."""
    _, offsets, data = texts.buffers()
    edges, letters = np.frombuffer(offsets, np.int64), np.frombuffer(data, np.uint8)
    term = letters != 32
    before, after, edge = np.append(False, term), np.append(term, False), np.zeros(len(letters) + 1, bool)
    edge[edges] = True
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return letters, starts, ends - starts, np.searchsorted(edges, starts, side="right") - 1


def runs(order: np.ndarray, keys: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a row of each run of equal keys, rows in it, texts in it)."""
    new = np.append(True, np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys]))[: len(order)]
    other_text = new | np.append(True, text[order][1:] != text[order][:-1])[: len(order)]
    starts = np.flatnonzero(new)
    texts = np.add.reduceat(other_text.astype(np.int64), starts) if len(starts) else starts
    return order[starts], np.diff(starts, append=len(order)), texts


def count_slice(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Occurrences, and texts, of every term in each group (lang, source) of a batch."""
    pairs = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
    names, group = distinct_groups(pairs)
    letters, starts, lengths, text = term_spans(folded(part.column("text"), digits=False))
    padded = np.append(letters, np.zeros(16, np.uint8))

    def rows(of: np.ndarray, head: np.ndarray, tail: np.ndarray, terms: list, n: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
        named = names.take(pa.array(group[text[of]]))
        columns = [named.field(0), named.field(1), pa.array(head.view(np.int64)), pa.array(tail.view(np.int64)), pa.array(terms, pa.string()), pa.array(n), pa.array(texts)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", *TERM, "n", "documents"])

    for least, most in ((1, 8), (9, 16)):
        of = np.flatnonzero((lengths >= least) & (lengths <= most))
        keys = [packed_word(padded, starts[of], lengths[of], first) for first in range(0, most, 8)]
        keys.append(group[text[of]].astype(np.uint16))
        first, n, texts = runs(radix_order(keys), keys, text[of])
        tail = keys[1][first] if most > 8 else np.zeros(len(first), np.uint64)
        yield rows(of[first], keys[0][first], tail, [""] * len(first), n, texts)

    width = np.where(lengths > 16, np.ceil(np.log2(np.maximum(lengths, 1))), 0).astype(int)
    for bits in np.unique(width[width > 0]):
        of = np.flatnonzero(width == bits)
        terms = np.array([letters[s : s + n].tobytes() for s, n in zip(starts[of], lengths[of])], f"S{1 << bits}")
        keys = [terms, group[text[of]]]
        first, n, texts = runs(np.lexsort(keys), keys, text[of])
        none = np.zeros(len(first), np.uint64)
        yield rows(of[first], none, none, [t.decode() for t in terms[first].tolist()], n, texts)


def distinct_groups(pairs: pa.StructArray) -> tuple[pa.StructArray, np.ndarray]:
    """The distinct rows of ``pairs``, and which of them each row is."""
    codes = [pairs.field(k).dictionary_encode() for k in (0, 1)]
    joint = codes[0].indices.to_numpy().astype(np.int64) << 32 | codes[1].indices.to_numpy()
    _, first, group = np.unique(joint, return_index=True, return_inverse=True)
    return pairs.take(pa.array(first)), group


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, packed term, n, documents) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield from count_slice(part)

    counted = documents.select("lang", "source", "text").mapInArrow(count, COUNTS)
    return counted.groupBy("lang", "source", *TERM).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def unpacked_term() -> Column:
    """The term as text again."""
    word = lambda name: F.unhex(F.lpad(F.hex(name), 16, "0"))
    short = F.rtrim(F.concat(word("head"), word("tail")).cast("string"), F.lit("\0"))
    return F.when(F.col("long_term") == "", short).otherwise(F.col("long_term"))


def share(count: str, total: str, terms: str) -> Column:
    """1 + a billion times the smoothed share of a term, rounded down; exact for any count."""
    return F.expr(f"1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * 1000000000) DIV ({total} + {terms})")


def pair_sums(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of every source from every other one, over one block of a language's terms.

    ``terms`` has a row (term, source, share) where a source uses a term; elsewhere its share is ``rare``.
    """
    names, rare = sources.column("source").combine_chunks(), sources.column("rare").to_numpy()
    _, term = np.unique(terms.column("term").to_numpy(), return_inverse=True)
    source = pc.index_in(terms.column("source"), value_set=names).to_numpy()
    order = np.argsort(term, kind="stable")
    term, source, shares = term[order], source[order], terms.column("share").to_numpy()[order]
    sums = np.zeros((len(names), len(names)), np.int64)
    step, count = max(1, CELLS // len(names)), int(term[-1]) + 1 if len(term) else 0
    for at in range(0, count, step):
        a, b = np.searchsorted(term, [at, at + step])
        table = np.repeat(rare[:, None], min(step, count - at), axis=1)
        table[source[a:b], term[a:b] - at] = shares[a:b]
        for k in range(len(names)):
            far = table[k] - table
            sums[k] += (far * far // table).sum(axis=1)
    one, other = np.indices(sums.shape).reshape(2, -1)
    columns = [pc.take(sources.column("lang").combine_chunks(), pa.array(one)), names.take(pa.array(one)), names.take(pa.array(other)), pa.array(sums.ravel())]
    return pa.table(columns, ["lang", "source", "item", "value"]).filter(pa.array(one != other))


def source_divergence(documents: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    A language keeps the terms that ``least_documents`` of its documents hold. Part ``pair`` gives the
    divergence from each other source over all kept terms, part ``term`` the ``top`` terms that the
    source uses more than its language does. Null lang, source and text count as empty. Texts are read
    whole. Repeated rows count each, ties go by name, other columns are ignored, and an empty table gives
    an empty result. A source without terms still has its pairs.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    documents = documents.select(text("lang"), text("source"), text("text"))
    per_term = stored(term_counts(documents)).groupBy("lang", *TERM)
    uses = per_term.agg(F.sum("documents").alias("held"), F.sum("n").alias("everywhere"), F.collect_list(F.struct("source", "n")).alias("uses"))
    kept = stored(uses.where(F.col("held") >= least_documents).select("lang", unpacked_term().alias("item"), F.monotonically_increasing_id().alias("term"), "everywhere", "uses"))
    used = kept.select("lang", "item", "term", "everywhere", F.inline("uses"))

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("all_words"))
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    known = documents.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = stored(known.na.fill(0, ["words", "terms", "all_words"]))
    shares = stored(
        used.join(sources, ["lang", "source"])
        .select("lang", "source", "item", "term", share("n", "words", "terms").alias("share"), share("everywhere", "all_words", "terms").alias("usual"))
    )

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    far = F.expr("(share - usual) * (share - usual) DIV usual")
    special = ranked(shares.where("share > usual").withColumn("value", far), "term").where(F.col("rank") <= top)

    # Terms are dealt over blocks, and each block meets all sources of its language.
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / TERM_BLOCK)).cast("int")
    rare = F.when(F.col("terms") > 0, F.expr("1 + 1000000000 DIV greatest(words + terms, 1)")).otherwise(F.lit(1))
    right = sources.select("lang", "source", rare.alias("rare"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    left = shares.join(languages.select("lang", blocks.alias("blocks")), "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", "source", "share")
    sums = left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block")).applyInArrow(pair_sums, "lang string, source string, item string, value long")
    pairs = ranked(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")
    return pairs.union(special)
