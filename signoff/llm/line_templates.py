"""Drops boilerplate lines with a log-template tree.

A line is parsed to a fixed depth: its number of tokens, then its leading tokens. Below that, variable
fields are generalised: tokens with digits always, and one half of the remaining tokens at a time, so
lines that differ within one half share a template. Templates that recur across unlike documents are
boilerplate, and their lines go. The sentences of a line are parsed too, so that a passage goes from the
midst of a line that is otherwise a document's own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signoff.llm.common import others, restored, stored
from signoff.llm.terms import slices

LEADING = 3
# Lines from this length on may hold a variable field that has no digit.
GENERALISED = 12
FIELD = re.compile(r"\S*\d\S*")
DIGIT = re.compile(r"\d")
# What ends a sentence within a line, or at its end.
BREAK = re.compile(r"([.!?](?:\s+|\Z))")
# Shorter sentences recur by chance; they count only together with the one before.
SENTENCE = 5
# Recurring sentences in a row that make a passage hold at least this many words.
PASSAGE = 20
# The same if only two documents share them. A passage of 50 words may begin and end within a sentence, so
# its whole sentences hold fewer.
PAIR_PASSAGE = 30
# Hashes that a document's sketch holds, and the bytes from each word's start that are hashed.
SKETCH, SHINGLE = 128, 16
# Documents that share a smaller part of all their shingles are unlike; edited copies share more.
LIKE = 0.42
# Parts that the documents compared with one and the same document are dealt over.
PARTS = 64
# Documents and bytes of text that are parsed at once; a longer text is parsed alone.
SLICE_DOCUMENTS, SLICE_BYTES = 1000, 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def line_templates(line: str) -> list[int]:
    """Hashes of the templates that a line fits; none if it is shorter than the leading tokens."""
    tokens = (FIELD.sub("*", line) if DIGIT.search(line) else line).split()
    n = len(tokens)
    if n < LEADING:
        return []
    hashed = xxhash.xxh3_64_intdigest
    if n < GENERALISED:
        return [hashed(f"{n} {' '.join(tokens)}") - (1 << 63)]
    half = (LEADING + n) // 2
    first, second = " ".join(tokens[:half]), " ".join(tokens[half:])
    shapes = f"{n} {first} {second}", f"{n} {first} <second>", f"{n} {' '.join(tokens[:LEADING])} <first> {second}"
    return [hashed(s) - (1 << 63) for s in shapes]


def sentence_templates(parts: list[list[str]]) -> list[list[int | None]]:
    """Hashes of the templates of a text's sentences, given line by line; none for a blank."""
    before, out = "", []
    held, hashed = False, xxhash.xxh3_64_intdigest  # whether the sentence before may hold digits
    for sentences in parts:
        found: list[int | None] = []
        digits = bool(DIGIT.search("".join(sentences)))
        for sentence in sentences:
            if not sentence or sentence.isspace():
                found.append(None)
                continue
            whole = sentence if sentence.count(" ") >= SENTENCE - 1 else f"{before}\n{sentence}"
            found.append(hashed(FIELD.sub("*", whole) if digits or held else whole, seed=1) - (1 << 63))
            before, held = sentence, digits
        out.append(found)
    return out


def sketches(texts: list[bytes]) -> pa.Array:
    """Per text the smallest hashes of its shingles, in order: a sample by which texts can be compared.

    A shingle is what follows a word's start, up to the end of the text.
    """
    gap = bytes(SHINGLE) + b" "
    data = np.frombuffer(b" " + gap.join(texts) + gap, np.uint8)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blank = data[:-SHINGLE] <= 32
    starts = np.flatnonzero(blank[:-1] > blank[1:]) + 1
    h = words[starts] * MIX
    h = ((h ^ (h >> np.uint64(29))) + words[starts + 8]) * MIX
    h = ((h ^ (h >> np.uint64(32))) * MIX >> np.uint64(33)).astype(np.int32)
    ends = np.cumsum([len(t) + len(gap) for t in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, ends), prepend=0))
    # Sorting and dropping repeats takes a tenth of the time of np.unique here.
    both = np.sort(text << 32 | h.astype(np.int64) + (1 << 31))
    both = both[np.diff(both, prepend=-1) != 0]
    sizes = np.bincount(both >> 32, minlength=len(texts))
    kept = np.arange(len(both)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < SKETCH
    sizes = np.minimum(sizes, SKETCH)
    values = pa.array(((both[kept] & (2**32 - 1)) - (1 << 31)).astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of two documents' shingles that both have, from their sketches."""
    sample = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(sample, a), b)) / F.greatest(F.size(sample), F.lit(1))


def passages(found: list[int | None], words: list[int], among: set[int], least: int) -> list[tuple[int, int]]:
    """(start, end) of the runs of templates ``among`` that hold ``least`` words; blanks do not end a run."""
    runs, k = [], 0
    while k < len(found):
        end = ahead = k
        while ahead < len(found) and (found[ahead] in among or (end > k and found[ahead] is None)):
            ahead += 1
            if found[ahead - 1] is not None:
                end = ahead
        if end > k and sum(words[k:end]) >= least:
            runs.append((k, end))
        k = max(end, k + 1)
    return runs


def without_recurring(text: str, lines_gone: set[int], gone: set[int], paired: set[int]) -> tuple[str, int, int]:
    """``text`` without recurring lines and passages, and how many of each went.

    ``lines_gone`` has the templates of recurring lines, ``gone`` those of recurring sentences, and
    ``paired`` those of sentences that only two documents share.
    """
    lines = text.split("\n")
    stays = [k for k, line in enumerate(lines) if not lines_gone or lines_gone.isdisjoint(line_templates(line))]
    if not gone and not paired:
        return "\n".join(lines[k] for k in stays), len(lines) - len(stays), 0
    parts = [BREAK.split(line) for line in lines]
    templates = sentence_templates([p[::2] for p in parts])
    places = [(k, j) for k in stays for j in range(len(templates[k]))]
    found = [templates[k][j] for k, j in places]
    words = [len(parts[k][2 * j].split()) if t in gone or t in paired else 0 for (k, j), t in zip(places, found)]
    cut: set[int] = set()
    for among, least in ((gone | paired, PAIR_PASSAGE), (gone, PASSAGE)):
        for start, end in passages(found, words, among, least):
            cut.update(range(start, end))
    runs = sum(k - 1 not in cut for k in cut)
    taken = {places[k] for k in cut}
    touched = {k for k, _ in taken}
    kept = []
    for k in stays:
        if k in touched:
            rest = "".join("".join(parts[k][2 * j : 2 * j + 2]) for j in range(len(templates[k])) if (k, j) not in taken).rstrip()
            if rest:
                kept.append(rest)
        else:
            kept.append(lines[k])
    return "\n".join(kept), len(lines) - len(kept), runs


def template_rows(keyed: DataFrame) -> DataFrame:
    """(key, template, beside, sketch): each document's templates, and what tells unlike documents apart.

    ``beside`` is the leaf of the document's longest other line; it is null for the template of a sentence.
    Copies of one document agree in it, edited ones in most; documents that merely share a line do not. A
    document's sketch stands in a row of its own, without a template.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_DOCUMENTS, SLICE_BYTES)):
            line_counts, sentence_counts, of_lines, of_sentences, beside = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                every = (text or "").split("\n")
                lines = set(every)
                longest = sorted(lines, key=lambda x: (-len(x), x))[:2]
                leaf = [xxhash.xxh3_64_intdigest(" ".join(x.split(None, LEADING)[:LEADING])) - (1 << 63) for x in longest]
                before = len(of_lines)
                for line in lines:
                    found = line_templates(line)
                    of_lines += found
                    beside += [leaf[-1] if line == longest[0] else leaf[0]] * len(found)
                line_counts.append(len(of_lines) - before)
                inner = {t for found in sentence_templates([BREAK.split(line)[::2] for line in every]) for t in found}
                inner.discard(None)
                of_sentences += inner
                sentence_counts.append(len(inner))
            keys = batch.column(0).to_numpy()
            none = lambda n, kind: pa.nulls(n, kind)
            sketch_kind = pa.list_(pa.int32())
            made = [
                (np.repeat(keys, line_counts), pa.array(of_lines, pa.int64()), pa.array(beside, pa.int64()), none(len(of_lines), sketch_kind)),
                (np.repeat(keys, sentence_counts), pa.array(of_sentences, pa.int64()), none(len(of_sentences), pa.int64()), none(len(of_sentences), sketch_kind)),
                (keys, none(len(keys), pa.int64()), none(len(keys), pa.int64()), sketches(pc.fill_null(batch.column(1), "").cast(pa.binary()).to_pylist())),
            ]
            for key, *columns in made:
                yield pa.RecordBatch.from_arrays([pa.array(key), *columns], ["key", "template", "beside", "sketch"])

    return keyed.select("_key", "text").mapInArrow(parse, "key long, template long, beside long, sketch array<int>")


def held_by_unlike(rows: DataFrame, sketched: DataFrame, shared: DataFrame) -> DataFrame:
    """(template) of those in ``shared`` (template, first) that unlike documents hold.

    Each document is compared with the first one that holds the template, and each such pair once. The
    documents compared with one that very many share a template with are dealt over several tasks.
    """
    sketches = sketched.where(F.col("sketch").isNotNull()).select("key", "sketch").dropDuplicates(["key"])
    held = stored(rows.select("template", "key").join(shared, "template").where(F.col("key") != F.col("first")))
    pairs = held.select("key", "first", F.pmod("key", F.lit(PARTS)).alias("part")).distinct()
    first = sketches.select(F.col("key").alias("first"), F.col("sketch").alias("first_sketch"))
    first = pairs.select("first", "part").distinct().join(first, "first")
    pairs = pairs.join(sketches, "key").join(first, ["first", "part"])
    unlike = pairs.where(likeness(F.col("sketch"), F.col("first_sketch")) < LIKE).select("key", "first")
    return held.join(unlike, ["key", "first"], "left_semi").select("template").distinct()


def drop_recurring_lines(
    documents: DataFrame, least_documents: int = 5, least_unlike: float = 0.25, least_sharing: int = 3
) -> DataFrame:
    """``documents`` without the lines and passages whose templates recur; adds ``lines_dropped`` and ``passages_dropped``.

    A line's template recurs if ``least_documents`` documents hold it and these are unlike: they share
    little of their texts, or at least the share ``least_unlike`` of them have another line beside it. A
    sentence's template recurs if two unlike documents hold it; a run of such sentences is a passage, over
    line ends too. It may be shorter if ``least_sharing`` documents hold its sentences. Whole copies of a
    document, edited ones too, thus keep their text. Every document stays, with an empty text if nothing is
    left. Null texts stay null. Lines of fewer than three tokens go only within passages. Very long texts are
    parsed whole, repeated rows count as one document, and an empty table stays empty. Other columns pass
    through, whatever their names, but for two of the added names, which are replaced; ``n_chars``, if there,
    follows the text.
    """
    names = [c for c in documents.columns if c.lower() not in ("lines_dropped", "passages_dropped")]
    keyed = documents.select(others(documents.select([F.col(f"`{c}`") for c in names]), "text"), "text", F.xxhash64("doc_id", "text").alias("_key"))
    every = stored(template_rows(keyed))
    rows = every.where("template IS NOT NULL").select("key", "template", "beside")
    ends = [F.min("key").alias("first"), F.max("key").alias("last")]
    sides = rows.where("beside IS NOT NULL").groupBy("template", "beside").agg(F.count("*").alias("n"), *ends)
    lines = sides.groupBy("template").agg(
        F.sum("n").alias("documents"), F.count("*").alias("sides"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    beside = F.col("sides") >= F.greatest(F.lit(2), least_unlike * F.col("documents"))
    lines = lines.where(F.col("documents") >= least_documents).select("template", "first", "last", beside.alias("beside"), F.lit("line").alias("kind"))
    sentences = rows.where("beside IS NULL").groupBy("template").agg(F.count("*").alias("documents"), *ends).where("documents > 1")
    paired = F.when(F.col("documents") < least_sharing, "pair").otherwise("sentence")
    sentences = sentences.select("template", "first", "last", F.lit(False).alias("beside"), paired.alias("kind"))
    shared = stored(lines.union(sentences).where("first < last").drop("last"))
    unlike = held_by_unlike(rows, every, shared.where(~F.col("beside")).select("template", "first"))
    recurring = stored(
        shared.where("beside").select("template", "kind").union(shared.join(unlike, "template", "left_semi").select("template", "kind"))
    )
    marks = [F.collect_set(F.when(F.col("kind") == kind, F.col("template"))).alias(kind) for kind in ("line", "sentence", "pair")]
    marked = rows.select("key", "template").join(recurring, "template").groupBy(F.col("key").alias("_key")).agg(*marks)
    joined = keyed.join(marked.hint("merge"), "_key", "left").drop("_key")
    marked_columns = ("line", "sentence", "pair")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_DOCUMENTS, SLICE_BYTES)):
            texts, counts, cuts = [], [], []
            for text, *gone in zip(*(batch.column(n).to_pylist() for n in ("text", *marked_columns))):
                lines = runs = 0
                if any(gone):
                    text, lines, runs = without_recurring(text, *map(set, gone))
                texts.append(text)
                counts.append(lines)
                cuts.append(runs)
            added = [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(cuts, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *added], ["row", "text", "lines_dropped", "passages_dropped"])

    nothing = F.lit(0).cast("long")
    done = joined.mapInArrow(drop, keyed.select("row", "text", nothing.alias("lines_dropped"), nothing.alias("passages_dropped")).schema)
    changed = {"text": F.col("text")}
    if "n_chars" in names:
        changed["n_chars"] = F.char_length("text").cast(documents.schema["n_chars"].dataType)
    return done.select(*restored(names, **changed), "lines_dropped", "passages_dropped")
