"""Packs tokenised documents into as few fixed-size sequences as possible.

Planning works on the histogram of piece lengths, never on documents: best-fit over at most
``capacity`` counts gives patterns of lengths with their repetitions. A piece then takes the planned
slot that has its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signoff.llm.common import running_start, stored
from signoff.llm.terms import slices

# Words that a worker keeps the ids of, at some 25 bytes each; beyond it the memory starts afresh.
REMEMBERED_WORDS = 500_000
# Documents and bytes of text that are encoded at once; a longer text is encoded alone.
SLICE_DOCUMENTS, SLICE_BYTES = 1000, 2 << 20
STOPS = ".,;:!?"


class WordIds:
    """Token ids of words, found by the words' 64-bit hashes.

    The tokenizer drops white space and never joins characters across it, so a text's ids are those of
    its words in a row. A new word is encoded once. If the tokenizer ignores case and cuts off a closing
    stop, plain words are looked up in small letters and without it.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.small = bool(normalizer) and normalizer.normalize_str("AZ") == "az"
        one = {c: self.tokenizer.encode(c, add_special_tokens=False).ids for c in STOPS}
        apart = cutter and all([t for t, _ in cutter.pre_tokenize_str(f"a{c}")] == ["a", c] for c in STOPS)
        self.stops = {c: ids[0] for c, ids in one.items()} if apart and all(len(x) == 1 for x in one.values()) else {}
        # A word of small letters is one piece to the model, spelled in bytes; asking it directly saves most of the time.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        self.spelling = {b: b if b in shown else 256 + b - sum(x < b for x in shown) for b in range(256)}
        probes = ["river", "señor", "straße", "x", "дом", "東京"]
        self.direct = self.small and bool(self.stops) and all(self.piece(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in probes)
        self.forget()

    def piece(self, word: str) -> list[int]:
        """Ids of a word of small letters, from the tokenizer's model alone."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.spelling)
        return [t.id for t in self.model.tokenize(word)]

    def new_ids(self, words: list[str]) -> list[list[int]]:
        plain = [self.direct and w.isalpha() and (w.isascii() or (w.islower() and unicodedata.is_normalized("NFC", w))) for w in words]
        others = self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)
        rest = (e.ids for e in others)
        return [self.piece(w) if p else next(rest) for w, p in zip(words, plain)]

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def plain(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """(words to look up, id of the stop cut off each, or -1)."""
        # Special tokens are told apart by case, so words with a "<" stay as they are.
        known = pc.invert(pc.match_substring(words, "<"))
        if self.small:
            words = pc.if_else(pc.and_(known, pc.string_is_ascii(words)), pc.ascii_lower(words), words)
        stop = np.full(len(words), -1)
        for c, token in self.stops.items():
            stop[pc.and_(known, pc.match_substring_regex(words, rf"[\pL0-9][{c}]$")).to_numpy(zero_copy_only=False)] = token
        return pc.if_else(pa.array(stop >= 0), pc.utf8_slice_codeunits(words, 0, -1), words), stop

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each word stands in the memory, after new ones were added to it."""
        if len(self.keys) > REMEMBERED_WORDS:
            self.forget()
        words = words.to_numpy(zero_copy_only=False).tolist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        new, first = np.unique(hashes, return_index=True)
        at = np.searchsorted(self.keys, new)
        unknown = np.append(self.keys, 0)[at] != new if len(self.keys) else np.ones(len(new), bool)
        unknown |= at == len(self.keys)
        if unknown.any():
            found = self.new_ids([words[k] for k in first[unknown].tolist()])
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            starts = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
            self.ids = np.append(self.ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes.sum())))
            self.starts, self.sizes = np.insert(self.starts, at[unknown], starts), np.insert(self.sizes, at[unknown], sizes)
            self.keys = np.insert(self.keys, at[unknown], new[unknown])
        return np.searchsorted(self.keys, hashes)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as bytes (little-endian unsigned 32-bit)."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words, stop = self.plain(coded.dictionary)
        place, code = self.places(words), coded.indices.to_numpy()
        size = (self.sizes[place] + (stop >= 0))[code]
        ends = np.cumsum(size, dtype=np.int64)
        # Each id stands as far behind its word's first one here as in the memory.
        source = np.repeat(self.starts[place][code] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
        stopped = np.flatnonzero(stop[code] >= 0)
        source[ends[stopped] - 1] = 0
        out = self.ids[source] if len(self.ids) else np.empty(0, np.uint32)
        out[ends[stopped] - 1] = stop[code[stopped]]
        data = memoryview(out.astype("<u4").tobytes())
        texts_end = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        start = 0
        for end in (4 * np.append(0, ends)[texts_end]).tolist():
            yield bytes(data[start:end])
            start = end


@functools.cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One memory per worker, which Spark uses for many tasks."""
    return WordIds(tokenizer_file)


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Each text's ids with ``end_id`` behind them, cut after every ``capacity`` ids.

    A null or blank text is its end id alone. ``with_ids`` adds the ids themselves (binary).
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_file).encode
        for whole in batches:
            for batch in slices(whole, "text", SLICE_DOCUMENTS, SLICE_BYTES):
                out: list[list] = [[] for _ in range(6)]
                for doc, ids in zip(batch.column(0).to_pylist(), encode(pc.fill_null(batch.column(1), ""))):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        row = (doc, piece, start // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None)
                        for column, value in zip(out, row):
                            column.append(value)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                arrays = [pa.array(v, t) for v, t in zip(out, types)]
                yield pa.RecordBatch.from_arrays(arrays[: 5 + with_ids], names[: 5 + with_ids])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Best-fit, longest first, over counts: [lengths in one sequence, number of such sequences].

    All open sequences of equal content are one entry. A length's whole count goes to the fullest
    entries that still hold it, as many to each sequence as fit, so the work depends on the number of
    lengths, not of pieces.
    """
    open_by_room: dict[int, list[tuple[tuple, int]]] = {}
    rooms: list[int] = []
    done: list[tuple[tuple, int]] = []

    def put(content: tuple, room: int, times: int) -> None:
        if not room:
            done.append((content, times))
        elif times:
            if room not in open_by_room:
                open_by_room[room] = []
                bisect.insort(rooms, room)
            open_by_room[room].append((content, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                content, times = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
                    rooms.pop(at)
            else:
                room, content, times = capacity, (), left
            fit = min(room // length, left)
            full = min(times, left // fit)
            put((content, length, fit), room - fit * length, full)
            left -= full * fit
            if content or times > full:
                put(content, room, times - full) if content else None
    for room in rooms:
        done += open_by_room[room]

    def lengths(content: tuple) -> list[int]:
        out: list[int] = []
        while content:
            content, length, fit = content
            out += [length] * fit
        return out[::-1]

    return [(lengths(content), times) for content, times in done]


def slot_plan(patterns: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, end rank, pieces per sequence, first sequence, offset): where ranks of a length go."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in patterns:
        at = k = 0
        while k < len(lengths):
            length = lengths[k]
            fit = next((j for j in range(k, len(lengths)) if lengths[j] != length), len(lengths)) - k
            first = used.get(length, 0)
            used[length] = first + fit * times
            rows.append((length, first, first + fit * times, fit, sequence, at))
            at, k = at + fit * length, k + fit
        sequence += times
    return rows


def best_fit_packing(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces (columns of :func:`token_pieces`; extra ones stay).

    Only the histogram, at most ``capacity`` rows, reaches the driver. Repeated rows are packed each.
    An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    names = ["_length", "_first", "_end", "_fit", "_sequence", "_offset"]
    plan = spark.createDataFrame(slot_plan(plan_patterns(counts, capacity)), ", ".join(f"{n} long" for n in names))
    ranked = running_start(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], F.lit(1), "_rank")
    place = F.col("_rank") - F.col("_first")
    return (
        # The plan has a few rows per possible length, whatever the number of documents.
        ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(place / F.col("_fit")))
        .withColumn("offset", F.col("_offset") + place % F.col("_fit") * F.col("length"))
        .drop("_rank", *names)
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Tokenises and packs all documents: one row per piece with its sequence and offset there."""
    return best_fit_packing(stored(token_pieces(documents, tokenizer_file, capacity)), capacity)
