"""Cuts texts into terms: runs of letters (and digits) that only ASCII characters part. Only A-Z are lowered."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Documents and bytes of text that a task works on at once; a longer text is worked on alone.
SLICE_DOCUMENTS, SLICE_BYTES = 4096, 16 << 20


def _folding(digits: bool) -> bytes:
    """What each byte becomes: itself, its lower case, or a blank. Bytes of other alphabets stay."""
    kept = lambda c: c >= 128 or chr(c).isalpha() or (digits and chr(c).isdigit())
    return bytes(ord(chr(c).lower()) if c < 128 and kept(c) else c if kept(c) else 32 for c in range(256))


FOLDING = {digits: _folding(digits) for digits in (False, True)}


def folded(texts: pa.Array, digits: bool) -> pa.Array:
    """The texts with blanks for all that parts terms; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    inner = memoryview(data)[at[0] : at[-1]].tobytes().translate(FOLDING[digits]) if data else b""
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at - at[0]), pa.py_buffer(inner))


def slices(batch: pa.RecordBatch, column: str, rows: int = SLICE_DOCUMENTS, size: int = SLICE_BYTES):
    """``batch`` in pieces of at most ``rows`` rows, with up to ``size`` bytes in ``column`` or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        end = min(end, start + rows, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
