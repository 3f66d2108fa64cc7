"""Text jobs against brute force and planted structure."""

import itertools
import random
import re
from collections import Counter, defaultdict
from compare import spark_rows
from conftest import sf_dir
from signoff import runs
from signoff.sources.tables import read_table, table_path


def _shingles(text):
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    if len(words) < 3:
        return None
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_precision_and_recall(spark):
    base = sf_dir("sf0.01")
    docs = read_table(spark, table_path(base, "work_documents"), "work_documents")
    notes = {}
    for r in docs.filter("document_type = 'Rejection Notice' AND notice IS NOT NULL").select("doc_id", "notice").collect():
        s = _shingles(r["notice"])
        if s is not None:
            notes[r["doc_id"]] = s
    expected = {}
    for a, b in itertools.combinations(sorted(notes), 2):
        j = len(notes[a] & notes[b]) / len(notes[a] | notes[b])
        if j >= 0.8:
            expected[(a, b)] = j
    got = {(r[0], r[1]): r[2] for r in spark_rows(runs.notice_near_duplicates(spark, base))}
    assert len(got) == len(spark_rows(runs.notice_near_duplicates(spark, base)))
    for pair, sim in got.items():
        assert pair in expected and abs(expected[pair] - sim) < 1e-9
    assert len(got) >= 0.95 * len(expected)
    assert len(expected) > 0
