"""Ranked search, source divergence and vector search against brute force. All texts and vectors are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from signoff.llm import block_max_search, source_divergence, vector_search

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(pattern, text):
    return [t.translate(LOWER) for t in pattern.findall(text or "")]


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source, rank): odd texts, repeated rows, null and clashing columns."""
    rng = random.Random(4)
    vocabulary = ["the", "Of", "and", "ß", "İx", "naïve", "straßenverkehr", "donaudampfschifffahrt", "日本", "x9", "9", "a", "Zz", "co-op"]
    vocabulary += [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(80)] + ["long" * 9, "long" * 9 + "x"]
    texts = [None, "", " \n\t", "--- !!", "the", "THE the", "of " * 5000, "x" * 70000]
    texts += [" ".join(rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(1, 60))) for _ in range(400)]
    out = [(k * 7 % 1013, t, rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "é", "", None]), "r") for k, t in enumerate(texts)]
    return [*out, out[20], out[20], out[1], (2000, "!", "fr", "only", "r"), (2001, "one", "fr", "other", "r")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rank string").repartition(2)


def brute_ranking(rows, queries, k):
    texts = [(r[0], terms(WORDS, r[1])) for r in rows]
    n, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    df = collections.Counter(t for _, found in texts for t in set(found))
    out = []
    for item, text in queries:
        asked, scored = terms(WORDS, text), []
        for doc, found in texts:
            tf, m = collections.Counter(found), 75 + 25 * len(found) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in asked if tf[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [True, False])
def test_ranking_matches_all_scores(spark, rows, documents, monkeypatch, small):
    queries = [(1, "the naïve co-op"), (2, None), (3, "unknown"), (4, "THE the of of wab wcb 日本 x9"), (5, " ".join(r[1] for r in rows[8:20])), (None, "wac")]
    monkeypatch.setattr(block_max_search, "QUERY_BLOCK", 3)
    if not small:
        monkeypatch.setattr(block_max_search, "FILTER_BYTES", 0)
    asked = spark.createDataFrame(queries, "item_id long, text string").coalesce(1)
    found = [tuple(r) for r in block_max_search.ranked_documents(documents, asked, 7).collect()]
    assert sorted(found, key=str) == brute_ranking(rows, queries, 7)


def test_pruned_scores_equal_full_ones():
    rng = np.random.default_rng(1)
    lists, full, weights = [], np.zeros(3000, np.int64), rng.integers(0, 9000, 12)
    for k, weight in enumerate(weights):
        where = np.flatnonzero(rng.random(3000) < 0.9 / (k + 1))
        impact = rng.integers(0, 999_999, len(where))
        cuts = np.arange(0, len(where), block_max_search.BLOCK)
        last = np.append(cuts[1:], len(where)) - 1
        pack = lambda doc, value: (doc << 20 | value).astype("<u4")
        lists.append((pack(where, impact), pack(where[last], np.maximum.reduceat(impact, cuts)), int(impact.max())))
        full[where] += weight * impact
    for least in (0, int(np.sort(full)[-20]), int(full.max()), int(full.max()) + 1):
        found, scores = block_max_search.shard_scores(lists, weights, 3000, least)
        assert found.tolist() == np.flatnonzero(full >= max(least, 1)).tolist() and (scores == full[found]).all()


def test_ranking_of_nothing(spark, documents):
    none = documents.where("false")
    asked = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert block_max_search.ranked_documents(none, asked).count() == 0
    assert block_max_search.ranked_documents(documents, asked.where("false")).count() == 0


def brute_divergence(rows, least, top):
    groups, out = collections.defaultdict(collections.Counter), []
    held = collections.defaultdict(collections.Counter)
    for _, text, lang, source, _ in rows:
        found = terms(LETTERS, text)
        groups[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    for lang in held:
        kept = sorted(t for t, n in held[lang].items() if n >= least)
        sources = {s: c for (code, s), c in groups.items() if code == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept}
        shares, usual = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), collections.Counter()))
        far = lambda p, q: (p - q) * (p - q) // q
        for s, p in shares.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), o.encode(), o) for o, q in shares.items() if o != s]
            special = [(-far(p[t], usual[t]), t.encode(), t) for t in kept if sources[s][t] and p[t] > usual[t]]
            out += [(lang, s, "pair", o, -v, k) for k, (v, _, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t, -v, k) for k, (v, _, t) in enumerate(sorted(special)[:top], 1)]
    return sorted(out)


def test_divergence_matches_exact_counts(documents, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", 20)
    monkeypatch.setattr(source_divergence, "CELLS", 30)
    found = sorted(tuple(r) for r in source_divergence.source_divergence(documents, 3, 12).collect())
    assert found == brute_divergence(rows, 3, 12)
    assert source_divergence.source_divergence(documents.where("false")).count() == 0


def brute_neighbours(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    unit = {i: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for i, v in usable.items()}
    out = {}
    for q in (i for i in usable if i % 5 == 0):
        near = sorted((-round(float(unit[q] @ v), 12), i) for i, v in unit.items() if i != q and len(v) == len(unit[q]))
        out[q] = [(i, -s) for s, i in near[:k]]
    return out


def test_neighbours_match_all_cosines(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[k % 6] + rng.normal(size=16) * rng.choice([0.01, 0.5])).tolist() for k in range(500)]
    vectors += [vectors[3]] * 60 + [[0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, [1e300] * 16, [1e-300] * 16, [1.0], [2.0], [-3.0], [1.0, 2.0]]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([*rows, rows[0], rows[5], (None, vectors[0])], "vec_id long, embedding array<double>").selectExpr("*", "1 AS rank", "2 AS score")
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 8 * 16 * 40)
    monkeypatch.setattr(vector_search, "CANDIDATE_TILE", 64)
    monkeypatch.setattr(vector_search, "QUERY_TILE", 16)
    found = collections.defaultdict(list)
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r["query_id"]]) + 1
        found[r["query_id"]].append((r["vec_id"], round(r["score"], 12)))
    want = {q: near for q, near in brute_neighbours(rows, 5).items() if near}
    assert set(found) == set(want)
    for q, near in want.items():
        # Scores that differ in the last digits only may change places.
        assert [s for _, s in found[q]] == pytest.approx([s for _, s in near], abs=1e-11)
        assert len(near) < 5 or {i for i, s in near if s > near[-1][1]} <= {i for i, _ in found[q]}
    assert vector_search.nearest_vectors(table.where("false"), F.col("vec_id") % 5 == 0).count() == 0
