"""Document operators against brute force, on small tables with odd rows. All texts are made up."""

import bisect
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from signoff.llm import language_evidence, line_templates, packing, quality_cascade, signature_join, source_schedule

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows(seed=1, size=160):
    """Random texts with exact and near copies, shared lines, odd white space, nulls, repeated rows and ties."""
    rng = random.Random(seed)
    vocabulary = ["ab", "Cd", "ef.", "gh", "İx", "ß", "kl", "mn", "op", "42", "x|y", "#*"]
    texts = [None, "", "  \n\t ", "one", "One", "a b c", "word " * 3000]
    while len(texts) < size:
        if rng.random() < 0.5 or len(texts) < 20:
            lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
            texts.append(rng.choice(["\n", "\n\n", "\r\n"]).join(lines))
        else:
            words = (rng.choice(texts[8:]) or "x").split(" ")
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    rows = [(k * 3 % 1009, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), None, "k") for k, t in enumerate(texts)]
    return rows + [rows[30], rows[1]]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def jaccard_groups(texts, words, percent):
    """Smallest id reachable, by comparing all pairs."""
    sets = {}
    for doc, text in texts:
        found = [m.translate({c: c + 32 for c in range(65, 91)}) for m in WORD.findall(text or "")]
        sets[doc] = {tuple(found[k : k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
    label = {doc: doc for doc in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_near_duplicates_match_all_pairs(documents, rows, words, percent):
    found = signature_join.near_duplicate_groups(documents, words, percent).collect()
    assert len(found) == len(rows)
    assert {r[0]: (r[1], r[2]) for r in found} == jaccard_groups([(r[0], r[1]) for r in rows], words, percent)


def test_near_duplicates_over_many_trees(spark, monkeypatch):
    """One group of near copies, many of them not linked to one another directly, dealt over small trees."""
    rng = random.Random(5)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for k in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(60)] = f"x{rng.randrange(1000)}"
        texts.append((k, " ".join(words[: rng.randint(52, 60)])))
    monkeypatch.setattr(signature_join, "TREE_TEXTS", 16)
    found = signature_join.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == jaccard_groups(texts, 4, 85)


def test_tree_bounds_never_prune_a_linked_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(400) < rng.choice([0.3, 0.9, 0.97])], rng.integers(0, 2**63, 9, dtype=np.uint64)])) for _ in range(90)]
    for left, right in ((sets, sets), (sets[:70], sets[70:]), (sets[:1], sets[1:])):
        want = [[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in right] for a in left]
        assert (signature_join.linked(left, right, 80) == np.array(want)).all()


def test_near_duplicates_of_rows_without_id_or_text(spark, nothing):
    assert signature_join.near_duplicate_groups(nothing).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (5, None)], "doc_id long, text string")
    assert {tuple(r) for r in signature_join.near_duplicate_groups(odd).collect()} == {(None, 2, None), (4, 2, 4), (5, 0, 5)}


def test_quality_measures_match_a_plain_count(documents, rows, nothing):
    want = set()
    for doc, text, *_ in rows:
        words, seen, again = WORD.findall(text or ""), {}, set()
        for k in range(len(words) - 4):
            seen.setdefault(tuple(words[k : k + 5]), []).append(k)
        for at in seen.values():
            again.update(k + d for k in at for d in range(5) if len(at) > 1)
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        want.add((doc, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed))
    found = quality_cascade.quality_report(documents).collect()
    assert len(found) == len(rows)
    assert {tuple(r)[:7] for r in found} == want
    assert not any(r["kept"] for r in found if r["base_failed"])
    assert quality_cascade.quality_report(nothing).count() == 0


def test_cascade_rejects_junk_and_keeps_prose(spark):
    prose = "The board met on Monday and agreed on a plan for the bridge that the town has wanted for many years"
    texts = [prose, " ".join(w + "***" for w in prose.split()), " ".join(w for w in prose.split() for _ in "ab"), " ".join("supercalifragilistic" + w for w in prose.split())]
    kept = {r["doc_id"]: r["kept"] for r in quality_cascade.quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False}


def best_fit(lengths, capacity):
    """Sequences that best-fit needs when it places one piece at a time, longest first."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        bisect.insort(rooms, room - length)
    return len(rooms)


def test_packing_round_trip(documents, rows, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    capacity = 256
    tokenizer = Tokenizer.from_file(file)
    ids = {(r[0], zlib.crc32((r[1] or "").encode())): [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}
    pieces = packing.token_pieces(documents, file, capacity, with_ids=True)
    packed = packing.best_fit_packing(pieces, capacity).collect()
    places = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["length"] * 4 == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(r["ids"])
    for place in places.values():
        ends = list(itertools.accumulate(n for _, n in sorted(place)))
        assert [0, *ends[:-1]] == [at for at, _ in sorted(place)] and ends[-1] <= capacity
    assert len(places) == best_fit([r["length"] for r in packed], capacity)
    texts = sorted(tuple(np.frombuffer(b"".join(p["ids"] for p in sorted(own, key=lambda p: p["start"])), "<u4")) for own in documents_of(packed, rows))
    assert texts == sorted(tuple(v) for k, v in ids.items() if sum(r[0] == k[0] for r in rows) == 1)
    assert packing.best_fit_packing(packing.token_pieces(nothing, file)).count() == 0


def documents_of(packed, rows):
    single = {r[0] for r in rows if sum(x[0] == r[0] for x in rows) == 1}
    return [[p for p in packed if p["doc_id"] == doc] for doc in single]


def test_plan_places_every_length_once():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randint(1, 64): rng.randint(1, 500) for _ in range(rng.randint(1, 40))}
        patterns = packing.plan_patterns(counts, 64)
        placed = {}
        for lengths, times in patterns:
            assert sum(lengths) <= 64
            for n in lengths:
                placed[n] = placed.get(n, 0) + times
        assert placed == counts
        assert sum(t for _, t in patterns) == best_fit([n for n, c in counts.items() for _ in range(c)], 64)


def test_recurring_lines_go_and_copies_stay(spark, nothing):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(20))
    footer = "Printed on page {} of the weekly town paper, all rights are with the town board and its {} members"
    rows = [(k, f"{prose()}\n{footer.format(k, rng.choice(['new', 'old']))}\n{prose()}") for k in range(12)]
    copy = f"{prose()}\n{prose()}\n{prose()}"
    rows += [(100 + k, copy) for k in range(12)] + [(200, None), (201, ""), (202, "Ok."), (0, rows[0][1])]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, template string")
    found = line_templates.drop_recurring_lines(documents)
    assert found.columns == ["doc_id", "text", "template", "lines_dropped", "passages_dropped"]
    want = sorted((d, t and "\n".join(x for x in t.split("\n") if "weekly town" not in x)) for d, t in rows if d != 200)
    got = found.collect()
    assert sorted((r[0], r[1]) for r in got if r[0] != 200) == want
    assert [r[1] for r in got if r[0] == 200] == [None]
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def test_recurring_passages_go_from_the_midst_of_lines(spark):
    # Made-up words; the passage is four sentences long and holds a short one.
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n))
    sentence = lambda n: words(n).capitalize() + "."
    passage = " ".join([sentence(12), sentence(9), sentence(2), sentence(15)])
    own = [[sentence(10) for _ in range(4 * k)] for k in range(1, 6)]
    texts = [" ".join([*x[:2], passage, *x[2:]]) for x in own]
    # Edited copies of one text share nearly all of it and keep it.
    body = [sentence(11) for _ in range(20)]
    copies = [" ".join([*body[:k], sentence(11), *body[k + 1 :]]) for k in range(0, 20, 4)]
    # A single sentence that several documents quote is no passage.
    quote = sentence(8)
    quoting = [" ".join([sentence(10 * k), quote, sentence(9)]) for k in range(1, 6)]
    rows = list(enumerate(texts + copies + quoting))
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k]["text"] for k in range(5)] == [" ".join(x) for x in own]
    assert [got[k]["passages_dropped"] for k in range(15)] == [1] * 5 + [0] * 10
    assert [got[k]["text"] for k in range(5, 15)] == copies + quoting


def test_passages_of_two_or_like_sized_documents_go(spark):
    # Made-up words; all documents have about the same length.
    rng = random.Random(12)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n)).capitalize() + "."
    pair, many = [" ".join(sentence(n) for n in (14, 11, 3, 16, 12)) for _ in "ab"]
    own = [[sentence(10) for _ in range(20)] for _ in range(12)]
    put = [pair] * 2 + [many] * 8
    texts = [" ".join([*x[:9], p, *x[9:]]) for x, p in zip(own, put)]
    lines = "\n".join(sentence(n) for n in (14, 11, 3, 16, 12))
    texts += ["\n".join([*x[:9], lines, *x[9:]]) for x in own[10:]]
    # A copy with a few other words keeps its text, and so does the one it was made from.
    body = [sentence(12) for _ in range(20)]
    copies = [" ".join(body), " ".join([*body[:7], sentence(12), *body[8:15], sentence(12), *body[16:]])]
    table = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(table).collect()}
    assert [got[k] for k in range(14)] == [" ".join(x) for x in own[:10]] + ["\n".join(x) for x in own[10:]] + copies


def test_mix_reaches_targets(documents, rows, nothing):
    found = source_schedule.mixed_documents(documents, block=64).collect()
    assert len(found) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + len(WORD.findall(r[1] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = dict(zip(order, source_schedule.capped_targets([sizes[s] for s in order], [1, 2, 3, 1], sum(sizes.values()))))
    for source in order:
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]} and {r["target"] for r in own} == {want[source]}
        assert abs(sum(r["taken"] for r in own) - want[source]) <= 1
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    assert sorted(map(str, found)) == sorted(map(str, source_schedule.mixed_documents(documents, block=64).collect()))
    assert source_schedule.mixed_documents(nothing).count() == 0


def test_targets_stop_at_three_times_the_size():
    assert source_schedule.capped_targets([10, 1000, 0], [3, 1, 2], 1010) == [30, 980, 0]
    assert source_schedule.capped_targets([], [], 0) == []


def test_schedule_is_even_everywhere(spark):
    targets = spark.createDataFrame([("a", 600, 500.0, 500_000, 0.0, 0.5), ("b", 600, 500.0, 500_000, 0.5, 1.0)], "source string, source_size long, target double, quota long, low double, high double")
    slots = source_schedule.slot_schedule(targets, 1_000_000, 1000).orderBy("slot").collect()
    assert [r["rank"] for r in slots if r["source"] == "a"] == list(range(500))
    for start in range(0, 900, 50):
        assert abs(sum(r["source"] == "a" for r in slots[start : start + 50]) - 25) <= 3


def test_languages_on_held_out_texts(spark, nothing):
    rng = random.Random(4)
    words = {
        "en": "the of and to in that is was for with house water river this from have they one were time".split(),
        "de": "der die und in den von zu das mit sich des auf haus wasser fluss nicht ein eine als auch".split(),
        "fr": "le la de et les des en un du une que est pour qui dans maison eau fleuve pas sur".split(),
    }
    rows = []
    for k in range(300):
        language = rng.choice(list(words))
        declared = language if rng.random() < 0.8 else None
        rows.append((k, " ".join(rng.choices(words[language], k=rng.randint(5, 60))), declared, f"{language}.site", language))
    rows += [(900, None, "en", "x", ""), (901, "", None, None, ""), (902, "ab", "de", "x", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, true string")
    found = language_evidence.document_languages(table, ("de", "en", "fr")).collect()
    assert len(found) == len(rows)
    told = [r for r in found if r["doc_id"] < 900]
    assert sum(r["language"] == r["true"] and r["identified"] for r in told) >= 0.98 * len(told)
    assert {(r["language"], r["identified"]) for r in found if r["doc_id"] >= 900} == {("und", False)}
    assert language_evidence.document_languages(nothing).count() == 0


def test_rare_labels_are_all_learned_from(spark, monkeypatch):
    # Made-up texts: most have no label, and few of the labelled ones are German.
    monkeypatch.setattr(language_evidence, "TRAINING_TEXTS", 50)
    rows = [("x y z", None)] * 5000 + [("the river and the house", "en")] * 400 + [("der fluss und das haus", "de")] * 3
    model = language_evidence.fit_trigrams(spark.createDataFrame(rows, "text string, language string"), ("de", "en"))
    alone = language_evidence.fit_trigrams(spark.createDataFrame(rows[-3:], "text string, language string"), ("de", "en"))
    assert np.array_equal(model[:, 0], alone[:, 0])
    assert model[:, 1].max() > alone[:, 1].max()


def test_trigram_sums_do_not_depend_on_chunks(monkeypatch):
    import pyarrow as pa

    texts = pa.array(["abcdef", None, "", "ab", "héllo wörld" * 9, "xyz", "q" * 50])
    values = np.random.default_rng(0).random((language_evidence.BUCKETS, 3))
    whole = language_evidence.summed_by_text(texts, values)
    for k, t in enumerate(texts.to_pylist()):
        data = np.frombuffer((t or "").encode(), np.uint8)
        want = values[language_evidence.trigrams(data)].sum(axis=0) if len(data) > 2 else np.zeros(3)
        assert np.allclose(whole[k], want)
    monkeypatch.setattr(language_evidence, "CHUNK", 7)
    assert np.allclose(language_evidence.summed_by_text(texts, values), whole)
    assert np.allclose(language_evidence.summed_by_text(texts.slice(3), values), whole[3:])
