"""The corpus pipeline on made-up documents: what each stage must keep and what it must take out."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_one_of_each_group(spark):
    rng = random.Random(2)
    words = "the of and to in that is was for with house water river this from have they one were time".split()
    prose = lambda: " ".join(rng.choices(words, k=60))
    rows = [(k, prose()) for k in range(40)]
    rows += [(100 + k, rows[0][1]) for k in range(5)] + [(200, rows[1][1] + " end"), (300, None), (301, "")]
    table = [(d, t, "en", f"s{d % 2}", len(t or "")) for d, t in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long")
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    known = stages[0](spark, docs, "")
    assert {r["doc_id"] for r in known.collect()} == {d for d, t in rows if t}
    single = stages[2](spark, stages[1](spark, known, ""), "")
    assert {r["doc_id"]: r["text"] for r in single.collect()} == dict(rows[:40])
    mixed = stages[3](spark, single, "")
    assert mixed.columns == docs.columns
    assert abs(mixed.count() - 40) <= 2 and {r["doc_id"] for r in mixed.collect()} <= set(range(40))
    assert stages[4](spark, mixed, "").agg({"length": "sum"}).first()[0] > 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts: two share an id, one of them has copies without an id, and one row is repeated.
    text = {k: " ".join(f"{k}{n}" for n in range(30)) for k in "abcd"}
    rows = [(1, text["a"]), (2, text["a"]), (2, text["b"]), (None, text["a"]), (None, text["c"]), (None, text["c"]), (7, text["d"]), (7, text["d"]), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(1, text["a"]), (2, text["b"]), (None, text["c"]), (7, text["d"]), (8, None)], key=str)


def test_columns_of_any_name_pass(spark):
    # Made-up columns, named like those that the stages add or work with.
    names = ["language", "confidence", "identified", "_text", "_prior", "lines_dropped", "_key", "_gone", "_row", "_time", "row", "key", "slot", "Size"]
    rng = random.Random(8)
    text = lambda: " ".join(rng.choices("the of and to in that is was for with house water river this from have they one".split(), k=50))
    rows = [(k, text(), "en", "s", *[f"{n}{k}" for n in names]) for k in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", *names]
        found = docs.collect()
        assert found and all(r[n] == f"{n}{r['doc_id']}" for r in found for n in names)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count()


def test_run_takes_a_folder_of_documents(spark, tmp_path):
    rows = [(k, f"the house number {k} and the water of the river", "en", "s", 40) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/full").count() > 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
