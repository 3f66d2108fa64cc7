"""Builds a training corpus from raw documents, stage by stage.

Each stage takes (spark, documents, folder of tables). Its result is written as Parquet and read back
as the next stage's documents. Stages take empty tables, null and very long texts and repeated rows. All but
the last keep every column as it is, whatever its name, but for those they say they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signoff.llm.common import others, restored, stored, table
from signoff.llm.jobs import tokenizer_file
from signoff.llm.language_evidence import document_languages
from signoff.llm.line_templates import drop_recurring_lines
from signoff.llm.packing import pack_documents
from signoff.llm.signature_join import near_duplicate_groups
from signoff.llm.source_schedule import repeat_documents


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language is known with confidence; ``lang`` becomes that language.

    Documents without text have none and go.
    """
    found = document_languages(docs.select(others(docs, "text"), "text", "lang", "source")).where("identified")
    return found.select(*restored(docs.columns, text=F.col("text"), lang=F.col("language")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines and passages that recur across documents out of every text. All documents stay."""
    n_chars = ["n_chars"] if "n_chars" in docs.columns else []
    done = drop_recurring_lines(docs.select(others(docs, "text", *n_chars), "doc_id", "text", *n_chars))
    return done.select(*restored(docs.columns, **{c: F.col(c) for c in ("text", *n_chars)}))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id.

    Ids may repeat or be null, so every row has a key of its own here.
    """
    rows = stored(docs.select(others(docs, "text"), "doc_id", "text", F.monotonically_increasing_id().alias("_row")))
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = members.groupBy("component_id").agg(F.min(order)["_row"].alias("_row")).select("_row")
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(*restored(docs.columns, text=F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as their source's weight asks for, in whole documents."""
    return repeat_documents(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mixed documents into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
