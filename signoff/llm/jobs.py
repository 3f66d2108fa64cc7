"""One job per operator: each takes (spark, folder of tables) and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signoff.llm import (
    block_max_search,
    html_template,
    language_evidence,
    line_templates,
    multi_index,
    packing,
    quality_cascade,
    signature_join,
    source_divergence,
    source_schedule,
    vector_search,
    warc_archive,
)
from signoff.llm.common import table


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return html_template.extract_main_text(table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_cascade.quality_report(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language, confidence and verdict of every document."""
    found = language_evidence.document_languages(table(spark, folder, "documents"))
    return found.select("doc_id", "language", "confidence", "identified")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language, confidence and verdict of every web page."""
    return language_evidence.page_languages(table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return signature_join.near_duplicate_groups(table(spark, folder, "documents"), words=4, percent=85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every web page and lists the records as read back."""
    return warc_archive.archived_pages(table(spark, folder, "pages"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document."""
    return source_schedule.mixed_documents(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return multi_index.linked_vectors(table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return block_max_search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of the other sources of its language."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return vector_search.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
