"""Text quality rules as a short-circuit cascade of Spark expressions.

Every rule rejects on its own, so their order changes the cost and never the verdict. The order comes
from a sample: each rule's time and share of rejected texts are measured, and the rules with the most
rejections per second go first. A text that one rule rejects costs nothing in later rules.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signoff.llm.common import WORD, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Texts that cost and selectivity are measured on; they do not affect any verdict.
SAMPLE_TEXTS = 2000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words which occurs twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def total(at: Column) -> Column:
            # Each start covers up to the next one, five words at most.
            steps = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(bound(placed, starts), total))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(bound(bound(hashed, windows), covered)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def with_measures(documents: DataFrame) -> DataFrame:
    """Adds ``words`` (array), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    All are taken over the whole text; null counts as a text without words.
    """
    text = F.coalesce("text", F.lit(""))
    words = documents.withColumn("words", F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)))
    letters = F.length(F.array_join("words", ""))
    return words.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": letters.cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeated_words(F.col("words")),
        }
    )


def too_short_or_repetitive() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rejecting_rules() -> dict[str, Column]:
    """Rules over the columns of :func:`with_measures`; true rejects."""
    words = F.col("words")
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    stutters = F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1)))
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "duplicate_lines": 2 * F.col("n_dup_lines") > lines,
        "stutter": 3 * stutters > F.col("n_words"),
    }


def cascade_order(measured: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by texts rejected per second of work, measured on a stored sample."""
    shares = measured.agg(*[F.avg(F.coalesce(rule, F.lit(False)).cast("int")).alias(name) for name, rule in rules.items()]).first()
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        measured.agg(F.count_if(rule)).collect()
        gain[name] = (shares[name] or 0.0) / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -gain[name])


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """False at the first rule that rejects; later rules are then not evaluated."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], False).otherwise(verdict)
    return verdict


def quality_report(documents: DataFrame) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every document.

    A null or empty text has zero measures and fails. Repeated rows are judged each; extra columns are
    left out. An empty table gives an empty table.
    """
    rules = rejecting_rules()
    rows = documents.count()
    sample = documents.select("doc_id", "text").sample(min(1.0, SAMPLE_TEXTS / max(rows, 1)), seed=7)
    order = cascade_order(stored(with_measures(sample)), rules)
    failed = F.col("base_failed")
    return (
        with_measures(documents.select("doc_id", "text"))
        .withColumn("base_failed", too_short_or_repetitive())
        .withColumn("kept", F.when(failed, False).otherwise(passes(rules, order)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    )
