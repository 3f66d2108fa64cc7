"""Identifies languages by fusing evidence with Bayes' rule.

The text gives likelihoods from character trigrams. The declared markup language, the address suffix
and the host give priors: all three are counted over the whole corpus with grouped aggregation. A host
with few texts leans on its domain, and a domain on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from signoff.llm.common import others, restored, stored
from signoff.llm.terms import slices

BUCKETS = 1 << 15
# Labelled texts of each language that the trigram model is fitted on.
TRAINING_TEXTS = 4000
# Bytes handled at a time, so that a very long text needs no more memory than a short one.
CHUNK = 1 << 18
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32
UNKNOWN = "und"


def trigrams(text: np.ndarray) -> np.ndarray:
    """Buckets of the byte trigrams that start at each but the last two bytes."""
    b = LOWER[text]
    h = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(17)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(the texts' bytes in a row, where each begins and the last ends); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data and len(data) else np.empty(0, np.uint8)), offsets


def summed_by_text(column: pa.Array, values: np.ndarray) -> np.ndarray:
    """Per text, the sum of ``values`` (a row per bucket) over its trigrams."""
    data, offsets = text_bytes(column)
    sums = np.zeros((len(column), values.shape[1]))
    if not len(column):
        return sums
    for start in range(int(offsets[0]), int(offsets[-1]), CHUNK):
        end = min(start + CHUNK, int(offsets[-1]))
        part = data[start : min(end + 2, int(offsets[-1]))]
        if len(part) < 3:
            continue
        found = values[trigrams(part)]
        # A trigram that runs into the next text counts for neither.
        edges = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, end + 2, "right")] - start
        for back in (1, 2):
            cut = edges - back
            found[cut[(cut >= 0) & (cut < len(found))]] = 0
        first = int(np.searchsorted(offsets, start, "right")) - 1
        begins = np.maximum(offsets[first:-1][offsets[first:-1] < start + len(found)] - start, 0)
        full = np.flatnonzero(np.diff(np.append(begins, len(found))) > 0)
        sums[first + full] += np.add.reduceat(found, begins[full], axis=0)
    return sums


def fit_trigrams(labelled: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-likelihoods per trigram bucket and language, with an even spread for unknown languages last.

    ``labelled`` has ``text`` and ``language``. About :data:`TRAINING_TEXTS` rows of each language
    are sampled for the fit, or all if there are fewer, whatever the size of the corpus; the counts that reach
    the driver are bounded by the buckets.
    """
    rows = labelled.where(F.col("language").isin(*languages)).select("language", "text")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    sample = rows.sampleBy("language", {k: min(1.0, TRAINING_TEXTS / n) for k, n in sizes.items()}, seed=5) if sizes else rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                if len(data) > 2:
                    total[languages.index(language)] += np.bincount(trigrams(data), minlength=BUCKETS)
        which, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(bucket), pa.array(total[which, bucket])], ["language", "bucket", "n"])

    counts = sample.mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    table = np.full((BUCKETS, len(languages) + 1), 0.5)
    for r in counts.collect():
        table[r["bucket"], r["language"]] += r["n"]
    # Half of every model is an even spread, so codes and numbers in a text weigh little against its words.
    return np.log(0.5 * table / table.sum(axis=0) + 0.5 / BUCKETS).astype(np.float32)


def with_text_evidence(rows: DataFrame, model: np.ndarray, name: str = "_text") -> DataFrame:
    """Adds the log-likelihood of ``text`` per language; each character stands in three trigrams."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            sums = summed_by_text(batch.column("text"), model) / 3
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1) * sums.shape[1], pa.int32()), pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], [*batch.schema.names, name])

    schema = StructType([*rows.schema.fields, StructField(name, ArrayType(DoubleType()))])
    return rows.mapInArrow(score, schema)


def best(scores: Column) -> Column:
    """Position of the largest score; the first of equals."""
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def learned_evidence(rows: DataFrame, size: int, strength: float = 20.0) -> tuple[DataFrame, DataFrame]:
    """(host priors, tables of declared languages and suffixes) from text evidence over all rows.

    ``strength`` is the number of texts that the broader level counts for.
    """
    found = stored(
        rows.where(F.length("text") > 0).groupBy("_host", "_suffix", "_declared", best(F.col("_text")).alias("l")).agg(F.count("*").alias("n"))
    )

    def counts(*keys: str) -> DataFrame:
        per = [F.sum(F.when(F.col("l") == k, F.col("n")).otherwise(0)) for k in range(size)]
        return found.groupBy(*keys).agg(F.array(*per).alias("c"))

    def smoothed(c: Column, prior: Column) -> Column:
        total = F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b)
        return F.zip_with(c, prior, lambda n, p: (n + strength * p) / (total + strength))

    first = counts().first()
    texts = [n or 0 for n in first["c"]]
    corpus = F.array(*[F.lit((n + strength / size) / (sum(texts) + strength)) for n in texts])
    domain = F.regexp_extract("_host", r"([^.]+\.[^.]+)$", 1)
    by_domain = counts("_host").withColumn("_domain", domain)
    sums = [F.sum(F.get("c", F.lit(k))) for k in range(size)]
    domains = by_domain.groupBy("_domain").agg(F.array(*sums).alias("d"))
    domains = domains.select("_domain", smoothed(F.col("d"), corpus).alias("d"))
    hosts = by_domain.join(domains, "_domain").select("_host", F.transform(smoothed(F.col("c"), F.col("d")), lambda p: F.log(p)).alias("_prior"))

    # What a declaration or suffix tells beyond the corpus: how much more often it stands with a language.
    def lifts(kind: str) -> DataFrame:
        lift = F.zip_with(smoothed(F.col("c"), corpus), corpus, lambda p, q: F.log(p / q))
        return counts(f"_{kind}").select(F.lit(kind).alias("kind"), F.col(f"_{kind}").alias("value"), lift.alias("lift")).dropna()

    return stored(hosts), stored(lifts("declared").union(lifts("suffix")))


def identify_languages(
    rows: DataFrame, languages: tuple[str, ...], declared: Column, suffix: Column, host: Column, label: Column, least: float = 0.5
) -> DataFrame:
    """Adds ``language``, its posterior ``confidence`` and ``identified`` to rows with a ``text``.

    Columns of these names are replaced; all others stay, whatever their names. Repeated rows are judged
    each, very long texts whole, and an empty table stays empty.

    ``declared``, ``suffix`` and ``host`` are string columns of ``rows``; a null is no evidence. ``label``
    names the language of texts to learn from. A text is identified if one of ``languages`` reaches the
    posterior ``least``. Texts without a trigram, null ones among them, are ``und`` and not identified.
    """
    names, size = [c for c in rows.columns if c.lower() not in ("language", "confidence", "identified")], len(languages) + 1
    model = fit_trigrams(rows.select("text", label.alias("language")), languages)
    evidence = [F.lower(declared).alias("_declared"), F.lower(suffix).alias("_suffix"), F.coalesce(F.lower(host), F.lit("")).alias("_host")]
    signs = rows.select(others(rows.select([F.col(f"`{c}`") for c in names]), "text"), "text", *evidence)
    hosts, tables = learned_evidence(with_text_evidence(signs.select("text", "_declared", "_suffix", "_host"), model), size)
    scored = with_text_evidence(signs, model).join(hosts, "_host", "left")
    for kind in ("declared", "suffix"):
        own = tables.where(F.col("kind") == kind).select(F.col("value").alias(f"_{kind}"), F.col("lift").alias(f"_{kind}_lift"))
        scored = scored.join(own, f"_{kind}", "left")
    nothing = F.array(*[F.lit(0.0)] * size)
    total = F.col("_text")
    for part in ("_prior", "_declared_lift", "_suffix_lift"):
        total = F.zip_with(total, F.coalesce(part, nothing), lambda a, b: a + b)
    scored = scored.withColumn("_total", total).withColumn("_best", best(F.col("_total")))
    top = F.array_max("_total")
    share = 1 / F.aggregate(F.transform("_total", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, b: a + b)
    blank = F.octet_length(F.coalesce("text", F.lit(""))) < 3
    codes = F.array(*[F.lit(x) for x in (*languages, UNKNOWN)])
    found = F.when(blank, UNKNOWN).otherwise(F.get(codes, F.col("_best")))
    return scored.select(
        *restored(names, text=F.col("text")), found.alias("language"), F.when(blank, 0.0).otherwise(share).alias("confidence")
    ).withColumn("identified", (F.col("language") != UNKNOWN) & (F.col("confidence") >= least))


def document_languages(documents: DataFrame, languages: tuple[str, ...] = ("de", "en", "es", "fr")) -> DataFrame:
    """Languages of documents, whose ``lang`` is what they declare and whose ``source`` is their host."""
    return identify_languages(
        documents, languages, declared=F.col("lang"), suffix=F.lit(None).cast("string"), host=F.col("source"), label=F.col("lang")
    )


def page_languages(pages: DataFrame, languages: tuple[str, ...] = ("de", "en", "es", "fr")) -> DataFrame:
    """Languages of web pages from their text, ``lang`` attribute, address suffix and host."""
    plain = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    declared = F.nullif(F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang=[\"']?([a-z]{2})", 1)), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", plain.alias("text"), declared.alias("markup"), host.alias("host"))
    suffix = F.nullif(F.regexp_extract("host", r"\.([a-z]+)$", 1), F.lit(""))
    return identify_languages(rows, languages, F.col("markup"), suffix, F.col("host"), F.col("markup")).drop("text", "markup")
