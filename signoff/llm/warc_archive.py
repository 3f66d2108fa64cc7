"""A content-addressed WARC archive.

``payloads`` holds every distinct payload once, under its SHA-256. ``headers`` holds each record's
exact header text and the key of its payload. Joining both gives back the original records, which can
also be written as plain WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signoff.llm.common import new_folder, stored

BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
NO_ID = -(2**63)


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hex digits at a time are four digits of base 32."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), *BASE32)


def record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def record_header(kind: Column, date: str) -> Column:
    """A record's header text, with the HTTP header that stands before its payload."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n")
    )
    full = kind == "response"
    revisit = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        record_id(F.col("newest")),
        F.lit("\r\n"),
    )
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        kind,
        F.lit("\r\nWARC-Record-ID: "),
        record_id(F.col("page_id")),
        F.lit("\r\n"),
        F.when(full, "").otherwise(revisit),
        # A line break in an address would end the header line.
        F.lit("WARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(full, F.col("payload_bytes")).otherwise(0),
        F.lit("\r\n\r\n"),
        http,
    )


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Archives a record per page (page_id, url, html) in the new ``folder``; null html is an empty payload.

    Of equal payloads of at least ``least_bytes``, the page with the largest id is the response and the
    others revisit it; smaller payloads are all responses. Rows that repeat that page are responses too.
    Only keys and ids are grouped, so copies of one page never gather their bytes in a task.
    """
    payload = F.coalesce("html", F.lit(""))
    known = F.coalesce("page_id", F.lit(NO_ID)).alias("id")
    rows = pages.select("page_id", known, "url", F.sha2(payload, 256).alias("key"), payload.alias("payload"))
    size = F.octet_length("payload").cast("long")
    described = stored(rows.withColumns({"payload_bytes": size, "payload_digest": sha1_base32(F.col("payload"))}).drop("payload"))
    newest = stored(described.groupBy("key").agg(F.max("id").alias("newest")))
    kind = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("id") != F.col("newest")), "revisit").otherwise("response")
    headers = described.join(newest, "key").select("key", record_header(kind, date).alias("header"))
    headers.write.parquet(f"{folder}/headers")
    chosen = rows.select("key", "id", "payload").join(newest.withColumnRenamed("newest", "id").hint("merge"), ["key", "id"], "left_semi")
    chosen.dropDuplicates(["key", "id"]).drop("id").write.parquet(f"{folder}/payloads")


def header_field(name: str) -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records, each with its payload restored and measured.

    A payload whose SHA-256 is no longer its key stops the read.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "key",
        "payload",
        F.when(F.sha2("payload", 256) == F.col("key"), F.octet_length("payload").cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "key")).cast("long"))
        .alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    page = lambda field: F.expr(f"try_cast(regexp_extract({field}, 'page:(-?[0-9]+)', 1) AS long)")
    fields = {"record_type": header_field("WARC-Type"), "_id": header_field("WARC-Record-ID"), "_to": header_field("WARC-Refers-To")}
    headers = spark.read.parquet(f"{folder}/headers").withColumns(fields)
    headers = headers.withColumns({"page_id": page("_id"), "refers_to": page("_to")}).drop("_id", "_to")
    return headers.join(payloads, "key").drop("key")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Writes records of :func:`read_archive` as gzipped WARC files."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise("")
    lines = records.select(F.concat("header", body).alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archives all pages under the session's shared folder and reports every record as read back."""
    folder = new_folder(pages.sparkSession)
    write_archive(pages, folder)
    return read_archive(pages.sparkSession, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
