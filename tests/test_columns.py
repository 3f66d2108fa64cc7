"""Column expressions and filters on hand-built values."""

import datetime as dt

from pyspark.sql import functions as F

from signoff.functions import columns as C
from signoff.operators import scope


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr.alias("r")).first()["r"]


def test_sentinel_tests_are_three_valued(spark):
    for value, expected in (("NS", "MISSING"), (None, "MISSING"), ("", "PRESENT"), ("ns", "PRESENT")):
        assert _one(spark, C.field_presence("v"), value) == expected
    assert _one(spark, C.is_supplied("v"), None) is False


def test_text_length_counts_code_points(spark):
    assert _one(spark, C.text_length("v"), "a\U0001F600b") == 3
    assert _one(spark, C.text_presence("v", 2), "a\U0001F600b") == "PRESENT"
    assert _one(spark, C.text_presence("v", 3), "a\U0001F600b") == "MISSING"


def test_attachments(spark):
    df = spark.createDataFrame([(None, "NS", ""), ("NS", "NS", "NS"), ("a", "b", None)], "a string, b string, c string")
    rows = df.select(C.any_attachment(["a", "b", "c"]).alias("any"), C.filled_slots(["a", "b", "c"]).alias("n")).collect()
    assert [(r["any"], r["n"]) for r in rows] == [(True, 1), (False, 0), (True, 2)]


def test_owner_and_mask(spark):
    df = spark.createDataFrame([("u1", "rm"), ("NS", "rm"), (None, "NS"), ("ns", None)], "a string, f string")
    rows = df.select(C.effective_owner("a", "f").alias("o"), C.mask_unless_supplied(F.lit("m"), "a").alias("m")).collect()
    assert [(r["o"], r["m"]) for r in rows] == [("u1", "m"), ("rm", None), ("NS", None), ("ns", "m")]


def test_waivable_status_precedence(spark):
    df = spark.createDataFrame([(True, True), (False, True), (False, False), (None, None)], "s boolean, w boolean")
    got = [r[0] for r in df.select(C.waivable_status(F.col("s"), F.col("w"))).collect()]
    assert got == ["PRESENT", "NOT REQUIRED", "MISSING", "MISSING"]


def test_display_name_null_when_part_missing(spark):
    df = spark.createDataFrame([("A", "B "), ("A", None)], "f string, l string")
    assert [r[0] for r in df.select(C.display_name("f", "l")).collect()] == ["A B ", None]


def test_timestamp_text_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        values = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2025, 1, 1, 0, 0, 5), dt.datetime(2025, 1, 1, 12, 59, 59), None]
        df = spark.createDataFrame([(v,) for v in values], "v timestamp_ntz")
        got = [r[0] for r in df.select(C.format_timestamp("v")).collect()]
        assert got == ["03/10/2024 02:30:00 AM", "01/01/2025 12:00:05 AM", "01/01/2025 12:59:59 PM", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_parse_date_and_case_label(spark):
    assert _one(spark, C.parse_date("v"), "2025-01-01") == dt.date(2025, 1, 1)
    label = C.case_label([(F.col("v") == "a", "first"), (F.col("v").isNotNull(), "second")])
    assert _one(spark, label, "a") == "first" and _one(spark, label, "b") == "second" and _one(spark, label, None) is None


def test_white_space_folding(spark):
    assert _one(spark, C.collapse_white_space("v"), " \t Approved  by Client") == "Approved by Client"
    assert _one(spark, C.strip_white_space("v"), "  Finished \n") == "Finished"


def test_matches_pattern_is_case_sensitive(spark):
    assert _one(spark, C.matches_pattern("v", "%Team Review"), "Senior Team Review") is True
    assert _one(spark, C.matches_pattern("v", "%Team Review"), "team review") is False


def test_filters_drop_nulls_and_keep_exact_values(spark):
    df = spark.createDataFrame(
        [("a", "x", dt.datetime(2024, 1, 1)), ("b", None, dt.datetime(2024, 1, 1, 0, 0, 1)), (None, "y", None)],
        "k string, g string, t timestamp_ntz",
    )
    assert [r.k for r in scope.filter_equals(df, {"k": "a"}).collect()] == ["a"]
    assert [r.k for r in scope.filter_allowed(df, "k", ["a", "b"]).collect()] == ["a", "b"]
    assert [r.k for r in scope.filter_excluded(df, "g", ["x"]).collect()] == [None]
    assert [r.k for r in scope.filter_after(df, "t", dt.datetime(2024, 1, 1)).collect()] == ["b"]
    labelled = scope.label_columns(df, [("k", "Key"), (F.upper("g"), "Group")])
    assert labelled.columns == ["Key", "Group"] and labelled.first()["Group"] == "X"


def test_hour_start_stays_zone_free_in_any_session_zone(spark):
    values = [
        dt.datetime(2025, 3, 9, 2, 30, 15),  # a clock hour New York skips
        dt.datetime(2025, 11, 2, 1, 59, 59, 999999),  # a clock hour New York repeats
        dt.datetime(2025, 1, 1, 0, 0),
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = df.select(C.hour_start("v").alias("h"))
            assert out.schema["h"].dataType.simpleString() == "timestamp_ntz"
            assert [r["h"] for r in out.collect()] == [
                dt.datetime(2025, 3, 9, 2), dt.datetime(2025, 11, 2, 1), dt.datetime(2025, 1, 1), None
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
