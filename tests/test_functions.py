"""Column helpers: ISO parsing, truncation, safe names, identifiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opslens.functions import clean_column_name, is_guid, parse_iso, to_iso, truncate_text

CASES = [
    ("2026-09-30T18:52:24.2631370Z", dt.datetime(2026, 9, 30, 18, 52, 24, 263137)),
    (" 2026-09-30T21:15:20.514+00:00 ", dt.datetime(2026, 9, 30, 21, 15, 20, 514000)),
    ("\t2026-09-30T08:40:31\r", dt.datetime(2026, 9, 30, 8, 40, 31)),
    ("2026-10-05T10:00:00+02:00", dt.datetime(2026, 10, 5, 8, 0)),
    ("2026-10-05T10:00:00.123456789-05:30", dt.datetime(2026, 10, 5, 15, 30, 0, 123456)),
    ("2026-10-05T10:00:00.5Z", dt.datetime(2026, 10, 5, 10, 0, 0, 500000)),
    ("", None),
    ("not-a-date", None),
    ("0001-01-01", None),
    ("20261005T100000", None),
    ("2024", None),
    ("2026-02-30T00:00:00Z", None),
    ("2026-10-05 10:00:00", None),
    ("2026-10-05T10:00:00.1234567890Z", None),
    (None, None),
]


def test_parse_iso_accepts_only_iso_date_times(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = [r["t"] for r in df.select(parse_iso("s").alias("t")).collect()]
    assert got == [want for _, want in CASES]


def test_parse_iso_with_required_zone_rejects_local_times(spark):
    df = spark.createDataFrame([("2026-10-05T10:00:00",), ("2026-10-05T10:00:00Z",), ("10/05/2026 10:00:00",)], "s string")
    got = [r["t"] for r in df.select(parse_iso("s", require_zone=True).alias("t")).collect()]
    assert got == [None, dt.datetime(2026, 10, 5, 10, 0), None]


def test_to_iso_formats_microseconds_in_utc(spark):
    df = spark.createDataFrame([("2026-10-05T10:00:00.5+01:00",)], "s string")
    assert df.select(to_iso(parse_iso("s")).alias("x")).first()["x"] == "2026-10-05T09:00:00.500000Z"


def test_truncate_text_counts_code_points(spark):
    long = "é" * 1005
    df = spark.createDataFrame([(long,), ("short",), ("",), (None,)], "s string")
    got = [r["t"] for r in df.select(truncate_text("s", 1000).alias("t")).collect()]
    assert got[0] == "é" * 997 + "..." and len(got[0]) == 1000
    assert got[1:] == ["short", "", None]


def test_clean_column_name_examples(spark):
    df = spark.createDataFrame([("9 a-b",), ("_x",), ("",), ("team",), ("cost-center",)], "k string")
    got = [r["c"] for r in df.select(clean_column_name("k").alias("c")).collect()]
    assert got == ["Col_9_a_b", "Col__x", "Unknown", "team", "cost_center"]


def test_is_guid_requires_exact_shape(spark):
    vals = ["e53769de-1e61-4a75-bc81-020000000001", "E53769DE-1E61-4A75-BC81-020000000001",
            "{e53769de-1e61-4a75-bc81-020000000001}", " e53769de-1e61-4a75-bc81-020000000001", "", "abc"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r["g"] for r in df.select(is_guid("v").alias("g")).collect()] == [True, True, False, False, False, False]


def test_as_of_literal_is_utc(spark):
    from opslens.functions import as_timestamp

    got = spark.range(1).select(F.date_format(as_timestamp("2026-10-31T02:00:00+02:00"), "yyyy-MM-dd HH:mm").alias("t"))
    assert got.first()["t"] == "2026-10-31 00:00"
