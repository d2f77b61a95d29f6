import pytest
from pyspark.sql import functions as F

from tidelog.functions import timestamps as T


def value(spark, raw, column):
    return spark.createDataFrame([(raw,)], "raw string").select(column.alias("v")).first().v


def test_nanoseconds_kept(spark):
    ns = T.parse_nanos("raw", "yyyy-MM-dd HH:mm:ss.SSSSSSSSS", "+00:00")
    assert value(spark, "2024-02-29 23:59:58.000000701", ns) == 1709251198000000701


def test_far_years_are_null(spark):
    ns = T.parse_nanos("raw", "yyyy-MM-dd", None)
    assert [value(spark, raw, ns) for raw in ("9999-12-31", "0001-01-01")] == [None, None]
    assert value(spark, "9999-12-31", T.local_nanos("raw", "yyyy-MM-dd")) is None


def test_zone_offset_applies(spark):
    ns = T.parse_nanos("raw", "yyyy-MM-dd HH:mm:ss", "+03:00")
    assert value(spark, "2021-07-01 12:00:00", ns) == T.instant_nanos("2021-07-01T09:00:00Z")


def test_result_does_not_depend_on_session_zone(spark):
    ns = T.parse_nanos("raw", "yyyy-MM-dd HH:mm:ss,SSS", "+03:00")
    before = value(spark, "2024-03-10 02:30:00,000", ns)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = value(spark, "2024-03-10 02:30:00,000", ns)
        local = value(spark, "2024-03-10 02:30:00,000", T.local_nanos("raw", "yyyy-MM-dd HH:mm:ss,SSS"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert local == T.instant_nanos("2024-03-10T02:30:00Z")


def test_impossible_times_are_null(spark):
    fmt = "yyyy-MM-dd HH:mm:ss"
    for raw in ["2024-03-04 24:00:00", "2024-03-04 10:60:00", "2024-02-30 10:00:00", "123"]:
        assert value(spark, raw, T.parse_nanos("raw", fmt, None)) is None


def test_quoted_literal_at_end_of_pattern(spark):
    ns = T.parse_nanos("raw", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "+00:00")
    assert value(spark, "2024-03-10T12:00:00.250Z", ns) == T.instant_nanos("2024-03-10T12:00:00.250Z")


def test_year_of_era_letter_u(spark):
    ns = T.parse_nanos("raw", "uuuu-MM-dd HH:mm", None)
    assert value(spark, "2024-03-10 12:00", ns) == T.instant_nanos("2024-03-10T12:00:00Z")


def test_find_timestamp_first_match_and_empty_match(spark):
    assert value(spark, "x ts=1 ts=2", T.find_timestamp("raw", r"(?<=ts=)\d")) == "1"
    assert value(spark, "abc", T.find_timestamp("raw", r"\d*")) == ""
    assert value(spark, "abc", T.find_timestamp("raw", r"\d+")) is None


def test_nanos_to_timestamps_floor_exactly(spark):
    row = spark.range(1).select(
        T.ts_from_nanos(F.lit(1709251198123456999)).alias("ts"),
        T.micros_of_nanos(F.lit(-1)).alias("neg"),
    ).first()
    assert row.ts.microsecond == 123456
    assert row.neg == -1


@pytest.mark.parametrize("fmt,text,seconds", [
    ("yyyy-MM-dd, HH:mm:ss", "2024-03-05, 06:07:08", 1709618828),
    ("yyyy-MM-dd - HH:mm", "2024-03-05 - 06:07", 1709618820),
    ("yyyy-MM-dd HH:mm:ss[.SSS]", "2024-03-05 06:07:08", 1709618828),
    ("yyyy-MM-dd HH:mm:ss[.SSS]", "2024-03-05 06:07:08.000", 1709618828),
    ("YYYY-MM-dd", "2024-03-05", None),
    ("yyyy-MM-ddTHH:mm:ss", "2024-03-05T06:07:08", None),
])
def test_marks_options_and_unreadable_patterns(spark, fmt, text, seconds):
    got = spark.range(1).select(T.parse_instant_micros(F.lit(text), fmt, None)).first()[0]
    assert got == (seconds and seconds * 1_000_000)
