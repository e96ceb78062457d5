"""Tests for timestamp parsing and time bucketing in a non-UTC Spark session."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from logfold.functions import times
from logfold.operators.histograms import choose_interval
from tests.building import DAY, ORIGIN_SECONDS, table
from tests.comparing import rows


def apply_conversion(spark, sql_type, convert_fn, values):
    source_df = table(spark, f"raw {sql_type}", *((value,) for value in values))
    return dict(rows(source_df.select("raw", convert_fn(F.col("raw")))))


def test_iso_timestamps_are_parsed_strictly_in_utc(spark):
    expected = {
        "2025-03-30T02:30:00Z": datetime(2025, 3, 30, 2, 30),
        "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
        "2025-03-30T02:30:00+02:00": datetime(2025, 3, 30, 0, 30),
        "2025-03-30T02:30:00-0130": datetime(2025, 3, 30, 4, 0),
        "2025-03-30T02:30:00.123456+0000": datetime(2025, 3, 30, 2, 30, 0, 123456),
        "2025-03-30T02:30:00.123456789Z": datetime(2025, 3, 30, 2, 30, 0, 123456),
        "2025-02-30T00:00:00Z": None,
        "2025-13-41T27:61:00Z": None,
        "2025-03-30T02:30:00Z\n": None,
        "2025-03-30": None,
        "2025": None,
        "T12:00:00": None,
        "now": None,
        "": None,
        None: None,
    }
    assert apply_conversion(spark, "string", times.time_from_iso, expected) == expected


def test_epoch_millis_are_truncated_to_seconds(spark):
    expected = {
        "1704067200999": datetime(2024, 1, 1),
        "0": datetime(1970, 1, 1),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59),
        "253402300800000": None,
        "9223372036854775807": None,
        "99999999999999999999": None,
        " 1704067200999": None,
        "1.7e12": None,
        "-5": None,
        "n/a": None,
        "": None,
    }
    assert (
        apply_conversion(spark, "string", times.time_from_millis, expected) == expected
    )


def test_out_of_range_epoch_seconds_return_null(spark):
    expected = {
        1704067200: datetime(2024, 1, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        1704067200000: None,
        2**63 - 1: None,
        -(2**63): None,
    }
    assert (
        apply_conversion(spark, "bigint", times.time_from_seconds, expected) == expected
    )


@pytest.mark.parametrize(
    ("interval", "start"),
    [
        ("5 minutes", datetime(2025, 3, 30, 23, 55)),
        ("3 hours", datetime(2025, 3, 30, 21)),
        ("day", datetime(2025, 3, 30)),
        ("week", datetime(2025, 3, 24)),
        ("month", datetime(2025, 3, 1)),
        ("year", datetime(2025, 1, 1)),
    ],
)
def test_buckets_align_to_utc_calendar(spark, interval, start):
    end_of_sunday = F.lit(datetime(2025, 3, 30, 23, 59, 59, 999999, tzinfo=UTC))
    bucket = times.bucket_start(end_of_sunday, interval)
    result_df = spark.range(1).select(bucket, times.utc_date(end_of_sunday))
    assert rows(result_df) == [(start, date(2025, 3, 30))]


def test_bucket_start_rounds_down_before_epoch(spark):
    bucket = times.bucket_start(F.timestamp_millis(F.lit(-1)), "5 minutes")
    assert rows(spark.range(1).select(bucket)) == [(datetime(1969, 12, 31, 23, 55),)]


def test_duration_seconds_parses_valid_and_rejects_invalid_durations():
    assert times.duration_seconds("15 Minutes") == 900
    assert times.duration_seconds("hour") == 3600
    for invalid_duration in ("1 month", "soon", "-5 minutes"):
        with pytest.raises(ValueError, match=invalid_duration):
            times.duration_seconds(invalid_duration)


def test_time_ago_uses_calendar_arithmetic():
    assert times.time_ago("24 hours", "2024-03-01") == datetime(2024, 2, 29, tzinfo=UTC)
    assert times.time_ago("1 month", "2024-03-31") == datetime(2024, 2, 29, tzinfo=UTC)
    assert times.time_ago("15 years", "2024-02-29T02:00+02:00") == datetime(
        2009, 2, 28, tzinfo=UTC
    )


@pytest.mark.parametrize(
    ("first", "last", "interval"),
    [
        (0, 0, "5 minutes"),
        (0, 100 * 300 - 1, "5 minutes"),
        (299, 100 * 300, "10 minutes"),
        (0, 3 * DAY, "1 hour"),
        (0, 99 * DAY, "day"),
        (0, 699 * DAY, "week"),
        (6 * DAY, 700 * DAY, "month"),
        (0, 3100 * DAY, "year"),
        (0, 80_000 * DAY, "year"),
    ],
)
def test_choose_interval_returns_smallest_with_at_most_100_buckets(
    first, last, interval
):
    assert choose_interval(ORIGIN_SECONDS + first, ORIGIN_SECONDS + last) == interval


def test_choose_interval_returns_multiple_of_window_width():
    assert choose_interval(0, 900, width="15 minutes") == "30 minutes"
