"""Tests for column expressions."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hailstone.functions import clock
from hailstone.functions.geo import great_circle_miles
from hailstone.functions.ratings import clip_rating
from hailstone.functions.values import money_sort_keys, compare_to_mean
from hailstone.session import session_settings
from tests.compare import create_df, collect_tuples
from tests.fleet import MICROS_PER_MINUTE


def evaluate_columns(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def make_point(lon, lat):
    return F.struct(F.lit(lon), F.lit(lat)).cast("struct<lon: double, lat: double>")


@pytest.mark.parametrize(
    ("start", "end", "miles"),
    [
        ((12.5, 48.1), (12.5, 48.1), 0),
        ((0, 0), (0, 1), 69.093182),
        ((0, 60), (1, 60), 34.546262),
        ((179.5, 0), (-179.5, 0), 69.093182),
        ((0, 0), (180, 0), 12436.772742),
        ((0, None), (0, 1), None),
        ((math.nan, 0), (0, 1), None),
        ((0, 0), (0, -math.inf), None),
    ],
)
def test_great_circle_miles_in_both_directions(spark, start, end, miles):
    start, end = make_point(*start), make_point(*end)
    forward, reverse = evaluate_columns(
        spark, great_circle_miles(start, end), great_circle_miles(end, start)
    )
    assert forward == reverse == pytest.approx(miles, abs=1e-6)


@pytest.mark.parametrize(
    ("zone", "skipped"),
    [
        ("America/Toronto", datetime(2014, 3, 9, 2, 30)),
        ("America/Sao_Paulo", datetime(2014, 10, 19, 0, 30)),
        ("Pacific/Apia", datetime(2011, 12, 30, 12, 30)),
    ],
)
def test_nonexistent_local_times_are_not_shifted(spark, zone, skipped):
    timestamp = clock.timestamp_ntz_literal(skipped)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate_columns(
            spark,
            clock.truncate_to_hour(timestamp),
            clock.to_calendar_date(timestamp),
            clock.epoch_micros(timestamp),
        )
    expected_micros = clock.to_micros(skipped - datetime(1970, 1, 1))
    assert actual == (skipped.replace(minute=0), skipped.date(), expected_micros)


def test_elapsed_micros_is_exact_over_full_datetime_range(spark):
    min_ts = clock.timestamp_ntz_literal(datetime.min)
    max_ts = clock.timestamp_ntz_literal(datetime.max)
    span = clock.to_micros(datetime.max - datetime.min)
    assert evaluate_columns(
        spark,
        clock.elapsed_micros(min_ts, max_ts),
        clock.elapsed_micros(max_ts, min_ts),
    ) == (span, -span)


def test_time_bucket_floors_pre_epoch_timestamps(spark):
    bucket = clock.time_bucket(
        clock.timestamp_ntz_literal("1969-12-31 23:59:30"), timedelta(minutes=1)
    )
    assert evaluate_columns(spark, bucket) == (-MICROS_PER_MINUTE,)


def test_month_series_and_labels(spark):
    start = F.lit(date(2013, 12, 31))
    end = F.lit(date(2014, 2, 1))
    null_date = F.lit(None).cast("date")
    assert evaluate_columns(spark, clock.month_series(start, end)) == (
        [date(2013, 12, 1), date(2014, 1, 1), date(2014, 2, 1)],
    )
    labels = (
        clock.format_iso_month(end),
        clock.format_report_month(end),
        clock.format_report_month(null_date),
    )
    assert evaluate_columns(spark, *labels) == ("2014-02", "2014 2", " ")


def test_compare_to_mean_uses_unrounded_mean(spark):
    value = F.lit("17.00").cast("decimal(22,2)")
    total = F.lit("17000000000000.01").cast("decimal(32,2)")
    assert evaluate_columns(
        spark, compare_to_mean(value, total, F.lit(10**12)) < 0
    ) == (True,)


def test_clip_rating_preserves_null(spark):
    clipped = [clip_rating(F.lit(value).cast("double")) for value in (-1, 2.5, 7, None)]
    assert evaluate_columns(spark, *clipped) == (0, 2.5, 5, None)


def test_money_sort_keys_are_exact_beyond_double_precision(spark):
    base_amounts = [
        sign * 10**exponent for sign in (-1, 1) for exponent in (0, 13, 16, 19)
    ]
    totals = [
        (base + Decimal(cents) / 100,) for base in base_amounts for cents in (1, -1, 0)
    ]
    sort_keys = money_sort_keys("total")
    sorted_df = (
        create_df(spark, totals, "total decimal(22,2)")
        .withColumns(sort_keys)
        .orderBy(*sort_keys)
    )
    assert collect_tuples(sorted_df.select("total")) == sorted(totals)
