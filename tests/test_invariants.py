"""Invariants that tie the queries together on the delivered tables."""

from __future__ import annotations

import datetime as dt
import random

import os

import pytest

from builders import trip, trips_df
from fareway.operators import clean
from fareway.plans import gold, raw, silver


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_row_counts_are_kept(spark, src):
    n = raw.profile_row_count(spark, src).collect()[0].row_count
    assert silver.silver_trips(spark, src).count() == n
    assert gold.join_code_labels(spark, src).count() == n
    assert gold.join_zone_roles(spark, src).count() == n
    assert gold.gold_trips(spark, src).count() == silver.gold_filter(spark, src).count()


def test_breakdown_agrees_with_summary(spark, src):
    groups = silver.quality_breakdown(spark, src).collect()
    summary = silver.quality_summary(spark, src).collect()[0]
    assert sum(g.trip_count for g in groups) == summary.total_trips
    assert sum(g.trip_count for g in groups if g.is_valid_trip == 0) == summary.invalid_trips
    assert sum(g.trip_count for g in groups if g.is_outlier == 1) == summary.outlier_trips
    report = silver.silver_quality_report(spark, src).collect()[0]
    assert (report.total_trips, report.invalid_trips, report.outlier_trips, report.unknown_passenger) == tuple(summary)
    assert report.min_tip >= 0 and report.null_airport_fees == 0


def test_monthly_trend_adds_up_to_raw_rows(spark, src):
    trend = silver.monthly_quality_trend(spark, src).collect()
    per_month = {}
    for r in trend:
        per_month[(r.file_year, r.file_month)] = per_month.get((r.file_year, r.file_month), 0) + r.trip_count
    profile = {(r.file_year, r.file_month): r.total_rows for r in raw.bronze_month_profile(spark, src).collect()}
    assert per_month == profile


def test_label_shares_sum_to_one(spark, src):
    totals = {}
    for r in gold.gold_label_mix(spark, src).collect():
        totals[r.dimension] = totals.get(r.dimension, 0) + r.share
    assert set(totals) == {"pickup_borough", "payment_description", "vendor_name", "rate_description"}
    assert all(abs(v - 1) < 1e-9 for v in totals.values())


def _floor_minute(t: dt.datetime) -> dt.datetime:
    return t.replace(second=0, microsecond=0)


def _brute_minutes(p: dt.datetime, d: dt.datetime) -> int:
    return int((_floor_minute(d) - _floor_minute(p)).total_seconds() // 60)


def test_minutes_match_plain_arithmetic_in_any_zone(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 9, 22, 0)
    rows, pairs = [], []
    for _ in range(400):
        p = base + dt.timedelta(seconds=rnd.randint(0, 3 * 86400), microseconds=rnd.choice([0, 500000]))
        d = p + dt.timedelta(seconds=rnd.randint(-3600, 7200))
        pairs.append((p, d))
        rows.append(trip(tpep_pickup_datetime=p, tpep_dropoff_datetime=d))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.trip_duration_mins for r in clean.trip_duration(trips_df(spark, rows)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [_brute_minutes(p, d) for p, d in pairs]
