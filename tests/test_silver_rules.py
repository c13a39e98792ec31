"""Silver cleaning rules on hand-worked boundary rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import trip, trips_df
from fareway.operators import clean

T = dt.datetime

# (label, changes to the base trip, minutes, known, valid, outlier)
BOUNDARY = [
    ("base", {}, 12, 1, 1, 0),
    ("passengers null", {"passenger_count": None}, 12, 0, 1, 0),
    ("passengers zero", {"passenger_count": 0}, 12, 1, 1, 0),
    ("airport null", {"Airport_fee": None}, 12, 1, 1, 0),
    ("tip negative", {"tip_amount": -2.0}, 12, 1, 1, 0),
    ("tip null", {"tip_amount": None}, 12, 1, 1, 0),
    ("distance zero", {"trip_distance": 0.0}, 12, 1, 0, 0),
    ("distance tiny", {"trip_distance": 0.004}, 12, 1, 1, 0),
    ("distance at bound", {"trip_distance": 100.0}, 12, 1, 1, 0),
    ("distance above bound", {"trip_distance": 100.004}, 12, 1, 1, 1),
    ("distance huge", {"trip_distance": 312722.0}, 12, 1, 1, 1),
    ("fare zero", {"fare_amount": 0.0}, 12, 1, 0, 0),
    ("fare negative", {"fare_amount": -899.0}, 12, 1, 0, 1),
    ("fare at bound", {"fare_amount": 500.0}, 12, 1, 1, 0),
    ("fare above bound", {"fare_amount": 500.01}, 12, 1, 1, 1),
    ("fare null", {"fare_amount": None}, 12, 1, 1, 0),
    ("fare null, distance zero", {"fare_amount": None, "trip_distance": 0.0}, 12, 1, 0, 0),
    ("total zero", {"total_amount": 0.0}, 12, 1, 0, 0),
    ("equal times", {"tpep_dropoff_datetime": T(2024, 1, 15, 10, 0, 0)}, 0, 1, 0, 0),
    ("thirty seconds", {"tpep_dropoff_datetime": T(2024, 1, 15, 10, 0, 30)}, 0, 1, 1, 0),
    ("dropoff before", {"tpep_dropoff_datetime": T(2024, 1, 15, 9, 59, 59)}, -1, 1, 0, 0),
    ("dropoff null", {"tpep_dropoff_datetime": None}, None, 1, 1, 0),
    ("one second", {"tpep_pickup_datetime": T(2024, 1, 15, 10, 11, 59)}, 1, 1, 1, 0),
    ("year floor", {"tpep_pickup_datetime": T(2023, 12, 31, 23, 55), "tpep_dropoff_datetime": T(2024, 1, 1, 0, 5)},
     10, 1, 0, 0),
    ("dst night", {"tpep_pickup_datetime": T(2024, 3, 10, 1, 50, 30),
                   "tpep_dropoff_datetime": T(2024, 3, 10, 2, 10, 10)}, 20, 1, 1, 0),
]


@pytest.fixture()
def boundary_silver(spark):
    rows = [trip(**changes) for _, changes, *_ in BOUNDARY]
    return {label: r for (label, *_), r in zip(BOUNDARY, clean.to_silver(trips_df(spark, rows)).collect())}


@pytest.mark.parametrize("label,changes,minutes,known,valid,outlier", BOUNDARY)
def test_boundary_flags(boundary_silver, label, changes, minutes, known, valid, outlier):
    r = boundary_silver[label]
    assert (r.trip_duration_mins, r.is_passenger_known, r.is_valid_trip, r.is_outlier) == (
        minutes, known, valid, outlier)


def test_cleaned_values(boundary_silver):
    assert boundary_silver["passengers null"].passenger_count == 0
    assert boundary_silver["airport null"].airport_fee == Decimal("0.00")
    tip = boundary_silver["tip negative"]
    assert tip.tip_amount == Decimal("0.00") and tip.total_amount == Decimal("21.20")
    assert boundary_silver["tip null"].tip_amount is None
    assert boundary_silver["distance tiny"].trip_distance_miles == Decimal("0.00")
    assert boundary_silver["distance above bound"].trip_distance_miles == Decimal("100.00")
    assert boundary_silver["fare null"].fare_amount is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_minutes_do_not_depend_on_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [trip(tpep_pickup_datetime=T(2024, 3, 10, 1, 50, 30), tpep_dropoff_datetime=T(2024, 3, 10, 2, 10, 10)),
                trip(tpep_pickup_datetime=T(2024, 11, 3, 1, 30), tpep_dropoff_datetime=T(2024, 11, 3, 2, 30))]
        got = [r.trip_duration_mins for r in clean.trip_duration(trips_df(spark, rows)).collect()]
        assert got == [20, 60]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_store_flag_keeps_first_character(spark):
    rows = [trip(store_and_fwd_flag=v) for v in ["Y", "N", "", "Yes", "y", None]]
    got = [r.store_and_fwd_flag for r in clean.cast_store_flag(trips_df(spark, rows)).collect()]
    assert got == ["Y", "N", " ", "Y", "y", None]


def test_money_rounds_half_away_from_zero(spark):
    rows = [trip(fare_amount=v) for v in [1.005, -1.005, 2.675, 14.2]]
    got = [r.fare_amount for r in clean.cast_measures(trips_df(spark, rows)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.68"), Decimal("14.20")]


def test_money_overflow_is_an_error(spark):
    df = clean.cast_measures(trips_df(spark, [trip(fare_amount=1e12)]))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE|cannot be represented"):
        df.collect()


def test_silver_keeps_every_row_including_repeats(spark):
    rows = [trip(), trip(), trip(fare_amount=None, tpep_pickup_datetime=None)]
    assert clean.to_silver(trips_df(spark, rows)).count() == 3


def test_year_mismatch_flag(spark):
    rows = [trip(), trip(tpep_pickup_datetime=T(2023, 12, 31, 23, 0)), trip(tpep_pickup_datetime=None)]
    got = [r.is_year_mismatch for r in clean.flag_file_year_mismatch(trips_df(spark, rows)).collect()]
    assert got == [0, 1, 0]
