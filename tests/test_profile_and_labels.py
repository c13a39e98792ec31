"""Raw profiles and gold labels on a few rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import trip, trips_df
from fareway.functions.months import clean_month
from fareway.operators import clean, dimensions, profile, star
from fareway.plans import silver


def test_profile_counts(spark):
    rows = trips_df(spark, [
        trip(), trip(VendorID=None, trip_distance=0.0, fare_amount=-3.0),
        trip(passenger_count=None, tip_amount=-1.0, tpep_dropoff_datetime=dt.datetime(2024, 1, 15, 9, 0)),
    ])
    nulls = profile.profile_nulls(rows).first().asDict()
    assert nulls["total_rows"] == 3
    assert {k for k, v in nulls.items() if v == 1} == {"null_vendor", "null_passengers"}
    broken = profile.profile_rule_violations(rows).first().asDict()
    assert broken["zero_distance"] == broken["zero_or_neg_fare"] == broken["negative_tip"] == 1
    assert broken["dropoff_before_pickup"] == 1 and broken["zero_passengers"] == 0
    ranges = profile.profile_ranges(rows).first()
    assert (ranges.min_fare, ranges.max_fare, ranges.max_distance) == (-3.0, 14.2, 2.5)


def test_profile_of_no_rows_counts_zero(spark):
    none = trips_df(spark, [])
    assert set(profile.profile_nulls(none).first()) == {0}
    assert set(profile.profile_rule_violations(none).first()) == {0}


def test_gold_labels(spark, sf001):
    zones = spark.createDataFrame([(142, "M", "Lincoln Square", "z"), (236, "Q", "Upper", "z")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    trips = clean.to_silver(trips_df(spark, [trip(VendorID=1, payment_type=2, RatecodeID=99), trip(VendorID=7, DOLocationID=5)]))
    rows = star.gold_trips(trips, spark, dimensions.dim_location(zones)).orderBy("payment_description").collect()
    assert [(r.pickup_zone, r.dropoff_borough) for r in rows] == [("Lincoln Square", "Q"), ("Lincoln Square", None)]
    assert {(r.vendor_name, r.payment_description, r.rate_description) for r in rows} == {
        ("Creative Mobile Technologies", "Cash", "Unknown"), (None, "Credit Card", "Standard Rate")}


@pytest.mark.parametrize("value", [float("inf"), float("nan")])
def test_amounts_that_do_not_fit_fail(spark, value):
    with pytest.raises(Exception, match="not finite"):
        clean.to_silver(trips_df(spark, [trip(fare_amount=value)])).collect()


def test_month_with_a_line_break_is_invalid(spark):
    months = spark.createDataFrame([("1\n",), ("1",), (" 03 ",)], "m string")
    assert [r[0] for r in months.select(clean_month(F.col("m"))).collect()] == [None, "01", "03"]


@pytest.mark.parametrize(("layer", "n", "rows"), [("raw", None, 5), ("raw", 0, 0), ("silver", 7, 7), ("gold", None, 100)])
def test_preview_rows(spark, sf001, layer, n, rows):
    assert silver.preview_rows(spark, sf001, layer, n).count() == rows
