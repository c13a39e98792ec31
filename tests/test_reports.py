"""Reports over trips and the run log, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import trip, trips_df
from fareway.operators import duplicates, runlog
from fareway.plans import builds, gold, raw
from fareway.schemas import LOAD_REQUEST_SCHEMA, SOURCE_FILE_SCHEMA, ZONE_CSV_SCHEMA

T = dt.datetime


def at(day: int, hour: int, month: int = 1) -> dict:
    start = T(2024, month, day, hour)
    return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=10)}


TRIPS = [
    trip(**at(1, 5)),
    trip(**at(1, 7), fare_amount=10.0, PULocationID=1),
    trip(**at(2, 5), fare_amount=20.0, PULocationID=1, payment_type=2),
    trip(**at(3, 9, month=2), PULocationID=267, DOLocationID=None, VendorID=7, RatecodeID=None, payment_type=0),
    trip(**at(4, 9), fare_amount=-5.0),  # not a clean trip
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("reports"))
    trips_df(spark, TRIPS).write.parquet(f"{folder}/trip_records.parquet")
    zones = [(1, "Newark", "Airport", "EWR"), (142, "Manhattan", "Square", "Yellow"), (236, "Queens", "Side", "Green"),
             (264, "Unknown", None, None)]
    spark.createDataFrame(zones, ZONE_CSV_SCHEMA).write.parquet(f"{folder}/zone_lookup.parquet")
    return folder


def rows(df, *names) -> set:
    found = [tuple(r[n] for n in names or df.columns) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_zone_reports(spark, tables):
    assert rows(gold.top_pickup_zones(spark, tables)) == {(1, 1, "Airport", "Newark", 2), (2, 142, "Square", "Manhattan", 1),
                                                          (3, 267, None, None, 1)}
    assert [r.location_id for r in gold.first_locations(spark, tables).collect()] == [1, 142, 236, 264]
    assert rows(gold.borough_flows(spark, tables), "pickup_month", "pickup_borough", "dropoff_borough", "trips", "avg_fare") == {
        (1, "Manhattan", "Queens", 1, Decimal("14.2")), (1, "Newark", "Queens", 2, Decimal(15)), (2, None, None, 1, Decimal("14.2"))}


def test_time_reports(spark, tables):
    assert rows(gold.daily_window_trip_counts(spark, tables), "window_start", "trips", "revenue") == {
        (T(2023, 12, 31, 6), 1, Decimal("21.2")), (T(2024, 1, 1, 6), 2, Decimal("42.4")), (T(2024, 2, 3, 6), 1, Decimal("21.2"))}
    assert rows(gold.monthly_gold_trend(spark, tables), "pickup_year", "pickup_month", "trips", "revenue") == {
        (2024, 1, 3, Decimal("63.6")), (2024, 2, 1, Decimal("21.2"))}


def test_code_reports(spark, tables):
    assert rows(gold.unmatched_codes_report(spark, tables)) == {
        ("vendor_id", 7, 1), ("payment_type_id", 0, 1), ("rate_code_id", None, 1), ("pickup_location_id", 267, 1),
        ("dropoff_location_id", None, 1)}
    mix = rows(gold.gold_label_mix(spark, tables), "dimension", "label", "trips", "share", "avg_fare", "avg_duration")
    assert {r for r in mix if r[0] == "payment_description"} == {
        ("payment_description", "Credit Card", 2, 0.5, Decimal("12.1"), 10.0),
        ("payment_description", "Cash", 1, 0.25, Decimal(20), 10.0), ("payment_description", None, 1, 0.25, Decimal("14.2"), 10.0)}


def test_dimension_sizes_come_from_the_tables(spark, tables, scratch):
    expected = {("vendor", 3, 3), ("payment_type", 6, 6), ("rate_code", 7, 7), ("location", 4, 265)}
    assert rows(gold.dimension_counts(spark, tables)) == expected
    assert rows(builds.dimension_tables_build(spark, tables, scratch)) == expected
    assert spark.read.parquet(f"{scratch}/dim_location").count() == 4


def test_facts_join_every_dimension(spark, tables, scratch):
    codes = "vendor_id", "rate_code_id", "payment_type_id", "pickup_location_id", "dropoff_location_id"
    facts = builds.fact_trips_build(spark, tables, f"{scratch}/facts")
    assert sorted(tuple(r[c] for c in codes) for r in facts.collect())[-1] == (3, 99, 5, 264, 264) and facts.count() == 4
    two_rows_for_one_zone = [(142, "Manhattan", "Square", "Yellow")] * 2 + [(1, "A", "B", "C"), (236, "A", "B", "C"), (264, "A", "B", "C")]
    spark.createDataFrame(two_rows_for_one_zone, ZONE_CSV_SCHEMA).write.parquet(f"{scratch}/t/zone_lookup.parquet")
    trips_df(spark, TRIPS).write.parquet(f"{scratch}/t/trip_records.parquet")
    with pytest.raises(ValueError, match="142"):
        builds.fact_trips_build(spark, f"{scratch}/t", f"{scratch}/again")


def test_summary_adds_up_to_the_labelled_trips(spark, sf01, scratch):
    summary = builds.dashboard_summary_build(spark, sf01, scratch)
    trips = gold.gold_trips(spark, sf01)
    assert summary.groupBy(*summary.columns[:6]).count().where("count > 1").count() == 0
    for column in ("pickup_borough", "vendor_name", "CAST(pickup_datetime AS DATE)"):
        own = "pickup_date" if "CAST" in column else column
        want = trips.selectExpr(f"{column} AS k", "*").groupBy("k").agg({"*": "count", "total_amount": "sum", "trip_duration_mins": "sum"})
        got = summary.groupBy(own).agg({"trips": "sum", "revenue": "sum", "minutes": "sum"})
        assert rows(got, own, "sum(trips)", "sum(revenue)", "sum(minutes)") == rows(
            want, "k", "count(1)", "sum(total_amount)", "sum(trip_duration_mins)")


def test_repeated_records(spark, scratch):
    nan, zero = trip(trip_distance=float("nan")), trip(tolls_amount=-0.0, VendorID=None)
    records = [trip(), trip(), trip(file_month="02"), trip(file_month="02", fare_amount=9.0), nan, nan,
               zero, trip(file_month="02", tolls_amount=0.0, VendorID=None)]
    trips_df(spark, records).write.parquet(f"{scratch}/trip_records.parquet")
    assert rows(raw.repeated_trips_by_month(spark, scratch)) == {
        ("2024", "01", 5, 3, 0, 2, Decimal("21.20")), ("2024", "02", 3, 1, 2, 0, Decimal("42.40"))}


def test_repeated_records_get_more_tasks_with_more_rows(spark):
    often, months = [trip(file_month=m) for m in ("01", "02") for _ in range(20)], [trip(file_month="02", VendorID=i) for i in range(10)]
    report = duplicates.repeated_trips_by_month(trips_df(spark, often + months).repartition(3), rows_per_task=5)
    assert rows(report) == {("2024", "01", 20, 1, 0, 19, Decimal("402.80")), ("2024", "02", 30, 9, 1, 20, Decimal("445.20"))}
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line and "record#" in line]
    assert len(dealt) == 2 and all(", 10)" in line for line in dealt)


def test_outdated_months_and_source_gaps(spark):
    files = [("a", "2024", "01", 200, 1, T(2024, 2, 1)), ("b", "2024", "02", 200, 1, T(2024, 3, 5)), ("c", "2024", "3", 404, None, None),
             ("c2", "2024", "03", 403, None, None), ("d", "2024", "05", 200, 1, None), ("e", "2024", "06", 200, 1, T(2024, 7, 1)),
             ("f", "2024", "13", 200, 1, T(2024, 7, 1)), ("g", "2024", "06", 404, None, None)]
    sources = spark.createDataFrame(files, SOURCE_FILE_SCHEMA)
    runs = [("2024", "01", "SUCCESS", T(2024, 2, 1)), ("2024", "02", "SUCCESS", T(2024, 3, 4)), ("2024", "02", "FAILED", T(2024, 3, 9)),
            ("2024", "5", "SUCCESS", T(2024, 6, 1))]
    log = spark.createDataFrame(runs, "p_year string, p_month string, status string, start_time timestamp_ntz")
    assert rows(runlog.outdated_months(log, sources), "month", "state") == {
        ("01", "current"), ("02", "outdated"), ("05", "unknown"), ("06", "not_loaded")}
    asks = [(1, "manual", "manual", T(2024, 1, 1), None, "01", [("2024", " 3"), ("2024", "03"), ("2024", "01")]),
            (2, "daily", "trigger", T(2024, 4, 2), T(2024, 4, 1, 6), None, None), (3, "backfill", "backfill", T(2024, 1, 1), None, None, None)]
    gaps = runlog.source_month_gaps(sources, spark.createDataFrame(asks, LOAD_REQUEST_SCHEMA))
    assert rows(gaps) == {("2024", "03", 403, 1, "manual", T(2024, 1, 1)), ("2024", "04", None, 2, "daily", T(2024, 4, 2))}
    assert runlog.source_month_gaps(sources.limit(0), spark.createDataFrame(asks, LOAD_REQUEST_SCHEMA)).count() == 0
