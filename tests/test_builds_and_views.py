"""Layer builds, catalog views and the command line, on inputs written by the test."""

from __future__ import annotations

import os

from builders import trip, trips_df
from fareway.plans import builds
from fareway.schemas import ZONE_CSV_SCHEMA
from fareway.sources import trips, views, zones


def _tables(spark, folder, rows):
    trips_df(spark, rows).write.mode("overwrite").parquet(os.path.join(folder, "trip_records.parquet"))
    spark.createDataFrame([(142, "Manhattan", "Lincoln Square East", "Yellow Zone"),
                           (236, "Manhattan", "Upper East Side North", "Yellow Zone")],
                          ZONE_CSV_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "zone_lookup.parquet"))


def test_rebuilding_a_month_replaces_only_that_month(spark, scratch):
    first = os.path.join(scratch, "t1")
    _tables(spark, first, [trip(file_month="01"), trip(file_month="01", fare_amount=-5.0), trip(file_month="02")])
    target = os.path.join(scratch, "silver")
    built = builds.silver_trips_build(spark, first, target, view_name="silver_test.trips")
    assert built.count() == 3 and built.columns[:2] == ["file_year", "file_month"]
    feb = os.path.join(target, "file_year=2024", "file_month=02")
    stamp = {f: os.stat(os.path.join(feb, f)).st_mtime_ns for f in os.listdir(feb)}
    again = os.path.join(scratch, "t2")
    _tables(spark, again, [trip(file_month="01")])
    rebuilt = builds.silver_trips_build(spark, again, target, view_name="silver_test.trips")
    assert sorted((r.file_month, r.is_outlier) for r in rebuilt.collect()) == [("01", 0), ("02", 0)]
    assert {f: os.stat(os.path.join(feb, f)).st_mtime_ns for f in os.listdir(feb)} == stamp
    view = spark.table("silver_test.trips")
    assert sorted(r.file_month for r in view.collect()) == ["01", "02"]


def test_gold_build_keeps_trips_with_missing_labels(spark, scratch):
    src = os.path.join(scratch, "t")
    _tables(spark, src, [trip(), trip(PULocationID=267, VendorID=7, payment_type=0, RatecodeID=None)])
    gold = builds.gold_trips_build(spark, src, os.path.join(scratch, "gold"))
    rows = sorted(gold.collect(), key=lambda r: r.pickup_zone or "")
    assert len(rows) == 2
    assert (rows[0].pickup_zone, rows[0].vendor_name, rows[0].payment_description, rows[0].rate_description) == (
        None, None, None, None)
    assert rows[1].pickup_zone == "Lincoln Square East" and rows[1].vendor_name == "VeriFone Inc"


def test_views_see_late_months_and_can_be_replaced(spark, scratch):
    root = os.path.join(scratch, "landed")
    trips_df(spark, [trip()]).drop("file_year", "file_month").write.parquet(trips.month_folder(root, "2024", "01"))
    csv = os.path.join(root, "reference", "zones")
    zones.write_zone_csv(spark.createDataFrame([(1, "EWR", "Newark Airport", "EWR")], ZONE_CSV_SCHEMA), csv)
    counts = {r.view_name: r.row_count for r in
              views.publish_layer_views(spark, root, csv, schema_location=os.path.join(scratch, "cat")).collect()}
    assert counts == {"vw_trips": 1, "dim_vendor": 3, "dim_payment_type": 6, "dim_rate_code": 7, "dim_location": 1}
    trips_df(spark, [trip(), trip()]).drop("file_year", "file_month").write.parquet(
        trips.month_folder(root, "2024", "02"))
    assert spark.table("silver.vw_trips").count() == 3
    # An earlier month without the fee column, landed after the view was made.
    trips_df(spark, [trip()]).drop("file_year", "file_month", "Airport_fee").write.parquet(
        trips.month_folder(root, "2023", "12"))
    fees = [r.airport_fee for r in spark.table("silver.vw_trips").collect()]
    assert len(fees) == 4 and set(map(float, fees)) == {0.0}
    again = views.publish_layer_views(spark, root, csv, schema_location=os.path.join(scratch, "cat"))
    assert {r.view_name: r.row_count for r in again.collect()}["vw_trips"] == 4


def test_command_line_lists_and_runs_jobs(spark, sf001, capsys):
    from fareway.__main__ import jobs, main

    table = jobs()
    assert {"silver_trips", "backfill_months", "silver_trips_build", "run_log_state"} <= set(table)
    assert main(["run", "profile_row_count", "--tables", sf001]) == 0
    assert "row_count" in capsys.readouterr().out
