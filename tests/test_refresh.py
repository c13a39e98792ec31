"""Month tables that several jobs write: refreshes, rebuilds, streams and replaced files."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from builders import trip, trips_df
from compare import normalized
from fareway.operators.clean import to_silver
from fareway.plans.refresh import gold_of_silver, rebuild_silver, refresh_months
from fareway.schemas import ZONE_CSV_SCHEMA
from fareway.sources.footers import audit_landed_schemas
from fareway.sources.landing import RetryPolicy, audit_landed_files
from fareway.sources.month_tables import KEYS, read_months, write_months
from fareway.sources.trips import month_folder
from fareway.streaming import jobs

NO_WAIT = RetryPolicy(retries=1, wait_seconds=0.1)


def _zones(spark):
    return spark.createDataFrame([(142, "Manhattan", "Square", "Yellow"), (236, "Manhattan", "Side", "Yellow")], ZONE_CSV_SCHEMA)


def _land(rows, root, month, subfolder="trip-data"):
    folder = month_folder(root, "2024", month, subfolder)
    rows.drop(*KEYS).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _source(spark, root, months):
    """One file for each month and its listing; a month without rows has no file."""
    listing = []
    for month, rows in months.items():
        folder = _land(trips_df(spark, rows), root, month) if rows else "/none"
        names = [n for n in os.listdir(folder) if n.endswith(".parquet")] if rows else ["missing.parquet"]
        listing.append((f"file://{folder}/{names[0]}", "2024", month, 200))
    return spark.createDataFrame(listing, "url string, year string, month string, http_status int")


def test_refresh_builds_just_the_given_months_once(spark, scratch):
    sources = _source(spark, f"{scratch}/source", {
        "01": [trip(), trip(fare_amount=-3.0)], "02": [trip(file_month="02")] * 3, "03": []})

    def refresh(months):
        rows = refresh_months(spark, months, sources, _zones(spark), f"{scratch}/lake", f"{scratch}/quarantine",
                              NO_WAIT, silver_view="refresh_test.silver", gold_view="refresh_test.gold").collect()
        return {r.month: tuple(r)[2:] for r in rows}

    # Made-up requests: blanks, a missing zero, a month that does not exist and one without a file.
    first = refresh([("2024", "1"), (" 2024 ", "01"), ("2024", "13"), ("2024", "03")])
    assert first == {"01": ("SUCCESS", 2, 2, 1, Decimal("21.20")), "03": ("FAILED", 0, 0, 0, Decimal(0))}
    assert spark.read.parquet(f"{scratch}/quarantine").collect() == [("2024", "13")]
    landed = month_folder(f"{scratch}/lake/bronze", "2024", "01")
    stamps = {name: os.stat(f"{landed}/{name}").st_mtime_ns for name in os.listdir(landed)}
    assert refresh(("2024", "02")) == {"02": ("SUCCESS", 3, 3, 3, Decimal("63.60"))}
    assert refresh([("2024", "01")]) == {"01": first["01"]}
    assert {name: os.stat(f"{landed}/{name}").st_mtime_ns for name in os.listdir(landed)} == stamps
    assert spark.table("refresh_test.silver").count() == 5 and spark.table("refresh_test.gold").count() == 4
    runs = spark.read.parquet(f"{scratch}/lake/run_log").groupBy("status").count().collect()
    assert dict(map(tuple, runs)) == {"RUNNING": 3, "SUCCESS": 2, "FAILED": 1}


def test_stream_and_rebuild_share_one_silver_table(spark, scratch):
    root, target, checkpoint = f"{scratch}/landed", f"{scratch}/silver", f"{scratch}/checkpoint"
    rows = [trip(file_month=m, fare_amount=float(i)) for m in ("01", "02") for i in range(1, 7)]

    def land(month, part):
        chosen = [r for i, r in enumerate(rows) if r[1] == month and i % 2 == part]
        _land(trips_df(spark, chosen), root, month)

    land("01", 0)
    land("02", 0)
    jobs.incremental_silver(spark, root, target, checkpoint)
    rebuild_silver(spark, root, [("2024", "01")], target)
    land("01", 1)
    land("02", 1)
    rebuild_silver(spark, root, [("2024", "02")], target)
    for _ in range(2):
        jobs.incremental_silver(spark, root, target, checkpoint)
    want = to_silver(trips_df(spark, rows), keep=KEYS)
    assert normalized(read_months(spark, target, want).collect()) == normalized(want.collect())


def test_a_later_file_replaces_the_month_even_without_clean_trips(spark, scratch):
    root, target, checkpoint = f"{scratch}/landed", f"{scratch}/gold", f"{scratch}/checkpoint"

    def gold():
        jobs.incremental_gold(spark, root, _zones(spark), target, checkpoint)
        like = gold_of_silver(to_silver(trips_df(spark, []), keep=KEYS), _zones(spark))
        return sorted((r.file_month, float(r.fare_amount)) for r in read_months(spark, target, like).collect())

    _land(trips_df(spark, [trip(fare_amount=5.0)] * 2), root, "01")
    _land(trips_df(spark, [trip(fare_amount=6.0)]), root, "02")
    assert gold() == [("01", 5.0), ("01", 5.0), ("02", 6.0)]
    _land(trips_df(spark, [trip(fare_amount=7.0)]), root, "01")
    assert gold() == gold() == [("01", 7.0), ("02", 6.0)]
    _land(trips_df(spark, [trip(fare_amount=-1.0)]), root, "02")
    assert gold() == [("01", 7.0)]


def test_months_of_any_file_schema_reach_silver_and_are_audited(spark, scratch):
    root, rows = f"{scratch}/landed", trips_df(spark, [trip(Airport_fee=1.25)])
    changed = {
        "01": rows,
        "02": rows.withColumnRenamed("Airport_fee", "airport_fee"),
        "03": rows.drop("Airport_fee"),
        "04": rows.withColumn("passenger_count", F.col("passenger_count").cast("double")).withColumn("zone_fee", F.lit(0.5)),
        "05": rows.withColumn("VendorID", F.col("VendorID").cast("bigint")),
    }
    for month, df in changed.items():
        _land(df, root, month)
    jobs.incremental_silver(spark, root, f"{scratch}/silver", f"{scratch}/checkpoint")
    silver = read_months(spark, f"{scratch}/silver", to_silver(rows, keep=KEYS)).collect()
    assert {(r.file_month, float(r.airport_fee), r.passenger_count, r.vendor_id) for r in silver} == {
        (month, 0.0 if month == "03" else 1.25, 1, 2) for month in changed}
    assert sorted(tuple(r)[1:] for r in audit_landed_schemas(spark, root).collect()) == [
        ("02", "Airport_fee", "spelling", "double", "double"),
        ("03", "Airport_fee", "missing", "double", None),
        ("04", "passenger_count", "type", "bigint", "double"),
        ("04", "zone_fee", "extra", None, "double"),
        ("05", "VendorID", "type", "int", "bigint"),
    ]


def test_months_are_written_in_few_files(spark, scratch):
    rows = trips_df(spark, [trip(file_month=m) for m in ("01", "02") for _ in range(50)]).repartition(20)
    write_months(to_silver(rows, keep=KEYS), f"{scratch}/table")
    for month in ("01", "02"):
        files = os.listdir(f"{scratch}/table/file_year=2024/file_month={month}")
        assert len([f for f in files if f.endswith(".parquet")]) == 1


def test_audit_before_anything_landed_reports_missing_files(spark, scratch):
    sources = spark.createDataFrame([("https://example.invalid/a.parquet", "2024", "01", 200, 9)],
                                    "url string, year string, month string, http_status int, size_bytes long")
    assert [r.status for r in audit_landed_files(spark, f"{scratch}/nothing", sources).collect()] == ["missing"]
