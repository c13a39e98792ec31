"""Ingest jobs end to end on small inputs built here: gating, logging, reruns and ordering."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fareway.operators.runlog import run_log_state
from fareway.plans import ingest
from fareway.schemas import LOAD_REQUEST_SCHEMA, RUN_EVENT_SCHEMA, SOURCE_FILE_SCHEMA
from fareway.sources.landing import RetryPolicy

T = dt.datetime
FAST = RetryPolicy(retries=3, wait_seconds=0.1, attempt_timeout_seconds=60)


def _tables(spark, root: str):
    """A source with files for 2024-01..03 (2024-04 is listed but missing) and a tiny run log."""
    src = os.path.join(root, "src")
    os.makedirs(src, exist_ok=True)
    listing = []
    for month, status in [("01", 200), ("02", 200), ("03", 200), ("04", 404)]:
        path = os.path.join(src, f"t_2024-{month}.parquet")
        size = None
        if status == 200:
            data = (month * 1000).encode()
            with open(path, "wb") as f:
                f.write(data)
            size = len(data)
        listing.append((f"https://src.invalid/t_2024-{month}.parquet", "2024", month, status, size, None))
    sources = spark.createDataFrame(listing, SOURCE_FILE_SCHEMA).withColumn(
        "fetch_url", F.concat(F.lit(f"file://{src}/"), F.regexp_extract("url", r"([^/]+)$", 1)))
    requests = [
        (1, "backfill_trips", "backfill", T(2024, 5, 1), None, None,
         [{"year": "2024", "month": "1"}, {"year": "2024", "month": "02"}, {"year": "2024", "month": "04"},
          {"year": "x", "month": "02"}]),
        (2, "backfill_trips", "backfill", T(2024, 5, 2), None, None,
         [{"year": "2024", "month": "02"}, {"year": "2024", "month": "04"}, {"year": "2024", "month": "03"}]),
        (3, "ingest_trips_manual", "manual", T(2024, 5, 3), None, "01", [{"year": "2024", "month": "03"}]),
        (4, "ingest_trips_daily", "trigger", T(2024, 5, 4), T(2024, 2, 10, 6), None, None),
        (5, "ingest_trips_daily", "trigger", T(2024, 5, 5), T(2024, 2, 11, 6), None, None),
        (6, "ingest_trips_daily", "trigger", T(2024, 5, 6), T(2024, 4, 11, 6), None, None),
        (7, "ingest_trips_daily", "trigger", T(2024, 5, 7), T(2024, 4, 12, 6), None, None),
    ]
    # 2024-01 is already loaded; 2024-02 only failed before.
    events = [
        ("r1", 0, T(2024, 2, 1), "p", "2024", "01", "01", "RUNNING", None, None, None),
        ("r1", 1, T(2024, 2, 1, 1), None, None, None, None, "SUCCESS", 1, 4000, "NA"),
        ("r2", 0, T(2024, 3, 1), "p", "2024", "02", "01", "RUNNING", None, None, None),
        ("r2", 1, T(2024, 3, 1, 1), None, None, None, None, "FAILED", 0, 0, "boom"),
    ]
    log_dir = os.path.join(root, "log")
    spark.createDataFrame(events, RUN_EVENT_SCHEMA).write.mode("append").parquet(log_dir)
    table_dir = os.path.join(root, "tables")
    spark.createDataFrame(requests, LOAD_REQUEST_SCHEMA).write.parquet(f"{table_dir}/load_requests.parquet")
    spark.createDataFrame(events, RUN_EVENT_SCHEMA).write.parquet(f"{table_dir}/run_events.parquet")
    return sources, table_dir, log_dir


def test_land_requested_months_then_rerun_copies_nothing(spark, scratch):
    sources, tables, log_dir = _tables(spark, scratch)
    target = os.path.join(scratch, "bronze")
    first = {(r.year, r.month): r for r in
             ingest.land_requested_months(spark, tables, target, log_dir, sources, FAST).collect()}
    assert {k: v.status for k, v in first.items()} == {
        ("2024", "01"): "SKIPPED", ("2024", "02"): "SUCCESS", ("2024", "03"): "SUCCESS",
        ("2024", "04"): "FAILED"}
    assert first[("2024", "02")].bytes_written == 2000 and first[("2024", "02")].error_message == "NA"
    assert first[("2024", "04")].error_message and first[("2024", "04")].bytes_written == 0
    log = run_log_state(spark.read.schema(RUN_EVENT_SCHEMA).parquet(log_dir)).collect()
    assert sorted((r.p_month, r.status) for r in log) == [
        ("01", "SUCCESS"), ("02", "FAILED"), ("02", "SUCCESS"), ("03", "SUCCESS"), ("04", "FAILED")]
    copied = os.path.join(target, "year=2024", "month=02", "trip-data", "t_2024-02.parquet")
    stamp = os.stat(copied).st_mtime_ns
    again = {(r.year, r.month): r.status for r in
             ingest.land_requested_months(spark, tables, target, log_dir, sources, FAST).collect()}
    assert again == {("2024", "01"): "SKIPPED", ("2024", "02"): "SKIPPED", ("2024", "03"): "SKIPPED",
                     ("2024", "04"): "FAILED"}
    assert os.stat(copied).st_mtime_ns == stamp


def test_backfill_order_and_retries(spark, scratch):
    sources, tables, log_dir = _tables(spark, scratch)
    out = {(r.request_id, r.month): (r.action, r.bytes_written) for r in
           ingest.backfill_months(spark, tables, os.path.join(scratch, "b"), log_dir, sources, FAST).collect()}
    assert out == {
        (1, "01"): ("skipped", 0), (1, "02"): ("loaded", 2000), (1, "04"): ("failed", 0),
        (2, "02"): ("skipped", 0), (2, "04"): ("failed", 0), (2, "03"): ("loaded", 2000),
    }
    quarantine = spark.read.parquet(*[os.path.join(r, "quarantine") for r, d, _ in
                                      os.walk(os.path.join(spark.sparkContext.getCheckpointDir().replace(
                                          "file:", ""), "fareway-work")) if "quarantine" in d])
    assert quarantine.where("request_id = 1 AND raw_year = 'x'").count() >= 1


def test_daily_windows(spark, scratch):
    sources, tables, log_dir = _tables(spark, scratch)
    out = {r.request_id: (r.p_month, r.p_day, r.action) for r in
           ingest.daily_window_loads(spark, tables, os.path.join(scratch, "d"), log_dir, sources, FAST).collect()}
    assert out == {4: ("02", "10", "loaded"), 5: ("02", "11", "skipped"),
                   6: ("04", "11", "failed"), 7: ("04", "12", "failed")}


def test_retry_counts_attempts(spark, scratch):
    sources, tables, log_dir = _tables(spark, scratch)
    out = {r.month: (r.attempts, r.final_status) for r in
           ingest.retry_failed_months(spark, tables, os.path.join(scratch, "r"), log_dir, sources, FAST).collect()}
    assert out == {"02": (1, "SUCCESS"), "03": (1, "SUCCESS"), "04": (4, "FAILED")}


def test_no_copy_when_the_start_cannot_be_logged(spark, scratch):
    sources, tables, _ = _tables(spark, scratch)
    blocked = os.path.join(scratch, "not-a-folder")
    with open(blocked, "w") as f:
        f.write("a file where the run log folder should be")
    target = os.path.join(scratch, "bronze")
    import pytest

    with pytest.raises(Exception):
        ingest.land_requested_months(spark, tables, target, blocked, sources, FAST)
    assert not os.path.exists(target)
