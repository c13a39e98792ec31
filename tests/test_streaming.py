"""Streaming jobs on files written by the test: restarts, late files and arrival order."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from builders import trip, trips_df
from compare import normalized
from fareway.operators.clean import to_silver
from fareway.operators.runlog import run_log_state
from fareway.schemas import RUN_EVENT_SCHEMA
from fareway.sources.trips import month_folder
from fareway.sources.month_tables import read_months
from fareway.streaming import jobs

T = dt.datetime


def _month_rows(y, m, n, odd=False):
    rows = []
    for i in range(n):
        changes = {"file_year": y, "file_month": m,
                   "tpep_pickup_datetime": T(int(y), int(m), 1 + i % 27, 5 + i % 3, i % 60),
                   "tpep_dropoff_datetime": T(int(y), int(m), 1 + i % 27, 6 + i % 3, i % 60),
                   "fare_amount": float(5 + i), "trip_distance": 1.0 + i}
        if odd and i % 4 == 0:
            changes.update(passenger_count=None, fare_amount=None)
        if odd and i % 5 == 0:
            changes.update(tpep_pickup_datetime=T(2009, 1, 1, 5, 0))
        rows.append(trip(**changes))
    return rows


def _land(spark, root, y, m, rows):
    trips_df(spark, rows).drop("file_year", "file_month").coalesce(1).write.mode("append").parquet(
        month_folder(root, y, m))


def test_incremental_silver_restart_and_late_file(spark, scratch):
    root, target, ckpt = (os.path.join(scratch, p) for p in ("landed", "silver", "ckpt"))
    months = {("2024", "01"): _month_rows("2024", "01", 30, True), ("2024", "03"): _month_rows("2024", "03", 20),
              ("2024", "02"): _month_rows("2024", "02", 25, True)}
    _land(spark, root, "2024", "01", months[("2024", "01")])
    _land(spark, root, "2024", "03", months[("2024", "03")])
    jobs.incremental_silver(spark, root, target, ckpt)
    _land(spark, root, "2024", "02", months[("2024", "02")])  # late file for an older month
    jobs.incremental_silver(spark, root, target, ckpt)
    jobs.incremental_silver(spark, root, target, ckpt)        # nothing new
    every = [r for rows in months.values() for r in rows]
    want = to_silver(trips_df(spark, every), keep=("file_year", "file_month"))
    got = read_months(spark, target, want)
    assert normalized(got.collect()) == normalized(want.collect())


def test_the_stream_writes_months_without_sorting_them(spark, scratch, monkeypatch):
    plain, during = DataFrameWriter.parquet, []

    def parquet(self, path, *args, **kwargs):  # a batch has a session of its own
        during.append(int(self._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return plain(self, path, *args, **kwargs)

    root, target, ckpt = (os.path.join(scratch, p) for p in ("landed", "silver", "ckpt"))
    for month in ("01", "02"):
        _land(spark, root, "2024", month, _month_rows("2024", month, 5))
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    jobs.incremental_silver(spark, root, target, ckpt)
    assert during and min(during) >= 24
    assert spark.read.parquet(target).count() == 10


def test_quality_and_window_counts_survive_restart(spark, scratch):
    root = os.path.join(scratch, "landed")
    first, late = _month_rows("2024", "01", 40, True), _month_rows("2024", "02", 10, True)
    _land(spark, root, "2024", "01", first)
    for job, name in ((jobs.quality_counts, "q"), (jobs.windowed_trip_counts, "w")):
        job(spark, root, os.path.join(scratch, name), os.path.join(scratch, name + "_ckpt"))
    _land(spark, root, "2024", "02", late)
    for job, name in ((jobs.quality_counts, "q"), (jobs.windowed_trip_counts, "w")):
        job(spark, root, os.path.join(scratch, name), os.path.join(scratch, name + "_ckpt"))
        job(spark, root, os.path.join(scratch, name), os.path.join(scratch, name + "_ckpt"))
    silver = to_silver(trips_df(spark, first + late), keep=("file_year", "file_month"))
    q = {(r.file_year, r.file_month): (r.total_trips, r.invalid_trips, r.outlier_trips, r.unknown_passenger)
         for r in jobs.read_quality_counts(spark, os.path.join(scratch, "q")).collect()}
    want = {(r.file_year, r.file_month): (r.t, r.i, r.o, r.u) for r in silver.groupBy("file_year", "file_month").agg(
        F.count("*").alias("t"), F.sum(1 - F.col("is_valid_trip")).alias("i"), F.sum("is_outlier").alias("o"),
        F.sum(1 - F.col("is_passenger_known")).alias("u")).collect()}
    assert q == want
    w = jobs.read_windowed_trip_counts(spark, os.path.join(scratch, "w")).collect()
    assert sum(r.trips for r in w) == 50
    assert any(r.window_start == T(2008, 12, 31, 6) for r in w)  # years-late rows keep their own window


def test_run_log_stream_matches_batch_fold(spark, scratch):
    rows = [
        ("a", 1, T(2024, 1, 1, 7), None, None, None, None, "SUCCESS", 1, 10, "NA"),
        ("a", 0, T(2024, 1, 1, 6), "p", "2024", "1", "01", "RUNNING", None, None, None),
        ("a", 2, T(2024, 1, 1, 8), None, None, None, None, "FAILED", 0, 0, None),
        ("b", 0, T(2024, 1, 2, 6), "p", "2024", "02", "01", "RUNNING", None, None, None),
        ("c", 1, T(2024, 1, 3, 6), None, None, None, None, "SUCCESS", 1, 1, "NA"),
        ("a", 1, T(2024, 1, 1, 7), None, None, None, None, "SUCCESS", 1, 10, "NA"),
    ]
    events = os.path.join(scratch, "events")
    target, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    for chunk in (rows[:1], rows[1:3], rows[3:]):
        spark.createDataFrame(chunk, RUN_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(events)
        jobs.run_log_state_stream(spark, events, target, ckpt)
    got = jobs.read_run_log_state(spark, target)
    want = run_log_state(spark.createDataFrame(rows, RUN_EVENT_SCHEMA))
    assert normalized(got.collect()) == normalized(want.collect())


def test_file_much_older_than_the_newest_is_still_read(spark, scratch):
    root, target, ckpt = (os.path.join(scratch, p) for p in ("landed", "silver", "ckpt"))
    _land(spark, root, "2024", "03", _month_rows("2024", "03", 5))
    jobs.incremental_silver(spark, root, target, ckpt)
    _land(spark, root, "2024", "02", _month_rows("2024", "02", 4))
    folder = month_folder(root, "2024", "02")
    month_ago = dt.datetime.now().timestamp() - 30 * 86400
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (month_ago, month_ago))
    jobs.incremental_silver(spark, root, target, ckpt)
    assert spark.read.parquet(target).count() == 9
