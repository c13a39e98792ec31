"""Merging append-only folders, reloading stale months, checked publishing and changes between file versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import trip, trips_df
from compare import normalized
from fareway.operators import changes, runlog
from fareway.operators.clean import to_silver
from fareway.plans import maintenance, publish
from fareway.plans.ingest import append_events
from fareway.schemas import RUN_EVENT_SCHEMA, SOURCE_FILE_SCHEMA
from fareway.sources import merged
from fareway.sources.landing import RetryPolicy
from fareway.sources.month_tables import KEYS, write_months
from fareway.streaming import sinks
from test_runlog import ev

T = dt.datetime


def _events(spark, rows):
    return spark.createDataFrame(rows, RUN_EVENT_SCHEMA)


EVENTS = [
    ev("a", 0, T(2024, 1, 1, 6), "RUNNING", "p", "2024", "1", "1"),
    ev("a", 1, T(2024, 1, 1, 9), "SUCCESS", files=1, nbytes=10, msg="NA"),
    ev("a", 2, T(2024, 1, 1, 8), "FAILED", msg=None),  # overrules the end before it, though its time is earlier
    ev("a", 2, T(2024, 1, 1, 8), "FAILED", msg=None),
    ev("b", 1, T(2024, 1, 2, 7), None, files=1),       # its start is still to come
    ev("c", None, T(2024, 1, 3, 6), "RUNNING"),
    ev("d", 0, T(2024, 1, 4, 6), "RUNNING", None, " 2024", None, ""),
]
LATER = [
    ev("b", 0, T(2024, 1, 2, 6), "RUNNING", "p", "2024", "02", "01"),
    ev("a", 3, T(2024, 1, 1, 7), "SUCCESS", files=1, nbytes=3, msg="NA"),
    ev("d", 1, T(2024, 1, 4, 7), "FAILED", msg="x"),
]


def test_compacted_log_gives_the_same_state(spark, scratch):
    log = f"{scratch}/run log %41"  # folder names may hold blanks and percent signs
    append_events(_events(spark, EVENTS).repartition(5), log)
    first = maintenance.compact_run_log(spark, log)
    assert sorted((r.run_id, r.seq) for r in first.collect()) == [("a", 0), ("a", 2), ("b", 1), ("d", 0)]
    assert merged.files_since_merge(spark, log) == 0
    assert normalized(maintenance.compact_run_log(spark, log).collect()) == normalized(first.collect())

    append_events(_events(spark, LATER).coalesce(1), log)
    assert merged.files_since_merge(spark, log) == 1
    read = merged.read_merged(spark, log, RUN_EVENT_SCHEMA)
    want = runlog.run_log_state(_events(spark, EVENTS + LATER))
    assert normalized(runlog.run_log_state(read).collect()) == normalized(want.collect())
    assert len(read.inputFiles()) < 5
    assert spark.read.schema(RUN_EVENT_SCHEMA).parquet(log).count() == len(EVENTS + LATER)  # originals stay


def test_merge_that_dies_or_overlaps_an_append_loses_nothing(spark, scratch):
    log = f"{scratch}/log"
    append_events(_events(spark, EVENTS), log)

    def append_meanwhile(rows):
        append_events(_events(spark, LATER), log)
        return runlog.live_events(rows)

    def die(rows):
        return rows.select(F.raise_error(F.lit("out of disk")).alias("run_id"))

    merged.merge_files(spark, log, append_meanwhile, RUN_EVENT_SCHEMA)
    with pytest.raises(Exception, match="out of disk"):
        merged.merge_files(spark, log, die, RUN_EVENT_SCHEMA)
    # A merge whose rows were written, but not the names of the files they stand for.
    _events(spark, EVENTS[:1]).write.parquet(f"{log}/{merged.MERGES}/0000000009-dead/rows")
    state = runlog.run_log_state(merged.read_merged(spark, log, RUN_EVENT_SCHEMA))
    assert normalized(state.collect()) == normalized(runlog.run_log_state(_events(spark, EVENTS + LATER)).collect())


def test_merged_epochs_hold_the_newest_row_of_each_key(spark, scratch):
    target = f"{scratch}/counts"
    write = sinks.epoch_writer(target)
    for epoch in range(12):
        write(spark.createDataFrame([(epoch % 5, epoch)], "key int, n int").coalesce(1), epoch)
        if epoch in (6, 10):
            merged.merge_files(spark, target, lambda rows: sinks.latest_rows(rows, ["key"]))
    assert merged.files_since_merge(spark, target) == 1
    write(spark.createDataFrame([(0, 10)], "key int, n int").coalesce(1), 10)  # a batch repeated after a failure
    got = sinks.read_latest_per_key(spark, target, ["key"])
    assert sorted(map(tuple, got.collect())) == [(0, 10), (1, 11), (2, 7), (3, 8), (4, 9)]


def test_only_missing_and_outdated_months_are_loaded_again(spark, scratch):
    long_ago, ahead = T(2023, 1, 1), T(2024, 6, 1)
    names = ["old", "new", "twin", "gone"]
    for name in names:
        with open(f"{scratch}/{name}.parquet", "w") as f:
            f.write(name * 3)
    source = spark.createDataFrame([
        (f"file://{scratch}/old.parquet", "2024", "01", 200, 9, long_ago),   # landed and current
        (f"file://{scratch}/twin.parquet", "2024", "2", 200, 12, ahead),     # published again; of equals the lower url counts
        (f"file://{scratch}/new.parquet", "2024", "02", 200, 9, ahead),
        (f"file://{scratch}/gone.parquet", "2024", "03", 200, 12, None),     # loaded, but its file is missing
        (f"file://{scratch}/none.parquet", "2024", "04", 404, 0, ahead),     # missing and no longer published
    ], SOURCE_FILE_SCHEMA)
    log, root = f"{scratch}/log", f"{scratch}/bronze"
    append_events(_events(spark, [e for m in ("1", "2", "3", "4") for e in (
        ev(m, 0, T(2024, 5, 1), "RUNNING", "p", "2024", m, "01"), ev(m, 1, T(2024, 5, 1), "SUCCESS"))]), log)
    for month in ("01", "02"):
        trips_df(spark, [trip()]).write.parquet(f"{root}/year=2024/month={month}/trip-data")
    def run():
        return sorted(map(tuple, maintenance.reload_stale_months(
            spark, source, root, log, RetryPolicy(0, 0)).collect()))

    assert run() == [
        ("2024", "02", "outdated", "SUCCESS", 9), ("2024", "03", "missing", "SUCCESS", 12), ("2024", "04", "missing", "FAILED", 0)]
    with open(f"{root}/year=2024/month=02/trip-data/new.parquet") as f:
        assert f.read() == "newnewnew"
    assert run() == [("2024", "04", "missing", "FAILED", 0)]


def test_only_months_that_pass_reach_readers(spark, scratch):
    raw = trips_df(spark, [trip(file_month=m, fare_amount=f) for m in ("01", "02", "03") for f in (5.0, 6.0)])
    silver = to_silver(raw, keep=KEYS)
    build, public = f"{scratch}/build", f"{scratch}/public"
    write_months(silver.where("file_month = '02'").withColumn("fare_amount", F.lit(1).cast("decimal(10,2)")), public)
    write_months(silver.where("file_month != '02' OR fare_amount = 5").withColumn(
        "tip_amount", F.when(F.col("file_month") == "03", -1).otherwise(F.col("tip_amount")).cast("decimal(10,2)")), build)
    report = publish.publish_checked_months(spark, raw, build, public, silver)
    assert sorted(map(tuple, report.collect())) == [
        ("2024", "01", 2, 2, 0, 0, "published", 2), ("2024", "02", 2, 1, 0, 0, "held", 2), ("2024", "03", 2, 2, 2, 0, "held", 0)]
    fares = spark.read.parquet(public).select(F.col("file_month").cast("int"), F.col("fare_amount").cast("int")).collect()
    assert sorted(map(tuple, fares)) == [(1, 5), (1, 6), (2, 1), (2, 1)]


def test_changes_between_versions_count_copies(spark):
    nan, fixed = trip(extra=float("nan"), tolls_amount=-0.0, VendorID=None), trip(total_amount=30.0)
    old = trips_df(spark, [trip(), trip(), trip(), nan])
    new = trips_df(spark, [trip(), fixed, trip(extra=float("nan"), tolls_amount=0.0, VendorID=None), trip(file_month="02")])
    got = {r.file_month: tuple(r)[2:] for r in changes.month_changes(old, new).collect()}
    assert got == {"01": (2, 1, 2, Decimal("-12.40")), "02": (0, 1, 0, Decimal("21.20"))}


def test_profile_shift_of_months_apart_and_equal(spark):
    def rows(month, tips):
        return [trip(file_month=month, tip_amount=t, passenger_count=None) for t in tips]

    base = [0.0, 0.4, 1.0, float("nan")]
    raw = trips_df(spark, rows("01", base) + rows("02", base * 2) + rows("03", [7.0, None]) + rows("04", [-0.0, 0.4, 0.41, 0.45]))
    got = {(r.file_month, r.column_name): (r.null_share, r.value_shift) for r in changes.profile_shift(raw).collect()}
    assert len(got) == 24
    assert [got[m, "tip_amount"] for m in ("01", "02", "03", "04")] == [(0.0, 0.0), (0.0, 0.0), (0.5, 0.75), (0.0, 0.5)]
    assert got["02", "passenger_count"] == (1.0, None)


def test_failure_codes_and_months_not_loaded(spark):
    def failed(run, month, msg):
        return [ev(run, 0, T(2024, 1, 1), "RUNNING", "p", "2024", month), ev(run, 1, T(2024, 1, int(run)), "FAILED", msg=msg)]

    rows = [*failed("2", "1", "ErrorCode=A b,x"), *failed("3", "01", "t ErrorCode=A b"), *failed("4", "2", "ErrorCode=A b,ErrorCode=C"),
            *failed("5", "13", "errorcode=A b"), *failed("6", "3", None), *failed("7", "3", "ErrorCode=,"),
            ev("8", 0, T(2024, 2, 1), "RUNNING", "q", "2024", "02"), ev("8", 1, T(2024, 2, 1), "SUCCESS")]
    got = {r.error_code: tuple(r)[1:] for r in runlog.failure_causes(runlog.run_log_current(_events(spark, rows))).collect()}
    assert got == {
        "A b": (3, T(2024, 1, 2), T(2024, 1, 4), 2, 1), None: (2, T(2024, 1, 5), T(2024, 1, 6), 1, 1),
        "": (1, T(2024, 1, 7), T(2024, 1, 7), 1, 1)}
