"""Streaming jobs: process newly landed files, then stop.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived since its last run, in bounded micro-batches, and stops.  Progress
lives in the checkpoint folder, so the same job can run on a schedule and a
restart neither skips nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.clock import daily_window_start
from fareway.functions.rules import outlier_flag_sql, valid_trip_flag_sql
from fareway.operators.clean import to_silver
from fareway.operators.quality import summary_measures
from fareway.operators.runlog import fold_events, state_from_folded
from fareway.plans.refresh import gold_of_silver, rebuild_silver, silver_of_landed
from fareway.sources.month_tables import write_months
from fareway.streaming.sinks import keep_latest, read_latest_per_key
from fareway.streaming.sources import ALL_FILES, landed_trips_stream, run_events_stream
from fareway.sources.trips import DEFAULT_SUBFOLDER, scan_newest_files

def _keyed_raw(stream: DataFrame) -> DataFrame:
    return stream.withColumnRenamed("year", "file_year").withColumnRenamed("month", "file_month")


def _for_changed_months(spark: SparkSession, landed_root: str, checkpoint: str, subfolder: str,
                        step: Callable[[SparkSession, list[tuple[str, str]]], None]) -> None:
    """Hand the months of all files that arrived since the last run to ``step``, then stop.

    Only the folder names of the files are read, so it does not matter which types they store. All waiting files
    form one batch: a month that arrives in many files is handed over once.
    """
    def changed(batch: DataFrame, _: int) -> None:
        if months := sorted((r.year, r.month) for r in batch.distinct().collect()):  # as many as the calendar has
            step(batch.sparkSession, months)

    stream = landed_trips_stream(spark, landed_root, subfolder, ALL_FILES).select("year", "month")
    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(changed)
     .trigger(availableNow=True).start().awaitTermination())


def incremental_silver(spark: SparkSession, landed_root: str, target: str, checkpoint: str,
                       subfolder: str = DEFAULT_SUBFOLDER) -> None:
    """Bring the silver table up to date with newly landed raw files.

    New files tell which months changed, and each of those is replaced from all its landed files. So month
    rebuilds may write the same table, in any order, and a batch repeated after a failure changes nothing.
    """
    _for_changed_months(spark, landed_root, checkpoint, subfolder, lambda session, months: rebuild_silver(
        session, landed_root, months, target, subfolder))


def incremental_gold(spark: SparkSession, landed_root: str, zones: DataFrame, target: str, checkpoint: str,
                     subfolder: str = DEFAULT_SUBFOLDER) -> None:
    """Replace a month's gold trips as soon as a file for it lands; its newest file stands for the whole month.

    The newest file is looked up when a month is written, not taken from the batch, so neither the order of
    arrival nor a restart can bring an earlier version back.
    """
    def refresh(session: SparkSession, months: list[tuple[str, str]]) -> None:
        raw = scan_newest_files(session, landed_root, months, subfolder)
        write_months(gold_of_silver(silver_of_landed(raw), zones), target, months)

    _for_changed_months(spark, landed_root, checkpoint, subfolder, refresh)


def quality_counts(spark: SparkSession, landed_root: str, target: str, checkpoint: str,
                   subfolder: str = DEFAULT_SUBFOLDER) -> None:
    """Keep quality totals per file month up to date from newly landed raw files."""
    silver = to_silver(_keyed_raw(landed_trips_stream(spark, landed_root, subfolder)),
                       keep=("file_year", "file_month"))
    agg = silver.groupBy("file_year", "file_month").agg(*summary_measures())
    keep_latest(agg, ["file_year", "file_month"], target, checkpoint)


def windowed_trip_counts(spark: SparkSession, landed_root: str, target: str, checkpoint: str,
                         subfolder: str = DEFAULT_SUBFOLDER) -> None:
    """Keep trip, valid and outlier counts per daily 06:00 pickup window.

    No watermark: a trip that arrives years late still counts in its own
    window.  The state holds one row per day, so it grows with the calendar,
    not with the number of trips.
    """
    raw = _keyed_raw(landed_trips_stream(spark, landed_root, subfolder))
    rows = raw.where(F.col("tpep_pickup_datetime").isNotNull()).select(
        F.expr(daily_window_start("tpep_pickup_datetime")).alias("window_start"),
        F.expr(valid_trip_flag_sql()).alias("is_valid_trip"),
        F.expr(outlier_flag_sql()).alias("is_outlier"),
    )
    agg = rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("is_valid_trip").cast("bigint").alias("valid_trips"),
        F.sum("is_outlier").cast("bigint").alias("outlier_trips"),
    )
    keep_latest(agg, ["window_start"], target, checkpoint)


def read_quality_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current quality totals per file month."""
    return read_latest_per_key(spark, target, ["file_year", "file_month"]).select(
        "file_year", "file_month", "total_trips", "invalid_trips", "outlier_trips", "unknown_passenger")


def read_windowed_trip_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current trip, valid and outlier counts per daily window."""
    out = read_latest_per_key(spark, target, ["window_start"])
    return out.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
                      "trips", "valid_trips", "outlier_trips")


def run_log_state_stream(spark: SparkSession, events_folder: str, target: str, checkpoint: str) -> None:
    """Keep the folded run log current from run events arriving in any order.

    The stream keeps one folded row per run (its start and its highest-seq
    end), so repeated deliveries and late or early ends change nothing; each
    batch writes only the runs it changed.
    """
    folded = fold_events(run_events_stream(spark, events_folder))
    keep_latest(folded, ["run_id"], target, checkpoint)


def read_run_log_state(spark: SparkSession, target: str) -> DataFrame:
    """The current run log: the newest folded row of each run, numbered by start time."""
    from fareway.functions.numbering import number_rows
    from fareway.schemas import RUN_LOG_COLUMNS

    current = state_from_folded(read_latest_per_key(spark, target, ["run_id"]))
    numbered = number_rows(current, ["start_time", "run_id"], "log_id")
    return numbered.select(F.col("log_id").cast("int").alias("log_id"), *RUN_LOG_COLUMNS[1:])
