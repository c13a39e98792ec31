"""Daily load windows: 24 hours starting 06:00 UTC, keyed by the window start's date.

A time belongs to the window starting at the latest 06:00 at or before it, so
1 February 05:59 belongs to 31 January.  The arithmetic is zone-free
``timestamp_ntz`` math, so the session time zone never shifts a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.clock import DAILY_WINDOW_OFFSET_HOURS, daily_window_start
from fareway.operators.runlog import loaded_months


def window_keys(window_start: str = "window_start") -> list:
    """Zero-padded year, month and day of the window start, read without any zone."""
    ws = F.col(window_start)
    return [
        F.lpad(F.year(ws).cast("string"), 4, "0").alias("p_year"),
        F.lpad(F.month(ws).cast("string"), 2, "0").alias("p_month"),
        F.lpad(F.dayofmonth(ws).cast("string"), 2, "0").alias("p_day"),
    ]


def assign_daily_windows(df: DataFrame, ts: str, offset_hours: int = DAILY_WINDOW_OFFSET_HOURS) -> DataFrame:
    """Add window_start, window_end and the zero-padded p_year, p_month, p_day of the window start.

    Rows whose time is NULL are dropped: they belong to no window.
    """
    with_start = df.where(F.col(ts).isNotNull()).withColumn(
        "window_start", F.expr(daily_window_start(ts, offset_hours)))
    return with_start.select(
        "*", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"), *window_keys())


def tumbling_load_windows(requests: DataFrame) -> DataFrame:
    """Each load request's daily window and the load keys derived from its start."""
    return assign_daily_windows(requests.select("request_id", "requested_at"), "requested_at").select(
        "request_id", "requested_at", "window_start", "window_end", "p_year", "p_month", "p_day")


def finished_windows(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every 24-hour window starting at or after ``start`` and ending at or before ``end``."""
    n = max(0, int((end - start) // dt.timedelta(days=1)))
    first = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    # One row per window index; spark.range spreads the rows over tasks.
    return spark.range(n).select(
        (first + F.make_dt_interval(F.col("id").cast("int"))).alias("window_start")
    ).select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"))


def catchup_windows(spark: SparkSession, start: dt.datetime, end: dt.datetime, run_log: DataFrame) -> DataFrame:
    """Finished windows between ``start`` and ``end``, with whether each window's month is loaded."""
    windows = finished_windows(spark, start, end).select("window_start", "window_end", *window_keys())
    hits = loaded_months(run_log).select(
        F.col("year").alias("p_year"), F.col("month").alias("p_month"), F.lit(True).alias("__hit"))
    return windows.join(hits, ["p_year", "p_month"], "left").select(
        "window_start", "window_end", "p_year", "p_month", "p_day",
        F.coalesce(F.col("__hit"), F.lit(False)).alias("is_loaded"))


def daily_window_trip_counts(gold: DataFrame) -> DataFrame:
    """Clean trips and revenue per daily 06:00 window of the pickup time."""
    w = assign_daily_windows(gold.select("pickup_datetime", "total_amount"), "pickup_datetime")
    return w.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
    )
