"""Quality reports over the silver layer.

All reports are single hash aggregates with conditional sums, so each is one
scan of silver plus a tiny shuffle of partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.rules import YEAR_MISMATCH_FLAG_SQL, valid_trip_flag_sql

FLAGS = ["is_valid_trip", "is_outlier"]


def _count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds; 0 over no rows."""
    return F.count_if(cond)


def breakdown_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance_miles").alias("avg_distance"),
    ]


def quality_breakdown(silver: DataFrame) -> DataFrame:
    """Trips and mean fare and distance per (is_valid_trip, is_outlier) pair."""
    return silver.groupBy(*FLAGS).agg(*breakdown_measures())


def ordered_breakdown(silver: DataFrame) -> DataFrame:
    """The breakdown with valid groups first, then non-outliers first."""
    return quality_breakdown(silver).orderBy(F.desc("is_valid_trip"), F.asc("is_outlier"))


def summary_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_trips"),
        _count_where(F.col("is_valid_trip") == 0).alias("invalid_trips"),
        _count_where(F.col("is_outlier") == 1).alias("outlier_trips"),
        _count_where(F.col("is_passenger_known") == 0).alias("unknown_passenger"),
    ]


def quality_summary(silver: DataFrame) -> DataFrame:
    return silver.agg(*summary_measures())


def check_min_tip(silver: DataFrame) -> DataFrame:
    """Smallest cleaned tip; the cleaning rule promises it is never negative."""
    return silver.agg(F.min("tip_amount").alias("min_tip"))


def check_null_airport_fee(silver: DataFrame) -> DataFrame:
    """Silver rows whose airport fee is still NULL; the cleaning rule promises 0."""
    return silver.agg(F.count(F.when(F.col("airport_fee").isNull(), 1)).alias("null_airport_fees"))


def _duration_measures(only_sql: str | None) -> list[Column]:
    d = "trip_duration_mins" if only_sql is None else f"CASE WHEN {only_sql} THEN trip_duration_mins END"
    return [
        F.expr(f"min({d})").alias("min_duration"),
        F.expr(f"max({d})").alias("max_duration"),
        # Integer mean truncated toward zero; NULL when no value remains.
        F.expr(f"CASE WHEN count({d}) > 0 THEN CAST(sum({d}) AS BIGINT) div count({d}) END")
        .alias("avg_duration"),
    ]


def valid_duration_stats(silver: DataFrame) -> DataFrame:
    """Duration range and truncated integer mean of valid trips, outliers included."""
    return silver.agg(*_duration_measures("is_valid_trip = 1"))


def silver_quality_report(silver: DataFrame) -> DataFrame:
    """Flag totals and the three cleaning-rule checks in one pass over silver."""
    return silver.agg(
        *summary_measures(),
        F.min("tip_amount").alias("min_tip"),
        F.count(F.when(F.col("airport_fee").isNull(), 1)).alias("null_airport_fees"),
        *_duration_measures("is_valid_trip = 1"),
    )


def monthly_quality_trend(silver_with_keys: DataFrame) -> DataFrame:
    """The flag breakdown per file month."""
    return silver_with_keys.groupBy("file_year", "file_month", *FLAGS).agg(*breakdown_measures())


def file_year_mismatch_by_month(raw: DataFrame) -> DataFrame:
    """Per file month: rows, rows whose pickup year differs from the file's, and those still valid."""
    mismatch = F.expr(YEAR_MISMATCH_FLAG_SQL) == 1
    valid = F.expr(valid_trip_flag_sql()) == 1
    return raw.groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_where(mismatch).alias("mismatched"),
        _count_where(mismatch & valid).alias("mismatched_valid"),
    )
