"""Profiles of the raw layer: row counts, NULL counts, rule violations and value ranges.

Each profile is one hash aggregate: every task folds its rows into one partial
row per group, so only a handful of rows cross the shuffle whatever the input
size, and a hot group costs nothing extra.  ``by`` groups the same measures, for
example per file month, so all months are profiled in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.rules import PROFILE_RULES, null_count, rule_count

# Output column -> raw column whose NULLs it counts.
NULL_COLUMNS = {
    "null_vendor": "VendorID",
    "null_passengers": "passenger_count",
    "null_distance": "trip_distance",
    "null_pickup_loc": "PULocationID",
    "null_dropoff_loc": "DOLocationID",
    "null_fare": "fare_amount",
    "null_tip": "tip_amount",
    "null_total": "total_amount",
    "null_payment": "payment_type",
    "null_airport_fee": "Airport_fee",
}


def _aggregate(raw: DataFrame, by: Sequence[str], measures: list[Column]) -> DataFrame:
    if by:
        return raw.groupBy(*by).agg(*measures)
    return raw.agg(*measures)


def _total_rows() -> Column:
    return F.count(F.lit(1)).alias("total_rows")


def null_measures() -> list[Column]:
    return [null_count(src).alias(name) for name, src in NULL_COLUMNS.items()]


def rule_measures() -> list[Column]:
    return [rule_count(rule).alias(name) for name, rule in PROFILE_RULES.items()]


def range_measures() -> list[Column]:
    return [
        F.min("tpep_pickup_datetime").alias("earliest_trip"),
        F.max("tpep_pickup_datetime").alias("latest_trip"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
        F.avg("fare_amount").alias("avg_fare"),
        F.min("trip_distance").alias("min_distance"),
        F.max("trip_distance").alias("max_distance"),
        F.avg("trip_distance").alias("avg_distance"),
    ]


def profile_row_count(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _aggregate(raw, by, [F.count(F.lit(1)).alias("row_count")])


def profile_nulls(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _aggregate(raw, by, [_total_rows(), *null_measures()])


def profile_rule_violations(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _aggregate(raw, by, [_total_rows(), *rule_measures()])


def profile_ranges(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _aggregate(raw, by, range_measures())


def full_profile(raw: DataFrame, by: Sequence[str] = ("file_year", "file_month")) -> DataFrame:
    """Row count, NULL counts, rule violations and ranges in one pass over the raw rows."""
    return _aggregate(raw, by, [_total_rows(), *null_measures(), *rule_measures(), *range_measures()])


def preview_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows for a quick look; which rows is not defined."""
    return df.limit(n)
