"""Approximate summaries with bounded memory per task.

* distinct zone pairs: HyperLogLog++ (``approx_count_distinct``);
* fare and duration quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter pickup zones: a frequent-items pass keeps at most 1/support
  counters per task and returns a candidate superset, then one exact counting
  pass over the candidates gives their true counts and the row total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.operators.clean import gold_filter

PAIR_RSD = 0.01
# Rank error at most 1/2000 of the group: well inside a 1% tolerance, and cheaper to merge.
QUANTILE_ACCURACY = 2_000


def approx_distinct_zone_pairs(silver_with_keys: DataFrame, rsd: float = PAIR_RSD) -> DataFrame:
    """Per file month: clean trips (exact) and the estimated number of distinct zone pairs."""
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    pair = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))
    return gold_filter(silver_with_keys).groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair, rsd).alias("zone_pairs"),
    )


def approx_fare_quantiles_by_borough(gold: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of fare and duration of clean trips per pickup borough."""
    q = [0.5, 0.9]
    agg = gold.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", q, accuracy).alias("__fare"),
        F.percentile_approx("trip_duration_mins", q, accuracy).alias("__dur"),
    )
    return agg.select(
        "pickup_borough", "trips",
        F.col("__fare")[0].cast("decimal(10,2)").alias("fare_p50"),
        F.col("__fare")[1].cast("decimal(10,2)").alias("fare_p90"),
        F.col("__dur")[0].cast("int").alias("duration_p50"),
        F.col("__dur")[1].cast("int").alias("duration_p90"),
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.05, slack: float = 0.01,
                  count_name: str = "est_trips") -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with their counts.

    The frequent-items pass uses support ``share - slack``, so every value at or
    above ``share`` is a candidate; the candidate list holds at most
    1/(share - slack) values, which is all that reaches the driver.
    """
    support = share - slack
    found = df.stat.freqItems([column], support).collect()[0][0] or []
    candidates = [c for c in found if c is not None]
    total = F.count(F.lit(1)).alias("__n")
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{column} {dict(df.dtypes)[column]}, {count_name} bigint")
    counts = [F.count(F.when(F.col(column) == F.lit(c), 1)).alias(f"__c{i}") for i, c in enumerate(candidates)]
    one_row = df.agg(total, *counts)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).cast(dict(df.dtypes)[column]).alias(column), F.col(f"__c{i}").alias(count_name))
        for i, c in enumerate(candidates)]))
    rows = one_row.select("__n", stack.alias("__h")).select("__n", f"__h.{column}", f"__h.{count_name}")
    return rows.where(F.col(count_name) >= F.col("__n") * F.lit(share)).select(column, count_name)


def approx_top_pickup_zones(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Pickup zones holding at least ``share`` of all raw trips."""
    return heavy_hitters(raw.select("PULocationID"), "PULocationID", share)
