"""Reports over clean (gold) trips: label mix, zone pairs, top zones, monthly trend, code gaps.

Multi-dimension reports explode each trip into one (dimension, value) row per
dimension inside the scan stage and aggregate once, so the trips are read once
and only partial aggregates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.operators import dimensions as D
from fareway.operators.clean import gold_filter
from fareway.operators.star import add_labels

LABEL_DIMENSIONS = ["pickup_borough", "payment_description", "vendor_name", "rate_description"]


def _unpivot(df: DataFrame, names: list[str], name_col: str, value_col: str, value_type: str,
             carry: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).cast(value_type).alias(value_col))
                      for n in names])
    return df.select(F.explode(pairs).alias("__p"), *carry).select(
        f"__p.{name_col}", f"__p.{value_col}", *carry)


def gold_label_mix(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips, share of all clean trips, mean fare and mean duration per (dimension, label).

    Trips are summed by their four codes first; only those few sums are labelled and split by dimension.
    """
    codes = ["pickup_location_id", "payment_type_id", "vendor_id", "rate_code_id"]
    sums = ["trips", "fares", "fare_trips", "minutes", "timed_trips"]
    by_code = gold_filter(silver).groupBy(*codes).agg(
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("fares"), F.count("fare_amount").alias("fare_trips"),
        F.sum("trip_duration_mins").alias("minutes"), F.count("trip_duration_mins").alias("timed_trips"),
    )
    labelled = add_labels(by_code, silver.sparkSession, locations, tuple(LABEL_DIMENSIONS))
    rows = _unpivot(labelled, LABEL_DIMENSIONS, "dimension", "label", "string", sums)
    agg = rows.groupBy("dimension", "label").agg(*[F.sum(name).alias(name) for name in sums])
    # Each dimension's labels partition all clean trips, so the per-dimension
    # total over this small result is the gold row count.
    total = F.sum("trips").over(Window.partitionBy("dimension"))
    fare = F.try_divide(F.col("fares"), F.col("fare_trips").cast("decimal(20,0)")).cast("decimal(14,6)")
    return agg.select("dimension", "label", "trips", (F.col("trips") / total).alias("share"), fare.alias("avg_fare"),
                      F.try_divide(F.col("minutes"), F.col("timed_trips")).alias("avg_duration"))


def zone_pair_trips(silver: DataFrame) -> DataFrame:
    """Clean trip counts and means per (pickup, dropoff) zone pair; NULL ids are their own groups."""
    return gold_filter(silver).groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance_miles").alias("avg_distance"),
        F.avg("trip_duration_mins").alias("avg_duration"),
    )


def zone_demand_profile(silver: DataFrame) -> DataFrame:
    """Clean trips, mean fare and mean duration per pickup zone, weekday (Monday is 1) and hour.

    Trips without a pickup time have no hour and are left out; a NULL zone is its own group.
    """
    return gold_filter(silver).where(F.col("pickup_datetime").isNotNull()).groupBy(
        "pickup_location_id",
        (F.weekday("pickup_datetime") + 1).alias("weekday"),
        F.hour("pickup_datetime").alias("hour"),
    ).agg(
        F.count("*").alias("trips"),
        F.try_divide(F.sum("fare_amount").cast("double"), F.count("fare_amount")).alias("avg_fare"),
        F.avg("trip_duration_mins").alias("avg_duration"),
    )


def top_pickup_zones(silver: DataFrame, locations: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with the most clean trips (ties by id), with names."""
    counts = (gold_filter(silver).where(F.col("pickup_location_id").isNotNull())
              .groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips")))
    top = counts.orderBy(F.desc("trips"), F.asc("pickup_location_id")).limit(n)
    # The window runs over at most n rows.
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("pickup_location_id"))).alias("rank"),
        F.col("pickup_location_id").alias("location_id"), "trips")
    names = locations.select(F.col("location_id").alias("__id"), "zone_name", "borough")
    return (ranked.join(names, ranked["location_id"] == names["__id"], "left")
            .select("rank", "location_id", "zone_name", "borough", "trips"))


def monthly_gold_trend(gold: DataFrame) -> DataFrame:
    """Clean trips, revenue, mean fare, tip and duration per calendar month of pickup."""
    return gold.groupBy(F.year("pickup_datetime").alias("pickup_year"),
                        F.month("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("trip_duration_mins").alias("avg_duration"),
    )


CODE_COLUMNS = ["vendor_id", "payment_type_id", "rate_code_id", "pickup_location_id", "dropoff_location_id"]


def known_codes(spark: SparkSession, locations: DataFrame) -> DataFrame:
    """(code_column, code_value) for every code that has a dimension row."""
    def keyed(name: str, df: DataFrame, key: str) -> DataFrame:
        return df.select(F.lit(name).alias("code_column"), F.col(key).cast("int").alias("code_value"))

    loc = locations.select("location_id")
    return (keyed("vendor_id", D.dim_vendor(spark), "vendor_id")
            .unionByName(keyed("payment_type_id", D.dim_payment_type(spark), "payment_type_id"))
            .unionByName(keyed("rate_code_id", D.dim_rate_code(spark), "rate_code_id"))
            .unionByName(keyed("pickup_location_id", loc, "location_id"))
            .unionByName(keyed("dropoff_location_id", loc, "location_id")))


def unmatched_codes_report(silver: DataFrame, spark: SparkSession, locations: DataFrame) -> DataFrame:
    """Silver trips per code value (NULL included) that matches no dimension row."""
    codes = _unpivot(silver, CODE_COLUMNS, "code_column", "code_value", "int", [])
    counts = codes.groupBy("code_column", "code_value").agg(F.count(F.lit(1)).alias("trips"))
    known = known_codes(spark, locations)
    # A NULL code equals nothing, so the anti join keeps it.
    return counts.join(known, ["code_column", "code_value"], "left_anti")


def borough_flows(gold: DataFrame) -> DataFrame:
    """Clean trips, revenue and mean fare between pickup and dropoff boroughs per calendar month."""
    return gold.groupBy(F.year("pickup_datetime").alias("pickup_year"),
                        F.month("pickup_datetime").alias("pickup_month"),
                        "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"),
    )
