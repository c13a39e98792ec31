"""The fact table of clean trips: every code names a row of its dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.operators import dimensions as D
from fareway.operators.clean import gold_filter

FACT_COLUMNS = [
    "vendor_id", "rate_code_id", "payment_type_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "trip_duration_mins", "trip_distance_miles", "passenger_count",
    "is_passenger_known", "store_and_fwd_flag", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount",
]
#: Code column: its dimension's "Unknown" member.
UNKNOWN_MEMBERS = {
    "vendor_id": 3, "payment_type_id": 5, "rate_code_id": 99, "pickup_location_id": 264, "dropoff_location_id": 264,
}


def dimension_keys(locations: DataFrame) -> dict[str, DataFrame]:
    """For each code column, the keys of its dimension as column ``member``."""
    spark, places = locations.sparkSession, locations.select(F.col("location_id").alias("member"))
    return {
        "vendor_id": D.dim_vendor(spark).select(F.col("vendor_id").alias("member")),
        "payment_type_id": D.dim_payment_type(spark).select(F.col("payment_type_id").alias("member")),
        "rate_code_id": D.dim_rate_code(spark).select(F.col("rate_code_id").alias("member")),
        "pickup_location_id": places,
        "dropoff_location_id": places,
    }


def fact_trips(silver: DataFrame, locations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean silver trips whose missing and unmatched codes are replaced by the "Unknown" member."""
    trips = gold_filter(silver)
    for code, members in dimension_keys(locations).items():
        known = members.distinct().withColumnRenamed("member", "__member")
        trips = trips.join(known, F.col(code) == F.col("__member"), "left").withColumn(
            code, F.coalesce("__member", F.lit(UNKNOWN_MEMBERS[code])).cast("smallint")).drop("__member")
    return trips.select(*keep, *FACT_COLUMNS)


def unjoinable_codes(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """``code``, ``member`` and ``matches`` of codes in ``facts`` that don't name exactly one dimension row."""
    codes = F.explode(F.array(*[F.struct(F.lit(c).alias("code"), F.col(c).alias("member")) for c in UNKNOWN_MEMBERS]))
    used = facts.select(codes.alias("c")).select("c.*").distinct()
    found = None
    for code, members in dimension_keys(locations).items():
        rows = members.select(F.lit(code).alias("code"), F.col("member").cast("smallint").alias("member"))
        found = rows if found is None else found.union(rows)
    matches = found.groupBy("code", "member").agg(F.count("*").alias("matches"))
    return used.join(matches, ["code", "member"], "left").fillna(0, ["matches"]).where("matches <> 1")
