"""Summaries of clean trips whose measures add up over any of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.operators.clean import gold_filter
from fareway.operators.star import add_labels

LABELS = ("pickup_borough", "dropoff_borough", "payment_description", "vendor_name", "rate_description")
CODES = ("pickup_location_id", "dropoff_location_id", "payment_type_id", "vendor_id", "rate_code_id")
MEASURES = {
    "revenue": "total_amount", "fares": "fare_amount", "tips": "tip_amount",
    "miles": "trip_distance_miles", "minutes": "trip_duration_mins",
}


def daily_summary(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips, money, miles and minutes per pickup date and labels; missing values count as 0.

    Trips are summed by their codes first, so only those sums are labelled.
    """
    day = F.col("pickup_datetime").cast("date").alias("pickup_date")
    sums = [F.coalesce(F.sum(source), F.lit(0)).alias(name) for name, source in MEASURES.items()]
    by_code = gold_filter(silver).groupBy(day, *CODES).agg(F.count("*").alias("trips"), *sums)
    labelled = add_labels(by_code, silver.sparkSession, locations, LABELS)
    totals = labelled.groupBy("pickup_date", *LABELS).agg(*[F.sum(name).alias(name) for name in ("trips", *MEASURES)])
    money = [F.col(name).cast("decimal(20,2)").alias(name) for name in ("revenue", "fares", "tips", "miles")]
    return totals.select("pickup_date", *LABELS, "trips", *money, "minutes")
