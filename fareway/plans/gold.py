"""Jobs over the gold layer: dimensions, labelled trips and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import approx, dimensions, star, trends, windows
from fareway.plans.silver import silver
from fareway.sources.tables import read_table


def locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_location(read_table(spark, source_dir, "zone_lookup"))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension: the zone lookup cast and renamed."""
    return locations(spark, source_dir)


def dimension_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dimension's row count next to its expected count."""
    return dimensions.dimension_counts(spark, locations(spark, source_dir))


def first_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten locations with the lowest ids, in id order."""
    return dimensions.first_locations(locations(spark, source_dir))


def join_code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver trip with vendor, payment and rate labels."""
    return star.join_code_labels(silver(spark, source_dir), spark)


def join_zone_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver trip with pickup and dropoff zone and borough."""
    return star.join_zone_roles(silver(spark, source_dir), locations(spark, source_dir))


def gold_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips with vendor, payment, rate and zone labels in place of codes."""
    return star.gold_trips(silver(spark, source_dir), spark, locations(spark, source_dir))


def _gold(spark: SparkSession, source_dir: str, labels: tuple[str, ...]) -> DataFrame:
    return star.gold_trips(silver(spark, source_dir), spark, locations(spark, source_dir), labels=labels)


def gold_label_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, share, mean fare and mean duration of clean trips per borough, payment, vendor and rate label."""
    return trends.gold_label_mix(silver(spark, source_dir), locations(spark, source_dir))


def top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten pickup zones with the most clean trips, with names."""
    return trends.top_pickup_zones(silver(spark, source_dir), locations(spark, source_dir))


def monthly_gold_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips, revenue and mean fare, tip and duration per calendar month of pickup."""
    return trends.monthly_gold_trend(_gold(spark, source_dir, ()))


def daily_window_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips and revenue per daily 06:00 pickup window."""
    from fareway.operators.clean import gold_filter

    return windows.daily_window_trip_counts(gold_filter(silver(spark, source_dir)))


def borough_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips, revenue and mean fare between pickup and dropoff boroughs per month."""
    return trends.borough_flows(_gold(spark, source_dir, ("pickup_borough", "dropoff_borough")))


def unmatched_codes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips per code value that no dimension knows."""
    return trends.unmatched_codes_report(silver(spark, source_dir), spark, locations(spark, source_dir))


def approx_fare_quantiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of fare and duration of clean trips per pickup borough."""
    return approx.approx_fare_quantiles_by_borough(_gold(spark, source_dir, ("pickup_borough",)))
