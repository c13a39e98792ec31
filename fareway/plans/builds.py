"""Layer build jobs: write the silver, gold and dimension tables.

Each job writes Parquet partitioned by the file's year and month with dynamic
partition overwrite, so rebuilding a month replaces only that month.  The
returned DataFrame reads the written files back, so it is exactly the table's
rows and rereading it never recomputes the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators import clean, dimensions, facts, star, summary
from fareway.plans.silver import SILVER_WITH_FILE_KEYS_SQL
from fareway.schemas import ZONE_CSV_SCHEMA
from fareway.session import new_work_dir
from fareway.sources.month_tables import read_months, write_months
from fareway.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

def publish_table_view(spark: SparkSession, name: str, target: str, like: DataFrame) -> None:
    """Name a table written by file month as a SQL view.

    The view reads the folder itself, so its file listing is taken on every
    query and rewritten or added months are seen.  Partition values are read
    back as zero-padded text.
    """
    schema, _, _ = name.rpartition(".")
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    cols = []
    for c in like.columns:
        if c == "file_year":
            cols.append("lpad(CAST(file_year AS STRING), 4, '0') AS file_year")
        elif c == "file_month":
            cols.append("lpad(CAST(file_month AS STRING), 2, '0') AS file_month")
        else:
            cols.append(f"`{c}`")
    if "`" in target:
        raise ValueError(f"path may not contain a backtick: {target!r}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(cols)} FROM parquet.`{target.rstrip('/')}`")


def silver_trips_build(spark: SparkSession, source_dir: str, target: str | None = None,
                       view_name: str | None = "silver.trips") -> DataFrame:
    """Silver job: typed, flagged projection of every raw row, partitioned by file month."""
    target = target or new_work_dir(spark, "silver_trips")
    silver = clean.to_silver(read_table(spark, source_dir, "trip_records"), keep=("file_year", "file_month"))
    write_months(silver, target)
    if view_name:
        publish_table_view(spark, view_name, target, silver)
    return read_months(spark, target, silver)


def gold_trips_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Gold job: clean trips with labels, partitioned by file month; missing labels keep the trip."""
    target = target or new_work_dir(spark, "gold_trips")
    silver = clean.to_silver(read_table(spark, source_dir, "trip_records"), keep=("file_year", "file_month"))
    locations = dimensions.dim_location(read_table(spark, source_dir, "zone_lookup"))
    gold = star.gold_trips(silver, spark, locations, keep=("file_year", "file_month"))
    write_months(gold, target)
    return read_months(spark, target, gold)


def fact_trips_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Star schema job: clean trips by file month, whose every code names exactly one dimension row.

    The written table is checked against the dimensions; a code that would lose or double a trip is an error.
    """
    target = target or new_work_dir(spark, "fact_trips")
    silver = clean.to_silver(read_table(spark, source_dir, "trip_records"), keep=("file_year", "file_month"))
    locations = dimensions.dim_location(read_table(spark, source_dir, "zone_lookup"))
    trips = facts.fact_trips(silver, locations, keep=("file_year", "file_month"))
    write_months(trips, target)
    written = read_months(spark, target, trips)
    if wrong := facts.unjoinable_codes(written, locations).take(10):
        raise ValueError(f"codes without exactly one dimension row: {wrong}")
    return written


def dashboard_summary_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Gold job: write the additive daily summary of clean trips that dashboards draw on."""
    target = target or new_work_dir(spark, "dashboard_summary")
    silver = clean.to_silver(read_table(spark, source_dir, "trip_records"))
    summary.daily_summary(silver, dimensions.dim_location(read_table(spark, source_dir, "zone_lookup"))).write.mode(
        "overwrite").parquet(target)
    return spark.read.parquet(target)


def read_zone_input(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone input with its declared columns; a differing file schema is an error."""
    found = spark.read.parquet(path).schema
    declared = [(f.name, f.dataType) for f in ZONE_CSV_SCHEMA.fields]
    actual = [(f.name, f.dataType) for f in found.fields]
    if actual != declared:
        raise ValueError(f"zone input {path} has columns {actual}, expected {declared}")
    return spark.read.schema(ZONE_CSV_SCHEMA).parquet(path)


def dimension_tables_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Dimension job: write the four dimensions, then report each one's size against its expected size."""
    target = (target or new_work_dir(spark, "dimensions")).rstrip("/")
    zones = read_zone_input(spark, table_path(source_dir, "zone_lookup"))
    dims = {
        "vendor": dimensions.dim_vendor(spark),
        "payment_type": dimensions.dim_payment_type(spark),
        "rate_code": dimensions.dim_rate_code(spark),
        "location": dimensions.dim_location(zones),
    }
    for name, df in dims.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{target}/dim_{name}")
    counts = dimensions.count_dimensions({name: spark.read.parquet(f"{target}/dim_{name}") for name in dims})
    for row in counts.where(F.col("row_count") != F.col("expected")).collect():
        log.warning("dimension %s has %s rows, expected %s", row.dimension, row.row_count, row.expected)
    return counts


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the build jobs' returned rows.
# ---------------------------------------------------------------------------

SILVER_TRIPS_BUILD_SQL = SILVER_WITH_FILE_KEYS_SQL

FACT_TRIPS_BUILD_SQL = f"""WITH silver AS ({SILVER_WITH_FILE_KEYS_SQL})
SELECT file_year, file_month,
  CASE WHEN vendor_id IN (1, 2, 3) THEN vendor_id ELSE 3 END AS vendor_id,
  CASE WHEN rate_code_id IN (1, 2, 3, 4, 5, 6, 99) THEN rate_code_id ELSE 99 END AS rate_code_id,
  CASE WHEN payment_type_id BETWEEN 1 AND 6 THEN payment_type_id ELSE 5 END AS payment_type_id,
  COALESCE((SELECT LocationID FROM zone_lookup WHERE LocationID = pickup_location_id), 264) AS pickup_location_id,
  COALESCE((SELECT LocationID FROM zone_lookup WHERE LocationID = dropoff_location_id), 264) AS dropoff_location_id,
  {", ".join(facts.FACT_COLUMNS[5:])}
FROM silver WHERE is_valid_trip = 1 AND is_outlier = 0"""
