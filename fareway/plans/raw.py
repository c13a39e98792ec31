"""Jobs over the raw (bronze) trip table: profiles, previews and the file-year check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import approx, changes, clean, duplicates, profile, quality
from fareway.plans.silver import SILVER_SELECT_SQL
from fareway.schemas import RAW_TRIP_COLUMNS
from fareway.sources.tables import read_table


def raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trip_records")


def profile_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip rows."""
    return profile.profile_row_count(raw_trips(spark, source_dir))


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of ten raw columns with the row count."""
    return profile.profile_nulls(raw_trips(spark, source_dir))


def profile_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking each of six overlapping data rules."""
    return profile.profile_rule_violations(raw_trips(spark, source_dir))


def profile_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup time range and min, max and mean of raw fare and distance."""
    return profile.profile_ranges(raw_trips(spark, source_dir))


def bronze_month_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile job: every measure of the raw profile for each file month, in one pass."""
    return profile.full_profile(raw_trips(spark, source_dir), by=("file_year", "file_month"))


def repeated_trips_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records sent more than once, per file month, and the clean revenue they count again."""
    return duplicates.repeated_trips_by_month(raw_trips(spark, source_dir))


def profile_shift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's raw values have moved from the month whose profile set the cleaning rules."""
    return changes.profile_shift(raw_trips(spark, source_dir))


def flag_file_year_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips flagged when the pickup year differs from the file's year."""
    return clean.flag_file_year_mismatch(raw_trips(spark, source_dir))


def file_year_mismatch_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file month, trips whose pickup year differs from the file's year and how many stay valid."""
    return quality.file_year_mismatch_by_month(raw_trips(spark, source_dir))


def approx_top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zones holding at least 5% of all raw trips, with their trip counts."""
    return approx.approx_top_pickup_zones(raw_trips(spark, source_dir))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the raw-layer queries.
# ---------------------------------------------------------------------------

FLAG_FILE_YEAR_MISMATCH_SQL = """SELECT file_year, file_month, tpep_pickup_datetime,
  CASE WHEN year(tpep_pickup_datetime) <> CAST(file_year AS INTEGER) THEN 1 ELSE 0 END AS is_year_mismatch
FROM trip_records"""

FILE_YEAR_MISMATCH_BY_MONTH_SQL = """WITH f AS (
  SELECT file_year, file_month,
    CASE WHEN year(tpep_pickup_datetime) <> CAST(file_year AS INTEGER) THEN 1 ELSE 0 END AS mis,
    CASE WHEN trip_distance <= 0 OR fare_amount <= 0 OR total_amount <= 0
           OR tpep_dropoff_datetime <= tpep_pickup_datetime OR year(tpep_pickup_datetime) < 2024
         THEN 0 ELSE 1 END AS valid
  FROM trip_records)
SELECT file_year, file_month, count(*) AS trips, CAST(SUM(mis) AS BIGINT) AS mismatched,
  CAST(SUM(CASE WHEN mis = 1 AND valid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS mismatched_valid
FROM f GROUP BY file_year, file_month"""

REPEATED_TRIPS_BY_MONTH_SQL = f"""WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(RAW_TRIP_COLUMNS)} ORDER BY file_year, file_month) AS copy,
    row_number() OVER (PARTITION BY {", ".join(RAW_TRIP_COLUMNS)}, file_year, file_month) AS copy_in_month
  FROM (SELECT * REPLACE ({", ".join(f"{c} + 0.0 AS {c}" for c in ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"))}) FROM trip_records)
), marked AS (
  SELECT file_year, file_month, copy, copy_in_month,
    min(copy) OVER (PARTITION BY {", ".join(RAW_TRIP_COLUMNS)}, file_year, file_month) AS first_copy,
    {SILVER_SELECT_SQL} FROM numbered
)
SELECT file_year, file_month, count(*) AS trips, count(*) FILTER (copy = 1) AS new_records,
  count(*) FILTER (copy_in_month = 1 AND first_copy > 1) AS repeated_earlier,
  count(*) FILTER (copy_in_month > 1) AS repeated_within,
  CAST(COALESCE(sum(total_amount) FILTER (copy > 1 AND is_valid_trip = 1 AND is_outlier = 0), 0) AS DECIMAL(20,2)) AS overcounted_revenue
FROM marked GROUP BY file_year, file_month"""

PROFILE_SHIFT_REPORT_SQL = f"""WITH cells AS ({" UNION ALL ".join(
    f"SELECT file_year, file_month, '{c}' AS column_name, CAST({c} AS DOUBLE) + 0.0 AS v FROM trip_records" for c in changes.RULED_COLUMNS)}),
totals AS (SELECT file_year, file_month, column_name, count(*) AS trips, count(v) AS filled FROM cells GROUP BY ALL),
base AS (SELECT column_name, v, count(*) AS n FROM cells WHERE file_year = '2024' AND file_month = '01' AND v IS NOT NULL GROUP BY ALL),
points AS (
  SELECT file_year, file_month, column_name, v, count(*) AS n, 0 AS base_n FROM cells WHERE v IS NOT NULL GROUP BY ALL
  UNION ALL SELECT file_year, file_month, column_name, v, 0, n FROM totals JOIN base USING (column_name)),
running AS (
  SELECT file_year, file_month, column_name,
    sum(n) OVER w / sum(n) OVER m AS share, sum(base_n) OVER w / sum(base_n) OVER m AS base_share
  FROM points WINDOW m AS (PARTITION BY file_year, file_month, column_name), w AS (m ORDER BY v RANGE UNBOUNDED PRECEDING))
SELECT file_year, file_month, column_name, (trips - filled) / trips AS null_share,
  (SELECT max(abs(share - base_share)) FROM running r WHERE r.file_year = t.file_year AND r.file_month = t.file_month
     AND r.column_name = t.column_name) AS value_shift
FROM totals t"""
