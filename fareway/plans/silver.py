"""Jobs over the silver layer, computed from the raw trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import approx, clean, quality, trends
from fareway.schemas import RAW_TRIP_COLUMNS
from fareway.sources.tables import read_table


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trip_records")


def silver(spark: SparkSession, source_dir: str, keep_file_keys: bool = False) -> DataFrame:
    keep = ("file_year", "file_month") if keep_file_keys else ()
    return clean.to_silver(_raw(spark, source_dir), keep=keep)


def cast_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five code columns narrowed to smallint identifiers."""
    return clean.cast_identifiers(_raw(spark, source_dir))


def cast_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup and dropoff as zone-less timestamps."""
    return clean.cast_timestamps(_raw(spark, source_dir))


def cast_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance and the nine money columns rounded to cents as decimal(10,2)."""
    return clean.cast_measures(_raw(spark, source_dir))


def cast_store_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store-and-forward flag as one character of text."""
    return clean.cast_store_flag(_raw(spark, source_dir))


def default_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger count and airport fee with NULL defaulted to zero."""
    return clean.default_nulls(_raw(spark, source_dir))


def clamp_negative_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips with negatives set to zero, next to the untouched total."""
    return clean.clamp_negative_tip(_raw(spark, source_dir))


def flag_passenger_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips flagged for a recorded passenger count."""
    return clean.flag_passenger_known(_raw(spark, source_dir))


def flag_valid_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips flagged for passing every validity rule."""
    return clean.flag_valid_trip(_raw(spark, source_dir))


def flag_outlier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips flagged for extreme distance or fare."""
    return clean.flag_outlier(_raw(spark, source_dir))


def trip_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minute boundaries crossed between pickup and dropoff."""
    return clean.trip_duration(_raw(spark, source_dir))


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed, cleaned and flagged projection of every raw trip."""
    return silver(spark, source_dir)


def gold_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips that are valid and not outliers."""
    return clean.gold_filter(silver(spark, source_dir))


def quality_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean fare and distance per (is_valid_trip, is_outlier) pair."""
    return quality.quality_breakdown(silver(spark, source_dir))


def ordered_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flag breakdown, valid groups first, then non-outliers first."""
    return quality.ordered_breakdown(silver(spark, source_dir))


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of all trips and of each silver quality flag."""
    return quality.quality_summary(silver(spark, source_dir))


def check_min_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest cleaned tip; never negative by the cleaning rule."""
    return quality.check_min_tip(silver(spark, source_dir))


def check_null_airport_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows whose airport fee is still NULL; always 0 by the cleaning rule."""
    return quality.check_null_airport_fee(silver(spark, source_dir))


def valid_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration range and truncated mean of valid trips, outliers included."""
    return quality.valid_duration_stats(silver(spark, source_dir))


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality job: flag totals and cleaning-rule checks in one row."""
    return quality.silver_quality_report(silver(spark, source_dir))


def monthly_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validity and outlier breakdown per file month."""
    return quality.monthly_quality_trend(silver(spark, source_dir, keep_file_keys=True))


def zone_pair_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips and means per pickup-dropoff zone pair."""
    return trends.zone_pair_trips(silver(spark, source_dir))


def zone_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips and means per pickup zone, weekday and hour."""
    return trends.zone_demand_profile(silver(spark, source_dir))


def approx_distinct_zone_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips per file month with the estimated number of distinct pickup-dropoff zone pairs."""
    return approx.approx_distinct_zone_pairs(silver(spark, source_dir, keep_file_keys=True))


def preview_rows(spark: SparkSession, source_dir: str, layer: str = "silver", n: int | None = None) -> DataFrame:
    """Any n rows of a layer: 5 raw rows, or 100 silver or labelled rows."""
    from fareway.operators.profile import preview_rows as take
    from fareway.plans import gold

    if layer == "raw":
        return take(_raw(spark, source_dir).select(*RAW_TRIP_COLUMNS), 5 if n is None else n)
    if layer == "gold":
        return take(gold.gold_trips(spark, source_dir), 100 if n is None else n)
    return take(silver(spark, source_dir), 100 if n is None else n)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what each silver query returns, over
# the input tables registered as views under their names.  The tests compare
# each query with its statement.
# ---------------------------------------------------------------------------


def _cents(column: str) -> str:
    # Round half away from zero on the value's shortest decimal text.
    return f"CAST(CAST({column} AS VARCHAR) AS DECIMAL(10,2))"


def exact_mean6(column: str) -> str:
    """Mean of a decimal(10,2) column rounded half away from zero to six places."""
    s = f"CAST(round(sum({column}) * 100) AS HUGEINT)"
    n = f"count({column})"
    q = (f"(CASE WHEN {s} >= 0 THEN (2 * {s} * 10000 + {n}) // (2 * {n})"
         f" ELSE -((2 * (-{s}) * 10000 + {n}) // (2 * {n})) END)")
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) END)"


SILVER_SELECT_SQL = f"""
  CAST(VendorID AS SMALLINT) AS vendor_id,
  CAST(RatecodeID AS SMALLINT) AS rate_code_id,
  CAST(payment_type AS SMALLINT) AS payment_type_id,
  CAST(PULocationID AS SMALLINT) AS pickup_location_id,
  CAST(DOLocationID AS SMALLINT) AS dropoff_location_id,
  tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime,
  CAST(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS INTEGER) AS trip_duration_mins,
  {_cents('trip_distance')} AS trip_distance_miles,
  COALESCE(CAST(passenger_count AS INTEGER), 0) AS passenger_count,
  rpad(store_and_fwd_flag, 1, ' ') AS store_and_fwd_flag,
  {_cents('fare_amount')} AS fare_amount,
  {_cents('extra')} AS extra,
  {_cents('mta_tax')} AS mta_tax,
  {_cents('CASE WHEN tip_amount < 0 THEN 0 ELSE tip_amount END')} AS tip_amount,
  {_cents('tolls_amount')} AS tolls_amount,
  {_cents('improvement_surcharge')} AS improvement_surcharge,
  {_cents('congestion_surcharge')} AS congestion_surcharge,
  COALESCE({_cents('Airport_fee')}, CAST(0 AS DECIMAL(10,2))) AS airport_fee,
  {_cents('total_amount')} AS total_amount,
  CASE WHEN passenger_count IS NULL THEN 0 ELSE 1 END AS is_passenger_known,
  CASE WHEN trip_distance <= 0 OR fare_amount <= 0 OR total_amount <= 0
         OR tpep_dropoff_datetime <= tpep_pickup_datetime OR year(tpep_pickup_datetime) < 2024
       THEN 0 ELSE 1 END AS is_valid_trip,
  CASE WHEN trip_distance > 100 OR fare_amount > 500 OR fare_amount < 0 THEN 1 ELSE 0 END AS is_outlier
"""

SILVER_TRIPS_SQL = f"SELECT {SILVER_SELECT_SQL} FROM trip_records"
SILVER_WITH_FILE_KEYS_SQL = f"SELECT file_year, file_month, {SILVER_SELECT_SQL} FROM trip_records"
_SILVER = f"WITH silver AS ({SILVER_TRIPS_SQL})"
_SILVER_KEYED = f"WITH silver AS ({SILVER_WITH_FILE_KEYS_SQL})"

CAST_IDENTIFIERS_SQL = f"""{_SILVER}
SELECT vendor_id, rate_code_id, payment_type_id, pickup_location_id, dropoff_location_id FROM silver"""

CAST_TIMESTAMPS_SQL = f"{_SILVER} SELECT pickup_datetime, dropoff_datetime FROM silver"

CAST_MEASURES_SQL = f"""SELECT {_cents('trip_distance')} AS trip_distance_miles, {_cents('fare_amount')} AS fare_amount,
  {_cents('extra')} AS extra, {_cents('mta_tax')} AS mta_tax, {_cents('tip_amount')} AS tip_amount,
  {_cents('tolls_amount')} AS tolls_amount, {_cents('improvement_surcharge')} AS improvement_surcharge,
  {_cents('congestion_surcharge')} AS congestion_surcharge, {_cents('Airport_fee')} AS airport_fee,
  {_cents('total_amount')} AS total_amount
FROM trip_records"""

CAST_STORE_FLAG_SQL = f"{_SILVER} SELECT store_and_fwd_flag FROM silver"
DEFAULT_NULLS_SQL = f"{_SILVER} SELECT passenger_count, airport_fee FROM silver"
CLAMP_NEGATIVE_TIP_SQL = f"{_SILVER} SELECT tip_amount, total_amount FROM silver"
FLAG_PASSENGER_KNOWN_SQL = """SELECT passenger_count,
  CASE WHEN passenger_count IS NULL THEN 0 ELSE 1 END AS is_passenger_known FROM trip_records"""
FLAG_VALID_TRIP_SQL = """SELECT trip_distance, fare_amount, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
  CASE WHEN trip_distance <= 0 OR fare_amount <= 0 OR total_amount <= 0
         OR tpep_dropoff_datetime <= tpep_pickup_datetime OR year(tpep_pickup_datetime) < 2024
       THEN 0 ELSE 1 END AS is_valid_trip
FROM trip_records"""
FLAG_OUTLIER_SQL = """SELECT trip_distance, fare_amount,
  CASE WHEN trip_distance > 100 OR fare_amount > 500 OR fare_amount < 0 THEN 1 ELSE 0 END AS is_outlier
FROM trip_records"""
TRIP_DURATION_SQL = f"{_SILVER} SELECT pickup_datetime, dropoff_datetime, trip_duration_mins FROM silver"
GOLD_FILTER_SQL = f"{_SILVER} SELECT * FROM silver WHERE is_valid_trip = 1 AND is_outlier = 0"

_BREAKDOWN = f"""count(*) AS trip_count, {exact_mean6('fare_amount')} AS avg_fare,
  {exact_mean6('trip_distance_miles')} AS avg_distance"""

QUALITY_BREAKDOWN_SQL = f"""{_SILVER}
SELECT is_valid_trip, is_outlier, {_BREAKDOWN} FROM silver GROUP BY is_valid_trip, is_outlier"""

ORDERED_BREAKDOWN_SQL = QUALITY_BREAKDOWN_SQL + "\nORDER BY is_valid_trip DESC, is_outlier"

_SUMMARY = """count(*) AS total_trips,
  CAST(SUM(CASE WHEN is_valid_trip = 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_trips,
  CAST(SUM(CASE WHEN is_outlier = 1 THEN 1 ELSE 0 END) AS BIGINT) AS outlier_trips,
  CAST(SUM(CASE WHEN is_passenger_known = 0 THEN 1 ELSE 0 END) AS BIGINT) AS unknown_passenger"""

_DURATION = """MIN(CASE WHEN is_valid_trip = 1 THEN trip_duration_mins END) AS min_duration,
  MAX(CASE WHEN is_valid_trip = 1 THEN trip_duration_mins END) AS max_duration,
  CAST(trunc(SUM(CASE WHEN is_valid_trip = 1 THEN trip_duration_mins END)
             / COUNT(CASE WHEN is_valid_trip = 1 THEN trip_duration_mins END)) AS BIGINT) AS avg_duration"""

QUALITY_SUMMARY_SQL = f"{_SILVER} SELECT {_SUMMARY} FROM silver"
CHECK_MIN_TIP_SQL = f"{_SILVER} SELECT MIN(tip_amount) AS min_tip FROM silver"
CHECK_NULL_AIRPORT_FEE_SQL = f"{_SILVER} SELECT COUNT(*) AS null_airport_fees FROM silver WHERE airport_fee IS NULL"
VALID_DURATION_STATS_SQL = f"{_SILVER} SELECT {_DURATION} FROM silver"
SILVER_QUALITY_REPORT_SQL = f"""{_SILVER}
SELECT {_SUMMARY}, MIN(tip_amount) AS min_tip,
  COUNT(CASE WHEN airport_fee IS NULL THEN 1 END) AS null_airport_fees, {_DURATION}
FROM silver"""

MONTHLY_QUALITY_TREND_SQL = f"""{_SILVER_KEYED}
SELECT file_year, file_month, is_valid_trip, is_outlier, {_BREAKDOWN}
FROM silver GROUP BY file_year, file_month, is_valid_trip, is_outlier"""

ZONE_PAIR_TRIPS_SQL = f"""{_SILVER}
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
  {exact_mean6('fare_amount')} AS avg_fare, {exact_mean6('trip_distance_miles')} AS avg_distance,
  avg(trip_duration_mins) AS avg_duration
FROM silver WHERE is_valid_trip = 1 AND is_outlier = 0
GROUP BY pickup_location_id, dropoff_location_id"""

ZONE_DEMAND_PROFILE_SQL = f"""{_SILVER}
SELECT pickup_location_id, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
  count(*) AS trips, CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) AS avg_fare, avg(trip_duration_mins) AS avg_duration
FROM silver WHERE is_valid_trip = 1 AND is_outlier = 0 AND pickup_datetime IS NOT NULL GROUP BY ALL"""
