"""Silver layer: a typed, cleaned and flagged projection of raw trips.

Silver keeps every raw row.  Bad rows are flagged, never dropped: ``is_valid_trip``
and ``is_outlier`` read the raw, unrounded values, and ``is_passenger_known``
reads the raw passenger count before it is defaulted.  The whole projection is one
``select`` of built-in expressions, so it fuses into the scan's codegen stage and
never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.functions import casts, clock, rules
from fareway.functions.sqltext import ident
from fareway.schemas import SILVER_COLUMNS


def silver_expressions(
    min_year: int = rules.MIN_PICKUP_YEAR,
    max_distance: float = rules.MAX_DISTANCE_MILES,
    max_fare: float = rules.MAX_FARE,
) -> dict[str, str]:
    """Silver column name -> SQL expression over the raw columns, in silver order."""
    exprs = {
        "vendor_id": casts.code("VendorID"),
        "rate_code_id": casts.code("RatecodeID"),
        "payment_type_id": casts.code("payment_type"),
        "pickup_location_id": casts.code("PULocationID"),
        "dropoff_location_id": casts.code("DOLocationID"),
        "pickup_datetime": casts.wall_clock("tpep_pickup_datetime"),
        "dropoff_datetime": casts.wall_clock("tpep_dropoff_datetime"),
        "trip_duration_mins": clock.minute_boundaries("tpep_pickup_datetime", "tpep_dropoff_datetime"),
        "trip_distance_miles": casts.money("trip_distance"),
        "passenger_count": casts.int_or_zero("passenger_count"),
        "store_and_fwd_flag": casts.one_char("store_and_fwd_flag"),
        "fare_amount": casts.money("fare_amount"),
        "extra": casts.money("extra"),
        "mta_tax": casts.money("mta_tax"),
        "tip_amount": casts.money_clamped_at_zero("tip_amount"),
        "tolls_amount": casts.money("tolls_amount"),
        "improvement_surcharge": casts.money("improvement_surcharge"),
        "congestion_surcharge": casts.money("congestion_surcharge"),
        "airport_fee": casts.money_or_zero("Airport_fee"),
        "total_amount": casts.money("total_amount"),
        "is_passenger_known": rules.PASSENGER_KNOWN_FLAG_SQL,
        "is_valid_trip": rules.valid_trip_flag_sql(min_year),
        "is_outlier": rules.outlier_flag_sql(max_distance, max_fare),
    }
    assert list(exprs) == SILVER_COLUMNS
    return exprs


def silver_select_list(keep: tuple[str, ...] = (), **thresholds) -> list[str]:
    """``SELECT`` items that turn raw columns into silver, after the ``keep`` columns."""
    items = [ident(k) for k in keep]
    items += [f"{sql} AS {name}" for name, sql in silver_expressions(**thresholds).items()]
    return items


def _project(raw: DataFrame, names: list[str], keep: tuple[str, ...] = (), **thresholds) -> DataFrame:
    exprs = silver_expressions(**thresholds)
    return raw.selectExpr(*[ident(k) for k in keep], *[f"{exprs[n]} AS {n}" for n in names])


def to_silver(raw: DataFrame, keep: tuple[str, ...] = (), **thresholds) -> DataFrame:
    """All 23 silver columns, after any ``keep`` columns passed through unchanged."""
    return raw.selectExpr(*silver_select_list(keep, **thresholds))


def cast_identifiers(raw: DataFrame) -> DataFrame:
    return _project(raw, ["vendor_id", "rate_code_id", "payment_type_id",
                          "pickup_location_id", "dropoff_location_id"])


def cast_timestamps(raw: DataFrame) -> DataFrame:
    return _project(raw, ["pickup_datetime", "dropoff_datetime"])


MEASURE_COLUMNS = {
    "trip_distance_miles": "trip_distance",
    "fare_amount": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
    "congestion_surcharge": "congestion_surcharge",
    "airport_fee": "Airport_fee",
    "total_amount": "total_amount",
}


def cast_measures(raw: DataFrame) -> DataFrame:
    """Distance and the nine money columns rounded to cents; no default, no clamping."""
    return raw.selectExpr(*[f"{casts.money(src)} AS {name}" for name, src in MEASURE_COLUMNS.items()])


def cast_store_flag(raw: DataFrame) -> DataFrame:
    return _project(raw, ["store_and_fwd_flag"])


def default_nulls(raw: DataFrame) -> DataFrame:
    return _project(raw, ["passenger_count", "airport_fee"])


def clamp_negative_tip(raw: DataFrame) -> DataFrame:
    return _project(raw, ["tip_amount", "total_amount"])


def trip_duration(raw: DataFrame) -> DataFrame:
    return _project(raw, ["pickup_datetime", "dropoff_datetime", "trip_duration_mins"])


def flag_passenger_known(raw: DataFrame) -> DataFrame:
    return raw.selectExpr("passenger_count", f"{rules.PASSENGER_KNOWN_FLAG_SQL} AS is_passenger_known")


def flag_valid_trip(raw: DataFrame, min_year: int = rules.MIN_PICKUP_YEAR) -> DataFrame:
    return raw.selectExpr(
        "trip_distance", "fare_amount", "total_amount", "tpep_pickup_datetime",
        "tpep_dropoff_datetime", f"{rules.valid_trip_flag_sql(min_year)} AS is_valid_trip",
    )


def flag_outlier(
    raw: DataFrame,
    max_distance: float = rules.MAX_DISTANCE_MILES,
    max_fare: float = rules.MAX_FARE,
) -> DataFrame:
    return raw.selectExpr(
        "trip_distance", "fare_amount", f"{rules.outlier_flag_sql(max_distance, max_fare)} AS is_outlier"
    )


def flag_file_year_mismatch(raw: DataFrame) -> DataFrame:
    """1 when the pickup's calendar year differs from the file's year; a NULL pickup gives 0.

    Separate from ``is_valid_trip``, which it does not change.
    """
    return raw.selectExpr(
        "file_year", "file_month", "tpep_pickup_datetime",
        f"{rules.YEAR_MISMATCH_FLAG_SQL} AS is_year_mismatch",
    )


def gold_filter(silver: DataFrame) -> DataFrame:
    """Clean trips: valid and not outliers."""
    return silver.where((F.col("is_valid_trip") == 1) & (F.col("is_outlier") == 0))
