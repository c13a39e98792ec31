"""Data rules over raw trip values.

Each rule is a SQL predicate on the raw, unrounded columns, so the profile of the
raw layer and the silver flags share one definition.  A comparison with NULL is
neither true nor false, so a NULL value breaks no rule; the flags use a searched
CASE, which treats an unknown condition like a false one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareway.functions.sqltext import number

# Thresholds of the silver rules.
MIN_PICKUP_YEAR = 2024
MAX_DISTANCE_MILES = 100
MAX_FARE = 500

DISTANCE_NOT_POSITIVE = "trip_distance <= 0"
FARE_NOT_POSITIVE = "fare_amount <= 0"
TOTAL_NOT_POSITIVE = "total_amount <= 0"
PASSENGERS_NOT_POSITIVE = "passenger_count <= 0"
TIP_NEGATIVE = "tip_amount < 0"
DROPOFF_NOT_AFTER_PICKUP = "tpep_dropoff_datetime <= tpep_pickup_datetime"
FARE_NEGATIVE = "fare_amount < 0"


def pickup_year_before(min_year: int = MIN_PICKUP_YEAR) -> str:
    return f"year(tpep_pickup_datetime) < {number(min_year)}"


def distance_above(max_distance: float = MAX_DISTANCE_MILES) -> str:
    return f"trip_distance > {number(max_distance)}"


def fare_above(max_fare: float = MAX_FARE) -> str:
    return f"fare_amount > {number(max_fare)}"


# The six overlapping faults counted by the raw profile, by output column.
PROFILE_RULES = {
    "zero_distance": DISTANCE_NOT_POSITIVE,
    "zero_or_neg_fare": FARE_NOT_POSITIVE,
    "zero_passengers": PASSENGERS_NOT_POSITIVE,
    "negative_tip": TIP_NEGATIVE,
    "zero_or_neg_total": TOTAL_NOT_POSITIVE,
    "dropoff_before_pickup": DROPOFF_NOT_AFTER_PICKUP,
}


def invalid_trip_rules(min_year: int = MIN_PICKUP_YEAR) -> list[str]:
    return [
        DISTANCE_NOT_POSITIVE,
        FARE_NOT_POSITIVE,
        TOTAL_NOT_POSITIVE,
        DROPOFF_NOT_AFTER_PICKUP,
        pickup_year_before(min_year),
    ]


def outlier_rules(max_distance: float = MAX_DISTANCE_MILES, max_fare: float = MAX_FARE) -> list[str]:
    return [distance_above(max_distance), fare_above(max_fare), FARE_NEGATIVE]


def _any(rules: list[str]) -> str:
    return " OR ".join(f"({r})" for r in rules)


def valid_trip_flag_sql(min_year: int = MIN_PICKUP_YEAR) -> str:
    """0 when any validity rule fires, else 1."""
    return f"CASE WHEN {_any(invalid_trip_rules(min_year))} THEN 0 ELSE 1 END"


def outlier_flag_sql(max_distance: float = MAX_DISTANCE_MILES, max_fare: float = MAX_FARE) -> str:
    """1 when any outlier rule fires, else 0; independent of validity."""
    return f"CASE WHEN {_any(outlier_rules(max_distance, max_fare))} THEN 1 ELSE 0 END"


PASSENGER_KNOWN_FLAG_SQL = "CASE WHEN passenger_count IS NULL THEN 0 ELSE 1 END"

YEAR_MISMATCH_FLAG_SQL = (
    "CASE WHEN year(tpep_pickup_datetime) <> CAST(file_year AS INT) THEN 1 ELSE 0 END"
)


def rule_count(rule: str) -> Column:
    """Rows breaking ``rule``; 0 over no rows."""
    return F.count_if(F.expr(rule))


def null_count(column: str) -> Column:
    return F.count_if(F.col(column).isNull())
