"""Gold dimensions: three literal code tables and the location table from the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Vendor codes of the trip data dictionary: (vendor_id, vendor_name, vendor_code).
VENDORS = [
    (1, "Creative Mobile Technologies", "CMT"),
    (2, "VeriFone Inc", "VTS"),
    (3, "Unknown", "UNK"),
]

# Payment type codes: (payment_type_id, payment_description, payment_code).
PAYMENT_TYPES = [
    (1, "Credit Card", "CC"),
    (2, "Cash", "CASH"),
    (3, "No Charge", "NC"),
    (4, "Dispute", "DISP"),
    (5, "Unknown", "UNK"),
    (6, "Voided Trip", "VOID"),
]

# Rate codes: (rate_code_id, rate_description, rate_code).
RATE_CODES = [
    (1, "Standard Rate", "STD"),
    (2, "JFK", "JFK"),
    (3, "Newark", "EWR"),
    (4, "Nassau/Westchester", "NAS"),
    (5, "Negotiated Fare", "NEG"),
    (6, "Group Ride", "GRP"),
    (99, "Unknown", "UNK"),
]

# Expected row count of each dimension.
EXPECTED_ROWS = {"vendor": 3, "payment_type": 6, "rate_code": 7, "location": 265}


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


def values_relation(spark: SparkSession, rows: list[tuple], columns: list[str]) -> DataFrame:
    """A literal table planned as a local relation (no scan, no Python data transfer)."""
    body = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {body} AS t({', '.join(columns)})")


def dim_vendor(spark: SparkSession) -> DataFrame:
    return values_relation(spark, VENDORS, ["vendor_id", "vendor_name", "vendor_code"])


def dim_payment_type(spark: SparkSession) -> DataFrame:
    return values_relation(spark, PAYMENT_TYPES, ["payment_type_id", "payment_description", "payment_code"])


def dim_rate_code(spark: SparkSession) -> DataFrame:
    return values_relation(spark, RATE_CODES, ["rate_code_id", "rate_description", "rate_code"])


def dim_location(raw_zones: DataFrame) -> DataFrame:
    """Cast and rename the zone lookup; text is kept byte for byte."""
    return raw_zones.select(
        F.col("LocationID").cast("smallint").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
    )


def dimension_counts(spark: SparkSession, locations: DataFrame) -> DataFrame:
    """Row count of each dimension next to its expected count."""
    return count_dimensions({
        "vendor": dim_vendor(spark),
        "payment_type": dim_payment_type(spark),
        "rate_code": dim_rate_code(spark),
        "location": locations,
    })


def count_dimensions(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each given dimension table next to its expected count."""
    out = None
    for name, dim in tables.items():
        row = dim.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dimension"),
            F.col("row_count"),
            F.lit(EXPECTED_ROWS[name]).cast("bigint").alias("expected"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def first_locations(locations: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` locations with the lowest ids, in id order (a top-k, not a full sort)."""
    return locations.orderBy("location_id").limit(n)
