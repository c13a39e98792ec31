"""Star joins: label silver trips with the vendor, payment, rate and location dimensions.

Every join is a left equi-join on one code, so an unknown or NULL code keeps the
trip with a NULL label.  The dimensions are tiny and size-checked, so each join
is a broadcast hash join and the trips are never shuffled; a hot zone id does
not matter to a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators import dimensions as D
from fareway.operators.clean import gold_filter
from fareway.schemas import GOLD_COLUMNS


def _left_label(trips: DataFrame, dim: DataFrame, trip_key: str, dim_key: str, labels: dict[str, str]) -> DataFrame:
    """Left join ``dim`` (already hinted or not) on one key and keep only the renamed labels."""
    k = f"__{trip_key}_key"
    right = dim.select(F.col(dim_key).alias(k), *[F.col(src).alias(dst) for src, dst in labels.items()])
    return trips.join(right, trips[trip_key] == right[k], "left").drop(k)


CODE_LABELS = ("vendor_name", "payment_description", "rate_description")
ZONE_LABELS = ("pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")
ALL_LABELS = CODE_LABELS + ZONE_LABELS


def add_labels(trips: DataFrame, spark: SparkSession, locations: DataFrame | None,
               labels: tuple[str, ...] = ALL_LABELS) -> DataFrame:
    """Left-join only the dimensions that provide ``labels``; every trip row is kept."""
    out = trips
    if "vendor_name" in labels:
        out = _left_label(out, F.broadcast(D.dim_vendor(spark)), "vendor_id", "vendor_id",
                          {"vendor_name": "vendor_name"})
    if "payment_description" in labels:
        out = _left_label(out, F.broadcast(D.dim_payment_type(spark)), "payment_type_id", "payment_type_id",
                          {"payment_description": "payment_description"})
    if "rate_description" in labels:
        out = _left_label(out, F.broadcast(D.dim_rate_code(spark)), "rate_code_id", "rate_code_id",
                          {"rate_description": "rate_description"})
    roles = [(role, {f"{role}_zone", f"{role}_borough"} & set(labels)) for role in ("pickup", "dropoff")]
    if any(wanted for _, wanted in roles):
        loc = locations
        for role, wanted in roles:
            if wanted:
                names = {"zone_name": f"{role}_zone", "borough": f"{role}_borough"}
                out = _left_label(out, loc, f"{role}_location_id", "location_id",
                                  {src: dst for src, dst in names.items() if dst in wanted})
    return out


def join_code_labels(silver: DataFrame, spark: SparkSession) -> DataFrame:
    """Silver plus vendor_name, payment_description and rate_description."""
    return add_labels(silver, spark, None, CODE_LABELS)


def join_zone_roles(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver plus pickup and dropoff zone and borough, using the location dimension twice."""
    return add_labels(silver, silver.sparkSession, locations, ZONE_LABELS)


def gold_trips(silver: DataFrame, spark: SparkSession, locations: DataFrame,
               keep: tuple[str, ...] = (), limit: int | None = None,
               labels: tuple[str, ...] = ALL_LABELS) -> DataFrame:
    """Clean trips with codes replaced by labels: the gold filter, left joins, the gold columns.

    ``labels`` can name a subset of the seven labels for reports that need
    fewer; the rows are the same either way, because every dimension key is
    unique and every join keeps the trip.
    """
    labelled = add_labels(gold_filter(silver), spark, locations, labels)
    cols = [c for c in GOLD_COLUMNS if c not in ALL_LABELS or c in labels]
    out = labelled.select(*keep, *cols)
    return out.limit(limit) if limit is not None else out
