"""Show readers only silver months that hold what their raw trips and the cleaning rules call for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.sources.month_tables import KEYS, of_months, read_months, write_months

PUBLISHED, HELD = "published", "held"


def check_months(raw: DataFrame, built: DataFrame) -> DataFrame:
    """Per file month: trips in ``raw`` and ``built``, rows that break a cleaning rule, and the verdict."""
    wanted = raw.groupBy(*KEYS).agg(F.count("*").alias("raw_trips"))
    found = built.groupBy(*KEYS).agg(
        F.count("*").alias("built_trips"),
        F.count_if(F.col("tip_amount") < 0).alias("negative_tips"),
        F.count_if(F.col("airport_fee").isNull()).alias("null_airport_fees"))
    checks = wanted.join(found, list(KEYS), "full").fillna(0)
    passes = (F.col("raw_trips") == F.col("built_trips")) & (F.col("negative_tips") == 0) & (F.col("null_airport_fees") == 0)
    return checks.withColumn("state", F.when(passes, PUBLISHED).otherwise(HELD))


def publish_checked_months(spark: SparkSession, raw: DataFrame, build: str, public: str, like: DataFrame) -> DataFrame:
    """Check the silver table written at ``build`` and replace the months that pass in the ``public`` one.

    A held month keeps the public rows it had and holds back no other. ``like`` has the tables' columns. Returns the
    checks of each month with ``public_trips``, its rows in the public table afterwards.
    """
    built = read_months(spark, build, like)
    # As many rows as the calendar has months; kept, so that the report tells what was decided on.
    checks = check_months(raw, built).collect()
    write_months(of_months(built, [(c.file_year, c.file_month) for c in checks if c.state == PUBLISHED]), public)
    shown = spark.read.schema(like.schema).parquet(public).groupBy(*KEYS).agg(F.count("*").alias("public_trips"))
    report = spark.createDataFrame(checks, (
        "file_year string, file_month string, raw_trips bigint, built_trips bigint, negative_tips bigint, "
        "null_airport_fees bigint, state string"))
    return report.join(shown, list(KEYS), "left").fillna(0, ["public_trips"])
