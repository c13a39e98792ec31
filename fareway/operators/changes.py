"""How trip records differ between two versions of a month, or between a month and an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.operators.clean import to_silver
from fareway.schemas import RAW_TRIP_COLUMNS
from fareway.session import ensure_checkpoint_dir

KEYS = ("file_year", "file_month")

# The raw columns that the cleaning rules are about, and the month whose profile set their limits.
RULED_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "Airport_fee"]
RULES_MONTH = ("2024", "01")


def month_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per file month: records that ``new`` keeps, adds and removes, and by how much clean revenue changes.

    Records are the same if all raw columns are equal; grouping takes NULLs, NaNs and both zeros as equal. Copies
    count one by one. Each version folds its copies before the shuffle, so a record repeated often costs no more.
    """
    both = old.withColumn("n", F.lit(-1)).unionByName(new.withColumn("n", F.lit(1)))
    before, after = F.count_if(F.col("n") < 0), F.count_if(F.col("n") > 0)
    records = both.groupBy(*KEYS, *RAW_TRIP_COLUMNS).agg(before.alias("before"), after.alias("after"))
    clean = (F.col("is_valid_trip") == 1) & (F.col("is_outlier") == 0)
    revenue = F.when(clean, F.coalesce("total_amount", F.lit(0))).otherwise(0)
    surplus = F.col("after") - F.col("before")
    return to_silver(records, keep=(*KEYS, "before", "after")).groupBy(*KEYS).agg(
        F.sum(F.least("before", "after")).alias("trips_kept"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("trips_added"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("trips_removed"),
        F.sum(revenue * surplus).cast("decimal(20,2)").alias("revenue_change"),
    )


def profile_shift(raw: DataFrame, columns: list[str] = RULED_COLUMNS, base: tuple[str, str] = RULES_MONTH) -> DataFrame:
    """Per file month and column: the share of NULLs, and how far its values have moved from the ``base`` month.

    ``value_shift`` is the largest difference between the shares of values up to any point, from 0 (same
    distribution) to 1 (no overlap). Trips are counted by value first. Running totals are taken over whole numbers,
    then among the values that round to each, so no task sorts all values of a month.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = raw.select(*KEYS, values.alias("v")).groupBy(*KEYS, "v.column_name", "v.value").agg(F.count("*").alias("n"))
    ensure_checkpoint_dir(raw.sparkSession)
    counts = counts.checkpoint()  # all further steps start from here, so the trips are read once
    month, present = [*KEYS, "column_name"], F.col("value").isNotNull()
    totals = counts.groupBy(*month).agg(
        F.sum("n").alias("trips"), F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("filled"))
    is_base = (F.col("file_year") == base[0]) & (F.col("file_month") == base[1])
    base_totals = totals.where(is_base).select("column_name", F.col("filled").alias("base_filled"))
    months = totals.select(*month)
    base_counts = counts.where(is_base & present).select("column_name", "value", F.col("n").alias("base_n"))
    # The base month's distinct values, set beside those of every month. There are as many months as in the calendar.
    beside = F.broadcast(months).join(base_counts, "column_name").select(*month, "value", F.lit(0).cast("bigint").alias("n"), "base_n")
    merged = counts.where(present).select(*month, "value", "n", F.lit(0).cast("bigint").alias("base_n")).unionByName(beside)
    points = merged.groupBy(*month, "value").agg(F.sum("n").alias("n"), F.sum("base_n").alias("base_n")).withColumn("whole", F.rint("value"))
    within = Window.partitionBy(*month, "whole").orderBy("value")
    below = Window.partitionBy(*month).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    wholes = points.groupBy(*month, "whole").agg(F.sum("n").alias("n"), F.sum("base_n").alias("base_n")).select(
        *month, "whole", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("n", "base_n")])
    running = points.select(*month, "whole", *[F.sum(c).over(within).alias(c) for c in ("n", "base_n")]).join(
        wholes, [*month, "whole"])
    scaled = running.join(totals, month).join(base_totals, "column_name").where("filled > 0 AND base_filled > 0")
    gap = F.abs((F.col("n") + F.col("n_below")) / F.col("filled") - (F.col("base_n") + F.col("base_n_below")) / F.col("base_filled"))
    shifts = scaled.groupBy(*month).agg(F.max(gap).alias("value_shift"))
    share = (F.col("trips") - F.col("filled")) / F.col("trips")
    return totals.join(shifts, month, "left").select(*month, share.alias("null_share"), "value_shift")
