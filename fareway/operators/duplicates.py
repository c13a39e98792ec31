"""Trip records that were sent more than once, within a file month or again in a later one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.operators.clean import to_silver
from fareway.schemas import RAW_TRIP_COLUMNS

KEYS = ("file_year", "file_month")
ROWS_PER_TASK = 250_000


def repeated_trips_by_month(raw: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Per file month: new and repeated records, and the clean revenue that repeats count again.

    Two rows are the same record if all raw columns are equal; grouping takes NULLs, NaNs and both zeros as
    equal. Rows are dealt by a hash of the record to as many tasks as keep each near ``rows_per_task`` rows, so a
    task's memory does not grow with the table. Copies fold first within the part of the input they were read from:
    a record sent very often then has a few rows left when all its months are brought together.
    """
    tasks = -(-raw.count() // rows_per_task) or 1
    rows = raw.select(*RAW_TRIP_COLUMNS, *KEYS, F.xxhash64(*RAW_TRIP_COLUMNS).alias("record"), F.spark_partition_id().alias("part"))
    folded = (rows.repartition(tasks, "record", "part").groupBy("record", "part", *RAW_TRIP_COLUMNS, *KEYS)
              .agg(F.count("*").alias("copies")).repartition(tasks, "record"))
    months = Window.partitionBy("record", *RAW_TRIP_COLUMNS).orderBy(*KEYS)
    placed = folded.withColumns({"place": F.row_number().over(months), "month_place": F.rank().over(months)})
    clean = (F.col("is_valid_trip") == 1) & (F.col("is_outlier") == 0)
    revenue = F.when(clean, F.coalesce("total_amount", F.lit(0))).otherwise(0)
    each = to_silver(placed, keep=(*KEYS, "copies", "place", "month_place"))
    is_new, opens_month = F.col("place") == 1, F.col("place") == F.col("month_place")
    return each.groupBy(*KEYS).agg(
        F.sum("copies").alias("trips"),
        F.count_if(is_new).alias("new_records"),
        F.count_if(opens_month & ~is_new).alias("repeated_earlier"),
        F.sum(F.col("copies") - opens_month.cast("int")).alias("repeated_within"),
        F.sum(revenue * (F.col("copies") - is_new.cast("int"))).cast("decimal(20,2)").alias("overcounted_revenue"),
    )
