"""Write trips into zero-padded ``year=YYYY/month=MM`` folders.

Dynamic partition overwrite replaces exactly the month folders present in the
written data and leaves every other month's files untouched, so reloading a
month is idempotent.  Rows are not shuffled by month first: a month holding a
large share of the rows would otherwise land in one task.  Nor are they sorted by
month: each task keeps its months' files open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.session import open_folder_writers

MAX_RECORDS_PER_FILE = 5_000_000


def write_month_partitions(df: DataFrame, root: str, year_col: str = "file_year",
                           month_col: str = "file_month") -> None:
    keyed = df.withColumn("year", F.lpad(F.trim(F.col(year_col)), 4, "0")) \
              .withColumn("month", F.lpad(F.trim(F.col(month_col)), 2, "0"))
    drop = [c for c in (year_col, month_col) if c not in ("year", "month")]
    with open_folder_writers(df.sparkSession):
        (keyed.drop(*drop).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("year", "month")
         .parquet(root))


def month_row_counts(spark, root: str) -> DataFrame:
    """Rows per month folder of a partitioned trip target, keys read as text."""
    df = (spark.read.option("basePath", root.rstrip("/"))
          .schema("year string, month string")
          .parquet(f"{root.rstrip('/')}/year=*/month=*"))
    return (df.groupBy(F.col("year").alias("file_year"), F.col("month").alias("file_month"))
            .agg(F.count(F.lit(1)).alias("row_count")))
