"""Tables kept by file month, which several jobs may write.

Every writer replaces whole months: what a month holds after a write depends only on the rows given for it, not
on who wrote it before or how often. A repeated, restarted or overlapping job therefore neither doubles nor
loses a trip. Two jobs must not write the same month at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.session import open_folder_writers, streamed_partitions

KEYS = ("file_year", "file_month")
MAX_RECORDS_PER_FILE = 5_000_000


def write_months(df: DataFrame, target: str, months: list[tuple[str, str]] | None = None) -> None:
    """Replace the months that ``df`` has rows for; of ``months``, those without any become empty.

    Rows are dealt by month, in parts of the session's advisory size, so a month has few files and a large month
    still several tasks.
    """
    with open_folder_writers(df.sparkSession):
        (df.hint("rebalance", streamed_partitions(df.sparkSession), *KEYS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy(*KEYS)
         .parquet(target))
    if months:
        written = {tuple(row) for row in df.select(*KEYS).distinct().collect()}  # reads no column but what filters need
        for year, month in set(months) - written:
            nothing = df.drop(*KEYS).limit(0)
            nothing.write.mode("overwrite").parquet(f"{target.rstrip('/')}/file_year={year}/file_month={month}")


def read_months(spark: SparkSession, target: str, like: DataFrame) -> DataFrame:
    """The table's rows, keys as text and columns in ``like``'s order."""
    root = target.rstrip("/")
    return spark.read.schema(like.schema).option("basePath", root).parquet(f"{root}/file_year=*/file_month=*").select(*like.columns)


def of_months(df: DataFrame, months: list[tuple[str, str]], keys: tuple[str, str] = KEYS) -> DataFrame:
    """The rows of these months; other months' folders are not read."""
    wanted = F.lit(False)
    for year, month in months:
        wanted = wanted | ((F.col(keys[0]) == year) & (F.col(keys[1]) == month))
    return df.where(wanted)
