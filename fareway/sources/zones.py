"""Read the zone lookup CSV with its four declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.schemas import ZONE_CSV_SCHEMA

ZONE_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    # The header must name the declared columns, and a row with the wrong
    # number of fields fails the read instead of being guessed at.
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Text is kept byte for byte: no trimming; an empty field is NULL.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}


def scan_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ZONE_CSV_SCHEMA).options(**ZONE_CSV_OPTIONS).csv(path)


def write_zone_csv(zones: DataFrame, path: str) -> None:
    """Write the zone lookup as one UTF-8 CSV file with a header, quoting as needed."""
    (zones.select(*[f.name for f in ZONE_CSV_SCHEMA.fields]).coalesce(1).write.mode("overwrite")
     .option("header", "true").option("encoding", "UTF-8").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
