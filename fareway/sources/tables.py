"""Read the pipeline's delivered tables (one Parquet dataset per table) with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; known tables get their declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))
