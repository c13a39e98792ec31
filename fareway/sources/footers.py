"""Column names and types of landed files, read from the file footers on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.schemas import RAW_TRIP_SCHEMA
from fareway.sources.trips import DEFAULT_SUBFOLDER, all_months_glob

SPARK_NAMES = {
    "int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint", "bool": "boolean", "large_string": "string",
    "date32[day]": "date",
}


def type_name(kind: pa.DataType) -> str:
    """The SQL name of a stored type."""
    if pa.types.is_timestamp(kind):
        return "timestamp" if kind.tz else "timestamp_ntz"
    if pa.types.is_decimal(kind):
        return f"decimal({kind.precision},{kind.scale})"
    return SPARK_NAMES.get(str(kind), str(kind))


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq
    from pyarrow import fs

    for batch in batches:
        rows = []
        for path in batch.column(0).to_pylist():
            store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[:7] != "file://" else path)
            rows += [(path, field.name, type_name(field.type)) for field in pq.read_schema(name, filesystem=store)]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["path", "found_name", "found_type"])


def landed_columns(spark: SparkSession, root: str, subfolder: str = DEFAULT_SUBFOLDER) -> DataFrame:
    """``year``, ``month``, ``path``, ``found_name`` and ``found_type`` of each column of each landed file."""
    files = spark.read.format("binaryFile").load(all_months_glob(root, subfolder)).select("path")
    found = files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        _read_footers, "path string, found_name string, found_type string")
    keys = [F.regexp_extract("path", rf"/{key}=([^/]+)/", 1).alias(key) for key in ("year", "month")]
    return found.select(*keys, "path", "found_name", "found_type")


def audit_landed_schemas(spark: SparkSession, root: str, subfolder: str = DEFAULT_SUBFOLDER) -> DataFrame:
    """How each month's files differ from the declared raw columns; months without a difference give no row.

    ``issue`` is ``spelling`` (another letter case), ``type``, ``missing`` or ``extra``. Columns are compared
    whatever their order, and a difference that several files of a month share is given once.
    """
    found = landed_columns(spark, root, subfolder).withColumn("key", F.lower("found_name"))
    fields = [(f.name.lower(), f.name, f.dataType.simpleString()) for f in RAW_TRIP_SCHEMA.fields]
    declared = spark.createDataFrame(fields, "key string, declared_name string, declared_type string")
    # Each file's columns in one map, so that a missing one shows without joining files with columns.
    files = found.groupBy("year", "month", "path").agg(F.collect_set("key").alias("keys"))
    wanted = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(row, declared.columns)]) for row in fields])
    missing = files.select("year", "month", "keys", F.explode(wanted).alias("d")).where(~F.array_contains("keys", F.col("d.key")))
    none = F.lit(None).cast("string")
    both = found.join(F.broadcast(declared), "key", "left")
    is_known = F.col("declared_name").isNotNull()
    issues = F.array(
        F.when(~is_known, "extra"),
        F.when(F.col("found_name") != F.col("declared_name"), "spelling"),
        F.when(F.col("found_type") != F.col("declared_type"), "type"),
    )
    differing = both.select(
        "year", "month", F.coalesce("declared_name", "found_name").alias("column_name"),
        F.explode(F.array_compact(issues)).alias("issue"), "declared_type", "found_type")
    absent = missing.select("year", "month", "d.declared_name", F.lit("missing"), "d.declared_type", none)
    return differing.union(absent).distinct()
