"""Folders to which files are only ever added, with merged files that stand in for many small ones.

A merge writes its rows and the names of the files they stand for into a folder of its own, and changes nothing
else. The names are written last and make it count, so a merge that dies midway is never read, and files added
meanwhile are not among the names and stay visible. Merges lie in a hidden folder: a plain read of the folder
still finds every original row. Files that a merge covers are no longer opened; deleting them is up to whoever
owns the folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MERGES = "_merged"
COVERED = "file string"


def _files(spark: SparkSession, path: str) -> list[str]:
    """Parquet files under ``path``, by listing alone; none if it does not exist."""
    try:
        return [unquote(f) for f in spark.read.schema(COVERED).parquet(path).inputFiles()]
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _newest_merge(spark: SparkSession, root: str) -> tuple[int, str | None, set[str]]:
    """Number and folder of the newest complete merge, and the files it stands for."""
    complete = _files(spark, f"{root}/{MERGES}/*/covered")
    names = [m.group(1) for f in complete if (m := re.search(rf"/{MERGES}/([^/]+)/covered/", f))]
    if not names:
        return 0, None, set()
    newest = f"{root}/{MERGES}/{max(names)}"
    # As many names as the folder has files, which Spark's driver lists for any read of it.
    covered = {row.file for row in spark.read.schema(COVERED).parquet(f"{newest}/covered").collect()}
    return int(max(names).split("-")[0]), newest, covered


def _read(spark: SparkSession, root: str, newest: str | None, added: list[str], schema: T.StructType | None) -> DataFrame:
    def rows(base: str, *paths: str) -> DataFrame:
        reader = spark.read.option("basePath", base)
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    if newest is None:
        return rows(root, *(added or [root]))
    merged = rows(f"{newest}/rows", f"{newest}/rows")
    return merged.unionByName(rows(root, *added)) if added else merged


def read_merged(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest merge and the files added since."""
    root = root.rstrip("/")
    _, newest, covered = _newest_merge(spark, root)
    return _read(spark, root, newest, [f for f in _files(spark, root) if f not in covered], schema)


def files_since_merge(spark: SparkSession, root: str) -> int:
    """How many files a read opens besides the newest merge."""
    root = root.rstrip("/")
    return len(set(_files(spark, root)) - _newest_merge(spark, root)[2])


def merge_files(spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame],
                schema: T.StructType | None = None) -> DataFrame:
    """Write ``fold`` of all current rows as the newest merge and return it as written.

    ``fold`` must keep what readers need: folding its result together with later rows has to give the same as
    folding all original rows.
    """
    root = root.rstrip("/")
    number, newest, covered = _newest_merge(spark, root)
    files = _files(spark, root)
    rows = fold(_read(spark, root, newest, [f for f in files if f not in covered], schema))
    target = f"{root}/{MERGES}/{number + 1:010d}-{uuid4().hex}"
    rows.write.parquet(f"{target}/rows")
    spark.createDataFrame([(f,) for f in files], COVERED).coalesce(1).write.parquet(f"{target}/covered")
    return spark.read.schema(rows.schema).parquet(f"{target}/rows")
