"""Read landed raw trip files.

Layout: ``<root>/year=YYYY/month=MM/<subfolder>/*.parquet``, one folder per
month.  Reads use the declared raw schema, so a file that spells a column in
another letter case (``airport_fee``) resolves to the declared name and a file
that lacks a column yields NULL for it.  Year and month come from the folder
names as zero-padded text, which makes a month filter prune whole folders.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from fareway.sources.month_tables import of_months

DEFAULT_SUBFOLDER = "trip-data"

LANDED_SCHEMA = T.StructType(
    list(RAW_TRIP_SCHEMA.fields)
    + [T.StructField("year", T.StringType(), True), T.StructField("month", T.StringType(), True)]
)


def month_folder(root: str, year: str, month: str, subfolder: str = DEFAULT_SUBFOLDER) -> str:
    base = f"{root.rstrip('/')}/year={year}/month={month}"
    return f"{base}/{subfolder}" if subfolder else base


def scan_month(spark: SparkSession, root: str, year: str, month: str,
               subfolder: str = DEFAULT_SUBFOLDER) -> DataFrame:
    """One month of raw trips with the 19 declared columns; no cleaning."""
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(month_folder(root, year, month, subfolder))


def all_months_glob(root: str, subfolder: str = DEFAULT_SUBFOLDER) -> str:
    mid = f"/{subfolder}" if subfolder else ""
    return f"{root.rstrip('/')}/year=*/month=*{mid}/*.parquet"


def scan_all_months(spark: SparkSession, root: str, subfolder: str = DEFAULT_SUBFOLDER) -> DataFrame:
    """Every landed month under ``root``: the 19 raw columns plus ``year`` and ``month``.

    The folder pattern is listed afresh on every call, so a month landed after
    an earlier read is seen, and files outside the pattern (such as lookup
    CSVs under the same root) are ignored.
    """
    return (spark.read.schema(LANDED_SCHEMA)
            .option("basePath", root.rstrip("/"))
            .parquet(all_months_glob(root, subfolder)))


def landed_months(spark: SparkSession, root: str, subfolder: str = DEFAULT_SUBFOLDER) -> list[tuple[str, str]]:
    """(year, month) of every month folder holding files, from the file listing only.

    A root with no landed month yet gives an empty list.
    """
    try:
        files = (spark.read.option("basePath", root.rstrip("/")).schema(LANDED_SCHEMA)
                 .parquet(all_months_glob(root, subfolder)).inputFiles())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    keys = {m.groups() for f in files if (m := re.search(r"/year=([^/]+)/month=([^/]+)/", f))}
    return sorted(keys)


def scan_newest_files(spark: SparkSession, root: str, months: list[tuple[str, str]],
                      subfolder: str = DEFAULT_SUBFOLDER) -> DataFrame:
    """Raw rows of the newest landed file of each month, where a later file replaces the ones before it."""
    files = (spark.read.format("binaryFile").option("basePath", root.rstrip("/")).option("pathGlobFilter", "*.parquet")
             .load([month_folder(root, y, m, subfolder) for y, m in months]))
    month = F.regexp_extract("path", r"/year=([^/]+/month=[^/]+)/", 1)
    newest = files.groupBy(month).agg(F.max(F.struct("modificationTime", "path")).alias("newest"))
    paths = [row.path for row in newest.select("newest.path").collect()]  # one for each month
    return spark.read.schema(LANDED_SCHEMA).option("basePath", root.rstrip("/")).parquet(*paths)


_DECLARED = {f.name.lower(): f for f in RAW_TRIP_SCHEMA.fields}


def _file_fields(spark: SparkSession, folder: str) -> dict[str, T.DataType]:
    """The physical type each raw column has in a month's files (names folded to lower case)."""
    schema = spark.read.parquet(folder).schema
    return {f.name.lower(): f.dataType for f in schema.fields if f.name.lower() in _DECLARED}


def _read_months_as_declared(spark: SparkSession, root: str, months: list[tuple[str, str]],
                             subfolder: str, found: dict[str, T.DataType]) -> DataFrame:
    """Read months sharing one file schema with that schema, then cast to the declared raw types."""
    own = T.StructType([T.StructField(_DECLARED[n].name, found[n], True) for n in _DECLARED if n in found]
                       + [T.StructField("year", T.StringType()), T.StructField("month", T.StringType())])
    folders = [month_folder(root, y, m, subfolder) for y, m in months]
    part = spark.read.schema(own).option("basePath", root.rstrip("/")).parquet(*folders)
    cols = [(F.col(f.name) if f.name.lower() in found else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in RAW_TRIP_SCHEMA.fields]
    return part.select(*cols, "year", "month")


def scan_months_with_type_drift(spark: SparkSession, root: str, months: list[tuple[str, str]] | None = None,
                                subfolder: str = DEFAULT_SUBFOLDER) -> DataFrame:
    """Read landed months whose files disagree on a column's physical type.

    Months are grouped by their file schema (the driver reads one footer per
    month, a number bounded by the calendar); each group is read with its own
    types, cast to the declared raw types, and the groups are combined by
    name.  When every month already matches the declared types this is the
    single scan of :func:`scan_all_months`.
    """
    wanted, months = months, landed_months(spark, root, subfolder) if months is None else months
    groups: dict[tuple, list] = defaultdict(list)
    fields: dict[tuple, dict] = {}
    for y, m in months:
        found = _file_fields(spark, month_folder(root, y, m, subfolder))
        key = tuple(sorted((n, t.simpleString()) for n, t in found.items()))
        groups[key].append((y, m))
        fields[key] = found
    if months and all(all(_DECLARED[n].dataType == t for n, t in fields[key].items()) for key in groups):
        rows = scan_all_months(spark, root, subfolder)
        return rows if wanted is None else of_months(rows, months, ("year", "month"))
    out = None
    for key, members in groups.items():
        part = _read_months_as_declared(spark, root, members, subfolder, fields[key])
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return out
