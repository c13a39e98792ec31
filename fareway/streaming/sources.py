"""Streaming reads of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.schemas import RUN_EVENT_SCHEMA
from fareway.sources.trips import DEFAULT_SUBFOLDER, LANDED_SCHEMA, all_months_glob

MAX_FILES_PER_TRIGGER = 64
ALL_FILES = 2**31 - 1

# The file source skips files much older than the newest it has seen (7 days by
# default); a late month must be read however old its file is.
MAX_FILE_AGE = "36500d"


def landed_trips_stream(spark: SparkSession, root: str, subfolder: str = DEFAULT_SUBFOLDER,
                        max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """New raw trip files under ``root`` as a stream, with ``year`` and ``month`` from the folders.

    The file source remembers every file it has processed in its checkpoint,
    so a restarted query reads only files it has not seen, including a late
    file for an older month.
    """
    return (spark.readStream.schema(LANDED_SCHEMA)
            .option("basePath", root.rstrip("/"))
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(all_months_glob(root, subfolder)))


def run_events_stream(spark: SparkSession, folder: str,
                      max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Run-log event files arriving in ``folder`` as a stream."""
    return (spark.readStream.schema(RUN_EVENT_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(folder))
