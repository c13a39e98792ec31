"""Jobs that keep the run log small and the raw layer true to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators import runlog
from fareway.plans.ingest import BACKFILL_PARALLELISM, MANUAL_PIPELINE, LoadContext, run_loads
from fareway.schemas import RUN_EVENT_SCHEMA
from fareway.session import new_work_dir
from fareway.sources.landing import RetryPolicy
from fareway.sources.merged import merge_files
from fareway.sources.trips import landed_months


def compact_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Merge the run log's files, without repeated and overruled events, while loads may go on writing to it.

    Load jobs read the merged events and those appended since. Returns the merged events.
    """
    return merge_files(spark, log_dir, runlog.live_events, RUN_EVENT_SCHEMA)


def reload_stale_months(spark: SparkSession, sources: DataFrame, target_root: str, log_dir: str,
                        policy: RetryPolicy = RetryPolicy(), parallelism: int = BACKFILL_PARALLELISM) -> DataFrame:
    """Land again the months that the log calls loaded but whose file is missing or was published again since.

    Returns year, month, reason (``missing`` or ``outdated``), status and bytes_written for each such month. One that
    the source does not publish is logged as failed without a copy, and what had landed stays.
    """
    work = new_work_dir(spark, "reload_stale_months")
    offered = runlog.newest_sources(sources)
    context = LoadContext(spark, offered, target_root, log_dir, work, policy=policy)
    landed = spark.createDataFrame(landed_months(spark, target_root), "year string, month string")
    # Written before any copy: the log and the raw layer change from here on.
    runlog.months_to_reload(context.run_log(), landed, offered).write.parquet(f"{work}/stale")
    stale = spark.read.parquet(f"{work}/stale")
    copied = run_loads(context, stale.select("year", "month"), MANUAL_PIPELINE, parallelism, only_offered=True)
    return stale.join(copied, ["year", "month"]).select(
        "year", "month", "reason", F.when(F.col("ok"), runlog.SUCCESS).otherwise(runlog.FAILED).alias("status"), "bytes_written")
