"""Ingest jobs: land requested months once each, logging every run.

One load of a month is a *run*: a RUNNING start event is appended to the run
log before the copy begins, the copy runs on the executors with retries, and
one end event records the real outcome (SUCCESS with the bytes, or FAILED with
the first error).  A month already holding a SUCCESS run is skipped, so a rerun
copies nothing that is already loaded, while FAILED and unfinished runs never
block a retry.

The pending list, the start events and each copy pass are written before the
next step reads them, so lazy evaluation can never re-read a changed log or
copy twice.  All steps are joins, anti joins and window functions over the
requests; the driver only sequences the steps.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators import runlog
from fareway.operators.windows import window_keys
from fareway.schemas import RUN_EVENT_SCHEMA
from fareway.session import new_work_dir
from fareway.sources.landing import RetryPolicy, copy_with_retries, target_path
from fareway.sources.merged import read_merged
from fareway.sources.tables import read_table
from fareway.sources.trips import DEFAULT_SUBFOLDER

log = logging.getLogger(__name__)

MANUAL_PIPELINE = "ingest_trips_manual"
BACKFILL_PIPELINE = "backfill_trips"
DAILY_PIPELINE = "ingest_trips_daily"

BACKFILL_PARALLELISM = 4
WINDOW_PARALLELISM = 5


@dataclass
class LoadContext:
    """Where a load job reads and writes."""

    spark: SparkSession
    sources: DataFrame          # url, year, month, http_status[, fetch_url]
    target_root: str            # raw layer root
    log_dir: str                # append-only run-event folder
    work_dir: str               # this job's own scratch folder
    subfolder: str = DEFAULT_SUBFOLDER
    policy: RetryPolicy = RetryPolicy()

    def events(self) -> DataFrame:
        return read_merged(self.spark, self.log_dir, RUN_EVENT_SCHEMA)

    def run_log(self) -> DataFrame:
        return runlog.run_log_current(self.events())


def utc_now_literal():
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def append_events(events: DataFrame, log_dir: str) -> None:
    runlog.as_log_events(events).write.mode("append").parquet(log_dir)


def _save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written rows, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def source_candidates(sources: DataFrame) -> DataFrame:
    """One source URL per (year, month): the one the listing saw answer 200, else the first by URL.

    A min aggregate per month (partial aggregation, no window), so a month
    listed many times costs no more than one listed once.
    """
    fetch = F.col("fetch_url") if "fetch_url" in sources.columns else F.col("url")
    preference = F.struct(F.when(F.col("http_status") == 200, 0).otherwise(1).alias("p"),
                          F.col("url").alias("u"), fetch.alias("f"))
    best = sources.groupBy("year", "month").agg(F.min(preference).alias("__best"))
    return best.select("year", "month", F.col("__best.u").alias("url"), F.col("__best.f").alias("fetch_url"),
                       (F.col("__best.p") == 0).alias("available"))


def run_loads(ctx: LoadContext, runs: DataFrame, pipeline_name: str, parallelism: int,
              keys: tuple[str, ...] = (), p_day: str | None = "01", tag: str = "runs",
              only_offered: bool = False) -> DataFrame:
    """Start, copy and end one run per row of ``runs`` (keys..., year, month[, p_day]).

    With ``only_offered``, a month that the listing does not offer is logged
    as failed without trying a copy.  Returns keys, year, month, run_id,
    start_time, ok, bytes_written, error, attempts and end_time per run.
    """
    spark = ctx.spark
    invocation = runlog.invocation_id(pipeline_name, tag)
    day = F.col("p_day") if p_day is None else p_day
    starts = runlog.start_events(runs, invocation, utc_now_literal(), pipeline_name, p_day=day,
                                 extra_keys=keys)
    starts = _save(starts, f"{ctx.work_dir}/{tag}/starts")
    # The start events reach the log before any copy begins; if this append
    # fails the job stops here and nothing is copied.
    append_events(starts, ctx.log_dir)

    none = F.concat(F.lit("no source file available for "), F.col("year"), F.lit("-"), F.col("month"))
    tried = F.coalesce(F.col("available"), F.lit(False)) if only_offered else F.lit(True)
    offered = starts.join(source_candidates(ctx.sources), ["year", "month"], "left").withColumn("tried", tried)
    manifest = offered.where("tried").select(
        F.col("run_id").alias("copy_key"),
        F.coalesce(F.col("url"), none).alias("url"),
        F.coalesce(F.col("fetch_url"), F.lit("missing:")).alias("fetch_url"),
        target_path(ctx.target_root, F.col("year"), F.col("month"), F.coalesce(F.col("url"), F.lit("missing")),
                    ctx.subfolder).alias("target"))
    copies = copy_with_retries(spark, manifest, ctx.policy, parallelism, f"{ctx.work_dir}/{tag}/copies")
    outcomes = _save(
        offered.select(*keys, "year", "month", "run_id", "tried", F.col("event_time").alias("start_time"))
        .join(copies.withColumnRenamed("copy_key", "run_id"), "run_id", "left")
        .withColumn("error", F.when(F.col("tried"), F.col("error")).otherwise(none)),
        f"{ctx.work_dir}/{tag}/outcomes")
    ends = runlog.end_events(outcomes.select(
        "run_id", "start_time", F.coalesce("finished_at", "start_time").alias("finished_at"),
        F.coalesce(F.col("ok"), F.lit(False)).alias("ok"), "bytes_written", "error"))
    append_events(ends, ctx.log_dir)
    return outcomes.select(*keys, "year", "month", "run_id", "start_time",
                           F.coalesce(F.col("ok"), F.lit(False)).alias("ok"),
                           F.coalesce(F.col("bytes_written"), F.lit(0)).cast("bigint").alias("bytes_written"),
                           "error", F.coalesce(F.col("attempts"), F.lit(1)).alias("attempts"),
                           F.greatest(F.coalesce("finished_at", "start_time"), F.col("start_time"))
                           .alias("end_time"))


def _context(spark: SparkSession, source_dir: str, target_root: str | None, log_dir: str | None,
             sources: DataFrame | None, policy: RetryPolicy, name: str) -> LoadContext:
    work = new_work_dir(spark, name)
    return LoadContext(
        spark=spark,
        sources=sources if sources is not None else read_table(spark, source_dir, "source_files"),
        target_root=target_root or f"{work}/bronze",
        log_dir=log_dir or f"{work}/run_log",
        work_dir=work,
        policy=policy,
    )


def land_requested_months(spark: SparkSession, source_dir: str, target_root: str | None = None,
                          log_dir: str | None = None, sources: DataFrame | None = None,
                          policy: RetryPolicy = RetryPolicy(), parallelism: int = BACKFILL_PARALLELISM,
                          quarantine: str | None = None) -> DataFrame:
    """Land every month asked for by manual and backfill requests, once each.

    Invalid requested months are added to the ``quarantine`` folder with their request id; loaded
    months are SKIPPED; every other month gets one logged run.
    """
    ctx = _context(spark, source_dir, target_root, log_dir, sources, policy, "land_requested_months")
    if log_dir is None:
        append_events(read_table(spark, source_dir, "run_events"), ctx.log_dir)
    parsed = runlog.parse_load_requests(read_table(spark, source_dir, "load_requests"))
    parsed.where(~F.col("is_valid")).write.mode("append").parquet(quarantine or f"{ctx.work_dir}/quarantine")
    asked = _save(parsed.where("is_valid").select("year", "month").distinct(), f"{ctx.work_dir}/asked")
    pending = _save(asked.join(runlog.loaded_months(ctx.run_log()), ["year", "month"], "left_anti"),
                    f"{ctx.work_dir}/pending")
    outcomes = run_loads(ctx, pending, MANUAL_PIPELINE, parallelism)
    ok = F.col("ok")
    ran = outcomes.select(
        "year", "month", F.when(ok, "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(ok, 1).otherwise(0).cast("bigint").alias("files_written"),
        F.when(ok, F.col("bytes_written")).otherwise(0).cast("bigint").alias("bytes_written"),
        F.when(ok, F.lit("NA")).otherwise(F.coalesce("error", F.lit("copy failed"))).alias("error_message"))
    skipped = asked.join(pending, ["year", "month"], "left_anti").select(
        "year", "month", F.lit("SKIPPED").alias("status"), F.lit(0).cast("bigint").alias("files_written"),
        F.lit(0).cast("bigint").alias("bytes_written"), F.lit(None).cast("string").alias("error_message"))
    return ran.unionByName(skipped)


def _ordered_loads(ctx: LoadContext, asks: DataFrame, order: list[str], keys: tuple[str, ...],
                   pipeline_name: str, parallelism: int, p_day: str | None) -> DataFrame:
    """Load months asked for by an ordered list of asks (keys..., year, month[, p_day]).

    Each month's asks run in order until one succeeds; later ones are skipped.
    Asks for a month that the listing does not offer cannot succeed in this
    job, so they are all logged as failed in one pass.  Returns keys, year,
    month, action and bytes_written per ask.
    """
    loaded = runlog.loaded_months(ctx.run_log()).withColumn("__loaded", F.lit(True))
    offered = source_candidates(ctx.sources).where("available").select("year", "month", "available")
    order_key = F.struct(*[F.col(c) for c in order])
    ranked = _save(
        asks.join(loaded, ["year", "month"], "left").join(offered, ["year", "month"], "left")
        .withColumn("__order", order_key),
        f"{ctx.work_dir}/asks")
    cols = [*keys, "year", "month"] + ([] if p_day else ["p_day"])
    waiting = ranked.where(F.col("__loaded").isNull())
    outcomes = run_loads(ctx, waiting.where(F.col("available").isNull()).select(*cols), pipeline_name,
                         parallelism, keys, p_day, tag="unavailable", only_offered=True)
    waiting, turn = waiting.where("available"), 0
    while not waiting.isEmpty():
        # The next ask of each month, by a min aggregate that folds a month
        # asked for by many requests before the shuffle.
        following = waiting.groupBy("year", "month").agg(F.min("__order").alias("__order"))
        now = waiting.join(following, ["year", "month", "__order"], "left_semi")
        done = run_loads(ctx, now.select(*cols), pipeline_name, parallelism, keys, p_day, tag=f"ask-{turn}")
        outcomes = outcomes.unionByName(done)
        failed = done.where(~F.col("ok")).select("year", "month").distinct()
        waiting = _save(waiting.join(now.select(*keys, "year", "month"), [*keys, "year", "month"], "left_anti")
                        .join(failed, ["year", "month"], "left_semi"), f"{ctx.work_dir}/waiting-{turn}")
        turn += 1
    ran = outcomes.select(*keys, "year", "month",
                          F.when(F.col("ok"), "loaded").otherwise("failed").alias("action"),
                          F.when(F.col("ok"), F.col("bytes_written")).otherwise(0).cast("bigint")
                          .alias("bytes_written"))
    skipped = ranked.join(ran.select(*keys, "year", "month"), [*keys, "year", "month"], "left_anti").select(
        *keys, "year", "month", F.lit("skipped").alias("action"), F.lit(0).cast("bigint").alias("bytes_written"))
    return ran.unionByName(skipped)


def backfill_months(spark: SparkSession, source_dir: str, target_root: str | None = None,
                    log_dir: str | None = None, sources: DataFrame | None = None,
                    policy: RetryPolicy = RetryPolicy(), parallelism: int = BACKFILL_PARALLELISM,
                    quarantine: str | None = None) -> DataFrame:
    """Load the months of every backfill request in request order; safe to rerun.

    Invalid months are added to the ``quarantine`` folder.
    """
    ctx = _context(spark, source_dir, target_root, log_dir, sources, policy, "backfill_months")
    if log_dir is None:
        append_events(read_table(spark, source_dir, "run_events"), ctx.log_dir)
    requests = read_table(spark, source_dir, "load_requests").where(F.col("kind") == "backfill")
    parsed = runlog.parse_load_requests(requests)
    parsed.where(~F.col("is_valid")).write.mode("append").parquet(quarantine or f"{ctx.work_dir}/quarantine")
    asks = (parsed.where("is_valid").select("request_id", "year", "month").distinct()
            .join(requests.select("request_id", "requested_at"), "request_id"))
    out = _ordered_loads(ctx, asks, ["requested_at", "request_id"], ("request_id",), BACKFILL_PIPELINE,
                         parallelism, "01")
    return out.select("request_id", "year", "month", "action", "bytes_written")


def daily_window_loads(spark: SparkSession, source_dir: str, target_root: str | None = None,
                       log_dir: str | None = None, sources: DataFrame | None = None,
                       policy: RetryPolicy = RetryPolicy(), parallelism: int = WINDOW_PARALLELISM) -> DataFrame:
    """Turn each daily trigger window into a load of its month, skipping loaded months."""
    ctx = _context(spark, source_dir, target_root, log_dir, sources, policy, "daily_window_loads")
    if log_dir is None:
        append_events(read_table(spark, source_dir, "run_events"), ctx.log_dir)
    triggers = (read_table(spark, source_dir, "load_requests")
                .where((F.col("kind") == "trigger") & F.col("window_start").isNotNull())
                .select("request_id", "window_start"))
    # The keys come from the trigger's own window start: its year, month and day.
    asks = triggers.select("request_id", "window_start", *window_keys("window_start")).withColumnRenamed(
        "p_year", "year").withColumnRenamed("p_month", "month")
    out = _ordered_loads(ctx, asks, ["window_start", "request_id"], ("request_id",), DAILY_PIPELINE,
                         parallelism, None)
    days = asks.select("request_id", "window_start", "p_day")
    return out.join(days, "request_id").select(
        "request_id", "window_start", F.col("year").alias("p_year"), F.col("month").alias("p_month"),
        "p_day", "action")


def retry_failed_months(spark: SparkSession, source_dir: str, target_root: str | None = None,
                        log_dir: str | None = None, sources: DataFrame | None = None,
                        policy: RetryPolicy = RetryPolicy(), parallelism: int = BACKFILL_PARALLELISM) -> DataFrame:
    """Attempt each pending month, retrying a failed copy up to ``policy.retries`` times."""
    ctx = _context(spark, source_dir, target_root, log_dir, sources, policy, "retry_failed_months")
    if log_dir is None:
        append_events(read_table(spark, source_dir, "run_events"), ctx.log_dir)
    pending = _save(runlog.months_pending(read_table(spark, source_dir, "load_requests"), ctx.run_log()),
                    f"{ctx.work_dir}/pending")
    outcomes = run_loads(ctx, pending, MANUAL_PIPELINE, parallelism)
    return outcomes.select("year", "month", F.col("attempts").cast("int").alias("attempts"),
                           F.when(F.col("ok"), "SUCCESS").otherwise("FAILED").alias("final_status"))


def log_runs_started(spark: SparkSession, source_dir: str, log_dir: str | None = None) -> DataFrame:
    """A RUNNING start event for each pending month, appended to the run log when one is given."""
    events = read_table(spark, source_dir, "run_events")
    pending = runlog.months_pending(read_table(spark, source_dir, "load_requests"),
                                    runlog.run_log_current(events))
    starts = runlog.start_events(pending, runlog.invocation_id(MANUAL_PIPELINE), utc_now_literal(),
                                 MANUAL_PIPELINE)
    if log_dir is None:
        return runlog.as_log_events(starts)
    work = new_work_dir(spark, "log_runs_started")
    saved = _save(starts, f"{work}/starts")
    append_events(saved, log_dir)
    return runlog.as_log_events(saved)


def log_runs_ended(spark: SparkSession, source_dir: str, target_root: str | None = None,
                   log_dir: str | None = None, sources: DataFrame | None = None,
                   policy: RetryPolicy = RetryPolicy(), parallelism: int = BACKFILL_PARALLELISM) -> DataFrame:
    """Start, copy and end each pending month; returns the end events keyed by year and month."""
    ctx = _context(spark, source_dir, target_root, log_dir, sources, policy, "log_runs_ended")
    if log_dir is None:
        append_events(read_table(spark, source_dir, "run_events"), ctx.log_dir)
    pending = _save(runlog.months_pending(read_table(spark, source_dir, "load_requests"), ctx.run_log()),
                    f"{ctx.work_dir}/pending")
    outcomes = run_loads(ctx, pending, MANUAL_PIPELINE, parallelism)
    ends = runlog.end_events(outcomes.select(
        "run_id", "start_time", F.col("end_time").alias("finished_at"), "ok", "bytes_written", "error"))
    return (ends.drop("p_year", "p_month").join(
        outcomes.select("run_id", F.col("year").alias("p_year"), F.col("month").alias("p_month")),
                      "run_id")
            .select("p_year", "p_month", "run_id", "seq", "event_time", "status", "files_written",
                    "bytes_written", "error_message"))
