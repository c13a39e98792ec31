"""The run log: append-only start and end events folded into one row per run.

A plain file table supports neither in-place updates nor identity columns, so a
run is logged as events: ``seq`` 0 starts it (status RUNNING) and each end adds
an event with a higher ``seq``.  The current state is a fold over those events,
keyed by ``run_id``.  The fold sorts a task's events by run, so they are first
dealt by run to tasks that each hold a small part of the log, and repeated
deliveries are dropped there as they arrive.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.months import clean_month, clean_year, pad_one_digit
from fareway.functions.numbering import number_rows
from fareway.schemas import RUN_EVENT_COLUMNS, RUN_LOG_COLUMNS
from fareway.session import streamed_partitions

START_FIELDS = ["event_time", "pipeline_name", "p_year", "p_month", "p_day"]
END_FIELDS = ["status", "files_written", "bytes_written", "event_time", "error_message"]

SUCCESS, FAILED, RUNNING = "SUCCESS", "FAILED", "RUNNING"

EVENTS_PER_TASK = 50_000


def _dealt_by_run(events: DataFrame) -> DataFrame:
    """The events with all those of a run in one task, near ``EVENTS_PER_TASK`` in each; of a table, each event once.

    One part of the input, as Spark reads it, can hold millions of events: too many to sort in a task's memory.
    """
    most = streamed_partitions(events.sparkSession)
    if events.isStreaming:
        return events.repartition(most, "run_id")
    tasks = -(-events.count() // EVENTS_PER_TASK) or 1
    return events.repartition(min(tasks, most), "run_id").distinct()


def fold_events(events: DataFrame) -> DataFrame:
    """One row per run_id: its start (if any) and its last end (highest seq, if any).

    Equal events are copies: the minimum start struct and the maximum ``(seq, ...)`` end struct ignore repeats.
    """
    start = F.min(F.when(F.col("seq") == 0, F.struct(*START_FIELDS)))
    end = F.max(F.when(F.col("seq") >= 1, F.struct("seq", *END_FIELDS)))
    return _dealt_by_run(events).groupBy("run_id").agg(start.alias("start"), end.alias("end"))


def live_events(events: DataFrame) -> DataFrame:
    """Each run's start and last end, as whole events; repeated and overruled events go.

    Folding the result, alone or with later events, gives the same run log as folding all events: the fields that
    decide come first in the same order as in :func:`fold_events`.
    """
    def whole(first: list[str]) -> Column:
        return F.struct("seq", *first, *[c for c in RUN_EVENT_COLUMNS[2:] if c not in first])

    folded = _dealt_by_run(events).groupBy(F.col("run_id").alias("__run")).agg(
        F.min(F.when(F.col("seq") == 0, whole(START_FIELDS))).alias("start"),
        F.max(F.when(F.col("seq") >= 1, whole(END_FIELDS))).alias("end"))
    kept = [F.when(F.col(e).isNotNull(), F.struct(F.col("__run").alias("run_id"), *[F.col(e)[c].alias(c) for c in RUN_EVENT_COLUMNS[1:]]))
            for e in ("start", "end")]
    live = folded.select(F.explode(F.array_compact(F.array(*kept))).alias("event")).select("event.*")
    return live.hint("rebalance", "run_id")  # few files, not one for each task


def state_from_folded(folded: DataFrame) -> DataFrame:
    """Current state of each run that has a start; ends without a start are ignored."""
    s, e = F.col("start"), F.col("end")
    has_end = e.isNotNull()
    return folded.where(s.isNotNull()).select(
        s["pipeline_name"].alias("pipeline_name"),
        F.col("run_id"),
        pad_one_digit(s["p_year"]).alias("p_year"),
        pad_one_digit(s["p_month"]).alias("p_month"),
        pad_one_digit(s["p_day"]).alias("p_day"),
        F.when(has_end, e["status"]).otherwise(F.lit(RUNNING)).alias("status"),
        F.when(has_end, e["files_written"]).alias("files_written"),
        F.when(has_end, e["bytes_written"]).alias("bytes_written"),
        s["event_time"].alias("start_time"),
        F.when(has_end, e["event_time"]).alias("end_time"),
        F.when(has_end, e["error_message"]).alias("error_message"),
    )


def run_log_current(events: DataFrame) -> DataFrame:
    """The folded run log without ``log_id``; lazy, for joins and filters."""
    return state_from_folded(fold_events(events))


def run_log_state(events: DataFrame) -> DataFrame:
    """The 12-column run log; ``log_id`` numbers runs by start time, then run id."""
    current = run_log_current(events)
    numbered = number_rows(current, ["start_time", "run_id"], "log_id")
    return numbered.select(F.col("log_id").cast("int").alias("log_id"), *RUN_LOG_COLUMNS[1:])


def loaded_months(run_log: DataFrame) -> DataFrame:
    """Distinct (year, month) with at least one SUCCESS run; day and pipeline are ignored."""
    return (run_log.where(F.col("status") == SUCCESS)
            .select(F.col("p_year").alias("year"), F.col("p_month").alias("month"))
            .distinct())


def parse_load_requests(requests: DataFrame) -> DataFrame:
    """One row per element of the month lists of manual and backfill requests.

    Invalid elements are kept, with NULL year and month and ``is_valid`` false,
    so they can be quarantined with their request id and position.
    """
    exploded = (requests.where(F.col("kind").isin("manual", "backfill"))
                .select("request_id", F.posexplode("months").alias("position", "m")))
    y, m = clean_year(F.col("m.year")), clean_month(F.col("m.month"))
    ok = y.isNotNull() & m.isNotNull()
    return exploded.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        F.col("m.year").alias("raw_year"),
        F.col("m.month").alias("raw_month"),
        F.when(ok, y).alias("year"),
        F.when(ok, m).alias("month"),
        ok.alias("is_valid"),
    )


def requested_months(requests: DataFrame) -> DataFrame:
    """Valid requested (request_id, year, month) elements."""
    return parse_load_requests(requests).where("is_valid").select("request_id", "year", "month")


def months_loaded(requests: DataFrame, run_log: DataFrame) -> DataFrame:
    """Each distinct requested (request_id, year, month) and whether a SUCCESS run loaded it."""
    hits = loaded_months(run_log).withColumn("__hit", F.lit(True))
    asked = requested_months(requests).distinct()
    return (asked.join(hits, ["year", "month"], "left")
            .select("request_id", "year", "month",
                    F.coalesce(F.col("__hit"), F.lit(False)).alias("is_loaded")))


def months_pending(requests: DataFrame, run_log: DataFrame) -> DataFrame:
    """Requested months with no SUCCESS run, once each; FAILED or RUNNING runs do not block."""
    asked = requested_months(requests).select("year", "month").distinct()
    return asked.join(loaded_months(run_log), ["year", "month"], "left_anti")


def run_ids(invocation: str, *keys: Column) -> Column:
    """GUID-like run ids, distinct per invocation and key, computed on the executors."""
    h = F.sha2(F.concat_ws("|", F.lit(invocation), *[k.cast("string") for k in keys]), 256)
    return F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def invocation_id(*parts: str) -> str:
    """A fresh id for one run of a job; combined with keys it gives each run its own id."""
    import uuid

    return hashlib.sha256("|".join((uuid.uuid4().hex, *parts)).encode()).hexdigest()


def start_events(months: DataFrame, invocation: str, clock: Column, pipeline_name: str,
                 p_day: Column | str = "01", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """A RUNNING start event (seq 0) for each (year, month) row of ``months``."""
    day = F.lit(p_day) if isinstance(p_day, str) else p_day
    keys = [F.col(k) for k in (*extra_keys, "year", "month")]
    return months.select(
        *extra_keys, "year", "month",
        run_ids(invocation, *keys).alias("run_id"),
        F.lit(0).alias("seq"),
        clock.alias("event_time"),
        F.lit(pipeline_name).alias("pipeline_name"),
        F.col("year").alias("p_year"),
        F.col("month").alias("p_month"),
        day.alias("p_day"),
        F.lit(RUNNING).alias("status"),
        F.lit(None).cast("bigint").alias("files_written"),
        F.lit(None).cast("bigint").alias("bytes_written"),
        F.lit(None).cast("string").alias("error_message"),
    )


def end_events(outcomes: DataFrame) -> DataFrame:
    """One end event (seq 1) per run from its real copy outcome.

    ``outcomes`` holds run_id, start_time, finished_at, ok, bytes_written and
    error.  Success stores 1 file, the bytes and ``NA``; failure stores 0, 0 and
    the first error.  The end time is never before the start.
    """
    ok = F.col("ok")
    return outcomes.select(
        "run_id",
        F.lit(1).alias("seq"),
        F.greatest(F.col("finished_at"), F.col("start_time")).alias("event_time"),
        F.lit(None).cast("string").alias("pipeline_name"),
        F.lit(None).cast("string").alias("p_year"),
        F.lit(None).cast("string").alias("p_month"),
        F.lit(None).cast("string").alias("p_day"),
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("files_written"),
        F.when(ok, F.col("bytes_written")).otherwise(F.lit(0)).cast("bigint").alias("bytes_written"),
        F.when(ok, F.lit("NA")).otherwise(F.coalesce(F.col("error"), F.lit("copy failed"))).alias("error_message"),
    )


def as_log_events(df: DataFrame) -> DataFrame:
    """Just the stored run-event columns, in order."""
    return df.select(*RUN_EVENT_COLUMNS)


def month_load_status(run_log: DataFrame) -> DataFrame:
    """Per valid month: runs by state, whether loaded, bytes loaded and last success time."""
    y, m = clean_year(F.col("p_year")), clean_month(F.col("p_month"))
    st = F.col("status")

    def n(status: str) -> Column:
        return F.count(F.when(st == status, 1))

    keyed = run_log.select(y.alias("p_year"), m.alias("p_month"), "status", "bytes_written", "end_time")
    return (keyed.where(F.col("p_year").isNotNull() & F.col("p_month").isNotNull())
            .groupBy("p_year", "p_month")
            .agg(F.count(F.lit(1)).alias("runs"),
                 n(SUCCESS).alias("succeeded"), n(FAILED).alias("failed"), n(RUNNING).alias("running"),
                 (n(SUCCESS) > 0).alias("is_loaded"),
                 F.coalesce(F.sum(F.when(st == SUCCESS, F.col("bytes_written"))), F.lit(0)).cast("bigint")
                 .alias("bytes_loaded"),
                 F.max(F.when(st == SUCCESS, F.col("end_time"))).alias("last_success_time")))


def run_duration_stats(run_log: DataFrame) -> DataFrame:
    """Finished runs per (pipeline_name, status) with the range and mean of their durations."""
    secs = F.expr("CAST(CAST(end_time - start_time AS INTERVAL SECOND) AS BIGINT)")
    exact = F.expr("CAST(CAST(CAST(end_time - start_time AS INTERVAL SECOND) AS DECIMAL(18,6)) AS DOUBLE)")
    return (run_log.where(F.col("end_time").isNotNull())
            .select("pipeline_name", "status", secs.alias("secs"), exact.alias("exact"))
            .groupBy("pipeline_name", "status")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.min("secs").alias("min_seconds"),
                 F.max("secs").alias("max_seconds"),
                 F.avg("exact").alias("avg_seconds")))


def bronze_log_reconciliation(raw: DataFrame, run_log: DataFrame) -> DataFrame:
    """Months present in the raw trips against months the run log says were loaded."""
    present = raw.groupBy(F.col("file_year").alias("year"), F.col("file_month").alias("month")).agg(
        F.count(F.lit(1)).alias("trip_rows"))
    y, m = clean_year(F.col("p_year")), clean_month(F.col("p_month"))
    loaded = (run_log.where(F.col("status") == SUCCESS)
              .select(y.alias("year"), m.alias("month"))
              .where(F.col("year").isNotNull() & F.col("month").isNotNull())
              .distinct().withColumn("is_loaded", F.lit(True)))
    both = present.join(loaded, ["year", "month"], "full")
    rows = F.coalesce(F.col("trip_rows"), F.lit(0)).cast("bigint")
    is_loaded = F.coalesce(F.col("is_loaded"), F.lit(False))
    return both.select(
        "year", "month", rows.alias("trip_rows"), is_loaded.alias("is_loaded"),
        F.when((rows > 0) & is_loaded, "ok").when(rows > 0, "unlogged").otherwise("missing").alias("state"),
    )


STALE_AFTER_HOURS = 24


def stale_runs_report(events: DataFrame, stale_after_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Runs still RUNNING more than ``stale_after_hours`` after their start.

    Age is measured against the latest event in the log, not the wall clock,
    so the report is the same whenever it is computed over the same events.
    Such runs never block a retry, but they usually mean a load died without
    logging its end.
    """
    log = run_log_current(events)
    # A scalar subquery: computed once, then used as a constant in every task.
    latest = events.select(F.max("event_time")).scalar()
    age = ((latest - F.col("start_time")).cast("interval hour")).cast("bigint")
    return (log.where(F.col("status") == RUNNING)
            .where(latest - F.col("start_time") > F.make_dt_interval(hours=F.lit(stale_after_hours)))
            .select("run_id", "pipeline_name", "p_year", "p_month", "p_day", "start_time",
                    age.alias("hours_running")))


def outdated_months(run_log: DataFrame, sources: DataFrame) -> DataFrame:
    """Per published month: when its file last changed, when it was last loaded, and what follows from that.

    ``state`` is ``not_loaded``, ``unknown`` (no publication time), ``outdated`` or ``current``.
    """
    offered = valid_months(sources.where("http_status = 200"), "year", "month")
    published = offered.groupBy("year", "month").agg(F.max("last_modified").alias("last_modified"))
    runs = valid_months(run_log.where(F.col("status") == SUCCESS), "p_year", "p_month")
    loaded = runs.groupBy("year", "month").agg(F.max("start_time").alias("last_loaded"))
    state = (
        F.when(F.col("last_loaded").isNull(), "not_loaded")
        .when(F.col("last_modified").isNull(), "unknown")
        .when(F.col("last_modified") > F.col("last_loaded"), "outdated")
        .otherwise("current")
    )
    return published.join(loaded, ["year", "month"], "left").withColumn("state", state)


def failure_causes(run_log: DataFrame) -> DataFrame:
    """Failed runs by the error code in their message, with the months each code hit and those still not loaded.

    Runs are first counted by month, code and status, so that telling which months are loaded takes a window over
    those few counts and not another pass over the log.
    """
    message = F.col("error_message")
    code = F.when(message.contains("ErrorCode="), F.regexp_extract(message, "ErrorCode=([^,]*)", 1))
    year, month = clean_year(F.col("p_year")), clean_month(F.col("p_month"))
    valid = F.when(year.isNotNull() & month.isNotNull(), F.concat(year, month))
    counts = run_log.groupBy(
        valid.alias("month"), "status", F.when(F.col("status") == FAILED, code).alias("error_code"),
    ).agg(F.count("*").alias("runs"), F.min("end_time").alias("first"), F.max("end_time").alias("last"))
    is_loaded = F.coalesce(F.bool_or(F.col("status") == SUCCESS).over(Window.partitionBy("month")), F.lit(False))
    return counts.withColumn("is_loaded", is_loaded).where(F.col("status") == FAILED).groupBy("error_code").agg(
        F.sum("runs").alias("failed_runs"),
        F.min("first").alias("first_failed"),
        F.max("last").alias("last_failed"),
        F.count("month").alias("months"),
        F.count(F.when(~F.col("is_loaded"), F.col("month"))).alias("months_not_loaded"),
    )


def months_to_reload(run_log: DataFrame, landed: DataFrame, sources: DataFrame) -> DataFrame:
    """Months the log calls loaded whose file is ``missing`` or, at the source, newer: ``outdated``.

    ``landed`` holds (year, month) of the raw layer, ``sources`` one published file a month.
    """
    runs = valid_months(run_log.where(F.col("status") == SUCCESS), "p_year", "p_month")
    loaded = runs.groupBy("year", "month").agg(F.max("start_time").alias("last_loaded"))
    known = loaded.join(landed.withColumn("is_landed", F.lit(True)), ["year", "month"], "left").join(
        sources.select("year", "month", "last_modified"), ["year", "month"], "left")
    reason = F.when(F.col("is_landed").isNull(), "missing").when(F.col("last_modified") > F.col("last_loaded"), "outdated")
    return known.select("year", "month", reason.alias("reason")).where("reason IS NOT NULL")


def newest_sources(sources: DataFrame) -> DataFrame:
    """Of the published files of each valid month, the last modified one; of equals, the one with the lowest url."""
    offered = valid_months(sources.where("http_status = 200"), "year", "month")
    age = F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00' - last_modified")
    rest = [c for c in offered.columns if c not in ("year", "month", "url")]
    best = F.min(F.struct(F.col("last_modified").isNull(), age, "url", F.struct(*rest).alias("rest")))
    return offered.groupBy("year", "month").agg(best.alias("best")).select("year", "month", "best.url", "best.rest.*")


def valid_months(df: DataFrame, year: str, month: str) -> DataFrame:
    """The rows with a valid month, held in ``year`` and ``month`` as zero-padded text."""
    keys = df.select(clean_year(F.col(year)).alias("__year"), clean_month(F.col(month)).alias("__month"), "*").where(
        "__year IS NOT NULL AND __month IS NOT NULL")
    return keys.drop(year, month).withColumnsRenamed({"__year": "year", "__month": "month"})


def source_month_gaps(sources: DataFrame, requests: DataFrame) -> DataFrame:
    """Months within the source's range that it does not publish, each with the requests that asked for it."""
    listed = valid_months(sources, "year", "month").groupBy("year", "month").agg(
        F.min("http_status").alias("http_status"), F.bool_or(F.col("http_status") == 200).alias("published"))
    first = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
    span = listed.agg(F.min(first).alias("a"), F.max(first).alias("b")).where("a IS NOT NULL")
    calendar = span.select(F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("day")).select(
        F.date_format("day", "yyyy").alias("year"), F.date_format("day", "MM").alias("month"))
    gaps = calendar.join(listed, ["year", "month"], "left").where("published IS NOT TRUE").drop("published")
    triggers = requests.where((F.col("kind") == "trigger") & F.col("window_start").isNotNull()).select(
        "request_id", F.date_format("window_start", "yyyy").alias("year"), F.date_format("window_start", "MM").alias("month"))
    listed_months = requested_months(requests.where(F.col("kind") != "trigger"))
    asked = listed_months.unionByName(triggers).distinct().join(
        requests.select("request_id", "pipeline_name", "requested_at"), "request_id")
    return gaps.join(asked, ["year", "month"], "left").select(
        "year", "month", "http_status", "request_id", "pipeline_name", "requested_at")
