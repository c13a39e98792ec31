"""Jobs over the run log and the load requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import runlog, windows
from fareway.sources.tables import read_table

# Coverage of the daily load trigger: first window start and end of the last window.
CATCHUP_START = dt.datetime(2024, 1, 1, 6, 0, 0)
CATCHUP_END = dt.datetime(2025, 12, 31, 6, 0, 0)


def events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "run_events")


def requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "load_requests")


def current_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return runlog.run_log_current(events(spark, source_dir))


def run_log_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current run log folded from its start and end events."""
    return runlog.run_log_state(events(spark, source_dir))


def parse_load_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per requested month element, normalised and validated."""
    return runlog.parse_load_requests(requests(spark, source_dir))


def months_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each requested month and whether the run log holds a successful load of it."""
    return runlog.months_loaded(requests(spark, source_dir), current_log(spark, source_dir))


def months_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested months with no successful load, once each."""
    return runlog.months_pending(requests(spark, source_dir), current_log(spark, source_dir))


def month_load_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: runs by state, whether loaded, bytes loaded and the last success."""
    return runlog.month_load_status(current_log(spark, source_dir))


def outdated_months_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published months by whether their last successful load still holds the newest file."""
    return runlog.outdated_months(current_log(spark, source_dir), read_table(spark, source_dir, "source_files"))


def failure_causes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed loads by error code, with the months each code hit and those still not loaded."""
    return runlog.failure_causes(current_log(spark, source_dir))


def source_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months that the source leaves out of its range, with the requests that asked for them."""
    return runlog.source_month_gaps(read_table(spark, source_dir, "source_files"), requests(spark, source_dir))


def run_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished runs per pipeline and status with their duration range and mean."""
    return runlog.run_duration_stats(current_log(spark, source_dir))


def bronze_log_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months present in the raw trips against months the run log says were loaded."""
    return runlog.bronze_log_reconciliation(read_table(spark, source_dir, "trip_records"),
                                            current_log(spark, source_dir))


def stale_runs_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs still RUNNING more than a day after their start, by the log's own latest event."""
    return runlog.stale_runs_report(events(spark, source_dir))


def tumbling_load_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each load request's daily 06:00 window and the load keys of its start."""
    return windows.tumbling_load_windows(requests(spark, source_dir))


def catchup_windows(spark: SparkSession, source_dir: str,
                    start: dt.datetime = CATCHUP_START, end: dt.datetime = CATCHUP_END) -> DataFrame:
    """Every finished daily window in the trigger's coverage and whether its month is loaded."""
    return windows.catchup_windows(spark, start, end, current_log(spark, source_dir))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the run-log queries.
# ---------------------------------------------------------------------------


def _pad(c: str) -> str:
    return f"CASE WHEN length({c}) = 1 THEN '0' || {c} ELSE {c} END"


RUN_LOG_SQL = f"""
  ev AS (SELECT DISTINCT * FROM run_events),
  st AS (SELECT DISTINCT run_id, event_time, pipeline_name, p_year, p_month, p_day FROM ev WHERE seq = 0),
  en AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn FROM ev WHERE seq >= 1),
  run_log AS (
    SELECT CAST(row_number() OVER (ORDER BY st.event_time, st.run_id) AS INTEGER) AS log_id,
      st.pipeline_name, st.run_id, {_pad('st.p_year')} AS p_year, {_pad('st.p_month')} AS p_month,
      {_pad('st.p_day')} AS p_day,
      CASE WHEN en.run_id IS NULL THEN 'RUNNING' ELSE en.status END AS status,
      en.files_written, en.bytes_written, st.event_time AS start_time, en.event_time AS end_time,
      en.error_message
    FROM st LEFT JOIN en ON st.run_id = en.run_id AND en.rn = 1)"""

_VALID_YEAR = "CASE WHEN regexp_full_match(trim({y}), '[0-9]{{4}}') THEN trim({y}) END"
_VALID_MONTH = ("CASE WHEN regexp_full_match(trim({m}), '[0-9]{{1,2}}') "
                "AND TRY_CAST(trim({m}) AS INTEGER) BETWEEN 1 AND 12 THEN lpad(trim({m}), 2, '0') END")


def _year(c: str) -> str:
    return _VALID_YEAR.format(y=c)


def _month(c: str) -> str:
    return _VALID_MONTH.format(m=c)


REQUESTED_SQL = f"""
  elements AS (
    SELECT request_id, CAST(i - 1 AS INTEGER) AS position, months[i].year AS raw_year, months[i].month AS raw_month
    FROM load_requests, LATERAL (SELECT unnest(generate_series(1, len(months))) AS i)
    WHERE kind IN ('manual', 'backfill') AND months IS NOT NULL AND len(months) > 0),
  parsed AS (
    SELECT request_id, position, raw_year, raw_month, {_year('raw_year')} AS y, {_month('raw_month')} AS m
    FROM elements),
  requested AS (SELECT request_id, y AS year, m AS month FROM parsed WHERE y IS NOT NULL AND m IS NOT NULL),
  loaded AS (SELECT DISTINCT p_year AS year, p_month AS month FROM run_log WHERE status = 'SUCCESS')"""

RUN_LOG_STATE_SQL = f"WITH {RUN_LOG_SQL.strip()} SELECT * FROM run_log"

PARSE_LOAD_REQUESTS_SQL = f"""WITH {RUN_LOG_SQL.strip()}, {REQUESTED_SQL.strip()}
SELECT request_id, position, raw_year, raw_month,
  CASE WHEN y IS NOT NULL AND m IS NOT NULL THEN y END AS year,
  CASE WHEN y IS NOT NULL AND m IS NOT NULL THEN m END AS month,
  (y IS NOT NULL AND m IS NOT NULL) AS is_valid
FROM parsed"""

MONTHS_LOADED_SQL = f"""WITH {RUN_LOG_SQL.strip()}, {REQUESTED_SQL.strip()}
SELECT DISTINCT r.request_id, r.year, r.month,
  EXISTS (SELECT 1 FROM loaded l WHERE l.year = r.year AND l.month = r.month) AS is_loaded
FROM requested r"""

MONTHS_PENDING_SQL = f"""WITH {RUN_LOG_SQL.strip()}, {REQUESTED_SQL.strip()}
SELECT DISTINCT year, month FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.year = r.year AND l.month = r.month)"""

MONTH_LOAD_STATUS_SQL = f"""WITH {RUN_LOG_SQL.strip()},
  k AS (SELECT {_year('p_year')} AS y, {_month('p_month')} AS m, status, bytes_written, end_time FROM run_log)
SELECT y AS p_year, m AS p_month, count(*) AS runs,
  count(CASE WHEN status = 'SUCCESS' THEN 1 END) AS succeeded,
  count(CASE WHEN status = 'FAILED' THEN 1 END) AS failed,
  count(CASE WHEN status = 'RUNNING' THEN 1 END) AS running,
  count(CASE WHEN status = 'SUCCESS' THEN 1 END) > 0 AS is_loaded,
  CAST(COALESCE(sum(CASE WHEN status = 'SUCCESS' THEN bytes_written END), 0) AS BIGINT) AS bytes_loaded,
  max(CASE WHEN status = 'SUCCESS' THEN end_time END) AS last_success_time
FROM k WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY y, m"""

RUN_DURATION_STATS_SQL = f"""WITH {RUN_LOG_SQL.strip()},
  d AS (SELECT pipeline_name, status, CAST(epoch(end_time) - epoch(start_time) AS BIGINT) AS secs
        FROM run_log WHERE end_time IS NOT NULL)
SELECT pipeline_name, status, count(*) AS runs, min(secs) AS min_seconds, max(secs) AS max_seconds,
  avg(secs) AS avg_seconds
FROM d GROUP BY pipeline_name, status"""

BRONZE_LOG_RECONCILIATION_SQL = f"""WITH {RUN_LOG_SQL.strip()},
  present AS (SELECT file_year AS year, file_month AS month, count(*) AS trip_rows
              FROM trip_records GROUP BY 1, 2),
  ok AS (SELECT DISTINCT {_year('p_year')} AS year, {_month('p_month')} AS month FROM run_log
         WHERE status = 'SUCCESS'),
  okv AS (SELECT * FROM ok WHERE year IS NOT NULL AND month IS NOT NULL),
  keys AS (SELECT year, month FROM present UNION SELECT year, month FROM okv)
SELECT k.year, k.month, CAST(COALESCE(p.trip_rows, 0) AS BIGINT) AS trip_rows,
  (o.year IS NOT NULL) AS is_loaded,
  CASE WHEN COALESCE(p.trip_rows, 0) > 0 AND o.year IS NOT NULL THEN 'ok'
       WHEN COALESCE(p.trip_rows, 0) > 0 THEN 'unlogged' ELSE 'missing' END AS state
FROM keys k LEFT JOIN present p USING (year, month) LEFT JOIN okv o USING (year, month)"""

_WINDOW_KEYS = """strftime(window_start, '%Y') AS p_year, strftime(window_start, '%m') AS p_month,
  strftime(window_start, '%d') AS p_day"""

TUMBLING_LOAD_WINDOWS_SQL = f"""WITH w AS (
  SELECT request_id, requested_at,
    CAST(CAST(requested_at - INTERVAL 6 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR AS window_start
  FROM load_requests WHERE requested_at IS NOT NULL)
SELECT request_id, requested_at, window_start, window_start + INTERVAL 1 DAY AS window_end, {_WINDOW_KEYS}
FROM w"""

CATCHUP_WINDOWS_SQL = f"""WITH {RUN_LOG_SQL.strip()},
  w AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 06:00:00', TIMESTAMP '2025-12-30 06:00:00',
                                     INTERVAL 1 DAY)) AS window_start),
  k AS (SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, {_WINDOW_KEYS} FROM w)
SELECT k.*, EXISTS (SELECT 1 FROM run_log l WHERE l.status = 'SUCCESS' AND l.p_year = k.p_year
                    AND l.p_month = k.p_month) AS is_loaded
FROM k"""

STALE_RUNS_REPORT_SQL = f"""WITH {RUN_LOG_SQL.strip()},
  latest AS (SELECT max(event_time) AS t FROM run_events)
SELECT run_id, pipeline_name, p_year, p_month, p_day, start_time,
  CAST(floor((epoch(latest.t) - epoch(start_time)) / 3600) AS BIGINT) AS hours_running
FROM run_log, latest
WHERE status = 'RUNNING' AND floor((epoch(latest.t) - epoch(start_time)) / 3600) > 24"""

FAILURE_CAUSES_REPORT_SQL = f"""WITH {RUN_LOG_SQL.strip()},
  keyed AS (SELECT *, {_year('p_year')} || {_month('p_month')} AS month FROM run_log)
SELECT CASE WHEN contains(error_message, 'ErrorCode=') THEN regexp_extract(error_message, 'ErrorCode=([^,]*)', 1) END AS error_code,
  count(*) AS failed_runs, min(end_time) AS first_failed, max(end_time) AS last_failed, count(DISTINCT month) AS months,
  count(DISTINCT CASE WHEN month NOT IN (SELECT month FROM keyed WHERE status = 'SUCCESS' AND month IS NOT NULL) THEN month END)
    AS months_not_loaded
FROM keyed WHERE status = 'FAILED' GROUP BY 1"""
