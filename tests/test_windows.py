"""Daily 06:00 windows and the catch-up calendar."""

from __future__ import annotations

import datetime as dt

from fareway.operators import windows
from fareway.schemas import RUN_EVENT_SCHEMA

T = dt.datetime


def test_window_keys_come_from_the_window_start(spark):
    df = spark.createDataFrame([(1, T(2024, 2, 1, 5, 59)), (2, T(2024, 2, 1, 6, 0)), (3, None),
                                (4, T(2024, 12, 31, 23, 0))], "request_id long, requested_at timestamp_ntz")
    got = {r.request_id: r for r in windows.tumbling_load_windows(
        df.withColumn("window_start", df.requested_at)).collect()}
    assert set(got) == {1, 2, 4}
    assert (got[1].p_year, got[1].p_month, got[1].p_day) == ("2024", "01", "31")
    assert got[1].window_start == T(2024, 1, 31, 6) and got[1].window_end == T(2024, 2, 1, 6)
    assert (got[2].p_month, got[2].p_day) == ("02", "01")
    assert (got[4].p_year, got[4].p_month, got[4].p_day) == ("2024", "12", "31")


def test_catchup_lists_finished_windows(spark):
    log = spark.createDataFrame([], RUN_EVENT_SCHEMA)
    from fareway.operators.runlog import run_log_current

    out = windows.catchup_windows(spark, T(2024, 1, 1, 6), T(2025, 12, 31, 6), run_log_current(log)).collect()
    assert len(out) == 730
    starts = sorted(r.window_start for r in out)
    assert starts[0] == T(2024, 1, 1, 6) and starts[-1] == T(2025, 12, 30, 6)
    assert not any(r.is_loaded for r in out)
