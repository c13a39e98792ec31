"""Folding the append-only run log, parsing requested months, pending and loaded months."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from fareway.functions.numbering import number_rows
from fareway.operators import runlog
from fareway.schemas import LOAD_REQUEST_SCHEMA, RUN_EVENT_SCHEMA

T = dt.datetime


def ev(run, seq, t, status, name=None, y=None, m=None, d=None, files=None, nbytes=None, msg=None):
    return (run, seq, t, name, y, m, d, status, files, nbytes, msg)


def events_df(spark, rows):
    return spark.createDataFrame(rows, RUN_EVENT_SCHEMA)


def test_fold_rules(spark):
    rows = [
        ev("a", 0, T(2024, 1, 1, 6), "RUNNING", "p", "2024", "1", "1"),
        ev("a", 1, T(2024, 1, 1, 7), "SUCCESS", files=1, nbytes=10, msg="NA"),
        ev("a", 2, T(2024, 1, 1, 8), "FAILED", files=0, nbytes=0, msg=None),   # later end wins, NULL kept
        ev("a", 1, T(2024, 1, 1, 7), "SUCCESS", files=1, nbytes=10, msg="NA"),  # delivered twice
        ev("b", 0, T(2024, 1, 2, 6), "RUNNING", "p", "2024", "02", "01"),       # never ended
        ev("c", 1, T(2024, 1, 3, 7), "SUCCESS", files=1, nbytes=5, msg="NA"),   # end without start
        ev("d", 1, T(2024, 1, 3, 5), "SUCCESS", files=1, nbytes=7, msg="NA"),   # end before its start
        ev("d", 0, T(2024, 1, 3, 6), "RUNNING", "p", "2024", "03", "01"),
    ]
    got = {r.run_id: r for r in runlog.run_log_state(events_df(spark, rows)).collect()}
    assert set(got) == {"a", "b", "d"}
    a, b, d = got["a"], got["b"], got["d"]
    assert (a.status, a.files_written, a.bytes_written, a.error_message) == ("FAILED", 0, 0, None)
    assert (a.p_month, a.p_day, a.end_time) == ("01", "01", T(2024, 1, 1, 8))
    assert (b.status, b.end_time, b.files_written) == ("RUNNING", None, None)
    assert d.end_time < d.start_time and d.status == "SUCCESS"
    assert [got[k].log_id for k in ("a", "b", "d")] == [1, 2, 3]


@pytest.mark.parametrize("fold", [runlog.fold_events, runlog.live_events])
def test_events_are_dealt_by_run_before_they_are_sorted(spark, monkeypatch, capsys, fold):
    monkeypatch.setattr(runlog, "EVENTS_PER_TASK", 10)
    rows = [ev(f"r{i}", 0, T(2024, 1, 1, 6), "RUNNING", "p", "2024", "01", "01") for i in range(40)]
    folded = fold(events_df(spark, rows + rows[:20]).coalesce(1))
    folded.explain()
    plan = capsys.readouterr().out
    first_sort = plan[plan.rindex("Sort"):]  # the plan's last lines run first
    assert re.search(r"Exchange hashpartitioning\(run_id#\d+, 6\)", first_sort)
    assert folded.count() == 40


def test_numbering_matches_a_sort_across_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"r{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "t int, k string").repartition(13)
    got = sorted((r.n, r.t, r.k) for r in number_rows(df, ["t", "k"], "n").collect())
    want = [(i + 1, t, k) for i, (t, k) in enumerate(sorted(rows))]
    assert got == want


def requests_df(spark, rows):
    return spark.createDataFrame(rows, LOAD_REQUEST_SCHEMA)


def req(rid, kind, months):
    return (rid, f"{kind}_pipe", kind, T(2024, 1, 1) + dt.timedelta(days=rid), None, None,
            None if months is None else [{"year": y, "month": m} for y, m in months])


def test_parse_months_quarantines_invalid_elements(spark):
    rows = [req(1, "backfill", [(" 2026", "02 "), ("2026", "2"), ("2026", "13"), (None, "08"), ("2024", "00"),
                                ("2024", "013"), ("24", "01"), ("2024", "3"), ("2024", "3")]),
            req(2, "backfill", []), req(3, "backfill", None), req(4, "trigger", [("2024", "05")]),
            req(5, "manual", [("2024", "12")])]
    got = sorted((r.request_id, r.position, r.year, r.month, r.is_valid)
                 for r in runlog.parse_load_requests(requests_df(spark, rows)).collect())
    assert got == [
        (1, 0, "2026", "02", True), (1, 1, "2026", "02", True), (1, 2, None, None, False),
        (1, 3, None, None, False), (1, 4, None, None, False), (1, 5, None, None, False),
        (1, 6, None, None, False), (1, 7, "2024", "03", True), (1, 8, "2024", "03", True),
        (5, 0, "2024", "12", True),
    ]


def test_pending_and_loaded(spark):
    requests = requests_df(spark, [req(1, "backfill", [("2024", "1"), ("2024", "02"), ("2024", "03")]),
                                   req(2, "manual", [("2024", "02")])])
    log = runlog.run_log_current(events_df(spark, [
        ev("x", 0, T(2024, 2, 1), "RUNNING", "p", "2024", "1", "01"),
        ev("x", 1, T(2024, 2, 1, 1), "SUCCESS", files=1, nbytes=1, msg="NA"),
        ev("y", 0, T(2024, 2, 2), "RUNNING", "p", "2024", "02", "01"),
        ev("y", 1, T(2024, 2, 2, 1), "FAILED", files=0, nbytes=0, msg="boom"),
        ev("z", 0, T(2024, 2, 3), "RUNNING", "p", "2024", "03", "01"),
    ]))
    pending = sorted(tuple(r) for r in runlog.months_pending(requests, log).collect())
    assert pending == [("2024", "02"), ("2024", "03")]
    loaded = sorted(tuple(r) for r in runlog.months_loaded(requests, log).collect())
    assert loaded == [(1, "2024", "01", True), (1, "2024", "02", False), (1, "2024", "03", False),
                      (2, "2024", "02", False)]


def test_month_status_and_durations(spark):
    log = runlog.run_log_current(events_df(spark, [
        ev("x", 0, T(2024, 2, 1), "RUNNING", "p", "2024", " 1", "01"),
        ev("x", 1, T(2024, 2, 1, 0, 1), "SUCCESS", files=1, nbytes=100, msg="NA"),
        ev("y", 0, T(2024, 2, 2), "RUNNING", "p", "2024", "01", "01"),
        ev("y", 1, T(2024, 2, 1, 23, 59), "FAILED", files=0, nbytes=0, msg="boom"),
        ev("z", 0, T(2024, 2, 3), "RUNNING", "p", "2024", "13", "01"),
    ]))
    status = {(r.p_year, r.p_month): r for r in runlog.month_load_status(log).collect()}
    assert set(status) == {("2024", "01")}
    s = status[("2024", "01")]
    assert (s.runs, s.succeeded, s.failed, s.running, s.is_loaded, s.bytes_loaded) == (2, 1, 1, 0, True, 100)
    durations = {r.status: r for r in runlog.run_duration_stats(log).collect()}
    assert durations["SUCCESS"].min_seconds == 60 and durations["FAILED"].max_seconds == -60


def test_start_and_end_events(spark):
    months = spark.createDataFrame([("2024", "05"), ("2024", "06")], "year string, month string")
    clock = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    starts = runlog.start_events(months, "inv", clock, "ingest_trips_manual").collect()
    assert len({r.run_id for r in starts}) == 2
    assert all(r.seq == 0 and r.status == "RUNNING" and r.p_day == "01" and r.files_written is None
               for r in starts)
    outcomes = spark.createDataFrame(
        [(starts[0].run_id, T(2024, 7, 1), T(2024, 6, 30), True, 99, None),
         (starts[1].run_id, T(2024, 7, 1), T(2024, 7, 1, 0, 5), False, 0, "HTTP Error 404")],
        "run_id string, start_time timestamp_ntz, finished_at timestamp_ntz, ok boolean, bytes_written bigint, "
        "error string")
    ends = {r.run_id: r for r in runlog.end_events(outcomes).collect()}
    ok, bad = ends[starts[0].run_id], ends[starts[1].run_id]
    assert (ok.status, ok.files_written, ok.bytes_written, ok.error_message) == ("SUCCESS", 1, 99, "NA")
    assert ok.event_time == T(2024, 7, 1)  # never before the start
    assert (bad.status, bad.files_written, bad.bytes_written, bad.error_message) == (
        "FAILED", 0, 0, "HTTP Error 404")


def test_stale_runs_are_aged_by_the_latest_event(spark):
    rows = [
        ev("old", 0, T(2024, 1, 1, 0), "RUNNING", "p", "2024", "01", "01"),       # 25 h before the latest event
        ev("edge", 0, T(2024, 1, 1, 1), "RUNNING", "p", "2024", "01", "01"),      # exactly 24 h: not stale
        ev("done", 0, T(2023, 12, 1), "RUNNING", "p", "2023", "12", "01"),
        ev("done", 1, T(2023, 12, 1, 1), "SUCCESS", files=1, nbytes=1, msg="NA"),
        ev("new", 0, T(2024, 1, 2, 1), "RUNNING", "p", "2024", "01", "01"),
    ]
    got = [(r.run_id, r.hours_running) for r in runlog.stale_runs_report(events_df(spark, rows)).collect()]
    assert got == [("old", 25)]
