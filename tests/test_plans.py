"""Physical plan shape: broadcast star joins, pruned scans, partition pruning."""

from __future__ import annotations

import os

from fareway.plans import gold, silver
from fareway.sources.trips import scan_all_months


def _plan(df) -> str:
    """The executed physical plan; with adaptive execution, only its final plan."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_gold_trips_never_shuffles_the_trips(spark, sf01):
    df = gold.gold_trips(spark, sf01)
    df.count()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_profile_reads_only_needed_columns(spark, sf01):
    plan = silver.quality_breakdown(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "store_and_fwd_flag" not in plan and "congestion_surcharge" not in plan


def test_month_filter_prunes_folders(spark, sf001, scratch):
    from fareway.sources.tables import read_table

    trips = read_table(spark, sf001, "trip_records")
    for y, m in (("2024", "01"), ("2024", "02")):
        (trips.where(f"file_year = '{y}' AND file_month = '{m}'").drop("file_year", "file_month")
         .write.parquet(os.path.join(scratch, f"year={y}", f"month={m}", "trip-data")))
    df = scan_all_months(spark, scratch).where("year = '2024' AND month = '02'")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan
    assert df.count() == trips.where("file_year = '2024' AND file_month = '02'").count()


def test_silver_is_a_single_stage(spark, sf01):
    df = silver.silver_trips(spark, sf01)
    df.count()
    plan = _plan(df)
    assert "Exchange" not in plan and "*(1)" in plan


def test_month_profile_is_one_aggregate(spark, sf01):
    from fareway.plans import raw

    df = raw.bronze_month_profile(spark, sf01)
    df.collect()
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan or "partial_count" in plan
