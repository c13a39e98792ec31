"""Approximate queries on the delivered tables, checked against exact answers and their error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import duck_rows
from fareway.plans import gold, raw, silver


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_zone_pairs(spark, tables):
    src = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    got = {(r.file_year, r.file_month): r for r in silver.approx_distinct_zone_pairs(spark, src).collect()}
    clean = silver.silver(spark, src, keep_file_keys=True).where("is_valid_trip = 1 AND is_outlier = 0")
    exact = clean.groupBy("file_year", "file_month").agg(
        F.count("*"), F.count_distinct("pickup_location_id", "dropoff_location_id")).collect()
    assert set(got) == {(y, m) for y, m, _, _ in exact}
    for y, m, trips, pairs in exact:
        assert got[(y, m)].trips == trips
        assert abs(got[(y, m)].zone_pairs - pairs) <= 0.05 * pairs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_top_pickup_zones_heavy_hitters(spark, tables):
    src = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    got = {r.PULocationID: r.est_trips for r in raw.approx_top_pickup_zones(spark, src).collect()}
    _, counts = duck_rows("SELECT PULocationID, count(*) FROM trip_records GROUP BY 1", src)
    n = sum(c for _, c in counts)
    exact = {z: c for z, c in counts if z is not None}
    assert {z for z, c in exact.items() if c >= 0.05 * n} <= set(got)
    for z, est in got.items():
        assert exact[z] >= 0.04 * n and abs(est - exact[z]) <= 0.005 * n


def test_fare_quantiles_by_borough(spark, sf01):
    got = {r.pickup_borough: r for r in gold.approx_fare_quantiles_by_borough(spark, sf01).collect()}
    rows = gold.gold_trips(spark, sf01).select("pickup_borough", "fare_amount", "trip_duration_mins").collect()
    groups: dict = {}
    for b, fare, dur in rows:
        groups.setdefault(b, []).append((fare, dur))
    assert set(got) == set(groups)
    for b, vals in groups.items():
        r = got[b]
        assert r.trips == len(vals)
        for idx, (p50, p90) in enumerate(((r.fare_p50, r.fare_p90), (r.duration_p50, r.duration_p90))):
            col = sorted(v[idx] for v in vals if v[idx] is not None)
            for q, value in ((0.5, p50), (0.9, p90)):
                ranks = [i + 1 for i, v in enumerate(col) if v == value]
                assert ranks, (b, q, value)
                assert min(abs(k - q * len(col)) for k in ranks) <= max(1, 0.01 * len(col))
