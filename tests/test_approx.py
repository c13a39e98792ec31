"""Sketches against exact answers on data built here, including one very hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fareway.operators.approx import heavy_hitters


def test_heavy_hitters_against_brute_force(spark):
    rnd = random.Random(3)
    # One key holds a third of all rows; a few hold ~6%, ~4.5% and ~3%; the rest is spread thin.
    values = [142] * 30000 + [7] * 5400 + [9] * 4050 + [11] * 2700
    values += [rnd.randint(1000, 5000) for _ in range(90000 - len(values))] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "PULocationID int").repartition(7)
    got = {r.PULocationID: r.est_trips for r in heavy_hitters(df, "PULocationID", 0.05).collect()}
    n = len(values)
    exact = {v: values.count(v) for v in (142, 7, 9, 11)}
    assert 142 in got and 7 in got and 11 not in got
    for k, est in got.items():
        assert abs(est - values.count(k)) <= 0.005 * n
        assert values.count(k) >= 0.04 * n
    assert exact[142] == got[142]


def test_distinct_pairs_within_five_percent(spark):
    from fareway.operators.approx import approx_distinct_zone_pairs

    rows = [("2024", "01", i % 300, (i * 7) % 250, 1, 0) for i in range(60000)]
    rows += [("2024", "01", None, 1, 1, 0), ("2024", "01", 1, None, 1, 0)]
    df = spark.createDataFrame(rows, "file_year string, file_month string, pickup_location_id int, "
                                     "dropoff_location_id int, is_valid_trip int, is_outlier int")
    exact = len({(i % 300, (i * 7) % 250) for i in range(60000)})
    r = approx_distinct_zone_pairs(df).collect()[0]
    assert r.trips == 60002
    assert abs(r.zone_pairs - exact) <= 0.05 * exact


def test_quantiles_are_values_with_close_ranks(spark):
    from fareway.operators.approx import approx_fare_quantiles_by_borough

    rnd = random.Random(5)
    fares = [round(rnd.uniform(3, 90), 2) for _ in range(20000)]
    df = spark.createDataFrame([("Manhattan", f, int(f)) for f in fares] + [(None, 10.0, None)],
                               "pickup_borough string, fare_amount double, trip_duration_mins int")
    df = df.withColumn("fare_amount", F.col("fare_amount").cast("decimal(10,2)"))
    row = [r for r in approx_fare_quantiles_by_borough(df).collect() if r.pickup_borough == "Manhattan"][0]
    ordered = sorted(fares)
    for q, value in ((0.5, row.fare_p50), (0.9, row.fare_p90)):
        ranks = [i for i, f in enumerate(ordered) if abs(f - float(value)) < 1e-9]
        assert ranks, "returned value must be an actual value"
        assert min(abs(i + 1 - q * len(ordered)) for i in ranks) <= 0.01 * len(ordered)


def test_heavy_hitters_with_no_hot_value(spark):
    df = spark.createDataFrame([(i,) for i in range(5000)], "PULocationID int")
    out = heavy_hitters(df, "PULocationID", 0.05)
    assert out.collect() == [] and out.columns == ["PULocationID", "est_trips"]
