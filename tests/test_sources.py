"""File sources and sinks: schema drift, new months, the zone CSV and month rewrites."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from builders import trip, trips_df
from fareway.sources import month_tables, partitions, trips, zones
from fareway.schemas import ZONE_CSV_SCHEMA


def _land(spark, root, y, m, rows, rename=None, drop=None):
    df = trips_df(spark, rows).drop("file_year", "file_month")
    if rename:
        df = df.withColumnRenamed(*rename)
    if drop:
        df = df.drop(drop)
    df.coalesce(1).write.parquet(trips.month_folder(root, y, m))


def test_drift_and_new_months(spark, scratch):
    _land(spark, scratch, "2024", "01", [trip(Airport_fee=1.75)])
    _land(spark, scratch, "2024", "02", [trip(Airport_fee=1.25)], rename=("Airport_fee", "airport_fee"))
    _land(spark, scratch, "2024", "03", [trip()], drop="Airport_fee")
    os.makedirs(os.path.join(scratch, "lookup"), exist_ok=True)
    with open(os.path.join(scratch, "lookup", "zones.csv"), "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n")
    got = {(r.year, r.month): r.Airport_fee for r in trips.scan_all_months(spark, scratch).collect()}
    assert got == {("2024", "01"): 1.75, ("2024", "02"): 1.25, ("2024", "03"): None}
    _land(spark, scratch, "2024", "04", [trip(), trip()])
    assert trips.scan_all_months(spark, scratch).where("month = '04'").count() == 2
    assert trips.scan_month(spark, scratch, "2024", "02").columns == [f.name for f in trips.RAW_TRIP_SCHEMA]


def test_type_drift_reader(spark, scratch):
    from pyspark.sql import functions as F

    _land(spark, scratch, "2024", "01", [trip(passenger_count=2)])
    df = trips_df(spark, [trip(passenger_count=3)]).drop("file_year", "file_month")
    df.withColumn("passenger_count", F.col("passenger_count").cast("double")).write.parquet(
        trips.month_folder(scratch, "2024", "02"))
    got = sorted((r.month, r.passenger_count) for r in
                 trips.scan_months_with_type_drift(spark, scratch, [("2024", "01"), ("2024", "02")]).collect())
    assert got == [("01", 2), ("02", 3)]


def test_zone_csv_round_trip_keeps_text(spark, scratch):
    # Made-up zone names exercising accents, curly apostrophes, trailing blanks and commas.
    rows = [(1, "EWR", "Newark Airport", "EWR"), (2, "Queens", "Jamaica Bay ", "Boro Zone"),
            (3, "Bronx", "Allerton/Pelham Gardens", "Boro Zone"), (4, "Manhattan", "Peña’s Corner, East", None),
            (264, "Unknown", None, None)]
    src = spark.createDataFrame(rows, ZONE_CSV_SCHEMA)
    path = os.path.join(scratch, "zones")
    zones.write_zone_csv(src, path)
    got = sorted(tuple(r) for r in zones.scan_zone_csv(spark, path).collect())
    assert got == sorted(rows)


def test_zone_csv_rejects_a_wrong_header(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("LocationID,Borough,ZoneName,service_zone\n1,EWR,Newark Airport,EWR\n")
    with pytest.raises(Exception):
        zones.scan_zone_csv(spark, path).collect()
    with open(path, "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport\n")
    with pytest.raises(Exception):
        zones.scan_zone_csv(spark, path).collect()


def test_rewriting_a_month_touches_only_that_month(spark, scratch):
    rows = [trip(file_month="01"), trip(file_month="01"), trip(file_month="02"), trip(file_month="3")]
    partitions.write_month_partitions(trips_df(spark, rows), scratch)
    feb = os.path.join(scratch, "year=2024", "month=02")
    before = {f: os.stat(os.path.join(feb, f)).st_mtime_ns for f in os.listdir(feb)}
    partitions.write_month_partitions(trips_df(spark, [trip(file_month="01")]), scratch)
    after = {f: os.stat(os.path.join(feb, f)).st_mtime_ns for f in os.listdir(feb)}
    assert before == after
    counts = sorted(tuple(r) for r in partitions.month_row_counts(spark, scratch).collect())
    assert counts == [("2024", "01", 1), ("2024", "02", 1), ("2024", "03", 1)]


def test_type_drift_is_found_from_the_files(spark, scratch):
    from pyspark.sql import functions as F

    _land(spark, scratch, "2024", "01", [trip(passenger_count=2, Airport_fee=1.75)])
    _land(spark, scratch, "2024", "02", [trip(passenger_count=4)], rename=("Airport_fee", "airport_fee"))
    df = trips_df(spark, [trip(passenger_count=3, VendorID=None)]).drop("file_year", "file_month", "Airport_fee")
    (df.withColumn("passenger_count", F.col("passenger_count").cast("double"))
     .withColumn("VendorID", F.col("VendorID").cast("bigint"))
     .write.parquet(trips.month_folder(scratch, "2024", "03")))
    assert trips.landed_months(spark, scratch) == [("2024", "01"), ("2024", "02"), ("2024", "03")]
    out = trips.scan_months_with_type_drift(spark, scratch)
    assert out.schema == trips.LANDED_SCHEMA
    got = sorted((r.month, r.passenger_count, r.Airport_fee) for r in out.collect())
    assert got == [("01", 2, 1.75), ("02", 4, 0.0), ("03", 3, None)]


def test_no_drift_reads_in_one_scan(spark, scratch):
    _land(spark, scratch, "2024", "01", [trip()])
    _land(spark, scratch, "2024", "02", [trip()], rename=("Airport_fee", "airport_fee"))
    out = trips.scan_months_with_type_drift(spark, scratch)
    assert "Union" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert out.count() == 2


def test_empty_root_reads_as_no_rows(spark, scratch):
    assert trips.landed_months(spark, scratch) == []
    out = trips.scan_months_with_type_drift(spark, scratch)
    assert out.schema == trips.LANDED_SCHEMA and out.count() == 0


@pytest.mark.parametrize("write", [partitions.write_month_partitions, month_tables.write_months])
def test_month_writes_keep_folders_open_instead_of_sorting(spark, scratch, monkeypatch, write):
    name, plain, during = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(name)

    def parquet(self, path, *args, **kwargs):
        during.append(int(spark.conf.get(name)))
        return plain(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    months = [f"{i % 12 + 1:02d}" for i in range(48)]
    write(trips_df(spark, [trip(file_month=m) for m in months]).coalesce(1), scratch)
    assert during and min(during) >= 24 and spark.conf.get(name) == before
    assert spark.read.parquet(scratch).count() == len(months)
