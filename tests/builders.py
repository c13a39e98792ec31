"""Small raw-trip rows built inside the tests."""

from __future__ import annotations

import datetime as dt

from fareway.schemas import TRIP_RECORDS_SCHEMA

BASE = {
    "file_year": "2024", "file_month": "01",
    "VendorID": 2,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 15, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 15, 10, 12, 0),
    "passenger_count": 1, "trip_distance": 2.5, "RatecodeID": 1, "store_and_fwd_flag": "N",
    "PULocationID": 142, "DOLocationID": 236, "payment_type": 1,
    "fare_amount": 14.2, "extra": 1.0, "mta_tax": 0.5, "tip_amount": 3.0, "tolls_amount": 0.0,
    "improvement_surcharge": 1.0, "total_amount": 21.2, "congestion_surcharge": 2.5, "Airport_fee": 0.0,
}


def trip(**changes) -> tuple:
    row = {**BASE, **changes}
    return tuple(row[f.name] for f in TRIP_RECORDS_SCHEMA.fields)


def trips_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TRIP_RECORDS_SCHEMA)
