"""Declared schemas of every table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 raw trip columns, in file order, with the types the raw layer is read as.
RAW_TRIP_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]

RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])
RAW_TRIP_COLUMNS = [n for n, _ in RAW_TRIP_FIELDS]

# Partition keys of a landed file, as zero-padded text.
FILE_KEY_FIELDS = [("file_year", T.StringType()), ("file_month", T.StringType())]

# The trip table as delivered: file keys first, then the raw columns.
TRIP_RECORDS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FILE_KEY_FIELDS] + list(RAW_TRIP_SCHEMA.fields)
)

# Zone lookup as declared for the CSV reader (header LocationID,Borough,Zone,service_zone).
ZONE_CSV_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

# One event of the append-only run log: seq 0 starts a run, seq >= 1 ends it.
RUN_EVENT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("seq", T.IntegerType(), True),
    T.StructField("event_time", T.TimestampNTZType(), True),
    T.StructField("pipeline_name", T.StringType(), True),
    T.StructField("p_year", T.StringType(), True),
    T.StructField("p_month", T.StringType(), True),
    T.StructField("p_day", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("files_written", T.LongType(), True),
    T.StructField("bytes_written", T.LongType(), True),
    T.StructField("error_message", T.StringType(), True),
])
RUN_EVENT_COLUMNS = [f.name for f in RUN_EVENT_SCHEMA.fields]

MONTH_STRUCT = T.StructType([
    T.StructField("year", T.StringType(), True),
    T.StructField("month", T.StringType(), True),
])

LOAD_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("pipeline_name", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
    T.StructField("window_start", T.TimestampNTZType(), True),
    T.StructField("p_day", T.StringType(), True),
    T.StructField("months", T.ArrayType(MONTH_STRUCT, True), True),
])

SOURCE_FILE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("year", T.StringType(), True),
    T.StructField("month", T.StringType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("last_modified", T.TimestampNTZType(), True),
])

# The folded run log: one row per run.
RUN_LOG_COLUMNS = [
    "log_id", "pipeline_name", "run_id", "p_year", "p_month", "p_day", "status",
    "files_written", "bytes_written", "start_time", "end_time", "error_message",
]

# Silver column order.
SILVER_COLUMNS = [
    "vendor_id", "rate_code_id", "payment_type_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "trip_duration_mins",
    "trip_distance_miles", "passenger_count", "store_and_fwd_flag", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee", "total_amount", "is_passenger_known",
    "is_valid_trip", "is_outlier",
]

# Gold (labelled) column order.
GOLD_COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "trip_duration_mins", "trip_distance_miles",
    "fare_amount", "tip_amount", "total_amount", "vendor_name", "payment_description",
    "rate_description", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough",
]

TABLES = {
    "trip_records": TRIP_RECORDS_SCHEMA,
    "zone_lookup": ZONE_CSV_SCHEMA,
    "run_events": RUN_EVENT_SCHEMA,
    "load_requests": LOAD_REQUEST_SCHEMA,
    "source_files": SOURCE_FILE_SCHEMA,
}
