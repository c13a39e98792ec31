"""Bring given months up to date in every layer: raw files, silver and gold.

Silver and gold are tables by file month, and a month in them is always the projection of that month's landed
files. The jobs here and the streams in ``fareway.streaming.jobs`` share these steps, so they can write the same
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.months import clean_month, clean_year
from fareway.operators import dimensions, runlog, star
from fareway.operators.clean import to_silver
from fareway.plans.builds import publish_table_view
from fareway.plans.ingest import BACKFILL_PARALLELISM, MANUAL_PIPELINE, LoadContext, append_events, run_loads
from fareway.schemas import RUN_EVENT_SCHEMA
from fareway.session import new_work_dir
from fareway.sources.landing import RetryPolicy
from fareway.sources.month_tables import KEYS, of_months, read_months, write_months
from fareway.sources.trips import DEFAULT_SUBFOLDER, scan_months_with_type_drift

Months = list[tuple[str, str]]


def landed_silver(spark: SparkSession, landed_root: str, months: Months, subfolder: str = DEFAULT_SUBFOLDER) -> DataFrame:
    """Silver rows of these months' landed files, whatever types the files store."""
    return silver_of_landed(scan_months_with_type_drift(spark, landed_root, months, subfolder))


def silver_of_landed(raw: DataFrame) -> DataFrame:
    """Silver rows with their file month, from landed rows with ``year`` and ``month``."""
    return to_silver(raw.withColumnRenamed("year", KEYS[0]).withColumnRenamed("month", KEYS[1]), keep=KEYS)


def gold_of_silver(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Labelled clean trips with their file month."""
    return star.gold_trips(silver, silver.sparkSession, dimensions.dim_location(zones), keep=KEYS)


def rebuild_silver(spark: SparkSession, landed_root: str, months: Months, target: str,
                   subfolder: str = DEFAULT_SUBFOLDER) -> DataFrame:
    """Replace these months of the silver table from their landed files; returns the whole table."""
    silver = landed_silver(spark, landed_root, months, subfolder)
    write_months(silver, target, months)
    return read_months(spark, target, silver)


def rebuild_gold(silver: DataFrame, zones: DataFrame, months: Months, target: str) -> DataFrame:
    """Replace these months of the gold table from the silver one; returns the whole table."""
    gold = gold_of_silver(of_months(silver, months), zones)
    write_months(gold, target, months)
    return read_months(silver.sparkSession, target, gold)


def parse_months(spark: SparkSession, months: Months | tuple[str, str]) -> DataFrame:
    """Each given month as it came and, if valid, as zero-padded ``year`` and ``month``."""
    given = [months] if isinstance(months, tuple) else months
    raw = spark.createDataFrame([tuple(m) for m in given], "raw_year string, raw_month string").distinct()
    year, month = clean_year(F.col("raw_year")), clean_month(F.col("raw_month"))
    valid = year.isNotNull() & month.isNotNull()
    return raw.select("*", F.when(valid, year).alias("year"), F.when(valid, month).alias("month"), valid.alias("is_valid"))


def refresh_months(
    spark: SparkSession,
    months: Months | tuple[str, str],
    sources: DataFrame,
    zones: DataFrame,
    lake: str,
    quarantine: str,
    policy: RetryPolicy = RetryPolicy(),
    parallelism: int = BACKFILL_PARALLELISM,
    silver_view: str = "silver.trips",
    gold_view: str = "gold.trips",
) -> DataFrame:
    """Land the given months, build silver and gold for just those, and publish both as views.

    ``months`` is one (year, month) or a list. Invalid ones are added to the ``quarantine`` folder. Files come
    from ``sources`` (url, year, month, http_status[, fetch_url]) and go to ``bronze``, ``run_log``, ``silver`` and
    ``gold`` under ``lake``. A month that the run log calls loaded is not copied again, only built again. Returns
    one row per valid month: status, trips in each layer and the revenue in gold. A month whose copy fails is
    reported as FAILED with zeros and keeps the rows it had.
    """
    root, work = lake.rstrip("/"), new_work_dir(spark, "refresh_months")
    context = LoadContext(spark, sources, f"{root}/bronze", f"{root}/run_log", work, policy=policy)
    append_events(spark.createDataFrame([], RUN_EVENT_SCHEMA), context.log_dir)  # a first run finds an empty log
    parsed = parse_months(spark, months)
    parsed.where(~F.col("is_valid")).select("raw_year", "raw_month").write.mode("append").parquet(quarantine)
    asked = parsed.where("is_valid").select("year", "month").distinct()
    asked.write.parquet(f"{work}/asked")
    asked = spark.read.parquet(f"{work}/asked")
    loaded = runlog.loaded_months(context.run_log()).join(asked, ["year", "month"], "left_semi")
    loaded.write.parquet(f"{work}/loaded")
    loaded = spark.read.parquet(f"{work}/loaded")
    copied = run_loads(context, asked.join(loaded, ["year", "month"], "left_anti"), MANUAL_PIPELINE, parallelism)
    # Months asked for are arguments of one call, so the driver can hold them.
    landed = sorted((r.year, r.month) for r in loaded.union(copied.where("ok").select("year", "month")).collect())
    if not landed:
        return asked.select("year", "month", F.lit("FAILED").alias("status"), *(
            F.lit(0).cast(kind).alias(name) for name, kind in
            (("raw_trips", "bigint"), ("silver_trips", "bigint"), ("gold_trips", "bigint"), ("revenue", "decimal(20,2)"))))
    silver = rebuild_silver(spark, context.target_root, landed, f"{root}/silver")
    gold = rebuild_gold(silver, zones, landed, f"{root}/gold")
    publish_table_view(spark, silver_view, f"{root}/silver", silver)
    publish_table_view(spark, gold_view, f"{root}/gold", gold)
    raw = scan_months_with_type_drift(spark, context.target_root, landed)
    count, revenue = F.count("*"), F.sum("total_amount")
    layers = [
        raw.groupBy("year", "month").agg(count.alias("raw_trips")),
        _by_month(of_months(spark.table(silver_view), landed)).agg(count.alias("silver_trips")),
        _by_month(of_months(spark.table(gold_view), landed)).agg(count.alias("gold_trips"), revenue.alias("revenue")),
    ]
    built = spark.createDataFrame(landed, "year string, month string").withColumn("status", F.lit("SUCCESS"))
    report = asked.join(built, ["year", "month"], "left").fillna("FAILED", ["status"])
    for layer in layers:
        report = report.join(layer, ["year", "month"], "left")
    numbers = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("raw_trips", "silver_trips", "gold_trips")]
    return report.select("year", "month", "status", *numbers, F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def _by_month(table: DataFrame):
    return table.groupBy(F.col(KEYS[0]).alias("year"), F.col(KEYS[1]).alias("month"))
