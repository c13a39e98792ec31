"""Publish the layers in the catalog: schemas ``silver`` and ``gold`` and five views.

The silver view is SQL over the landed-file pattern, so its file listing is
taken when the view is queried, not when it is created: a month landed later
is seen by the next query.  The dimension views are literal ``VALUES`` tables
and a typed projection of the zone CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators import dimensions as D
from fareway.operators.clean import silver_select_list
from fareway.schemas import ZONE_CSV_SCHEMA
from fareway.sources.trips import DEFAULT_SUBFOLDER, all_months_glob

SILVER_VIEW = ("silver", "vw_trips")
DIMENSION_VIEWS = [("gold", "dim_vendor"), ("gold", "dim_payment_type"), ("gold", "dim_rate_code"),
                   ("gold", "dim_location")]


def _sql_text(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(int(value))


def _values_view_sql(rows: list[tuple], columns: list[str]) -> str:
    body = ", ".join("(" + ", ".join(_sql_text(v) for v in row) + ")" for row in rows)
    return f"SELECT * FROM VALUES {body} AS t({', '.join(columns)})"


def _path_literal(path: str) -> str:
    if "`" in path:
        raise ValueError(f"path may not contain a backtick: {path!r}")
    return path


def create_schemas(spark: SparkSession, location: str | None = None) -> None:
    for schema in ("silver", "gold"):
        where = f" LOCATION '{_path_literal(location.rstrip('/'))}/{schema}.db'" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")


def publish_layer_views(spark: SparkSession, trips_root: str, zone_csv: str,
                        subfolder: str = DEFAULT_SUBFOLDER, schema_location: str | None = None) -> DataFrame:
    """Create both schemas if missing and create or replace the five layer views.

    Returns one row per view with the row count a query of it returns now.
    """
    create_schemas(spark, schema_location)
    glob = _path_literal(all_months_glob(trips_root, subfolder))
    select = ",\n  ".join(silver_select_list())
    spark.sql(f"CREATE OR REPLACE VIEW silver.vw_trips AS SELECT\n  {select}\nFROM parquet.`{glob}` "
              "WITH (mergeSchema = 'true')")  # the columns of all months, not of whichever file comes first

    spark.sql("CREATE OR REPLACE VIEW gold.dim_vendor AS "
              + _values_view_sql(D.VENDORS, ["vendor_id", "vendor_name", "vendor_code"]))
    spark.sql("CREATE OR REPLACE VIEW gold.dim_payment_type AS "
              + _values_view_sql(D.PAYMENT_TYPES, ["payment_type_id", "payment_description", "payment_code"]))
    spark.sql("CREATE OR REPLACE VIEW gold.dim_rate_code AS "
              + _values_view_sql(D.RATE_CODES, ["rate_code_id", "rate_description", "rate_code"]))

    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ZONE_CSV_SCHEMA.fields)
    spark.sql("DROP TABLE IF EXISTS gold.zone_lookup_csv")
    spark.sql(
        f"CREATE TABLE gold.zone_lookup_csv ({cols}) USING csv OPTIONS ("
        f"path '{_path_literal(zone_csv)}', header 'true', encoding 'UTF-8', enforceSchema 'false', "
        "mode 'FAILFAST')")
    spark.sql("CREATE OR REPLACE VIEW gold.dim_location AS SELECT CAST(LocationID AS SMALLINT) AS location_id, "
              "Borough AS borough, Zone AS zone_name, service_zone FROM gold.zone_lookup_csv")

    return layer_view_counts(spark)


def layer_view_counts(spark: SparkSession) -> DataFrame:
    """Rows each of the five layer views returns; the views are resolved (and listed) now."""
    out = None
    for schema, view in [SILVER_VIEW, *DIMENSION_VIEWS]:
        row = spark.table(f"{schema}.{view}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(schema).alias("schema_name"), F.lit(view).alias("view_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out
