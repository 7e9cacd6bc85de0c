"""Current-snapshot dimensions with surrogate ids and validity columns.

Each run rebuilds a dimension from its raw table; there is no history. A code
spelt two ways keeps two rows (distinct covers the whole attribute tuple), so
it multiplies the facts that join to it; ``duplicate_codes`` exposes them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators.keys import assign_surrogate_keys
from ferrule.session import run_date_of

OPEN_END = date(9999, 12, 31)

CLIENT_COLS = ["client_code", "client_name", "region", "segment", "email"]
PRODUCT_COLS = [
    "product_code",
    "product_name",
    "category",
    "brand",
    "analog_eu_brand",
    "technical_params",
    "country_of_prod",
]
WAREHOUSE_COLS = ["warehouse_code", "warehouse_name", "city", "country", "warehouse_type"]
SUPPLIER_COLS = ["supplier_code", "supplier_name", "country", "city"]


def stamp_validity(df: DataFrame, run_ts: datetime) -> DataFrame:
    """valid_from = run day (UTC), valid_to = 9999-12-31, is_current = true, load_dttm = run_ts."""
    return df.withColumns(
        {
            "valid_from": F.lit(run_date_of(run_ts)),
            "valid_to": F.lit(OPEN_END),
            "is_current": F.lit(True),
            "load_dttm": F.lit(run_ts).cast("timestamp"),
        }
    )


def _dimension(raw: DataFrame, cols: list[str], id_col: str, run_ts: datetime, distinct: bool) -> DataFrame:
    rows = raw.select(*cols)
    if distinct:
        rows = rows.distinct()
    keyed = assign_surrogate_keys(rows, cols, id_col)
    return stamp_validity(keyed, run_ts)


def dim_clients(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per distinct client tuple, numbered in attribute order."""
    return _dimension(raw, CLIENT_COLS, "client_id", run_ts, distinct=True)


def dim_products(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Every raw product row (repeats kept), numbered in attribute order."""
    return _dimension(raw, PRODUCT_COLS, "product_id", run_ts, distinct=False)


def dim_warehouses(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per distinct warehouse tuple, numbered in attribute order."""
    return _dimension(raw, WAREHOUSE_COLS, "warehouse_id", run_ts, distinct=True)


def dim_suppliers(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per distinct supplier tuple, numbered in attribute order."""
    return _dimension(raw, SUPPLIER_COLS, "supplier_id", run_ts, distinct=True)


def dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Calendar: one row per day from start to end with year and month.

    Its size is bounded by the day count of the range, never by the data.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_id")
    )
    return days.select("date_id", F.year("date_id").alias("year"), F.month("date_id").alias("month"))


def duplicate_codes(dim: DataFrame, dimension: str, code_col: str, attr_cols: list[str]) -> DataFrame:
    """Codes on two or more rows of a dimension: row count and distinct attribute tuples.

    Two aggregations with map-side combining, so a code shared by a huge number
    of rows is still counted in parallel.
    """
    tuples = dim.groupBy(*attr_cols).agg(F.count(F.lit(1)).alias("_n"))
    per_code = tuples.groupBy(code_col).agg(
        F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("variants")
    )
    return per_code.where(F.col("row_count") >= 2).select(
        F.lit(dimension).alias("dimension"), F.col(code_col).alias("code"), "row_count", "variants"
    )
