"""Sales and purchase facts: raw lines keyed by dimension surrogate ids.

Dimensions join on business codes. Each dimension is broadcast only after a
row-count check (``broadcast_if_small``); a larger one is shuffle-joined, and
AQE splits the partitions of hot codes (one client may hold a tenth of all
lines). The calendar is bounded by its day count and always broadcast.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.operators.dimensions import OPEN_END
from ferrule.operators.keys import broadcast_if_small

SALES_FACT_COLS = [
    "sale_id",
    "date_id",
    "client_id",
    "product_id",
    "warehouse_id",
    "quantity",
    "price",
    "amount",
    "doc_type",
    "doc_id",
    "load_dttm",
]


def _code_ids(dim: DataFrame, code: str, id_col: str, alias: str) -> DataFrame:
    return broadcast_if_small(dim.select(F.col(code).alias(alias), id_col))


def fact_sales_rows(
    raw: DataFrame,
    clients: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    dates: DataFrame,
    run_ts: datetime,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Sales fact without its ``sale_id`` (see ``fact_sales``), with the columns of ``raw`` named in ``keep``."""
    cal = F.broadcast(dates.select(F.col("date_id").alias("_cal_day")).distinct())
    joined = (
        raw.join(
            _code_ids(clients, "client_code", "client_id", "_c"), F.col("client_code") == F.col("_c"), "left"
        )
        .join(_code_ids(products, "product_code", "product_id", "_p"), F.col("product_code") == F.col("_p"), "left")
        .join(
            _code_ids(warehouses, "warehouse_code", "warehouse_id", "_w"),
            F.col("warehouse_code") == F.col("_w"),
            "left",
        )
        .join(cal, F.col("doc_date") == F.col("_cal_day"), "left")
    )
    return joined.select(
        F.coalesce(F.col("_cal_day"), F.lit(OPEN_END)).alias("date_id"),
        "client_id",
        "product_id",
        "warehouse_id",
        "quantity",
        "price",
        "amount",
        F.lit("sale").alias("doc_type"),
        "doc_id",
        F.lit(run_ts).cast("timestamp").alias("load_dttm"),
        *keep,
    )


def fact_sales(
    raw: DataFrame,
    clients: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    dates: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """One row per raw sales line and matching dimension rows (left joins).

    An unknown or NULL code gives a NULL id and keeps the line; repeated codes
    multiply it. A date outside the calendar (or NULL) becomes 9999-12-31.
    Amounts are copied, never recomputed.
    """
    rows = fact_sales_rows(raw, clients, products, warehouses, dates, run_ts)
    return rows.withColumn("sale_id", F.monotonically_increasing_id()).select(*SALES_FACT_COLS)


def fact_purchases(
    raw: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """One row per raw purchase line and matching supplier, product and warehouse rows.

    Inner joins: a line with any unknown code drops out. ``doc_date`` becomes
    ``purchase_date`` with no calendar check; the purchase document is not kept.
    """
    joined = (
        raw.join(_code_ids(suppliers, "supplier_code", "supplier_id", "_s"), F.col("supplier_code") == F.col("_s"))
        .join(_code_ids(products, "product_code", "product_id", "_p"), F.col("product_code") == F.col("_p"))
        .join(_code_ids(warehouses, "warehouse_code", "warehouse_id", "_w"), F.col("warehouse_code") == F.col("_w"))
    )
    return joined.select(
        F.col("doc_date").alias("purchase_date"),
        "supplier_id",
        "product_id",
        "warehouse_id",
        "quantity",
        "price",
        "amount",
        F.lit(run_ts).cast("timestamp").alias("load_dttm"),
    )


def delivery_ids(rows: DataFrame) -> DataFrame:
    """Adds a ``sale_id`` that no row of another delivery day has: the day's number leads the row's."""
    day = F.coalesce(F.unix_date("delivered"), F.lit(0)).cast("bigint")
    return rows.withColumn("sale_id", F.shiftleft(day, 47) + F.monotonically_increasing_id()).select(*SALES_FACT_COLS, "delivered")


def replace_day(existing: DataFrame, incoming: DataFrame, date_col: str, run_date: date) -> DataFrame:
    """Delete the rows dated ``run_date`` from ``existing``, then append every incoming row.

    This is the literal daily refresh: history before the run day that is also
    in ``incoming`` appears twice.
    """
    kept = existing.where(~F.col(date_col).eqNullSafe(F.lit(run_date)))
    return kept.unionByName(incoming)


def unmatched_codes(raw: DataFrame, clients: DataFrame, products: DataFrame, warehouses: DataFrame, dates: DataFrame):
    """Raw sales lines whose code or date finds no dimension row, per (code_kind, code).

    One pass over the sales lines: each is flagged against the distinct codes
    of every dimension, then exploded into its unmatched kinds and aggregated.
    """

    def known(dim: DataFrame, code: str, flag: str) -> DataFrame:
        return broadcast_if_small(dim.select(F.col(code).alias(flag)).where(F.col(flag).isNotNull()).distinct())

    cal = F.broadcast(dates.select(F.col("date_id").alias("_d")).distinct())
    flagged = (
        raw.join(known(clients, "client_code", "_c"), F.col("client_code") == F.col("_c"), "left")
        .join(known(products, "product_code", "_p"), F.col("product_code") == F.col("_p"), "left")
        .join(known(warehouses, "warehouse_code", "_w"), F.col("warehouse_code") == F.col("_w"), "left")
        .join(cal, F.col("doc_date") == F.col("_d"), "left")
    )
    kinds = F.array(
        F.when(F.col("_c").isNull(), F.struct(F.lit("client").alias("k"), F.col("client_code").alias("c"))),
        F.when(F.col("_p").isNull(), F.struct(F.lit("product").alias("k"), F.col("product_code").alias("c"))),
        F.when(F.col("_w").isNull(), F.struct(F.lit("warehouse").alias("k"), F.col("warehouse_code").alias("c"))),
        F.when(
            F.col("_d").isNull(),
            F.struct(F.lit("date").alias("k"), F.date_format("doc_date", "yyyy-MM-dd").alias("c")),
        ),
    )
    exploded = flagged.select(F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("u"), "amount")
    return exploded.groupBy(F.col("u.k").alias("code_kind"), F.col("u.c").alias("code")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(28,4)").alias("amount")
    )
