"""Warehouse jobs over the six feed tables of a data folder.

Each public function takes ``(spark, root)``: ``root`` is a folder holding the
feed tables as ``<name>.parquet``. They build the layers the query needs and
return its DataFrame. Loads, dimensions, facts and marts also replace their
table, named like the function, below ``target`` (by default a folder of the
checkpoint root). ``refresh_warehouse`` runs the whole chain and reads each
layer back from disk, so later layers start from short lineages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ferrule.operators import dimensions as dims
from ferrule.operators import facts
from ferrule.operators import marts
from ferrule.operators.keys import broadcast_if_small
from ferrule.session import DEFAULT_RUN_TS, checkpoint_root, read_table
from ferrule.sources import feeds as feedsrc
from ferrule.sources.dated import create_dated, deliver, read_dated
from ferrule.sources.sinks import read_current, replace_table


def table_folder(spark: SparkSession) -> str:
    """Where jobs keep their tables unless told otherwise."""
    return f"{checkpoint_root(spark).rstrip('/')}/warehouse"


def stored(job: Callable[..., DataFrame], sort_by: list[str] | None = None) -> Callable[..., DataFrame]:
    """The job with one step more: its rows replace the table of its name below ``target``."""

    @wraps(job)
    def run(spark: SparkSession, root: str, *args, target: str | None = None, **options) -> DataFrame:
        return replace_table(job(spark, root, *args, **options), f"{target or table_folder(spark)}/{job.__name__}", sort_by)

    return run


def calendar_span(sales_feed: DataFrame) -> tuple[date, date]:
    """First and last real day in the sales feed; one old day if it has none.

    The day that stands for missing dates is no real one.
    """
    day = F.nullif(F.try_to_date("doc_date", "yyyy-MM-dd"), F.lit(dims.OPEN_END))
    row = sales_feed.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    return row["first"] or date(1970, 1, 1), row["last"] or date(1970, 1, 1)


@dataclass
class Layers:
    """Lazily built warehouse layers of one run.

    The calendar runs from ``start`` to ``end``; what isn't given comes from
    the sales feed, so no sale falls outside by default.
    """

    spark: SparkSession
    root: str
    run_ts: datetime = DEFAULT_RUN_TS
    start: date | None = None
    end: date | None = None

    def __post_init__(self):
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def feed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def raw(self, feed: str) -> DataFrame:
        spec = feedsrc.FEEDS[feed]
        return self._memo(("raw", feed), lambda: feedsrc.load_raw(self.feed(feed), spec, self.run_ts))

    def clients(self) -> DataFrame:
        return self._memo("clients", lambda: dims.dim_clients(self.raw("feed_clients"), self.run_ts))

    def products(self) -> DataFrame:
        return self._memo("products", lambda: dims.dim_products(self.raw("feed_products"), self.run_ts))

    def warehouses(self) -> DataFrame:
        return self._memo("warehouses", lambda: dims.dim_warehouses(self.raw("feed_warehouses"), self.run_ts))

    def suppliers(self) -> DataFrame:
        return self._memo("suppliers", lambda: dims.dim_suppliers(self.raw("feed_suppliers"), self.run_ts))

    def dates(self) -> DataFrame:
        def build():
            first, last = (self.start, self.end) if self.start and self.end else calendar_span(self.feed("feed_sales"))
            return dims.dim_date(self.spark, self.start or first, self.end or last)

        return self._memo("dates", build)

    def sales(self) -> DataFrame:
        return self._memo(
            "sales",
            lambda: facts.fact_sales(
                self.raw("feed_sales"), self.clients(), self.products(), self.warehouses(), self.dates(), self.run_ts
            ),
        )

    def purchases(self) -> DataFrame:
        return self._memo(
            "purchases",
            lambda: facts.fact_purchases(
                self.raw("feed_purchases"), self.suppliers(), self.products(), self.warehouses(), self.run_ts
            ),
        )


# ---- raw loads -------------------------------------------------------------


def _load(feed: str):
    def run(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
        spec = feedsrc.FEEDS[feed]
        return feedsrc.load_raw(read_table(spark, root, feed), spec, run_ts)

    run.__name__ = feedsrc.FEEDS[feed].query
    run.__doc__ = f"Typed raw table of the accepted files of ``{feed}``."
    return stored(run)


load_raw_sales = _load("feed_sales")
load_raw_purchases = _load("feed_purchases")
load_raw_clients = _load("feed_clients")
load_raw_products = _load("feed_products")
load_raw_warehouses = _load("feed_warehouses")
load_raw_suppliers = _load("feed_suppliers")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@stored
def feed_violations(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report: every cell of the six feeds that breaks its rule, with the reason."""
    return _union_all(
        [feedsrc.feed_violations(read_table(spark, root, f), spec) for f, spec in feedsrc.FEEDS.items()]
    )


def rejected_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every feed file the loaders reject: rows, bad lines and the kinds of violation."""
    return _union_all(
        [feedsrc.rejected_file_report(read_table(spark, root, f), spec) for f, spec in feedsrc.FEEDS.items()]
    )


def feed_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: files seen, files rejected, rows loaded and rows rejected."""
    return _union_all([feedsrc.load_counts(read_table(spark, root, f), spec) for f, spec in feedsrc.FEEDS.items()])


def load_feeds_from_csv(spark: SparkSession, store: str, target: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Loads the CSV files below ``<store>/<feed>`` into the six raw tables below ``target``.

    All files are judged before the first table is replaced. Returns one row
    per file: what was loaded, or why it was rejected.
    """
    checkpoint_root(spark)
    lines = {f: feedsrc.read_feed_files(spark, f"{store}/{f}", spec).checkpoint() for f, spec in feedsrc.FEEDS.items()}
    report = _union_all([feedsrc.file_report(lines[f], spec) for f, spec in feedsrc.FEEDS.items()]).checkpoint()
    for feed, spec in feedsrc.FEEDS.items():
        rejected = report.where((F.col("feed") == feed) & (F.col("status") == "rejected")).select("file_name")
        accepted = lines[feed].where(F.col("line_no") > 0).join(broadcast_if_small(rejected), "file_name", "left_anti")
        replace_table(feedsrc.raw_rows(accepted, spec, run_ts), f"{target}/{spec.query}")
    return report


# ---- dimensions and facts ---------------------------------------------------


@stored
def dim_clients(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current clients dimension."""
    return Layers(spark, root, run_ts).clients()


@stored
def dim_products(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current products dimension."""
    return Layers(spark, root, run_ts).products()


@stored
def dim_warehouses(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current warehouses dimension."""
    return Layers(spark, root, run_ts).warehouses()


@stored
def dim_suppliers(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current suppliers dimension."""
    return Layers(spark, root, run_ts).suppliers()


def dim_date(spark: SparkSession, root: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Calendar table of the run."""
    return Layers(spark, root, start=start, end=end).dates()


@partial(stored, sort_by=["date_id"])
def fact_sales(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Sales fact keyed by client, product, warehouse and day; unknown codes kept."""
    return Layers(spark, root, run_ts, start, end).sales()


@stored
def fact_purchases(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Purchases fact keyed by supplier, product and warehouse; unknown codes dropped."""
    return Layers(spark, root, run_ts).purchases()


def _file_day(col: str = "file_name"):
    parts = F.regexp_extract(F.col(col), r"(\d{4})/(\d{2})/(\d{2})/[^/]*$", 0)
    return F.try_to_date(F.substring(parts, 1, 10), "yyyy/MM/dd")


def replace_day_sales(
    spark: SparkSession, root: str, run_date: date = date(2024, 3, 18), run_ts: datetime = DEFAULT_RUN_TS, target: str | None = None
) -> DataFrame:
    """Daily sales refresh as literally specified: drop the run day from the stored fact, append all incoming rows.

    The stored fact is first built from the feed files exported before the run
    day; the incoming fact comes from the whole feed.
    """
    layers = Layers(spark, root, run_ts)
    raw = layers.raw("feed_sales")
    args = (layers.clients(), layers.products(), layers.warehouses(), layers.dates(), run_ts)
    table = f"{target or table_folder(spark)}/daily_fact_sales"
    replace_table(facts.fact_sales(raw.where(_file_day() < F.lit(run_date)), *args), table)
    out = facts.replace_day(read_current(spark, table).drop("sale_id"), facts.fact_sales_rows(raw, *args), "date_id", run_date)
    return replace_table(out.withColumn("sale_id", F.monotonically_increasing_id()).select(*facts.SALES_FACT_COLS), table)


def sales_by_delivery(layers: Layers) -> DataFrame:
    """Sales fact rows of the whole feed with the day on which their file was ``delivered``."""
    raw = layers.raw("feed_sales").withColumn("delivered", _file_day())
    args = (layers.clients(), layers.products(), layers.warehouses(), layers.dates(), layers.run_ts)
    return facts.delivery_ids(facts.fact_sales_rows(raw, *args, keep=("delivered",)))


def update_sales_daily(
    spark: SparkSession, root: str, first_run: date = date(2024, 12, 1), run_ts: datetime = DEFAULT_RUN_TS, target: str | None = None
) -> DataFrame:
    """Brings the stored sales fact up to date delivery by delivery; returns the dates that gained rows, before and after.

    Files delivered before ``first_run``, or on no known day, make up the fact
    at first. Each later day rewrites only the dates that its lines fall on, so
    late lines reach their old dates and nothing is lost or doubled.
    """
    table = f"{target or table_folder(spark)}/sales_by_date/{uuid.uuid4().hex}"
    waiting = f"{table}/waiting"
    late = F.coalesce(F.col("delivered") >= F.lit(first_run), F.lit(False))
    rows = sales_by_delivery(Layers(spark, root, run_ts))
    rows.withColumn("run", F.when(late, F.col("delivered"))).hint("rebalance", "run").write.partitionBy("run").parquet(waiting)
    rows = spark.read.schema(StructType([*rows.schema, StructField("run", DateType())])).parquet(waiting)
    create_dated(rows.where("run IS NULL").drop("run"), table)
    before = _lines_by_date(spark, table, rows.drop("run").schema)
    for day in [r["run"] for r in rows.where("run IS NOT NULL").select("run").distinct().orderBy("run").collect()]:
        deliver(rows.where(F.col("run") == F.lit(day)).drop("run"), table, day)
    after = _lines_by_date(spark, table, rows.drop("run").schema)
    old = before.select("date_id", F.col("lines").alias("lines_before"), F.col("amount").alias("amount_before"))
    gained = after.join(old, "date_id", "left").where(F.col("lines") > F.coalesce("lines_before", F.lit(0)))
    return gained.select(
        "date_id", F.coalesce("lines_before", F.lit(0)).cast("long").alias("lines_before"), F.col("lines").alias("lines_after"),
        F.coalesce("amount_before", F.lit(0)).cast("decimal(28,4)").alias("amount_before"), F.col("amount").alias("amount_after"),
    )


def _lines_by_date(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,4)")
    return read_dated(spark, table, schema).groupBy("date_id").agg(F.count("*").alias("lines"), amount.alias("amount"))


def sales_unmatched_codes(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Raw sales lines whose client, product, warehouse code or date finds no dimension row."""
    layers = Layers(spark, root, run_ts)
    return facts.unmatched_codes(
        layers.raw("feed_sales"), layers.clients(), layers.products(), layers.warehouses(), layers.dates()
    )


def duplicate_dimension_codes(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Business codes on more than one row of a built dimension."""
    layers = Layers(spark, root, run_ts)
    return _union_all(
        [
            dims.duplicate_codes(layers.clients(), "clients", "client_code", dims.CLIENT_COLS),
            dims.duplicate_codes(layers.products(), "products", "product_code", dims.PRODUCT_COLS),
            dims.duplicate_codes(layers.warehouses(), "warehouses", "warehouse_code", dims.WAREHOUSE_COLS),
            dims.duplicate_codes(layers.suppliers(), "suppliers", "supplier_code", dims.SUPPLIER_COLS),
        ]
    )


# ---- marts ------------------------------------------------------------------


@stored
def sales_brand_mart(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Daily sales by brand, category, origin, EU analogue, client region and segment."""
    w = Layers(spark, root, run_ts, start, end)
    return marts.sales_brand_mart(w.sales(), w.dates(), w.products(), w.clients(), run_ts)


@stored
def sales_warehouse_mart(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Daily sales quantity, amount and line count per warehouse."""
    w = Layers(spark, root, run_ts, start, end)
    return marts.sales_warehouse_mart(w.sales(), w.dates(), w.warehouses(), run_ts)


@stored
def clients_performance_mart(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Per client: lines, first and last day, lifetime value and house-brand split."""
    w = Layers(spark, root, run_ts, start, end)
    return marts.clients_performance_mart(w.clients(), w.sales(), w.products(), run_ts)


@stored
def margin_by_product_mart(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Per product: mean prices, their difference and the sold and bought totals."""
    w = Layers(spark, root, run_ts, start, end)
    return marts.margin_by_product_mart(w.products(), w.sales(), w.purchases(), run_ts)


@stored
def margin_by_client_brand_mart(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Per client and brand: amounts and margin over every sale-purchase pair of a product."""
    w = Layers(spark, root, run_ts, start, end)
    return marts.margin_by_client_brand_mart(w.clients(), w.sales(), w.purchases(), w.products(), run_ts)


def margin_at_purchase_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross margin per product at the purchase prices known on each sale's day."""
    w = Layers(spark, root)
    return marts.margin_at_purchase_cost(w.raw("feed_sales"), w.raw("feed_purchases"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that customers buy in the same sales document, and how far above chance."""
    return marts.products_bought_together(Layers(spark, root).raw("feed_sales"))


# ---- whole refresh ----------------------------------------------------------


def run_refresh(
    spark: SparkSession,
    root: str,
    target: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Feeds -> raw tables -> dimensions and calendar -> facts -> marts, each written in full.

    Every table at ``<target>/<table>`` gets new content, so a rerun replaces
    and never appends; ``read_current`` reads it. Later layers read the written
    tables. Returns one row per written table with its row count.
    """
    counts: list[tuple[str, int]] = []

    def put(name: str, df: DataFrame, sort_by=None) -> DataFrame:
        table = replace_table(df, f"{target.rstrip('/')}/{name}", sort_by)
        counts.append((name, table.count()))
        return table

    raw = {}
    for feed, spec in feedsrc.FEEDS.items():
        raw[feed] = put(spec.query, feedsrc.load_raw(read_table(spark, root, feed), spec, run_ts))
    clients = put("dim_clients", dims.dim_clients(raw["feed_clients"], run_ts))
    products = put("dim_products", dims.dim_products(raw["feed_products"], run_ts))
    warehouses = put("dim_warehouses", dims.dim_warehouses(raw["feed_warehouses"], run_ts))
    suppliers = put("dim_suppliers", dims.dim_suppliers(raw["feed_suppliers"], run_ts))
    dates = put("dim_date", dim_date(spark, root, start, end))
    sales = put(
        "fact_sales",
        facts.fact_sales(raw["feed_sales"], clients, products, warehouses, dates, run_ts),
        sort_by=["date_id"],
    )
    purchases = put("fact_purchases", facts.fact_purchases(raw["feed_purchases"], suppliers, products, warehouses, run_ts))
    put("sales_brand_mart", marts.sales_brand_mart(sales, dates, products, clients, run_ts))
    put("sales_warehouse_mart", marts.sales_warehouse_mart(sales, dates, warehouses, run_ts))
    put("clients_performance_mart", marts.clients_performance_mart(clients, sales, products, run_ts))
    put("margin_by_product_mart", marts.margin_by_product_mart(products, sales, purchases, run_ts))
    put("margin_by_client_brand_mart", marts.margin_by_client_brand_mart(clients, sales, purchases, products, run_ts))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def refresh_warehouse(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Whole warehouse refresh into the default table folder."""
    return run_refresh(spark, root, table_folder(spark), run_ts, start, end)
