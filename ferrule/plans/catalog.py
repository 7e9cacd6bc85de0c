"""Supplier catalog jobs over the ``supplier_lines`` table of a data folder.

Each public function takes ``(spark, root)`` and returns one query's
DataFrame. ``run_catalog`` is the whole job: discover, read, map, clean,
de-duplicate, load, export and report, where a failed file never stops the
others (file outcomes are data, not exceptions).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions import text as T
from ferrule.operators import catalog as cat
from ferrule.operators.keys import broadcast_if_small
from ferrule.session import DEFAULT_RUN_TS, checkpoint_root, read_table, run_date_of, scratch_path
from ferrule.sources import supplier_files as sf
from ferrule.sources.lines import read_file_lines
from ferrule.sources.sinks import export_csv_per_file, new_version, write_append, write_jdbc_batches

DEFAULT_RUN_DATE = run_date_of(DEFAULT_RUN_TS)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "supplier_lines")


def _all_files(lines: DataFrame) -> DataFrame:
    return lines.select("file_path").where(sf.is_catalog_csv(F.col("file_path"))).distinct()


def discover_supplier_files(
    spark: SparkSession, root: str, profile: str = "turkish_factory", run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """CSV files of one supplier source for a run day."""
    return sf.discover_files(_lines(spark, root), sf.PROFILES[profile], run_date)


def read_supplier_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier CSV cell bound to its header name."""
    return sf.read_supplier_csv(_lines(spark, root))


def map_catalog_columns(spark: SparkSession, root: str, run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Supplier records bound to the common catalog columns by profile."""
    return cat.map_catalog_columns(_lines(spark, root), run_date)


def _mapped(spark, root, run_date=DEFAULT_RUN_DATE):
    return cat.map_catalog_columns(_lines(spark, root), run_date)


def normalize_sku(spark: SparkSession, root: str) -> DataFrame:
    """Raw and normalised SKU of every supplier record."""
    m = _mapped(spark, root)
    return m.select("source_file", "line_no", F.col("sku").alias("raw_sku"), T.normalize_sku(F.col("sku")).alias("sku"))


def normalize_name(spark: SparkSession, root: str) -> DataFrame:
    """Raw and tidied product name of every supplier record."""
    m = _mapped(spark, root)
    return m.select(
        "source_file", "line_no", F.col("name").alias("raw_name"), T.normalize_name(F.col("name")).alias("name")
    )


def normalize_category(spark: SparkSession, root: str) -> DataFrame:
    """Raw and mapped category of every supplier record."""
    m = _mapped(spark, root)
    return m.select(
        "source_file",
        "line_no",
        F.col("category").alias("raw_category"),
        T.normalize_category(F.col("category")).alias("category"),
    )


def pack_specifications(spark: SparkSession, root: str) -> DataFrame:
    """JSON text of the non-standard attributes of every supplier record."""
    m = _mapped(spark, root)
    return m.select("source_file", "line_no", T.pack_specifications(cat.EXTRA_COLS).alias("specifications"))


def conform_catalog(spark: SparkSession, root: str, run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Cleaned catalog rows of every file, rows without a SKU dropped."""
    return cat.conform(_mapped(spark, root, run_date)).select(*cat.CONFORMED_COLS)


def dedup_catalog(spark: SparkSession, root: str, run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """First catalog row of each SKU within each file."""
    return cat.dedup_catalog(conform_catalog(spark, root, run_date))


def duplicate_sku_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog row whose SKU repeats within its file, with the count."""
    return cat.duplicate_rows(conform_catalog(spark, root))


def duplicate_sku_counts(spark: SparkSession, root: str) -> DataFrame:
    """SKUs repeated within a file with their counts, largest first."""
    return cat.duplicate_key_counts(conform_catalog(spark, root))


def catalog_load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per file: rows, rows without SKU, distinct SKUs and rows in duplicates."""
    lines = _lines(spark, root)
    return cat.load_stats(cat.map_catalog_columns(lines, DEFAULT_RUN_DATE), _all_files(lines))


def load_quality_log(
    spark: SparkSession, root: str, run_date: date = DEFAULT_RUN_DATE, run_ts: datetime = DEFAULT_RUN_TS, target: str | None = None
) -> DataFrame:
    """Audit rows of one catalog run, one per file with stats.

    They are appended to ``<target>/load_quality``, by default in a folder of
    the checkpoint root.
    """
    folder = target or f"{checkpoint_root(spark).rstrip('/')}/catalog"
    rows = cat.load_quality_log(catalog_load_stats(spark, root), run_date, run_ts).checkpoint()
    write_append(rows, f"{folder}/load_quality")
    return rows


def approx_distinct_skus(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct SKUs per file and overall."""
    return cat.approx_distinct_skus(conform_catalog(spark, root))


def cross_file_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKUs kept in more than one file."""
    return cat.cross_file_skus(dedup_catalog(spark, root))


# ---- several deliveries ------------------------------------------------------


def _all_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root).unionByName(read_table(spark, root, "supplier_updates"))


def catalog_profile_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Files found, files failed, rows kept and missing headers of each supplier profile."""
    records, files = sf.parse_files(_all_deliveries(spark, root))
    return cat.profile_coverage(cat.dedup_catalog(cat.conform(cat.map_columns(records, DEFAULT_RUN_DATE))), files)


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Stock movements totalled per warehouse, article and operation.

    Writes one fact row per movement and the unusable records with a reason
    into a fresh folder; repeats are movements of their own.
    """
    lines = _all_deliveries(spark, root)
    records, _ = sf.parse_files(lines.where(sf.profile_of(F.col("file_path")) == "warehouse_movements"))
    moves = cat.stock_movements(cat.map_columns(records, DEFAULT_RUN_DATE))
    target = scratch_path(spark, "stock")
    moves.where(F.col("reason").isNull()).drop("reason", "quantity_text").write.parquet(f"{target}/movements")
    moves.where(F.col("reason").isNotNull()).write.parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/movements").groupBy("warehouse", "sku", "operation_type").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("quantity").alias("quantity")
    )


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each supplier article, with the days it was valid.

    Deliveries are added day by day; the history after each day is a table of
    its own in a fresh folder, which the next day reads.
    """
    records, _ = sf.parse_files(_all_deliveries(spark, root), sf.DELIVERY_LAYOUTS)
    articles = cat.conform(cat.map_columns(records.where(F.col("profile") != "warehouse_movements"), DEFAULT_RUN_DATE))
    rows = cat.dedup_catalog(articles).withColumn("day", sf.delivery_day(F.col("source_file"))).checkpoint()
    days = sorted(r["day"] for r in rows.select("day").dropna().distinct().collect())
    target = scratch_path(spark, "catalog-history")
    texts = ", ".join(f"{c} string" for c in cat.VERSION_COLS)
    history = spark.createDataFrame(
        [], f"source_system string, sku string, valid_from date, valid_to date, is_current boolean, {texts}, checked_on date"
    )
    for day in days:
        cat.add_delivery(history, rows.where(F.col("day") == F.lit(day)), day).write.parquet(f"{target}/{day}")
        history = spark.read.parquet(f"{target}/{day}")
    return history.select(*cat.HISTORY_COLS)


def catalog_from_files(
    spark: SparkSession, store: str, target: str, run_date: date, layouts: tuple[sf.DeliveryLayout, ...] = (), only_day: bool = False
) -> DataFrame:
    """Catalog rows of all supplier CSV files below ``store``, whatever their day, or only of those delivered on ``run_date``.

    Appends them to ``<target>/nomenclature`` and the failed files with their
    errors to ``<target>/failed_files``; returns the rows appended.
    """
    records, files = sf.parse_files(read_file_lines(spark, store, sf.day_pattern(run_date) if only_day else ""), layouts)
    write_append(files.where(F.col("error").isNotNull()).select("source_file", "error"), f"{target}/failed_files")
    rows = cat.dedup_catalog(cat.conform(cat.map_columns(records, run_date))).select(*cat.CATALOG_COLS).checkpoint()
    write_append(rows, f"{target}/nomenclature")
    return rows


# ---- the whole job -----------------------------------------------------------


class ParquetCatalogSink:
    """Catalog table kept as an append-only Parquet table."""

    def __init__(self, path: str):
        self.path = path

    def append(self, df: DataFrame) -> None:
        write_append(df, self.path)


class JdbcCatalogSink:
    """Catalog table in a database, inserted over JDBC in batches."""

    def __init__(self, url: str, table: str, batch_size: int = 1000, properties: dict | None = None):
        self.url, self.table, self.batch_size, self.properties = url, table, batch_size, properties

    def append(self, df: DataFrame) -> None:
        write_jdbc_batches(df, self.url, self.table, self.batch_size, self.properties)


@dataclass
class CatalogRun:
    """DataFrames of one catalog run (all lazily built from the same plan)."""

    files: DataFrame
    status: DataFrame
    conformed: DataFrame
    deduped: DataFrame
    stats: DataFrame


def plan_catalog(
    lines: DataFrame, run_date: date | None, profiles: list[str] | None = None, pin: bool = False
) -> CatalogRun:
    """Lazy plan of a catalog run: files, their outcomes, cleaned and de-duplicated rows.

    With ``pin`` the parsed records are checkpointed into the shared checkpoint
    folder first, so a job that writes several outputs (catalog, outcomes,
    quality rows, CSV export) decodes and parses each file once, and a lost
    executor re-reads the checkpoint instead of re-parsing.
    """
    names = profiles or list(sf.PROFILES)
    if run_date is None:
        files = _all_files(lines).where(sf.profile_of(F.col("file_path")).isin(names))
    else:
        files = None
        for n in names:
            found = sf.discover_files(lines, sf.PROFILES[n], run_date)
            files = found if files is None else files.unionByName(found)
    load_day = run_date or DEFAULT_RUN_DATE
    picked = lines.join(broadcast_if_small(files), "file_path", "left_semi")
    records = sf.csv_records(picked)
    if pin:
        checkpoint_root(lines.sparkSession)
        records = records.checkpoint(eager=True)
        files = files.checkpoint(eager=True)
    status = cat.file_status(records, files, sf.decoded_lines(picked.where("line_no = 1")))
    mapped = cat.map_columns(records, load_day)
    conformed = cat.conform(mapped)
    deduped = cat.dedup_catalog(conformed)
    stats = cat.load_stats(mapped, files)
    return CatalogRun(files, status, conformed, deduped, stats)


def catalog_rows(run: CatalogRun) -> DataFrame:
    """De-duplicated rows of the files that normalised successfully, in catalog columns."""
    good = run.status.where(F.col("normalization_status") == "success").select("source_file")
    return run.deduped.join(broadcast_if_small(good), "source_file", "left_semi").select(*cat.CATALOG_COLS)


def load_batches(rows: DataFrame, status: DataFrame, sink) -> DataFrame:
    """Insert the catalog rows through ``sink``; per-file outcome rows.

    Files that failed normalisation are skipped. The insert is one job; if it
    fails, every file it carried is reported 'failed' with the error.
    """
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    error = None
    try:
        sink.append(rows)
    except Exception as exc:  # the outcome of a failed insert is reported per file
        error = f"{type(exc).__name__}: {exc}"
    base = status.join(counts, "source_file", "left").withColumn(
        "source_system", sf.profile_of(F.col("source_file"))
    )
    ok = F.col("normalization_status") == "success"
    status_col = F.when(~ok, F.lit("skipped")).otherwise(F.lit("failed" if error else "success"))
    return base.select(
        "source_file",
        "source_system",
        status_col.alias("status"),
        F.when(ok & F.lit(error is None), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
            "rows_inserted"
        ),
        F.when(ok & F.lit(error is not None), F.lit(error)).cast("string").alias("error"),
    )


def run_catalog(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    run_date: date | None = DEFAULT_RUN_DATE,
    run_ts: datetime = DEFAULT_RUN_TS,
    profiles: list[str] | None = None,
    sink=None,
) -> dict[str, DataFrame]:
    """The whole catalog job; writes under ``target`` and returns its result tables.

    Writes: the catalog (appended through ``sink``, a Parquet table at
    ``<target>/nomenclature`` by default), the load-quality rows
    (``<target>/load_quality``, appended) and one normalised CSV per file
    (a new folder in ``<target>/export``). Returns ``catalog``, ``manifest``, ``summary`` and
    ``exported`` DataFrames.
    """
    run = plan_catalog(lines, run_date, profiles, pin=True)
    rows = catalog_rows(run)
    sink = sink or ParquetCatalogSink(f"{target}/nomenclature")
    manifest_rows = load_batches(rows, run.status, sink).collect()
    manifest = spark.createDataFrame(
        manifest_rows, "source_file string, source_system string, status string, rows_inserted long, error string"
    )
    good = run.status.where(F.col("normalization_status") == "success").select("source_file")
    quality = cat.load_quality_log(
        run.stats.join(good, "source_file", "left_semi"), run_date or DEFAULT_RUN_DATE, run_ts
    )
    write_append(quality, f"{target}/load_quality")
    exported = export_csv_per_file(rows, new_version(f"{target}/export"))
    return {
        "catalog": rows,
        "manifest": manifest,
        "summary": cat.run_summary(manifest),
        "exported": exported,
    }


def build_catalog(
    spark: SparkSession, root: str, run_date: date | None = DEFAULT_RUN_DATE, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Whole catalog job into a fresh folder; returns the catalog rows it appended."""
    target = scratch_path(spark, "catalog")
    run_catalog(spark, _lines(spark, root), target, run_date, run_ts)
    return spark.read.parquet(f"{target}/nomenclature").select(*cat.CATALOG_COLS)


def load_catalog_batches(spark: SparkSession, root: str, run_date: date | None = DEFAULT_RUN_DATE) -> DataFrame:
    """Per-file outcomes of inserting the normalised files into a catalog table.

    Without a database at hand the target is an append-only Parquet table under
    the checkpoint root; ``JdbcCatalogSink`` inserts over JDBC in batches.
    """
    run = plan_catalog(_lines(spark, root), run_date, pin=True)
    sink = ParquetCatalogSink(f"{scratch_path(spark, 'catalog')}/nomenclature")
    rows = load_batches(catalog_rows(run), run.status, sink).collect()
    return spark.createDataFrame(
        rows, "source_file string, source_system string, status string, rows_inserted long, error string"
    )


def load_run_summary(spark: SparkSession, root: str, run_date: date | None = DEFAULT_RUN_DATE) -> DataFrame:
    """One-row summary of a catalog run's file outcomes."""
    return cat.run_summary(load_catalog_batches(spark, root, run_date))


def export_normalized_csv(spark: SparkSession, root: str, run_date: date | None = DEFAULT_RUN_DATE) -> DataFrame:
    """Write one headed CSV per file of de-duplicated rows; rows written per file."""
    rows = cat.dedup_catalog(conform_catalog(spark, root, run_date or DEFAULT_RUN_DATE)).select(*cat.CATALOG_COLS)
    return export_csv_per_file(rows, f"{scratch_path(spark, 'export')}")
