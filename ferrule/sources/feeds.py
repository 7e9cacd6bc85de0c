"""Warehouse feeds: validate CSV feed rows and load them into typed raw tables.

A feed table holds one row per CSV data line: ``file_name``, ``line_no`` and the
cells as text. A loader accepts or rejects each file as a whole: one bad cell
rejects every row of its file. Accepted rows are cast to their table types and
stamped with lineage columns (``raw_id``, ``source_system``, ``load_dttm``).

Files are judged with an aggregate of the distinct bad file names followed by
an anti join, so no task ever has to hold a whole file: a file that carries a
third of a feed is still spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.validation import REASONS, CellRule, violations_array
from ferrule.operators.keys import broadcast_if_small
from ferrule.sources.lines import read_file_lines
from ferrule.sources.supplier_files import split_cells


@dataclass(frozen=True)
class FeedSpec:
    """One warehouse feed: its feed table, raw table tag and cell rules."""

    feed: str
    query: str
    source_system: str
    rules: tuple[CellRule, ...]

    @property
    def columns(self) -> list[str]:
        return [r.column for r in self.rules]


def _text(name: str, max_len: int | None = None, not_null: bool = False) -> CellRule:
    return CellRule(name, "text", max_len=max_len, not_null=not_null)


def _dec(name: str, precision: int) -> CellRule:
    return CellRule(name, "decimal", precision=precision, scale=4)


# Table layouts and constraints of the six raw tables (column, type, limit).
FEEDS: dict[str, FeedSpec] = {
    "feed_sales": FeedSpec(
        "feed_sales",
        "load_raw_sales",
        "1C",
        (
            _text("doc_id", 100),
            CellRule("doc_date", "date"),
            _text("client_code", 100),
            _text("client_name"),
            _text("product_code", 100),
            _text("product_name"),
            _text("warehouse_code", 100),
            _dec("quantity", 15),
            _dec("price", 15),
            _dec("amount", 18),
        ),
    ),
    "feed_purchases": FeedSpec(
        "feed_purchases",
        "load_raw_purchases",
        "PURCHASES",
        (
            _text("purchase_doc"),
            CellRule("doc_date", "date"),
            _text("supplier_code"),
            _text("product_code"),
            _text("warehouse_code"),
            _dec("quantity", 15),
            _dec("price", 15),
            _dec("amount", 22),
        ),
    ),
    "feed_clients": FeedSpec(
        "feed_clients",
        "load_raw_clients",
        "CRM",
        (_text("client_code", 100), _text("client_name"), _text("region"), _text("segment"), _text("email")),
    ),
    "feed_products": FeedSpec(
        "feed_products",
        "load_raw_products",
        "NOMENCLATURE",
        (
            _text("product_code", 100, not_null=True),
            _text("product_name"),
            _text("category"),
            _text("brand"),
            _text("analog_eu_brand"),
            _text("technical_params"),
            _text("country_of_prod"),
        ),
    ),
    "feed_warehouses": FeedSpec(
        "feed_warehouses",
        "load_raw_warehouses",
        "EXCEL",
        (_text("warehouse_code", 100), _text("warehouse_name"), _text("city"), _text("country"), _text("warehouse_type")),
    ),
    "feed_suppliers": FeedSpec(
        "feed_suppliers",
        "load_raw_suppliers",
        "SUPPLIERS",
        (_text("supplier_code", not_null=True), _text("supplier_name"), _text("country"), _text("city")),
    ),
}

FEED_BY_QUERY = {spec.query: spec for spec in FEEDS.values()}


def feed_violations(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every cell that breaks its rule: (feed, file_name, line_no, column_name, reason, value).

    Repeated rows (copies of one file line) give one row.
    """
    return (
        feed.select("file_name", "line_no", F.explode(violations_array(list(spec.rules))).alias("v"))
        .select(
            F.lit(spec.feed).alias("feed"),
            "file_name",
            "line_no",
            F.col("v.column_name").alias("column_name"),
            F.col("v.reason").alias("reason"),
            F.col("v.value").alias("value"),
        )
        .dropDuplicates(["file_name", "line_no", "column_name"])
    )


def rejected_files(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Distinct names of the files that hold at least one bad cell."""
    bad = F.size(violations_array(list(spec.rules))) > 0
    return feed.where(bad).select("file_name").distinct()


def check_constraints(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Feed rows with the array of their rule violations, only rows that break a rule."""
    return feed.withColumn("violations", violations_array(list(spec.rules))).where(F.size("violations") > 0)


def stamp_lineage(df: DataFrame, source_system: str, run_ts: datetime) -> DataFrame:
    """Add a unique ``raw_id``, the feed's ``source_system`` tag and ``load_dttm``."""
    return df.withColumns(
        {
            "raw_id": F.monotonically_increasing_id(),
            "source_system": F.lit(source_system),
            "load_dttm": F.lit(run_ts).cast("timestamp"),
        }
    )


def load_raw(feed: DataFrame, spec: FeedSpec, run_ts: datetime) -> DataFrame:
    """Typed raw table of the accepted files of one feed.

    Rows of a file with any bad cell are dropped with the whole file; repeated
    rows are kept. Text cells are kept exactly; dates and numbers are cast.
    """
    return typed_rows(feed.join(rejected_files(feed, spec), "file_name", "left_anti"), spec, run_ts)


def typed_rows(accepted: DataFrame, spec: FeedSpec, run_ts: datetime) -> DataFrame:
    """Rows of accepted files with typed cells and their lineage columns."""
    typed = accepted.select(
        "file_name",
        "line_no",
        *[r.typed(F.col(r.column)).alias(r.column) for r in spec.rules],
    )
    return raw_rows(typed, spec, run_ts)


def raw_rows(typed: DataFrame, spec: FeedSpec, run_ts: datetime) -> DataFrame:
    """Typed rows in the layout of the raw table, with their lineage columns."""
    stamped = stamp_lineage(typed, spec.source_system, run_ts)
    return stamped.select("raw_id", "file_name", "line_no", *spec.columns, "source_system", "load_dttm")


def rejected_file_report(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per rejected file: rows in the file, distinct bad lines and the sorted reasons."""
    viol = feed_violations(feed, spec)
    per_file = viol.groupBy("file_name").agg(
        F.countDistinct("line_no").alias("bad_lines"),
        F.array_sort(F.collect_set("reason")).alias("reasons"),
    )
    sizes = feed.join(per_file.select("file_name"), "file_name", "left_semi").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_in_file")
    )
    return per_file.join(sizes, "file_name").select(
        F.lit(spec.feed).alias("feed"),
        "file_name",
        "rows_in_file",
        "bad_lines",
        "reasons",
    )


def load_counts(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row: files seen, files rejected, rows loaded and rows rejected for a feed."""
    bad = rejected_files(feed, spec).withColumn("_bad", F.lit(True))
    per_file = feed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    flagged = per_file.join(bad, "file_name", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("files_total"),
        F.count("_bad").alias("files_rejected"),
        F.coalesce(F.sum(F.when(F.col("_bad").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(F.col("_bad"), F.col("rows"))), F.lit(0)).cast("long").alias("rows_rejected"),
    ).select(F.lit(spec.feed).alias("feed"), "files_total", "files_rejected", "rows_loaded", "rows_rejected")


def read_feed_files(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """Lines of the headed CSV files below ``folder`` with typed cells and the ``reasons`` why they are bad.

    Cells bind by header name; an empty cell and a column that the file lacks
    are NULL. The header line itself comes as line 0 without cells, and
    ``header`` holds the file's column names. A record never spans lines.
    """
    lines = read_file_lines(spark, folder).select(
        F.col("file_path").alias("file_name"),
        (F.col("line_no") - 1).alias("line_no"),
        split_cells(F.regexp_replace(F.col("line").cast("string"), r"^\x{FEFF}", "")).alias("cells"),
    )
    # Where each column stands is looked up once per file, not for every cell.
    places = [F.nullif(F.array_position("cells", F.lit(c)), F.lit(0)).cast("int").alias(f"_at_{c}") for c in spec.columns]
    headers = lines.where(F.col("line_no") == 0).select("file_name", F.col("cells").alias("header"), *places).checkpoint()
    split = lines.withColumn("cells", F.when(F.col("line_no") > 0, F.col("cells"))).join(broadcast_if_small(headers), "file_name")
    found = split.select("file_name", "line_no", "header", *[F.try_element_at("cells", F.col(f"_at_{c}")).alias(c) for c in spec.columns])
    bound = found.select("file_name", "line_no", "header", *[F.nullif(F.col(c), F.lit("")).alias(f"_{c}") for c in spec.columns])
    typed = bound.select("*", *[r.typed(F.col(f"_{r.column}")).alias(r.column) for r in spec.rules])
    reasons = F.array(*[r.reason(F.col(f"_{r.column}"), F.col(r.column)) for r in spec.rules])
    return typed.select("file_name", "line_no", "header", *spec.columns, F.when(F.col("line_no") > 0, reasons).alias("reasons"))


def file_report(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per CSV file of ``read_feed_files``: loaded or rejected, why, and the filled cells per column."""
    known = F.array(*[F.lit(c) for c in spec.columns])
    data = F.col("line_no") > 0
    filled = F.map_from_arrays(known, F.array(*[F.count(F.when(data, F.col(c))) for c in spec.columns]))
    found = [F.when(F.count_if(F.array_contains("reasons", F.lit(reason))) > 0, reason) for reason in REASONS]
    unknown = F.when(F.size(F.array_except("header", known)) > 0, "unknown_column")
    judged = lines.groupBy("file_name", "header").agg(
        F.count_if(data).alias("rows"), filled.alias("filled"), F.array_sort(F.array_compact(F.array(*found, unknown))).alias("reasons")
    )
    loaded = F.size("reasons") == 0
    return judged.select(
        F.lit(spec.feed).alias("feed"),
        "file_name",
        F.when(loaded, "loaded").otherwise("rejected").alias("status"),
        F.when(loaded, F.col("rows")).otherwise(0).alias("rows_loaded"),
        "reasons",
        F.map_filter("filled", lambda name, _: loaded & F.array_contains("header", name)).alias("filled"),
    )
