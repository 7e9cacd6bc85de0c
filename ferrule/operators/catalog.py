"""Supplier catalog: column mapping, cleaning, de-duplication and load quality.

All per-file logic is keyed by ``source_file``. De-duplication and counting use
aggregations with map-side combining (``min_by``, two-level counts), never a
window over a file or SKU, so one file or SKU holding a third of the rows is
still reduced in parallel before any shuffle.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.functions.text import normalize_category, normalize_name, normalize_sku, pack_specifications
from ferrule.functions.validation import CellRule
from ferrule.sources.supplier_files import PROFILES, csv_records

MAPPED_COLS = [
    "sku",
    "name",
    "category",
    "subcategory",
    "material",
    "manufacturer",
    "country",
    "warehouse",
    "quantity",
    "operation_type",
]
BASE_COLS = ["sku", "name", "category", "subcategory", "material", "manufacturer", "country"]
EXTRA_COLS = ["warehouse", "quantity", "operation_type", "load_date"]
CATALOG_COLS = [
    "sku",
    "name",
    "category",
    "subcategory",
    "material",
    "manufacturer",
    "country",
    "specifications",
    "source_file",
    "source_system",
    "load_date",
]
CONFORMED_COLS = ["source_file", "line_no"] + [c for c in CATALOG_COLS if c != "source_file"]


def _cell(header_name: str):
    pos = F.array_position(F.col("header"), F.lit(header_name))
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def _mapped_value(target: str):
    out = None
    for p in PROFILES.values():
        if target in p.constants:
            value = F.lit(p.constants[target])
        elif target in p.columns:
            value = _cell(p.columns[target])
        else:
            continue
        cond = F.col("profile") == p.name
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return F.lit(None).cast("string") if out is None else out


def map_columns(records: DataFrame, run_date: date) -> DataFrame:
    """Bind each record's cells to catalog columns by its profile.

    Values are unchanged; a header the profile or the file lacks gives NULL;
    other headers are dropped. Constants fill manufacturer or country where the
    profile defines them. ``source_system`` is the profile name.
    """
    return records.select(
        "source_file",
        "line_no",
        *[_mapped_value(c).alias(c) for c in MAPPED_COLS],
        F.col("profile").alias("source_system"),
        F.lit(run_date).alias("load_date"),
    )


def map_catalog_columns(lines: DataFrame, run_date: date) -> DataFrame:
    """Catalog records of every supplier CSV file (see ``map_columns``)."""
    return map_columns(csv_records(lines), run_date)


def conform(mapped: DataFrame) -> DataFrame:
    """Cleaned eleven-column catalog rows (plus line_no); rows without a SKU dropped."""
    blank = F.lit("")
    out = mapped.select(
        "source_file",
        "line_no",
        normalize_sku(F.col("sku")).alias("sku"),
        normalize_name(F.col("name")).alias("name"),
        normalize_category(F.col("category")).alias("category"),
        *[F.coalesce(F.col(c), blank).alias(c) for c in ["subcategory", "material", "manufacturer", "country"]],
        pack_specifications(EXTRA_COLS).alias("specifications"),
        "source_system",
        "load_date",
    )
    return out.where(F.col("sku").isNotNull())


def dedup_keep_first(df: DataFrame, keys: list[str], order_col: str = "line_no") -> DataFrame:
    """One row per key: the one with the smallest ``order_col``.

    ``min_by`` over a struct of the row is combined map-side, so a key with a
    huge number of rows never reaches one task whole.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*df.columns)


def dedup_catalog(conformed: DataFrame) -> DataFrame:
    """First row in file order of each (source_file, sku)."""
    return dedup_keep_first(conformed, ["source_file", "sku"])


def duplicate_key_counts(conformed: DataFrame) -> DataFrame:
    """(source_file, sku) pairs on two or more rows with their counts, largest first."""
    counts = conformed.groupBy("source_file", "sku").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") >= 2).orderBy(F.col("occurrences").desc())


def duplicate_rows(conformed: DataFrame) -> DataFrame:
    """Every row whose (source_file, sku) repeats, first occurrences included, with the count."""
    counts = (
        conformed.groupBy("source_file", "sku")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )
    return conformed.join(counts, ["source_file", "sku"]).select(*conformed.columns, "occurrences")


def load_stats(mapped: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: total_rows, null_skus, unique_skus and duplicates_found.

    ``duplicates_found`` counts the rows whose SKU occurs two or more times,
    first occurrences included. Every file of ``files`` gets a row, also one
    without records.
    """
    per_key = mapped.select("source_file", normalize_sku(F.col("sku")).alias("sku")).groupBy(
        "source_file", "sku"
    ).agg(F.count(F.lit(1)).alias("n"))
    has = F.col("sku").isNotNull()
    per_file = per_key.groupBy("source_file").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(~has, F.col("n"))).alias("null_skus"),
        F.count(F.when(has, F.lit(1))).alias("unique_skus"),
        F.sum(F.when(has & (F.col("n") >= 2), F.col("n"))).alias("duplicates_found"),
    )
    out = files.select(F.col("file_path").alias("source_file")).distinct().join(per_file, "source_file", "left")
    return out.select(
        "source_file",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["total_rows", "null_skus", "unique_skus", "duplicates_found"]
        ],
    )


def load_quality_log(stats: DataFrame, run_date: date, run_ts: datetime) -> DataFrame:
    """One audit row per file with stats; ``load_id`` is shared by every row of the run."""
    load_id = f"load_{run_date:%Y%m%d}_{run_ts:%H%M%S}"
    return stats.select(
        F.lit(load_id).alias("load_id"),
        F.coalesce(F.col("source_file"), F.lit("unknown")).alias("source_file"),
        "total_rows",
        "unique_skus",
        "duplicates_found",
        "null_skus",
        F.lit(0).cast("long").alias("invalid_rows"),
        F.lit(run_date).alias("load_date"),
    )


def file_status(records: DataFrame, files: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Normalisation outcome per file: 'success', or 'failed' with the reason.

    A file fails when a line cannot be decoded or a record has a different
    number of fields than its header. ``headers`` (source_file, decodable)
    speaks for files without records.
    """
    per_file = records.groupBy("source_file").agg(
        F.bool_and("decodable").alias("_dec"),
        F.count(F.when(F.size("cells") != F.size("header"), F.lit(1))).alias("_bad_shape"),
    )
    base = files.select(F.col("file_path").alias("source_file")).distinct().join(per_file, "source_file", "left")
    if headers is None:
        base = base.withColumn("_header", F.lit(True))
    else:
        base = base.join(headers.groupBy("source_file").agg(F.bool_and("decodable").alias("_header")), "source_file", "left")
    error = (
        F.when(~F.coalesce("_dec", "_header"), F.lit("cannot decode file"))
        .when(F.col("_bad_shape") > 0, F.format_string("%d records do not match the header", F.col("_bad_shape")))
    )
    return base.select(
        "source_file",
        F.when(error.isNull(), F.lit("success")).otherwise(F.lit("failed")).alias("normalization_status"),
        error.alias("error"),
    )


def cross_file_skus(deduped: DataFrame) -> DataFrame:
    """SKUs kept in two or more files, with the file count and sorted source systems."""
    per_pair = deduped.groupBy("sku", "source_file").agg(F.first("source_system").alias("source_system"))
    return (
        per_pair.groupBy("sku")
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_set("source_system")).alias("sources"))
        .where(F.col("files") >= 2)
    )


def approx_distinct_skus(conformed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct SKUs per file and over all files (``source_file`` NULL).

    HyperLogLog sketches per file are merged for the overall estimate, so the
    data is read once and no distinct SKU list is ever shuffled. Small sets are
    counted exactly by the sketch's list mode.
    """
    per_file = conformed.groupBy("source_file").agg(F.hll_sketch_agg("sku", lg_config_k).alias("_sk"))
    files = per_file.select("source_file", F.hll_sketch_estimate("_sk").alias("approx_skus"))
    overall = per_file.agg(F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit(None).cast("string").alias("source_file"), F.hll_sketch_estimate("_sk").alias("approx_skus")
    )
    return files.unionByName(overall)


def run_summary(manifest: DataFrame) -> DataFrame:
    """One row: files in total and by outcome, rows loaded, and per-file details.

    ``manifest`` holds (source_file, source_system, status, rows_inserted, error).
    """
    ok = F.col("status") == "success"
    failed = F.col("status") == "failed"
    detail = (
        F.when(ok, F.concat_ws(": ", "source_system", F.col("rows_inserted").cast("string")))
        .when(failed, F.concat_ws(": ", "source_system", F.coalesce(F.col("error"), F.lit(""))))
    )
    return manifest.agg(
        F.count(F.lit(1)).alias("files_total"),
        F.count_if(ok).alias("files_success"),
        F.count_if(failed).alias("files_failed"),
        F.count_if(F.col("status") == "skipped").alias("files_skipped"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_inserted"))), F.lit(0)).cast("long").alias("rows_total"),
        F.array_sort(F.collect_list(detail)).alias("details"),
    ).select(
        *[F.col(c).cast("long").alias(c) for c in ["files_total", "files_success", "files_failed", "files_skipped", "rows_total"]],
        "details",
    )


def profile_coverage(kept: DataFrame, files: DataFrame) -> DataFrame:
    """Per supplier profile: files found and failed, rows kept, and headers that some file lacks.

    ``kept`` holds the de-duplicated catalog rows, ``files`` the outcome of each
    file. A profile without files has a row of zeros.
    """
    headers = F.create_map(
        *[x for p in PROFILES.values() for x in (F.lit(p.name), F.array(*[F.lit(h) for h in p.columns.values()]))]
    )
    lacking = F.when(F.col("error").isNull(), F.array_except(F.element_at(headers, F.col("profile")), F.col("header")))
    per_profile = files.groupBy("profile").agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count("error").alias("files_failed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(lacking)))).alias("missing_headers"),
    )
    rows = kept.groupBy(F.col("source_system").alias("profile")).agg(F.count(F.lit(1)).alias("rows_kept"))
    profiles = files.sparkSession.createDataFrame([(name,) for name in PROFILES], "profile string")
    found = profiles.join(per_profile, "profile", "left").join(rows, "profile", "left")
    return found.select(
        "profile",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files_found", "files_failed", "rows_kept")],
        F.coalesce("missing_headers", F.array().cast("array<string>")).alias("missing_headers"),
    )


def stock_movements(mapped: DataFrame) -> DataFrame:
    """Stock movement records with typed quantity and, for unusable ones, the ``reason``."""
    rule = CellRule("quantity", "decimal")
    sku, quantity = normalize_sku(F.col("sku")), rule.typed(F.col("quantity"))
    reason = F.when(sku.isNull(), "no_sku").when(F.col("quantity").isNull(), "no_quantity").otherwise(rule.reason(F.col("quantity")))
    return mapped.select(
        "source_file", "line_no", "warehouse", "operation_type",
        sku.alias("sku"), quantity.alias("quantity"), F.col("quantity").alias("quantity_text"), reason.alias("reason"),
    )


# What makes a new version of an article when it changes.
VERSION_COLS = ["name", "category", "subcategory", "material", "manufacturer", "country"]
HISTORY_COLS = ["source_system", "sku", "valid_from", "valid_to", "is_current", *VERSION_COLS]
OPEN_END = date(9999, 12, 31)


def add_delivery(history: DataFrame, rows: DataFrame, day: date) -> DataFrame:
    """``history`` with the catalog rows delivered on ``day`` merged in.

    An article whose record changed gets a new version and its current one ends
    the day before; one that is missing stays as it is. ``checked_on`` keeps the
    last delivery day of each article, so a day that is added again changes
    nothing. If several files hold an article, the first by name counts.
    """
    keys = ["source_system", "sku"]
    delivered = rows.groupBy(*keys).agg(F.min_by(F.struct(*VERSION_COLS), F.col("source_file")).alias("_new"))
    current = history.where("is_current").select(*keys, F.struct(*VERSION_COLS).alias("_old"), F.col("checked_on").alias("_seen"))
    news = (
        delivered.join(current, keys, "left")
        .where(F.col("_seen").isNull() | (F.col("_seen") < F.lit(day)))
        .select(*keys, "_new", (~F.col("_old").eqNullSafe(F.col("_new"))).alias("_changed"))
    )
    checked = F.col("is_current") & F.col("_changed").isNotNull()
    ended = F.col("is_current") & F.coalesce("_changed", F.lit(False))
    kept = history.join(news.drop("_new"), keys, "left").withColumns(
        {
            "valid_to": F.when(ended, F.date_sub(F.lit(day), 1)).otherwise(F.col("valid_to")),
            "checked_on": F.when(checked, F.lit(day)).otherwise(F.col("checked_on")),
            "is_current": F.col("is_current") & ~ended,
        }
    )
    added = news.where("_changed").select(
        *keys, F.lit(day).alias("valid_from"), F.lit(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current"),
        "_new.*", F.lit(day).alias("checked_on"),
    )
    return kept.select(*added.columns).unionByName(added)
