"""Supplier catalog files: discovery, decoding and CSV parsing.

Files are given as lines (``file_path``, ``line_no``, ``line`` bytes), as a
line-oriented object-store listing produces them. Everything runs as built-in
Spark expressions:

* UTF-8 bytes are taken as text and checked with ``is_valid_utf8``, so an
  invalid sequence marks its file instead of failing the job; a byte-order
  mark on line 1 is dropped.
* cp1251 is a single-byte code page: bytes are decoded as ISO-8859-1 (one char
  per byte) and mapped to cp1251 characters with ``translate``. The one byte
  cp1251 leaves undefined (0x98) marks the file as undecodable.
* A CSV record is split with one regular expression (comma separated, ``"``
  quoting with doubled quotes); a record never spans lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators.keys import broadcast_if_small
from ferrule.session import checkpoint_root


@dataclass(frozen=True)
class SupplierProfile:
    """One supplier source: object-store prefix, encoding and header mapping.

    ``columns`` maps catalog columns to file headers; ``constants`` gives
    catalog columns a fixed value instead.
    """

    name: str
    prefix: str
    encoding: str
    columns: dict[str, str]
    constants: dict[str, str] = field(default_factory=dict)


# The six supplier layouts: prefix, encoding and header of each catalog column.
PROFILES: dict[str, SupplierProfile] = {
    "turkish_factory": SupplierProfile(
        "turkish_factory",
        "raw/turkish_factory",
        "utf-8",
        {
            "sku": "URUN_KODU",
            "name": "URUN_ADI",
            "category": "KATEGORI",
            "subcategory": "ALT_KATEGORI",
            "material": "MALZEME",
            "country": "MENŞEİ",
        },
        {"manufacturer": "ELM Turkey"},
    ),
    "chinese_factory": SupplierProfile(
        "chinese_factory",
        "raw/chinese_factory",
        "utf-8-sig",
        {
            "sku": "Product ID",
            "name": "产品名称 (Product Name)",
            "category": "Category/类别",
            "subcategory": "Subcategory/子类别",
            "material": "Material/材料",
            "manufacturer": "Manufacturer/制造商",
        },
        {"country": "China"},
    ),
    "russian_factory": SupplierProfile(
        "russian_factory",
        "raw/russian_factory",
        "utf-8",
        {
            "sku": "Артикул",
            "name": "Наименование",
            "category": "Категория",
            "subcategory": "Подкатегория",
            "material": "Материал",
            "manufacturer": "Производитель",
        },
        {"country": "Russia"},
    ),
    "german_catalog": SupplierProfile(
        "german_catalog",
        "raw/german_catalog",
        "utf-8",
        {
            "sku": "Artikelnummer",
            "name": "Bezeichnung",
            "category": "Kategorie",
            "subcategory": "Unterkategorie",
            "material": "Material",
            "manufacturer": "Hersteller",
            "country": "Land",
        },
    ),
    "commercial_price_list": SupplierProfile(
        "commercial_price_list",
        "price_lists/commercial",
        "utf-8",
        {
            "sku": "Код товара",
            "name": "Наименование",
            "category": "Категория",
            "subcategory": "Подкатегория",
            "material": "Материал",
            "manufacturer": "Производитель",
            "country": "Страна",
        },
    ),
    "warehouse_movements": SupplierProfile(
        "warehouse_movements",
        "erp/warehouse",
        "cp1251",
        {
            "sku": "Артикул",
            "name": "Наименование",
            "category": "Категория",
            "warehouse": "Склад",
            "quantity": "Количество",
            "operation_type": "ТипОперации",
        },
    ),
}

# Upper half (0x80-0xFF) of the cp1251 code page, derived from Python's codec;
# 0x98 is undefined there and decodes to U+FFFD.
_CP1251_HIGH = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")
_LATIN1_HIGH = bytes(range(0x80, 0x100)).decode("latin-1")
_CP1251_UNDEFINED = "\x98"



@dataclass(frozen=True)
class DeliveryLayout:
    """How one supplier's files of one delivery day differ from plain comma-separated ones."""

    profile: str
    day: date
    delimiter: str = ","
    skip_lines: int = 0


# Deliveries that left their profile's usual layout.
DELIVERY_LAYOUTS = (DeliveryLayout("german_catalog", date(2024, 4, 9), ";", 2),)


def _csv_field(delimiter: str) -> str:
    """One CSV field after its delimiter: quoted with doubled quotes inside, or bare.

    The record gets a leading delimiter, so no match is ever empty. Possessive,
    so a long cell neither backtracks nor recurses.
    """
    sep = re.escape(delimiter)
    return rf'{sep}("[^"]*+(?:""[^"]*+)*+"|[^{sep}]*)'


def profile_of(path: Column) -> Column:
    """Name of the profile whose prefix the path starts with (NULL if none)."""
    out = None
    for p in PROFILES.values():
        cond = path.startswith(p.prefix + "/")
        out = F.when(cond, F.lit(p.name)) if out is None else out.when(cond, F.lit(p.name))
    return out


def is_catalog_csv(path: Column) -> Column:
    """A CSV file (name ends in '.csv', case-sensitive) under one of the six prefixes."""
    return profile_of(path).isNotNull() & path.endswith(".csv")


def day_folder(profile: SupplierProfile, run_date: date) -> str:
    """``<prefix>/year=YYYY/month=MM/day=DD/`` for a run day."""
    return f"{profile.prefix}/year={run_date.year:04d}/month={run_date.month:02d}/day={run_date.day:02d}/"


def day_pattern(run_date: date) -> str:
    """The day folders of all profiles as one pattern of the file system."""
    return "{" + ",".join(day_folder(profile, run_date).rstrip("/") for profile in PROFILES.values()) + "}"


def list_day(spark: SparkSession, store: str, run_date: date) -> DataFrame:
    """The CSV files that all suppliers delivered on a day: (path, profile, size, modified).

    Only that day's folders are listed and no file is opened, however many days ``store`` holds.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
    try:
        found = files.load(f"{store}/{day_pattern(run_date)}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, profile string, size long, modified timestamp")
    profile = F.coalesce(*[F.when(F.contains("path", F.lit(f"/{day_folder(p, run_date)}")), p.name) for p in PROFILES.values()])
    return found.select("path", profile.alias("profile"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def delivery_day(path: Column) -> Column:
    """The day in the date folders of a path, NULL if there is none."""
    parts = [F.regexp_extract(path, r"/year=(\d{4})/month=(\d{2})/day=(\d{2})/", i) for i in (1, 2, 3)]
    return F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")


def discover_files(files: DataFrame, profile: SupplierProfile, run_date: date, path_col: str = "file_path") -> DataFrame:
    """The profile's CSV files of a run day, directly in its day folder."""
    folder = day_folder(profile, run_date)
    path = F.col(path_col)
    name = F.substr(path, F.lit(len(folder) + 1))
    return (
        files.select(path_col)
        .where(path.startswith(folder) & path.endswith(".csv") & ~name.contains("/"))
        .distinct()
        .select(F.col(path_col).alias("file_path"))
    )


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Lines of catalog CSV files as text: (source_file, profile, line_no, text, decodable)."""
    path = F.col("file_path")
    prof = profile_of(path)
    latin = F.decode(F.col("line"), "ISO-8859-1")
    cp1251 = F.translate(latin, _LATIN1_HIGH, _CP1251_HIGH)
    as_text = F.col("line").cast("string")
    is_cp = prof == "warehouse_movements"
    text = F.when(is_cp, cp1251).otherwise(as_text)
    ok = F.when(is_cp, F.instr(latin, _CP1251_UNDEFINED) == 0).otherwise(F.is_valid_utf8(as_text))
    text = F.when((F.col("line_no") == 1) & ~is_cp, F.regexp_replace(text, r"^\x{FEFF}", "")).otherwise(text)
    return lines.where(is_catalog_csv(path)).select(
        path.alias("source_file"), prof.alias("profile"), "line_no", text.alias("text"), ok.alias("decodable")
    )


def csv_records(lines: DataFrame) -> DataFrame:
    """Records of every catalog CSV file bound to its header.

    Returns (source_file, profile, line_no, header, cells, decodable) where
    ``decodable`` covers the whole file and cells/header are arrays of text.
    The header table holds one row per file and is broadcast after a size
    check; otherwise it is shuffle-joined.
    """
    dec = decoded_lines(lines).withColumn("cells", split_cells(F.col("text")))
    file_ok = dec.groupBy("source_file").agg(F.bool_and("decodable").alias("file_decodable"))
    headers = dec.where(F.col("line_no") == 1).select("source_file", F.col("cells").alias("header"))
    meta = broadcast_if_small(headers.join(file_ok, "source_file"))
    records = dec.where(F.col("line_no") > 1).drop("decodable")
    return records.join(meta, "source_file").select(
        "source_file", "profile", "line_no", "header", "cells", F.col("file_decodable").alias("decodable")
    )


def parse_files(lines: DataFrame, layouts: tuple[DeliveryLayout, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Records and outcomes of whole supplier files: a file with any fault gives no record.

    Returns ``records`` as ``csv_records`` does, and ``files`` with (source_file,
    profile, header, error). A file fails if a line can't be decoded, if it has
    no header, or if a record has another number of fields than the header.
    The split lines are pinned, so every file is decoded once.
    """
    checkpoint_root(lines.sparkSession)
    cells, skipped = split_cells(F.col("text")), F.lit(0)
    for layout in layouts:
        here = F.col("source_file").startswith(day_folder(PROFILES[layout.profile], layout.day))
        cells = F.when(here, split_cells(F.col("text"), layout.delimiter)).otherwise(cells)
        skipped = F.when(here, F.lit(layout.skip_lines)).otherwise(skipped)
    place = F.col("line_no") - skipped
    split = (
        decoded_lines(lines)
        .select("source_file", "profile", "line_no", place.alias("place"), cells.alias("cells"), "decodable")
        .checkpoint()
    )
    fields = F.when(F.col("place") > 1, F.size("cells"))
    per_file = split.groupBy("source_file", "profile").agg(
        F.max(F.when(F.col("place") == 1, F.col("cells"))).alias("header"),
        F.bool_and("decodable").alias("decodable"),
        F.min(fields).alias("fewest"),
        F.max(fields).alias("most"),
    )
    width = F.size("header")
    files = per_file.select(
        "source_file", "profile", "header",
        F.when(~F.col("decodable"), "cannot decode file")
        .when(F.col("header").isNull(), "no header")
        .when((F.col("fewest") != width) | (F.col("most") != width), "records do not match the header")
        .alias("error"),
    ).checkpoint()
    good = files.where(F.col("error").isNull()).select("source_file", "header")
    records = split.where(F.col("place") > 1).join(broadcast_if_small(good), "source_file")
    return records.select("source_file", "profile", "line_no", "header", "cells", "decodable"), files


def split_cells(text: Column, delimiter: str = ",") -> Column:
    """Cells of one CSV record: delimited, '"' quoted, doubled quotes inside quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(delimiter), text), F.lit(_csv_field(delimiter)), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def read_supplier_csv(lines: DataFrame) -> DataFrame:
    """Long form of every catalog CSV file: one row per (file, record line, header column).

    The value is the cell exactly as text; an empty cell is ''. Cells beyond
    the header, or headers beyond a short record, give no row.
    """
    recs = csv_records(lines)
    pairs = F.arrays_zip(F.col("header").alias("column_name"), F.col("cells").alias("value"))
    return (
        recs.select("source_file", "line_no", F.explode(pairs).alias("p"))
        .where(F.col("p.column_name").isNotNull() & F.col("p.value").isNotNull())
        .select("source_file", "line_no", F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
    )
