"""Supplier file parsing, cleaning and per-file statistics on small made-up files."""

from datetime import date

from ferrule.operators import catalog as cat
from ferrule.plans import catalog
from ferrule.sources import supplier_files as sf
from ferrule.sources.sinks import export_csv_per_file

DAY = "year=2024/month=03/day=18"


def _lines(spark, files):
    rows = []
    for path, (encoding, lines) in files.items():
        for i, text in enumerate(lines):
            rows.append((path, i + 1, bytearray(text.encode(encoding))))
    return spark.createDataFrame(rows, "file_path string, line_no long, line binary")


def test_parse_quotes_bom_and_cp1251(spark):
    files = {
        f"raw/chinese_factory/{DAY}/a.csv": ("utf-8", ["﻿Product ID,产品名称 (Product Name),Category/类别", '"x,1","say ""hi""",', ",,"]),
        f"erp/warehouse/{DAY}/m.csv": ("cp1251", ["Артикул,Наименование,Категория,Склад", "A1,Замок,lock,Основной"]),
        f"raw/turkish_factory/{DAY}/notes.txt": ("utf-8", ["not a catalog"]),
    }
    cells = {(r.source_file.split("/")[-1], r.line_no, r.column_name): r.value for r in sf.read_supplier_csv(_lines(spark, files)).collect()}
    assert cells[("a.csv", 2, "Product ID")] == "x,1"
    assert cells[("a.csv", 2, "产品名称 (Product Name)")] == 'say "hi"'
    assert cells[("a.csv", 2, "Category/类别")] == ""
    assert cells[("a.csv", 3, "Product ID")] == ""
    assert cells[("m.csv", 2, "Наименование")] == "Замок"
    assert not any(k[0] == "notes.txt" for k in cells)


def test_dedup_and_stats_worked_example(spark):
    lines = ["Artikelnummer,Bezeichnung,Kategorie,Unterkategorie,Material,Hersteller,Land"] + [
        f"{sku},n,c,s,m,h,l" for sku in ["a_1", "ERP-A-1", "B", "", "A--1"]
    ]
    path = f"raw/german_catalog/{DAY}/k.csv"
    raw = _lines(spark, {path: ("utf-8", lines)})
    mapped = cat.map_catalog_columns(raw, date(2024, 3, 18))
    conformed = cat.conform(mapped)
    kept = sorted((r.line_no, r.sku) for r in cat.dedup_catalog(conformed).collect())
    assert kept == [(2, "A-1"), (4, "B")]
    stats = cat.load_stats(mapped, raw.select("file_path").distinct()).collect()[0]
    assert (stats.total_rows, stats.null_skus, stats.unique_skus, stats.duplicates_found) == (5, 1, 2, 3)
    counts = [(r.sku, r.occurrences) for r in cat.duplicate_key_counts(conformed).collect()]
    assert counts == [("A-1", 3)]


def test_bad_field_count_fails_only_its_file(spark):
    good = f"raw/german_catalog/{DAY}/good.csv"
    bad = f"raw/german_catalog/{DAY}/bad.csv"
    header = "Artikelnummer,Bezeichnung,Kategorie,Unterkategorie,Material,Hersteller,Land"
    raw = _lines(spark, {good: ("utf-8", [header, "A,n,c,s,m,h,l"]), bad: ("utf-8", [header, "A,n,c"])})
    records = sf.csv_records(raw)
    status = {r.source_file: r.normalization_status for r in cat.file_status(records, raw.select("file_path").distinct()).collect()}
    assert status == {good: "success", bad: "failed"}


def test_an_undecodable_header_without_records_is_no_success(spark, tmp_path):
    lines = _lines(spark, {
        f"raw/turkish_factory/{DAY}/good.csv": ("utf-8", ["Malzeme Kodu,Malzeme Adı", "A-1,n"]),
        f"raw/turkish_factory/{DAY}/empty.csv": ("utf-8", ["Malzeme Kodu,Malzeme Adı"]),
        f"raw/turkish_factory/{DAY}/bytes.csv": ("latin-1", ["\xff\xfe,x"]),
    })
    lines.write.parquet(f"{tmp_path}/supplier_lines.parquet")
    summary = catalog.load_run_summary(spark, str(tmp_path)).first()
    assert (summary.files_total, summary.files_success, summary.files_skipped) == (3, 2, 1)


def test_each_source_file_becomes_one_csv(spark, tmp_path):
    rows = spark.range(300).selectExpr("concat('f', id % 3) AS source_file", "concat('a, ', id) AS name").repartition(7)
    counts = export_csv_per_file(rows, f"{tmp_path}/export")
    assert {r.source_file: r.rows_written for r in counts.collect()} == {"f0": 100, "f1": 100, "f2": 100}
    assert [len(list(folder.glob("*.csv"))) for folder in (tmp_path / "export").glob("_part=*")] == [1, 1, 1]
