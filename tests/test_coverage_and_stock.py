"""Supplier coverage and stock movements from a few made-up files."""

from datetime import date
from decimal import Decimal

from ferrule.operators import catalog
from ferrule.sources.supplier_files import PROFILES, parse_files


def _lines(spark, files):
    rows = [(path, i + 1, bytearray(line)) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line binary")


def test_coverage_names_missing_headers(spark):
    header = ",".join(PROFILES["german_catalog"].columns.values())
    files = {
        "raw/german_catalog/a.csv": [header.encode(), b"A-1,n,c,s,m,h,l", b"A-1,n,c,s,m,h,l"],
        "raw/german_catalog/b.csv": [header.replace("Land", "Staat").encode(), b"A-2,n,c,s,m,h,l"],
        "raw/german_catalog/c.csv": [b"Artikelnummer", b"A-3,n"],
    }
    records, outcomes = parse_files(_lines(spark, files))
    kept = catalog.dedup_catalog(catalog.conform(catalog.map_columns(records, date(2024, 4, 9))))
    found = {r.profile: tuple(r)[1:] for r in catalog.profile_coverage(kept, outcomes).collect()}
    assert found.pop("german_catalog") == (3, 1, 2, ["Land"])
    assert len(found) == 5 and set(map(str, found.values())) == {"(0, 0, 0, [])"}


def test_unusable_movements_have_a_reason(spark):
    header = "Артикул,Склад,Количество,ТипОперации".encode("cp1251")
    records = [b"A-1,W,5,in", b"A-1,W,5,in", b"A-1,W,-2.5,in", b",W,5,in", b"A-1,W,\"1,5\",in", b"A-1,W,123456789012,in"]
    parsed, _ = parse_files(_lines(spark, {"erp/warehouse/a.csv": [header, *records]}))
    moves = catalog.stock_movements(catalog.map_columns(parsed, date(2024, 4, 9))).orderBy("line_no").collect()
    assert [m.reason for m in moves] == [None, None, None, "no_sku", "bad_number", "overflow"]
    assert [m.quantity for m in moves[:3]] == [Decimal("5"), Decimal("5"), Decimal("-2.5")]
