"""Both file jobs over small CSV files that the tests write; all names in them are made up."""

from datetime import date

from ferrule.plans import catalog, warehouse
from ferrule.sources.sinks import read_current
from ferrule.sources.feeds import FEEDS
from ferrule.sources.supplier_files import DeliveryLayout, list_day

HEADER = ["Artikelnummer", "Bezeichnung", "Kategorie"]


def _put(path, data: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_supplier_files_with_their_own_layouts(spark, tmp_path):
    def table(delimiter, *rows):
        return "".join(delimiter.join(r) + "\n" for r in (HEADER, *rows)).encode()

    store = tmp_path / "store"
    folder = "raw/german_catalog/year=2024/month=04/day="
    long_name = "x" * 100_000
    _put(store / f"{folder}02/plain +1.csv", table(",", ["A-1", '"fan, ""big"""', "c"], ["A-1", "again", "c"], ["A-2", long_name, "c"]))
    _put(store / f"{folder}02/returns.csv", table(",", ["A-4", "n", "c"]).replace(b"\n", b"\r\n"))
    _put(store / f"{folder}02/short.csv", table(",", ["A-5", "n"]))
    _put(store / f"{folder}02/bytes.csv", table(",", ["A-6", "n", "c"]) + b"\xff,\xff,\xff\n")
    _put(store / f"{folder}09/titled.csv", b"price list\n\n" + table(";", ["A-3", "a, b", "c"]))
    _put(store / f"{folder}09/titles_only.csv", b"price list\n\n")

    layouts = (DeliveryLayout("german_catalog", date(2024, 4, 9), ";", 2),)
    rows = catalog.catalog_from_files(spark, str(store), str(tmp_path / "out"), date(2024, 4, 9), layouts).collect()
    assert {(r.source_file[len(folder):], r.sku, r.name) for r in rows} == {
        ("02/plain +1.csv", "A-1", 'fan, "big"'),
        ("02/plain +1.csv", "A-2", long_name),
        ("02/returns.csv", "A-4", "n"),
        ("09/titled.csv", "A-3", "a, b"),
    }
    failed = spark.read.parquet(str(tmp_path / "out/failed_files")).collect()
    assert {(r.source_file[len(folder):], r.error) for r in failed} == {
        ("02/short.csv", "records do not match the header"),
        ("02/bytes.csv", "cannot decode file"),
        ("09/titles_only.csv", "no header"),
    }


def test_feed_files_load_whole_or_not_at_all(spark, tmp_path):
    store, raw = tmp_path / "store", str(tmp_path / "raw")
    for feed, spec in FEEDS.items():
        _put(store / feed / "empty.csv", (",".join(spec.columns) + "\n").encode())
    clients = store / "feed_clients"
    _put(clients / "good.csv", b"region,client_code\nNA,007\n,008\n,008\n")
    _put(clients / "extra.csv", b"client_code,shoe_size\nC1,44\n")
    _put(store / "feed_sales" / "bad.csv", b"doc_id,quantity,doc_date\nD1,2,2024-01-05\nD2,\"1,5\",2024-01-05\n")

    for _ in range(2):  # a second run replaces the tables
        report = warehouse.load_feeds_from_csv(spark, str(store), raw).collect()
    found = {(r.feed, r.file_name): (r.status, r.rows_loaded, r.reasons, r.filled) for r in report}
    assert len(found) == 9
    assert found["feed_clients", "good.csv"] == ("loaded", 3, [], {"region": 1, "client_code": 3})
    assert found["feed_clients", "extra.csv"] == ("rejected", 0, ["unknown_column"], {})
    assert found["feed_sales", "bad.csv"] == ("rejected", 0, ["bad_number"], {})
    assert found["feed_suppliers", "empty.csv"][:3] == ("loaded", 0, [])
    stored = read_current(spark, f"{raw}/load_raw_clients").collect()
    assert sorted((r.client_code, r.region) for r in stored if r.region) == [("007", "NA")]
    assert len(stored) == 3
    assert read_current(spark, f"{raw}/load_raw_sales").count() == 0


def test_only_the_day_asked_for_is_listed_and_read(spark, tmp_path):
    store, row = tmp_path / "store", "\n".join([",".join(HEADER), "A-1,n,c", ""]).encode()
    for day in ("02", "03"):
        _put(store / f"raw/german_catalog/year=2024/month=04/day={day}/a.csv", row)
    _put(store / "erp/warehouse/year=2024/month=04/day=03/b.csv", b"x\n")
    _put(store / "erp/warehouse/year=2024/month=04/day=03/notes.txt", b"x\n")
    found = list_day(spark, str(store), date(2024, 4, 3)).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.profile, r["size"]) for r in found) == [("a.csv", "german_catalog", len(row)), ("b.csv", "warehouse_movements", 2)]
    assert list_day(spark, str(store), date(2024, 4, 4)).count() == 0
    rows = catalog.catalog_from_files(spark, str(store), str(tmp_path / "out"), date(2024, 4, 2), only_day=True).collect()
    assert [r.source_file for r in rows] == ["raw/german_catalog/year=2024/month=04/day=02/a.csv"]
