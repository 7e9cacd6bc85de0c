from ferrule.sources import feeds


def _feed(spark, rows):
    cols = ["doc_id", "doc_date", "client_code", "client_name", "product_code", "product_name", "warehouse_code", "quantity", "price", "amount"]
    schema = "file_name string, line_no long, " + ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_cell_rules_and_file_rejection(spark):
    ok = ("a.csv", 1, "D1", "2024-02-29", "C1", "n", "P1", "x", "W1", " 2.5 ", "+10.00005", "25.0001")
    rows = [
        ok,
        ok,  # a repeated line stays repeated
        ("b.csv", 1, "D2", "2023-02-29", "C1", "n", "P1", "x", "W1", "1", "1", "1"),
        ("c.csv", 1, "D3", "2023-01-01", "C1", "n", "P1", "x", "W1", "1,5", "1", "1"),
        ("d.csv", 1, "D4", "2023-01-01", "C1", "n", "P1", "x", "W1", "1", "1", "12345678901234567"),
        ("e.csv", 1, "D5", "2023-01-01", "C" * 101, "n", "P1", "x", "W1", "1", "1", "1"),
        ("f.csv", 1, "D6", "31.12.2023", "C1", "n", "P1", "x", "W1", "1", "1", "1"),
        ("g.csv", 1, None, None, None, None, None, None, None, None, None, None),
    ]
    df = _feed(spark, rows)
    spec = feeds.FEEDS["feed_sales"]
    viol = {(r.file_name, r.column_name): r.reason for r in feeds.feed_violations(df, spec).collect()}
    assert viol == {
        ("b.csv", "doc_date"): "bad_date",
        ("c.csv", "quantity"): "bad_number",
        ("d.csv", "amount"): "overflow",
        ("e.csv", "client_code"): "too_long",
        ("f.csv", "doc_date"): "bad_date",
    }
    from datetime import datetime, timezone

    loaded = feeds.load_raw(df, spec, datetime(2024, 3, 18, 12, tzinfo=timezone.utc)).collect()
    assert sorted(r.file_name for r in loaded) == ["a.csv", "a.csv", "g.csv"]
    a = [r for r in loaded if r.file_name == "a.csv"][0]
    assert str(a.quantity) == "2.5000" and str(a.price) == "10.0001" and a.source_system == "1C"
    assert len({r.raw_id for r in loaded}) == 3
    counts = feeds.load_counts(df, spec).collect()[0]
    assert (counts.files_total, counts.files_rejected, counts.rows_loaded, counts.rows_rejected) == (7, 5, 3, 5)


def test_not_null_rule(spark):
    spec = feeds.FEEDS["feed_products"]
    schema = "file_name string, line_no long, " + ", ".join(f"{c} string" for c in spec.columns)
    df = spark.createDataFrame([("p.csv", 1, None, "n", None, None, None, None, None)], schema)
    got = [(r.column_name, r.reason, r.value) for r in feeds.feed_violations(df, spec).collect()]
    assert got == [("product_code", "null", None)]
