"""Hand-worked warehouse example: three clients, four products, seven sales, five purchases."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from ferrule.operators import dimensions as dims
from ferrule.operators import facts, marts
from ferrule.sources import feeds

RUN_TS = datetime(2024, 3, 20, 12, 0, tzinfo=timezone.utc)


def _feed(spark, name, rows):
    spec = feeds.FEEDS[name]
    schema = "file_name string, line_no long, " + ", ".join(f"{c} string" for c in spec.columns)
    data = [(f"{name}.csv", i + 1, *r) for i, r in enumerate(rows)]
    return feeds.load_raw(spark.createDataFrame(data, schema), spec, RUN_TS)


@pytest.fixture(scope="module")
def layers(spark):
    clients = _feed(spark, "feed_clients", [("C1", "n1", "R", "S", "e"), ("C1", "n1", "R", "S", "e"), ("C2", "n2", "R", "S", "e"), ("C3", "n3", "R", "S", "e")])
    products = _feed(
        spark,
        "feed_products",
        [("P1", "p", "c", "ELMI", "a", "t", "k"), ("P2", "p", "c", "Acme", "a", "t", "k"), ("P3", "p", "c", None, "a", "t", "k"), ("P4", "p", "c", "Acme", "a", "t", "k")],
    )
    warehouses = _feed(spark, "feed_warehouses", [("W1", "w", "city", "country", "type")])
    suppliers = _feed(spark, "feed_suppliers", [("S1", "s", "country", "city")])
    sales = _feed(
        spark,
        "feed_sales",
        [
            ("D1", "2024-01-10", "C1", "n", "P1", "p", "W1", "2", "100", "200"),
            ("D1", "2024-01-10", "C1", "n", "P1", "p", "W1", "1", "110.01", "110.01"),
            ("D2", "2024-01-20", "C1", "n", "P2", "p", "W9", "1", "50", "50"),
            ("D3", "2024-01-20", "C1", "n", "P3", "p", "W1", "3", "10", "30"),
            ("D4", "2024-01-20", "CX", "n", "P1", "p", "W1", "1", "90", "90"),
            ("D5", None, "C2", "n", "P2", "p", "W1", "1", "0", "0"),
            ("D6", "2024-01-20", "C2", "n", "PX", "p", "W1", "1", "5", "5"),
        ],
    )
    purchases = _feed(
        spark,
        "feed_purchases",
        [
            ("B1", "2024-01-05", "S1", "P1", "W1", "10", "60", "600"),
            ("B2", "2024-01-05", "S1", "P1", "W1", "5", "80", "400"),
            ("B3", "2024-01-05", "S1", "P2", "W1", "1", "30", "30"),
            ("B4", "2024-01-05", "S1", "P4", "W1", "2", "7", "14"),
            ("B5", "2024-01-05", "SX", "P1", "W1", "1", "1", "1"),
        ],
    )
    c = dims.dim_clients(clients, RUN_TS)
    p = dims.dim_products(products, RUN_TS)
    w = dims.dim_warehouses(warehouses, RUN_TS)
    s = dims.dim_suppliers(suppliers, RUN_TS)
    d = dims.dim_date(spark, date(2024, 1, 1), date(2024, 1, 31))
    fs = facts.fact_sales(sales, c, p, w, d, RUN_TS)
    fp = facts.fact_purchases(purchases, s, p, w, RUN_TS)
    return dict(c=c, p=p, w=w, s=s, d=d, fs=fs, fp=fp)


def test_dimension_and_fact_sizes(layers):
    assert layers["c"].count() == 3
    assert [r.client_id for r in layers["c"].orderBy("client_id").collect()] == [1, 2, 3]
    assert layers["fs"].count() == 7
    assert layers["fp"].count() == 4
    off = [r for r in layers["fs"].collect() if r.doc_id == "D5"][0]
    assert off.date_id == date(9999, 12, 31)


def test_sales_brand_mart(layers):
    rows = marts.sales_brand_mart(layers["fs"], layers["d"], layers["p"], layers["c"], RUN_TS).collect()
    got = {(r.date_id.day, r.brand): (r.total_quantity, r.total_amount, r.avg_price) for r in rows}
    assert got == {
        (10, "ELMI"): (Decimal("3"), Decimal("310.01"), Decimal("105.01")),
        (20, "Acme"): (Decimal("1"), Decimal("50"), Decimal("50.00")),
        (20, None): (Decimal("3"), Decimal("30"), Decimal("10.00")),
    }


def test_sales_warehouse_mart(layers):
    rows = marts.sales_warehouse_mart(layers["fs"], layers["d"], layers["w"], RUN_TS).collect()
    got = {r.date_id.day: (r.total_quantity, r.total_amount, r.total_orders) for r in rows}
    assert got == {10: (Decimal("3"), Decimal("310.01"), 2), 20: (Decimal("5"), Decimal("125"), 3)}


def test_clients_performance_mart(layers):
    rows = marts.clients_performance_mart(layers["c"], layers["fs"], layers["p"], RUN_TS).collect()
    got = {
        r.client_code: (r.total_orders, r.first_order_date, r.last_order_date, r.lifetime_value, r.elmi_amount, r.non_elmi_amount, r.days_between_first_last)
        for r in rows
    }
    open_end = date(9999, 12, 31)
    assert got == {
        "C1": (4, date(2024, 1, 10), date(2024, 1, 20), Decimal("390.01"), Decimal("310.01"), Decimal("50"), 10),
        "C2": (1, open_end, open_end, Decimal("0"), Decimal("0"), Decimal("0"), 0),
        "C3": (0, None, None, Decimal("0"), Decimal("0"), Decimal("0"), None),
    }


def test_margin_by_product_mart(layers):
    rows = marts.margin_by_product_mart(layers["p"], layers["fs"], layers["fp"], RUN_TS).collect()
    got = {r.product_code: r for r in rows}
    p1 = got["P1"]
    assert p1.avg_sales_price == pytest.approx(100.003333333, rel=1e-9)
    assert p1.avg_purchase_price == pytest.approx(70)
    assert p1.avg_margin_per_unit == pytest.approx(30.003333333, rel=1e-9)
    assert (p1.total_sales_amount, p1.total_purchase_amount, p1.total_sales_quantity, p1.total_purchase_quantity) == (
        Decimal("400.01"), Decimal("1000"), Decimal("4"), Decimal("15"))
    assert (got["P2"].avg_sales_price, got["P2"].avg_purchase_price, got["P2"].avg_margin_per_unit) == (25, 30, -5)
    assert (got["P3"].avg_sales_price, got["P3"].avg_purchase_price, got["P3"].avg_margin_per_unit) == (10, 0, 10)
    assert (got["P4"].avg_sales_price, got["P4"].avg_purchase_price, got["P4"].avg_margin_per_unit) == (0, 7, -7)


def test_margin_by_client_brand_mart(layers):
    rows = marts.margin_by_client_brand_mart(layers["c"], layers["fs"], layers["fp"], layers["p"], RUN_TS).collect()
    got = {(r.client_code, r.brand): r for r in rows}
    assert set(got) == {("C1", "ELMI"), ("C1", "Acme"), ("C2", "Acme")}
    e = got[("C1", "ELMI")]
    assert (e.total_sales_amount, e.total_purchase_amount, e.total_margin) == (Decimal("620.02"), Decimal("2000"), Decimal("-1379.98"))
    assert e.avg_margin_per_sale == pytest.approx(-2.2257023966968806)
    a = got[("C1", "Acme")]
    assert (a.total_sales_amount, a.total_purchase_amount, a.total_margin, a.avg_margin_per_sale) == (
        Decimal("50"), Decimal("30"), Decimal("20"), pytest.approx(0.4))
    z = got[("C2", "Acme")]
    assert (z.total_sales_amount, z.total_purchase_amount, z.total_margin, z.avg_margin_per_sale) == (
        Decimal("0"), Decimal("30"), Decimal("-30"), 0.0)


def test_margin_by_client_brand_equals_naive_pairs(layers):
    """The weighted pre-aggregation equals the pair join it replaces, NULL amounts included."""
    from pyspark.sql import functions as F

    fs = layers["fs"].withColumn("amount", F.when(F.col("doc_id") == "D3", None).otherwise(F.col("amount")))
    fp = layers["fp"]
    fast = {
        (r.client_id, r.brand): (r.total_sales_amount, r.total_purchase_amount, r.total_margin)
        for r in marts.margin_by_client_brand_mart(layers["c"], fs, fp, layers["p"], RUN_TS).collect()
    }
    pairs = (
        fs.join(layers["c"].select("client_id"), "client_id")
        .join(fp.select("product_id", F.col("amount").alias("pa")), "product_id")
        .join(layers["p"].select("product_id", "brand"), "product_id")
    )
    naive = {
        (r.client_id, r.brand): (r.s, r.p, r.m)
        for r in pairs.groupBy("client_id", "brand")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).alias("s"),
            F.coalesce(F.sum("pa"), F.lit(0)).alias("p"),
            F.coalesce(F.sum(F.col("amount") - F.col("pa")), F.lit(0)).alias("m"),
        )
        .collect()
    }
    assert fast == naive


def test_replace_day_keeps_history_twice(spark, layers):
    fs = layers["fs"]
    out = facts.replace_day(fs, fs, "date_id", date(2024, 1, 20))
    assert out.count() == 7 + 7 - 4
