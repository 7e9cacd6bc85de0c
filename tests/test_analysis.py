"""Margin at purchase cost, baskets, task reliability and alert incidents on hand-worked rows."""

from datetime import date, datetime, timezone
from decimal import Decimal

from ferrule.operators import alerts, marts, statsd


def test_margin_uses_latest_price_known_on_the_day(spark):
    sales = spark.createDataFrame(
        [
            ("P", date(2024, 1, 1), Decimal("1"), Decimal("10")),  # before any purchase
            ("P", date(2024, 1, 5), Decimal("2"), Decimal("20")),
            ("P", date(2024, 1, 9), Decimal("1"), Decimal("10")),
            ("P", date(2024, 1, 9), None, Decimal("10")),
            ("P", None, Decimal("1"), Decimal("10")),
            (None, date(2024, 1, 9), Decimal("1"), Decimal("10")),
            ("Q", date(2024, 2, 1), Decimal("1"), Decimal("7")),
        ],
        "product_code string, doc_date date, quantity decimal(15,4), amount decimal(18,4)",
    )
    purchases = spark.createDataFrame(
        [
            ("P", date(2024, 1, 5), Decimal("3")),
            ("P", date(2024, 1, 5), Decimal("4")),
            ("P", date(2024, 1, 8), Decimal("5.5")),
            ("P", date(2024, 1, 9), None),
            ("P", None, Decimal("99")),
        ],
        "product_code string, doc_date date, price decimal(15,4)",
    )
    found = {tuple(r) for r in marts.margin_at_purchase_cost(sales, purchases).collect()}
    assert found == {
        (2024, 1, "P", 4, 2, Decimal("30"), Decimal("13.5"), Decimal("16.5")),
        (2024, 2, "Q", 1, 1, Decimal("0"), Decimal("0"), Decimal("0")),
    }


def test_pairs_count_documents_once(spark):
    rows = [("1", "A"), ("1", "A"), ("1", "B"), ("2", "B"), ("2", "A"), ("3", "A"), ("4", "C"), (None, "A"), ("4", None)]
    found = marts.products_bought_together(spark.createDataFrame(rows, "doc_id string, product_code string")).collect()
    assert [tuple(r) for r in found] == [("A", "B", 2, 3, 2, 2 * 4 / (3 * 2))]


def test_task_reliability_weighs_sampled_events(spark):
    noon = datetime(2024, 3, 18, 12, tzinfo=timezone.utc)
    task = {"dag_id": "d", "task_id": "t"}
    finish, duration = "af_agg_ti_finish", "af_agg_dag_task_duration"
    rows = [
        (noon, finish, task | {"state": "success"}, 1.0, 0.5),
        (noon, finish, task | {"state": "failed"}, 1.0, None),
        (noon, finish, task | {"state": "up_for_retry"}, 1.0, float("nan")),
        (noon, duration, task, 4000.0, 0.5),
        (noon, duration, task, 1000.0, 0.0),
        (noon, duration, {"dag_id": "d", "task_id": "u"}, 500.0, None),
        (noon, "other", task, 1.0, None),
    ]
    events = spark.createDataFrame(rows, "ts timestamp, metric string, labels map<string,string>, value double, sample_rate double")
    found = {tuple(r) for r in statsd.task_reliability(events).collect()}
    day = date(2024, 3, 18)
    assert found == {
        (day, "d", "t", 4.0, 1.0, 1.0, 0.25, 3.0, 4.0),
        (day, "d", "u", 0.0, 0.0, 0.0, None, 0.5, 0.5),
    }


def test_incidents_need_a_firing_row(spark):
    def at(second):
        return datetime.fromtimestamp(1_710_720_000 + second, timezone.utc)

    def row(name, second, value, since, state):
        return name, "critical", {"node_name": "n"}, at(second), value, at(since), state

    rows = [
        row("DiskSpaceLow", 0, 9.0, 0, "pending"),
        row("DiskSpaceLow", 300, 5.0, 0, "firing"),
        row("DiskSpaceLow", 330, 8.0, 0, "firing"),
        row("NodeDown", 0, 0.0, 0, "pending"),
        row("NodeDown", 600, 0.0, 480, "firing"),
    ]
    schema = "alertname string, severity string, labels map<string,string>, t timestamp, value double, active_since timestamp, state string"
    end_us = (1_710_720_000 + 629) * 1_000_000
    found = alerts.incidents(spark.createDataFrame(rows, schema), end_us).orderBy("alertname").collect()
    assert [(r.alertname, r.duration_seconds, r.worst_value, r.ongoing, r.receiver) for r in found] == [
        ("DiskSpaceLow", 330, 5.0, False, "critical-receiver"),
        ("NodeDown", 120, 0.0, True, "critical-receiver"),
    ]
    assert found[0].fired_at.timestamp() == at(300).timestamp()
