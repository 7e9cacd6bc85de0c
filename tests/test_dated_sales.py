"""A table stored by date: late rows, repeated and corrected deliveries, untouched dates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ferrule.plans import warehouse
from ferrule.session import scratch_path
from ferrule.sources.dated import create_dated, deliver, read_dated, read_index
from ferrule.sources.feeds import FEEDS

D = lambda day: date(2024, 12, day)


def rows(spark, *found):
    return spark.createDataFrame(list(found), "date_id date, item string, delivered date")


def stored(spark, table, **options):
    return sorted((r["date_id"].day, r["item"]) for r in read_dated(spark, table, rows(spark, (D(1), "", D(1))).schema, **options).collect())


@pytest.fixture
def table(spark):
    path = scratch_path(spark, "test-dated")
    create_dated(rows(spark, (D(1), "a", D(1)), (D(2), "b", D(2)), (D(3), "c", None)), path)
    return path


def test_late_rows_reach_their_date_and_no_other_date_is_written(spark, table):
    first = read_index(spark, table)
    assert deliver(rows(spark, (D(1), "late", D(5)), (D(5), "e", D(5))), table, D(5)) == [D(1), D(5)]
    assert stored(spark, table) == [(1, "a"), (1, "late"), (2, "b"), (3, "c"), (5, "e")]
    assert stored(spark, table, dates=[D(5), D(9)]) == [(5, "e")]
    now = read_index(spark, table)
    assert now[D(2)] == first[D(2)] and now[D(3)] == first[D(3)] and now[D(1)][0] != first[D(1)][0]


def test_a_repeated_day_changes_nothing_and_a_corrected_one_replaces_its_rows(spark, table):
    delivery = rows(spark, (D(1), "late", D(5)), (D(5), "e", D(5)), (D(5), "e", D(5)))
    for _ in range(2):
        deliver(delivery, table, D(5))
        assert stored(spark, table) == [(1, "a"), (1, "late"), (2, "b"), (3, "c"), (5, "e"), (5, "e")]
    deliver(rows(spark, (D(2), "moved", D(5))), table, D(5))
    assert stored(spark, table) == [(1, "a"), (2, "b"), (2, "moved"), (3, "c")]
    assert deliver(rows(spark, (D(1), "", D(1))).limit(0), table, D(7)) == [] and D(5) not in read_index(spark, table)


def test_daily_updates_end_at_the_whole_fact(spark, tmp_path):
    """Made-up feeds: one late line, an undated one, a rejected file and one without a day in its name."""
    sale = lambda file, line, day, amount: (file, line, f"S{line}", day, "C1", "n", "P1", "p", "W1", "1", "2", amount)
    lines = [
        sale("sales/old.csv", 1, "2024-11-02", "1"), sale("sales/2024/11/30/a.csv", 1, "2024-11-30", "2"),
        sale("sales/2024/12/01/a.csv", 1, "2024-12-01", "3"), sale("sales/2024/12/03/a.csv", 1, "2024-11-30", "4"),
        sale("sales/2024/12/03/a.csv", 2, None, None), sale("sales/2024/12/04/a.csv", 1, "2024-12-04", "n/a"),
    ]
    feeds = {
        "feed_sales": lines, "feed_clients": [("x.csv", 1, "C1", "n", "R", "S", "e")],
        "feed_products": [("x.csv", 1, "P1", "p", "c", "B", "a", "t", "k")], "feed_warehouses": [("x.csv", 1, "W1", "w", "c", "c", "t")],
    }
    for name, data in feeds.items():
        schema = "file_name string, line_no long, " + ", ".join(f"{c} string" for c in FEEDS[name].columns)
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = warehouse.update_sales_daily(spark, str(tmp_path), target=scratch_path(spark, "test-daily-update"))
    assert sorted((str(r[0]), *map(int, r[1:])) for r in found.collect()) == [("2024-11-30", 1, 2, 2, 6), ("2024-12-01", 0, 1, 0, 3), ("9999-12-31", 0, 1, 0, 0)]
    whole = warehouse.Layers(spark, str(tmp_path)).sales()
    assert whole.agg(F.sum("amount")).first()[0] == 10 and whole.count() == 5


def test_the_day_for_missing_dates_does_not_stretch_the_calendar(spark):
    feed = spark.createDataFrame([("2024-01-05",), ("9999-12-31",), ("2024-02-01",)], "doc_date string")
    assert warehouse.calendar_span(feed) == (date(2024, 1, 5), date(2024, 2, 1))
