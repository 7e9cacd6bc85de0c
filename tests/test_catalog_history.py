"""Versions of supplier articles over three made-up delivery days."""

from datetime import date

from ferrule.operators import catalog

KEYS = ["source_system", "sku", "source_file"]
DAYS = [date(2024, 3, 1), date(2024, 3, 8), date(2024, 3, 15)]


def test_versions_have_no_gaps_and_repeats_change_nothing(spark):
    schema = ", ".join(f"{c} string" for c in [*KEYS, *catalog.VERSION_COLS])

    def delivery(*articles):
        rows = [("s", sku, file, name, "c", "", "", None, "") for sku, file, name in articles]
        return spark.createDataFrame(rows, schema)

    deliveries = [
        delivery(("A", "1", "fan"), ("B", "1", "gland"), ("A", "2", "other file")),
        delivery(("A", "1", "fan"), ("C", "1", "lock")),
        delivery(("A", "1", "big fan"), ("B", "1", "gland")),
    ]
    texts = ", ".join(f"{c} string" for c in catalog.VERSION_COLS)
    history = spark.createDataFrame(
        [], f"source_system string, sku string, valid_from date, valid_to date, is_current boolean, {texts}, checked_on date"
    )

    def versions():
        return {(r.sku, r.name, r.valid_from, r.valid_to, r.is_current) for r in history.collect()}

    for day, rows in zip(DAYS, deliveries):
        history = catalog.add_delivery(history, rows, day).checkpoint()
    wanted = {
        ("A", "fan", DAYS[0], date(2024, 3, 14), False),
        ("A", "big fan", DAYS[2], catalog.OPEN_END, True),
        ("B", "gland", DAYS[0], catalog.OPEN_END, True),
        ("C", "lock", DAYS[1], catalog.OPEN_END, True),
    }
    assert versions() == wanted
    for day, rows in [(DAYS[0], deliveries[0]), (DAYS[2], deliveries[2]), (date(2024, 3, 22), deliveries[2])]:
        history = catalog.add_delivery(history, rows, day).checkpoint()
        assert versions() == wanted
