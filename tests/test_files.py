"""Long cells, exported white space, written row counts and the calendar."""

from datetime import date

from pyspark.sql import functions as F

from ferrule.functions.labels import parse_labels
from ferrule.plans import warehouse
from ferrule.session import scratch_path
from ferrule.sources import sinks
from ferrule.sources.supplier_files import split_cells


def test_a_million_characters_in_one_cell_or_label(spark):
    long = F.repeat(F.lit('ab""'), 250_000)
    row = spark.range(1).select(
        F.length(split_cells(F.concat(F.lit('x,"'), long, F.lit('",y')))[1]).alias("cell"),
        F.length(parse_labels(F.concat(F.lit('{a="'), F.repeat(F.lit("é"), 1_000_000), F.lit('"}')))["a"]).alias("label"),
    ).first()
    assert (row["cell"], row["label"]) == (750_000, 1_000_000)


def test_export_keeps_white_space(spark):
    path = scratch_path(spark, "test-export")
    rows = spark.createDataFrame([("f", " sub ", None), ("f", 'a"b, c', "x")], "source_file string, name string, category string")
    assert [r["rows_written"] for r in sinks.export_csv_per_file(rows, path).collect()] == [2]
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert {r["name"] for r in back.collect()} == {" sub ", 'a"b, c'}


def test_a_replaced_table_holds_and_counts_the_last_rows_once(spark, caplog):
    path = scratch_path(spark, "test-sorted")
    with caplog.at_level("INFO", "ferrule.sources.sinks"):
        assert sinks.replace_table(spark.range(1000).repartition(5), path, ["id"]).count() == 1000
        assert sinks.replace_table(spark.range(10), path, ["id"]).count() == 10
    assert [r.args[1] for r in caplog.records] == [1000, 10]
    assert sinks.read_current(spark, path).count() == 10
    sinks.replace_table(sinks.read_current(spark, path).filter("id < 0"), path)
    assert sinks.read_current(spark, path).count() == 0


def test_the_calendar_reaches_the_last_sale(spark):
    feed = spark.createDataFrame([("2025-02-03",), ("31.12.2026",), (None,), ("2023-05-01",)], "doc_date string")
    assert warehouse.calendar_span(feed) == (date(2023, 5, 1), date(2025, 2, 3))
