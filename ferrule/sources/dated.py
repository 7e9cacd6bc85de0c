"""A table stored by date, brought up to date one delivery at a time.

Each update writes the dates that its rows touch into a folder of its own.
A small index says which folder holds each date, so no other date is read or
written, readers see either all of an update or nothing, and a failed run
leaves the table as it was. The index has one row per date.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrule.sources.sinks import read_current, replace_table

# Stands in the index for rows whose delivery day is unknown.
UNKNOWN_DAY = date(1900, 1, 1)
INDEX = "date_id date, folder string, deliveries array<date>"


def read_index(spark: SparkSession, table: str) -> dict[date, tuple[str, list[date]]]:
    """For each stored date its folder and the deliveries that have rows there."""
    return {r["date_id"]: (r["folder"], r["deliveries"]) for r in read_current(spark, f"{table}/index").collect()}


def _write(rows: DataFrame, table: str, index: dict[date, tuple[str, list[date]]], touched: dict[date, list[date]]) -> None:
    """Stores all rows of the touched dates anew and points the index at them."""
    folder = uuid.uuid4().hex
    # Small dates share a file, a very large one is split.
    rows.hint("rebalance", "date_id").write.partitionBy("date_id").parquet(f"{table}/rows/folder={folder}")
    index = index | {day: (folder, sorted(found)) for day, found in touched.items()}
    listed = [(day, *index[day]) for day in sorted(index) if index[day][1]]
    replace_table(rows.sparkSession.createDataFrame(listed, INDEX).coalesce(1), f"{table}/index")


def _deliveries(rows: DataFrame) -> dict[date, list[date]]:
    found = rows.groupBy("date_id").agg(F.collect_set(F.coalesce("delivered", F.lit(UNKNOWN_DAY))).alias("deliveries"))
    return {r["date_id"]: r["deliveries"] for r in found.collect()}


def create_dated(rows: DataFrame, table: str) -> None:
    """Starts a table with the given rows, which have a ``date_id`` and the day ``delivered``, null if unknown."""
    _write(rows, table, {}, _deliveries(rows))


def read_dated(spark: SparkSession, table: str, schema: StructType, dates: Iterable[date] | None = None) -> DataFrame:
    """The rows of the given dates, or of all; other dates are not even listed."""
    index = read_index(spark, table)
    places = [f"{table}/rows/folder={index[day][0]}/date_id={day.isoformat()}" for day in (index if dates is None else dates) if day in index]
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/rows").parquet(*places).select(*schema.names)


def deliver(rows: DataFrame, table: str, day: date) -> list[date]:
    """Adds the rows delivered on ``day``; returns the dates that were rewritten.

    Rows of an earlier run for the same day make way, also on dates that the
    new rows no longer touch, so repeating a day changes nothing and repeating
    it with corrected rows corrects the table.
    """
    spark = rows.sparkSession
    index = read_index(spark, table)
    coming = {r["date_id"] for r in rows.select("date_id").distinct().collect()}
    touched = coming | {stored for stored, (_, deliveries) in index.items() if day in deliveries}
    if not touched:
        return []
    others = {d: [x for x in index.get(d, ("", []))[1] if x != day] + [day] * (d in coming) for d in touched}
    kept = read_dated(spark, table, rows.schema, touched).where(~F.col("delivered").eqNullSafe(F.lit(day)))
    _write(kept.unionByName(rows), table, index, others)
    return sorted(touched)
