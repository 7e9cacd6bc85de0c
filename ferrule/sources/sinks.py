"""Sinks: tables kept in versions, append, CSV export and JDBC batches."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def new_version(table: str) -> str:
    """A folder below ``table`` that sorts after all versions written before."""
    return f"{table.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, table: str, sort_by: list[str] | None = None) -> DataFrame:
    """Makes ``df`` the content of the Parquet table at ``table`` and returns it as stored.

    Nothing is deleted: the rows form a new version, which ``read_current``
    finds from then on; a plain read of ``table`` fails instead of mixing them. So ``df`` may read the table that it replaces, and a
    run that fails leaves the last good version in use. ``sort_by`` orders the
    rows on disk. The number of rows written is logged.
    """
    path, written = new_version(table), Observation()
    # Observed above the sort, whose sampling pass reads its input a second time.
    rows = df.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by]) if sort_by else df
    rows.observe(written, F.count(F.lit(1)).alias("n")).write.parquet(path)
    log.info("%s: %d rows written", table, written.get["n"])
    return df.sparkSession.read.parquet(path)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a table written by ``replace_table``.

    Only the folder of versions is listed. A version counts once its write has left the ``_SUCCESS`` mark.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(table).getFileSystem(spark._jsc.hadoopConfiguration())
    versions = sorted((entry.getPath().getName() for entry in files.listStatus(path(table)) if entry.isDirectory()), reverse=True)
    for version in versions:
        if files.exists(path(f"{table}/{version}/_SUCCESS")):
            return spark.read.parquet(f"{table.rstrip('/')}/{version}")
    raise FileNotFoundError(f"{table} has no complete version")


def write_append(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet table at ``path`` with no key check; returns rows appended."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
    return int(written.get["n"])


CATALOG_EXPORT_COLS = [
    "sku",
    "name",
    "category",
    "subcategory",
    "material",
    "manufacturer",
    "country",
    "specifications",
    "source_file",
    "source_system",
    "load_date",
]


def export_csv_per_file(df: DataFrame, path: str, file_col: str = "source_file") -> DataFrame:
    """Write one headed UTF-8 CSV per value of ``file_col`` to a new folder; returns rows written per file.

    Files are laid out as ``<path>/_part=<value>/part-*.csv``. A source file's
    rows are gathered into one CSV; only one too large for a task is written in
    several parts, in parallel. Every column is written as text, empty
    and NULL both as an empty field, quotes doubled.
    """
    text = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])
    text = text.withColumn("_part", F.col(file_col))
    (
        text.hint("rebalance", "_part")
        .write.option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .partitionBy("_part")
        .csv(path)
    )
    return df.groupBy(F.col(file_col).alias("source_file")).agg(F.count(F.lit(1)).alias("rows_written"))


def write_jdbc_batches(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties=None) -> None:
    """Append ``df`` to a database table over JDBC, ``batch_size`` rows per insert batch."""
    (
        df.write.mode("append")
        .option("batchsize", batch_size)
        .option("isolationLevel", "NONE")
        .jdbc(url, table, properties=properties or {})
    )
