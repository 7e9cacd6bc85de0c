"""Streaming loads of file-oriented inputs: sales feed, supplier files, container logs.

Feed and supplier files are judged whole, so their lines are staged per
micro-batch (``<out>/staging/batch_id=N``, overwritten on replay, so a restart
after a failure neither doubles nor loses a batch). ``close_*`` then judges the
files that are complete and writes all their results into a folder of its own.
One row in ``<out>/closings`` makes it count: a closing that fails before leaves
nothing that ``read_closed`` finds, and the next one does its work. Lines that
arrive for a file already closed go to quarantine with that reason. Log lines
need no state: they stream straight through the batch labelling plan with a
file sink.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrule.session import checkpoint_root
from ferrule.sources import feeds as feedsrc
from ferrule.sources.logs import label_logs
from ferrule.sources.sinks import write_append


def _stage_batches(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/staging/batch_id={batch_id}")

    return stream.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _closings(spark: SparkSession, out: str) -> tuple[list[str], int]:
    """The closings that count, and the last micro-batch they have seen."""
    if not _exists(spark, f"{out}/closings"):
        return [], -1
    rows = spark.read.parquet(f"{out}/closings").orderBy("through").collect()
    return [r["closing"] for r in rows], rows[-1]["through"]


def read_closed(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A result table over all closings that count, such as ``raw_sales``, ``nomenclature`` or ``quarantine``."""
    places = [f"{out}/closing/{closing}/{name}" for closing in _closings(spark, out)[0]]
    return spark.read.parquet(*[place for place in places if _exists(spark, place)])


def _close(spark: SparkSession, out: str, file_col: str, idle_batches: int, job: Callable[[DataFrame, str], tuple[int, DataFrame]]) -> int:
    """Runs ``job`` over the lines of all complete files; it returns its row count and the lines to put in quarantine.

    A file is complete if the last ``idle_batches`` micro-batches brought no line of it; with 0, at the end of the input, all are.
    """
    if not _exists(spark, f"{out}/staging"):
        return 0
    checkpoint_root(spark)
    closings, through = _closings(spark, out)
    staged = spark.read.parquet(f"{out}/staging")
    latest = staged.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return 0
    lasts = staged.groupBy(file_col).agg(F.max("batch_id").alias("last"))
    late = staged.limit(0)
    if closings:
        closed = read_closed(spark, out, "files")
        late = staged.where(F.col("batch_id") > through).join(closed, file_col, "left_semi")
        lasts = lasts.join(closed, file_col, "left_anti")
    due = lasts.where(F.col("last") <= latest - idle_batches).select(file_col).checkpoint()
    if due.isEmpty() and late.isEmpty():
        return 0
    closing = uuid.uuid4().hex
    folder = f"{out}/closing/{closing}"
    done, rejected = job(staged.join(due, file_col, "left_semi").drop("batch_id").checkpoint(), folder)
    held = rejected.withColumn("reason", F.lit("file has a faulty line")).unionByName(
        late.drop("batch_id").withColumn("reason", F.lit("arrived after its file was closed"))
    )
    held.write.parquet(f"{folder}/quarantine")
    due.write.parquet(f"{folder}/files")
    write_append(spark.createDataFrame([(closing, latest)], "closing string, through long").coalesce(1), f"{out}/closings")
    return done


def start_sales_ingest(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stage the sales feed rows of each micro-batch under ``out``."""
    return _stage_batches(stream, out, checkpoint, trigger or {"availableNow": True})


def close_sales_files(spark: SparkSession, out: str, run_ts: datetime, idle_batches: int = 0) -> int:
    """Judges the complete sales files; accepted rows join ``raw_sales``, those of rejected files the quarantine.

    ``raw_id`` continues after the largest id already written, so it stays
    unique across closings. Returns the rows added.
    """
    spec = feedsrc.FEEDS["feed_sales"]

    def job(rows: DataFrame, folder: str) -> tuple[int, DataFrame]:
        base = 0
        if _closings(spark, out)[0]:
            base = (read_closed(spark, out, "raw_sales").agg((F.max("raw_id") + 1).alias("n")).first()["n"]) or 0
        raw = feedsrc.load_raw(rows, spec, run_ts).withColumn("raw_id", F.col("raw_id") + F.lit(base))
        return write_append(raw, f"{folder}/raw_sales"), rows.join(feedsrc.rejected_files(rows, spec), "file_name", "left_semi")

    return _close(spark, out, "file_name", idle_batches, job)


def start_catalog_files(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stage the supplier file lines of each micro-batch under ``out``."""
    return _stage_batches(stream, out, checkpoint, trigger or {"availableNow": True})


def close_catalog_files(spark: SparkSession, out: str, run_date, run_ts: datetime, idle_batches: int = 0) -> int:
    """Runs the catalog job over the complete supplier files; its tables join those of earlier closings."""
    from ferrule.plans.catalog import run_catalog

    def job(lines: DataFrame, folder: str) -> tuple[int, DataFrame]:
        manifest = run_catalog(spark, lines, folder, run_date, run_ts)["manifest"]
        return manifest.agg(F.coalesce(F.sum("rows_inserted"), F.lit(0)).alias("n")).first()["n"], lines.limit(0)

    return _close(spark, out, "file_path", idle_batches, job)


def start_log_labelling(
    stream: DataFrame, containers: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Label streamed log lines as the batch job does and append them to ``out``."""
    labelled = label_logs(stream, containers)
    return (
        labelled.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
