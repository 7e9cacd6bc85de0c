"""Streaming metric jobs: StatsD roll-up in tumbling windows, counter rates in sliding windows.

Both are event-time aggregations with a watermark (later events are dropped).
A window is written once, when the watermark closes it, so the output holds one
row for each result however many micro-batches ran. The windows still open at
the end of the input are computed when the result is read, from the events
since the last closed window: a scan of little more than the watermark's delay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrule.functions.labels import label_key
from ferrule.operators import series as S
from ferrule.operators import statsd as SD


def _start(closed: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        closed.writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _latest_us(closed: DataFrame, time: str) -> Column:
    """The latest time among the closed windows; everything after it is still open."""
    return F.lit(closed.agg(F.max(F.unix_micros(time))).first()[0] or 0)


def _window_values(events: DataFrame, step_seconds: int, watermark: str, rules) -> DataFrame:
    base = events.select(F.col("ts").cast("timestamp").alias("ts"), "name", "metric_type", "value", "sample_rate")
    mapped = SD.apply_mapping(base, rules).withColumn("lkey", label_key(F.col("labels"))).withWatermark("ts", watermark)
    mt = F.col("metric_type")
    return SD.window_rollup(mapped, step_seconds).select(
        "metric",
        F.map_from_entries("lkey").alias("labels"),
        "metric_type",
        F.col("w.start").alias("window_start"),
        F.when(mt == "c", F.col("wsum")).when(mt == "g", F.col("last")).cast("double").alias("value"),
        F.when(mt == "ms", F.col("tcount")).cast("double").alias("count"),
        F.when(mt == "ms", F.col("tsum")).cast("double").alias("sum"),
    )


def start_metric_rollup(
    events: DataFrame,
    out: str,
    checkpoint: str,
    step_seconds: int = 15,
    watermark: str = "20 minutes",
    rules=SD.EXPORTER_RULES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-window StatsD values per series: weighted counter sums, last gauges, timer count and sum."""
    return _start(_window_values(events, step_seconds, watermark, rules), out, checkpoint, trigger)


def metric_rollup_result(
    spark: SparkSession, out: str, events: DataFrame, step_seconds: int = 15, rules=SD.EXPORTER_RULES
) -> DataFrame:
    """All windows of ``start_metric_rollup``; ``events`` is its source read as a table, for those still open."""
    closed = spark.read.parquet(out)
    since = F.timestamp_micros(_latest_us(closed, "window_start") + F.lit(step_seconds * S.SECOND))
    return closed.unionByName(_window_values(events.where(F.col("ts") >= since), step_seconds, "0 seconds", rules))


def _range_ends(samples: Column, steps: Column, range_us: int, step_us: int) -> Column:
    """For each step the first and last of the ordered samples in its range, their number and the resets between."""
    end = lambda k: k * F.lit(step_us)
    within = lambda k: F.filter(samples, lambda s: (s["ts_us"] > end(k) - F.lit(range_us)) & (s["ts_us"] <= end(k)))
    ranges = F.transform(steps, lambda k: F.struct(k.alias("k"), within(k).alias("found")))

    def add(a: Column, s: Column) -> Column:
        fell = (s["value"] < a["last"]) & ~F.isnan(a["last"])
        return F.struct(s["value"].alias("last"), (a["resets"] + F.when(fell, a["last"]).otherwise(0.0)).alias("resets"))

    none = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("resets"))
    first, last = (lambda r: F.get(r["found"], F.lit(0))), (lambda r: F.get(r["found"], F.size(r["found"]) - 1))
    return F.transform(F.filter(ranges, lambda r: F.size(r["found"]) > 1), lambda r: F.struct(
        r["k"].alias("k"), first(r)["ts_us"].alias("first_ts_us"), first(r)["value"].alias("first_value"),
        last(r)["ts_us"].alias("last_ts_us"), last(r)["value"].alias("last_value"), F.size(r["found"]).alias("n"),
        F.aggregate(r["found"], none, add, lambda a: a["resets"]).alias("resets"),
    ))


def start_counter_rate(
    samples: DataFrame,
    out: str,
    checkpoint: str,
    range_s: int = 300,
    step_s: int = 15,
    watermark: str = "20 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-second counter rate over (t - range, t] at every step-aligned t, from sliding windows.

    A window answers all steps in twice the range and also holds the range
    before them, so a sample is kept one and a half times on average, however
    short the steps are. ``range_s`` is a multiple of ``step_s``. Spark's
    windows are [start, end), so event time is shifted back by 1 µs to make
    them (start, end].
    """
    parsed = S.parse_samples(samples).withColumn("at", F.timestamp_micros(F.col("ts_us") - 1)).withWatermark("at", watermark)
    windows = parsed.groupBy("metric", "lkey", F.window("at", f"{3 * range_s} seconds", f"{2 * range_s} seconds").alias("w")).agg(
        F.array_sort(F.collect_set(F.struct("ts_us", "value"))).alias("samples")
    )
    step_of = lambda seconds: (seconds / F.lit(step_s)).cast("long")
    steps = F.sequence(step_of(F.unix_seconds("w.start") + F.lit(range_s)) + 1, step_of(F.unix_seconds("w.end")))
    ends = windows.select("metric", "lkey", F.inline(_range_ends(F.col("samples"), steps, range_s * S.SECOND, step_s * S.SECOND)))
    grid = S.Grid(0, step_s * S.SECOND, F.lit(None).cast("long"))
    rates = S.extrapolated_increase(ends, grid, range_s).withColumn("value", F.col("value") / F.lit(float(range_s)))
    return _start(_labelled(rates), out, checkpoint, trigger)


def _labelled(rates: DataFrame) -> DataFrame:
    return rates.select("metric", F.map_from_entries("lkey").alias("labels"), "t", "value")


def counter_rate_result(spark: SparkSession, out: str, samples: DataFrame, range_s: int = 300, step_s: int = 15) -> DataFrame:
    """All rates of ``start_counter_rate`` up to the latest sample; ``samples`` is its source read as a table."""
    closed = spark.read.parquet(out)
    until = _latest_us(closed, "t")
    recent = samples.where(F.col("ts") > F.timestamp_micros(until - F.lit(range_s * S.SECOND)))
    grid = S.Grid(0, step_s * S.SECOND, S.Grid.latest_us(samples))
    still_open = S.counter_rate(S.parse_samples(recent), grid, range_s).where(F.unix_micros("t") > until)
    return closed.unionByName(_labelled(still_open))
