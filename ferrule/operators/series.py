"""Time-series operators over scraped metric samples.

Input rows are (metric, labels text, ts, value). A series is the metric name
plus its label set in any order (``lkey``, see ``ferrule.functions.labels``);
identical rows count once.

Evaluation grid: t = start + k*step for k >= 0 up to ``end`` (by default the
latest sample of the table, a scalar subquery).

How the plans scale:

* Each series is cut into hours, and every hour also gets the samples of the
  look-back before it. One shuffle by (series, hour) then answers all grid
  times, and a series with a third of all samples is spread over its hours.
* A grid value comes from the sample that is the latest at its time: each
  sample yields only the steps until the next one, so nothing is aggregated.
* A piece has few samples, so pieces are dealt to as many tasks as the number of
  samples asks for. What a task sorts stays the same however long the table is.
* A series' labels take far more room than its samples. While rows are sorted
  and grouped, a number stands for them; the labels come back at the end.
* Range functions (rate, increase) need the first and the last sample of every
  range, their places and the resets summed so far; the samples between them
  are never copied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import wraps

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ferrule.functions.labels import key_to_map, label, label_key, parse_labels
from ferrule.operators.keys import broadcast_if_small

GRID_START = datetime(2024, 3, 18, 0, 0, 0, tzinfo=timezone.utc)
SECOND = 1_000_000
_PIECE_US = 3600 * SECOND
_TASK_ROWS = 200_000


def _micros(dt: datetime) -> int:
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * SECOND + delta.microseconds


@dataclass(frozen=True)
class Grid:
    """Evaluation times start + k*step up to end (both included). The step may differ by row."""

    start_us: int
    step_us: int | Column
    end_us: Column

    @staticmethod
    def latest_us(samples: DataFrame) -> Column:
        """The latest sample time in microseconds, as a subquery of one row."""
        return samples.select(F.max(F.unix_micros(F.col("ts").cast("timestamp")))).scalar()

    @staticmethod
    def over(
        samples: DataFrame,
        step_seconds: float = 15,
        start: datetime = GRID_START,
        end: datetime | None = None,
        end_us: Column | None = None,
    ):
        """Grid from ``start`` to ``end`` (default: the latest ts of ``samples``).

        ``end_us`` passes a latest time already computed, so several grids over
        the same samples share one aggregate job.
        """
        if end is not None:
            end_col = F.lit(_micros(end))
        elif end_us is not None:
            end_col = end_us
        else:
            end_col = Grid.latest_us(samples)
        return Grid(_micros(start), int(step_seconds * SECOND), end_col)

    def t_of(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k * F.lit(self.step_us))

    def steps_between(self, from_us: Column, until_us: Column) -> Column:
        """Grid indices k with from <= t < until and t <= end."""
        lo = F.greatest(F.ceil((from_us - F.lit(self.start_us)) / F.lit(self.step_us)), F.lit(0)).cast("long")
        hi_t = F.least(until_us - 1, self.end_us)
        hi = F.floor((hi_t - F.lit(self.start_us)) / F.lit(self.step_us)).cast("long")
        return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))


def parse_samples(raw: DataFrame) -> DataFrame:
    """(metric, lkey, ts, ts_us, value, label_text) from raw sample rows with label text."""
    ts = F.col("ts").cast("timestamp")
    return raw.select(
        "metric",
        label_key(parse_labels(F.col("labels"))).alias("lkey"),
        ts.alias("ts"),
        F.unix_micros(ts).alias("ts_us"),
        "value",
        F.col("labels").alias("label_text"),
    )


def parse_once(raw: DataFrame, change: Callable[[Column], Column] = lambda labels: labels) -> DataFrame:
    """(metric, lkey, ts, ts_us, value) of a stored table; ``change`` may alter the label maps.

    Each different label text is parsed once, not with every sample. The label
    sets are checkpointed, so that no later step parses them again.
    """
    texts = raw.select(F.col("labels").alias("_text")).distinct()
    sets = texts.select("_text", label_key(change(parse_labels(F.col("_text")))).alias("lkey")).checkpoint()
    ts = F.col("ts").cast("timestamp")
    return raw.join(broadcast_if_small(sets), F.col("labels").eqNullSafe(F.col("_text"))).select(
        "metric", "lkey", ts.alias("ts"), F.unix_micros(ts).alias("ts_us"), "value"
    )


def labels_of(df: DataFrame) -> Column:
    return key_to_map(F.col("lkey"))


def select_metric(samples: DataFrame, metric: str, matchers: list[tuple[str, str, str]] = ()) -> DataFrame:
    """Samples of one metric whose labels satisfy the matchers (missing label = '').

    Matchers are (label, op, value) with op '=', '!=', '=~' or '!~'; regexes
    must match the whole value.
    """
    out = samples.where(F.col("metric") == metric)
    m = labels_of(out)
    for name, op, value in matchers:
        v = label(m, name)
        if op == "=":
            cond = v == value
        elif op == "!=":
            cond = v != value
        elif op == "=~":
            cond = v.rlike(f"^(?:{value})$")
        elif op == "!~":
            cond = ~v.rlike(f"^(?:{value})$")
        else:
            raise ValueError(f"unknown matcher op {op!r}")
        out = out.where(cond)
    return out


def numbered(samples: DataFrame) -> DataFrame:
    """Samples with a 64-bit number in place of each label set; of a million sets, two share one with a chance of 1 in 30 million."""
    return samples.withColumn("lkey", _number())


def _number() -> Column:
    return F.xxhash64("lkey", F.isnull("lkey"))


def label_sets(samples: DataFrame) -> DataFrame:
    """Each different label set of the samples once."""
    found = samples.select("lkey")
    if "label_text" in samples.columns:
        # Each text is parsed once, not with every sample. The count keeps Spark from merging this step with the next.
        texts = samples.groupBy("label_text").count().where("count > 0")
        found = texts.select(label_key(parse_labels(F.col("label_text"))).alias("lkey"))
    return found.distinct()


def named(values: DataFrame, samples: DataFrame) -> DataFrame:
    """Rows of ``numbered`` samples with their label sets again."""
    sets = label_sets(samples).select(_number().alias("_number"), F.col("lkey").alias("_lkey"))
    joined = sets.join(values, F.col("_number") == F.col("lkey"))
    return joined.select(*[F.col("_lkey").alias("lkey") if c == "lkey" else F.col(c) for c in values.columns])


def _by_number(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator work on numbers instead of label sets. Samples that are numbered already stay so."""

    @wraps(operator)
    def run(samples: DataFrame, *args, **kwargs) -> DataFrame:
        if dict(samples.dtypes)["lkey"] == "bigint":
            return operator(samples, *args, **kwargs)
        return named(operator(numbered(samples), *args, **kwargs), samples)

    return run


def tasks_for(samples: DataFrame) -> int:
    """As many tasks as the number of samples asks for.

    Samples compress so well that partitions sized by their bytes would hold millions of rows to sort or group.
    """
    return samples.count() // _TASK_ROWS + 1


def _in_piece() -> WindowSpec:
    return Window.partitionBy("metric", "lkey", "piece").orderBy("ts_us")


def _pieces(samples: DataFrame, span_us: int) -> DataFrame:
    """Distinct samples in hour-long pieces of their series, each led by the ``span_us`` before it.

    A piece answers the grid times of its own hour without looking at any other.
    Adds the time of the next sample, and the piece's first and last moment.
    """
    hours = F.sequence(F.floor(F.col("ts_us") / _PIECE_US), F.floor((F.col("ts_us") + F.lit(span_us - 1)) / _PIECE_US))
    pieces = samples.select("metric", "lkey", "ts_us", "value", F.explode(hours).alias("piece"))
    dealt = pieces.repartition(tasks_for(samples), "metric", "lkey", "piece")
    spread = dealt.withColumn("next_us", F.lead("ts_us").over(_in_piece()))
    distinct = spread.where(F.col("next_us").isNull() | (F.col("next_us") > F.col("ts_us")))
    return distinct.withColumns({"from_us": F.col("piece") * _PIECE_US, "until_us": (F.col("piece") + 1) * _PIECE_US})


def _steps_as_latest(grid: Grid, span_us: int) -> Column:
    """Grid steps at which a sample is the latest one within the span."""
    return grid.steps_between(F.greatest("ts_us", "from_us"), F.least("next_us", F.col("ts_us") + F.lit(span_us), "until_us"))


@_by_number
def grid_values(samples: DataFrame, grid: Grid, lookback_s: float = 300) -> DataFrame:
    """Latest sample in (t - lookback, t] per series and grid time: (metric, lkey, k, t, value, sample_ts)."""
    span = int(lookback_s * SECOND)
    served = _pieces(samples, span).withColumn("k", F.explode(_steps_as_latest(grid, span)))
    return served.select("metric", "lkey", "k", grid.t_of(F.col("k")).alias("t"), "value", F.timestamp_micros("ts_us").alias("sample_ts"))


def _with_previous(pieces: DataFrame) -> DataFrame:
    return pieces.withColumns({"prev_us": F.lag("ts_us").over(_in_piece()), "prev_value": F.lag("value").over(_in_piece())})


def _fell() -> Column:
    """Whether a counter started anew. Spark ranks NaN above every number, but a number after NaN is no reset."""
    return (F.col("value") < F.col("prev_value")) & ~F.isnan("prev_value")


def _range_ends(samples: DataFrame, grid: Grid, span_us: int) -> DataFrame:
    """First and last sample of (t - span, t] per series and grid time, the samples between them and their resets.

    Samples are numbered and resets summed along each piece, so the two ends
    of a range tell everything about it.
    """
    reset = F.when(_fell(), F.col("prev_value")).otherwise(0.0)
    counted = _with_previous(_pieces(samples, span_us)).withColumn("reset", reset).withColumns(
        {"place": F.row_number().over(_in_piece()), "resets": F.sum("reset").over(_in_piece().rowsBetween(Window.unboundedPreceding, 0))}
    )
    leaves = F.col("ts_us") + F.lit(span_us)
    as_first = grid.steps_between(F.greatest("ts_us", F.col("prev_us") + F.lit(span_us), "from_us"), F.least(leaves, F.col("until_us")))
    end = lambda last, steps: F.struct(F.lit(last).alias("last"), steps.alias("steps"))
    ends = F.inline(F.array(end(False, as_first), end(True, _steps_as_latest(grid, span_us))))
    steps = counted.select("metric", "lkey", "piece", "ts_us", "value", "place", "resets", ends).withColumn("k", F.explode("steps")).drop("steps")
    # Every step has one first and one last sample, which may be the same.
    pair = Window.partitionBy("metric", "lkey", "piece").orderBy("k", "last")
    of_first = {f"first_{c}": F.lag(c).over(pair) for c in ("ts_us", "value", "place", "resets")}
    return steps.withColumns(of_first).where("last").select(
        "metric", "lkey", "k", "first_ts_us", "first_value", F.col("ts_us").alias("last_ts_us"), F.col("value").alias("last_value"),
        (F.col("place") - F.col("first_place") + 1).alias("n"), (F.col("resets") - F.col("first_resets")).alias("resets"),
    )


def extrapolated_increase(ends: DataFrame, grid: Grid, range_s: float) -> DataFrame:
    """Growth over (t - range, t], corrected for resets and extrapolated to the edges of the range.

    ``ends`` has the time and value of the first and last sample of each range,
    their number ``n`` and the ``resets`` between them.
    """
    t_us = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)
    growth = F.col("last_value") - F.col("first_value") + F.col("resets")
    sampled = (F.col("last_ts_us") - F.col("first_ts_us")) / F.lit(SECOND)
    gap = sampled / (F.col("n") - 1)
    to_start = (F.col("first_ts_us") - (t_us - F.lit(int(range_s * SECOND)))) / F.lit(SECOND)
    to_end = (t_us - F.col("last_ts_us")) / F.lit(SECOND)
    start_ext = F.when(to_start < gap * 1.1, to_start).otherwise(gap / 2)
    # A counter starts at zero, so it can't have grown for longer than it took to get there.
    from_zero = sampled * F.col("first_value") / growth
    start_ext = F.when((growth > 0) & (F.col("first_value") >= 0) & (from_zero < start_ext), from_zero).otherwise(start_ext)
    end_ext = F.when(to_end < gap * 1.1, to_end).otherwise(gap / 2)
    value = growth * (sampled + start_ext + end_ext) / sampled
    return ends.where(F.col("n") >= 2).select("metric", "lkey", "k", grid.t_of(F.col("k")).alias("t"), value.alias("value"))


@_by_number
def counter_increase(samples: DataFrame, grid: Grid, range_s: float = 600) -> DataFrame:
    """(metric, lkey, k, t, value): extrapolated growth over the range at each grid time."""
    return extrapolated_increase(_range_ends(samples, grid, int(range_s * SECOND)), grid, range_s)


def counter_rate(samples: DataFrame, grid: Grid, range_s: float = 300) -> DataFrame:
    """(metric, lkey, k, t, value): extrapolated per-second growth over the range."""
    return counter_increase(samples, grid, range_s).withColumn("value", F.col("value") / F.lit(float(range_s)))


@_by_number
def counter_irate(samples: DataFrame, grid: Grid, range_s: float = 300) -> DataFrame:
    """(metric, lkey, k, t, value): slope of the last two samples in (t - range, t]."""
    span = int(range_s * SECOND)
    pairs = _with_previous(_pieces(samples, span))
    steps = grid.steps_between(F.greatest("ts_us", "from_us"), F.least("next_us", F.col("prev_us") + F.lit(span), "until_us"))
    growth = F.when(_fell(), F.col("value")).otherwise(F.col("value") - F.col("prev_value"))
    rate = growth / ((F.col("ts_us") - F.col("prev_us")) / F.lit(SECOND))
    served = pairs.where(F.col("prev_us").isNotNull()).select("metric", "lkey", F.explode(steps).alias("k"), rate.alias("value"))
    return served.select("metric", "lkey", "k", grid.t_of(F.col("k")).alias("t"), "value")


def aggregate_by(values: DataFrame, fn: str, by: list[str]) -> DataFrame:
    """(k, t, group, value): fn over the series values at each t, grouped by the ``by`` labels.

    The group holds only the ``by`` labels a series carries.
    """
    m = key_to_map(F.col("lkey"))
    group = F.array_sort(
        F.map_entries(F.map_filter(m, lambda k, v: k.isin(by) if by else F.lit(False)))
    )
    fns = {"sum": F.sum("value"), "avg": F.avg("value"), "count": F.count(F.lit(1)).cast("double")}
    if fn not in fns:
        raise ValueError(f"unknown aggregate {fn!r}")
    return (
        values.withColumn("_g", group)
        .groupBy("k", "t", "_g")
        .agg(fns[fn].alias("value"))
        .select("k", "t", F.map_from_entries(F.col("_g")).alias("group"), "_g", "value")
    )


def combine(left: DataFrame, right: DataFrame | float, op: str) -> DataFrame:
    """(lkey, k, t, value): left op right on series with equal label sets at equal t.

    Division by zero gives NULL. With a constant, every left value is combined.
    """
    ops = {
        "+": lambda a, b: a + b,
        "-": lambda a, b: a - b,
        "*": lambda a, b: a * b,
        "/": lambda a, b: F.try_divide(a, b),
    }
    f = ops[op]
    if not isinstance(right, DataFrame):
        return left.select("lkey", "k", "t", f(F.col("value"), F.lit(float(right))).alias("value"))
    r = right.select("lkey", "k", F.col("value").alias("_rv"))
    j = left.select("lkey", "k", "t", "value").join(r, ["lkey", "k"])
    return j.select("lkey", "k", "t", f(F.col("value"), F.col("_rv")).alias("value"))


def sustained(cond_rows: DataFrame, series_cols: list[str], grid: Grid, hold_s: float | Column) -> DataFrame:
    """Pending/firing state of rows where a condition holds (one row per series and step k).

    A run is a sequence of consecutive steps; a false or missing step ends it.
    active_since is the first t of the run; the state is 'firing' once
    t - active_since >= hold. The window is per series over its condition steps,
    bounded by the grid's step count.
    """
    w = Window.partitionBy(*series_cols).orderBy("k")
    starts = F.when(F.coalesce(F.lag("k").over(w), F.lit(-2)) != F.col("k") - 1, F.col("k"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = cond_rows.withColumn("_start", starts).withColumn("_since_k", F.max("_start").over(running))
    held = (F.col("k") - F.col("_since_k")) * F.lit(grid.step_us) >= F.lit(hold_s) * SECOND
    return out.select(
        *[c for c in cond_rows.columns],
        grid.t_of(F.col("_since_k")).alias("active_since"),
        F.when(held, F.lit("firing")).otherwise(F.lit("pending")).alias("state"),
    )


def summary(samples: DataFrame, end: Column, window_s: float = 900) -> DataFrame:
    """Min, max, mean, latest value and sample count per series over (end - window, end]."""
    lo = end - F.lit(int(window_s * SECOND))
    picked = samples.where((F.col("ts_us") > lo) & (F.col("ts_us") <= end))
    distinct = picked.groupBy("metric", "lkey", "ts_us").agg(F.first("value").alias("value"))
    return distinct.groupBy("metric", "lkey").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.max_by("value", "ts_us").alias("last_value"),
        F.count(F.lit(1)).alias("samples"),
    )
