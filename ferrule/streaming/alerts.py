"""Streaming threshold alerts: pending, firing and resolved per series as samples arrive.

Each series is keyed state of the streaming query: the samples that later steps
may still need, the next step to judge and the start of the current run. A step
is judged once the watermark has passed it, when no sample can change it any
more, so every row is written once. An event-time timer wakes each series at
its next step, silent ones included, and a series that has nothing left to say
gives up its state.

The watermark stays behind the latest samples by the allowed delay. The steps
it has not reached are judged from the stored state when the result is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ferrule.operators import series as S

_STATE = "ts array<bigint>, value array<double>, next_step bigint, since bigint"
_ROWS = "series string, step bigint, value double, since bigint, state string"
_LABELS = "array<struct<key:string,value:string>>"
_ROW_NAMES = ["series", "step", "value", "since", "state"]
_NO_RUN = -1
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class AlertSpec:
    """Threshold test and timing of a streamed alert."""

    metric: str = "node_load1"
    op: str = ">"
    threshold: float = 1.5
    hold_s: float = 300
    step_s: float = 15
    lookback_s: float = 300
    delay_s: float = 1200
    start_us: int = S._micros(S.GRID_START)

    @property
    def step_us(self) -> int:
        return int(self.step_s * S.SECOND)

    @property
    def lookback_us(self) -> int:
        return int(self.lookback_s * S.SECOND)

    def last_step(self, until_us: int) -> int:
        """The last step at or before a time."""
        return (until_us - self.start_us) // self.step_us

    def first_step(self, from_us: int) -> int:
        """The first step at or after a time."""
        return max(0, -((self.start_us - from_us) // self.step_us))

    def met(self, values: np.ndarray) -> np.ndarray:
        tests = {">": np.greater, "<": np.less, "==": np.equal}
        return tests[self.op](values, self.threshold)


@dataclass
class _Series:
    """What later steps need to know of one series: samples in order of time, next step, start of the run."""

    ts: np.ndarray
    value: np.ndarray
    next_step: int
    since: int

    def add(self, ts: np.ndarray, value: np.ndarray) -> None:
        samples = pd.DataFrame({"ts": np.append(self.ts, ts).astype("int64"), "value": np.append(self.value, value)})
        samples = samples.drop_duplicates().sort_values(["ts", "value"])
        self.ts, self.value = samples["ts"].to_numpy(), samples["value"].to_numpy()

    def judge(self, spec: AlertSpec, last: int) -> pd.DataFrame:
        """Rows of all steps up to ``last``, each judged by the latest sample of its look-back."""
        steps = np.arange(self.next_step, last + 1)
        if not len(steps):
            return pd.DataFrame({"step": [], "value": [], "since": [], "state": []})
        at = spec.start_us + steps * spec.step_us
        latest = np.searchsorted(self.ts, at, side="right") - 1
        values = self.value[latest]
        met = (latest >= 0) & (self.ts[latest] > at - spec.lookback_us) & spec.met(values)
        before = np.append(self.since != _NO_RUN, met[:-1])
        starts = np.where(met & ~before, steps, _NO_RUN)
        since = np.maximum.accumulate(np.append(self.since, starts))[1:]
        held = (steps - since) * spec.step_us >= int(spec.hold_s * S.SECOND)
        state = np.where(~met, "resolved", np.where(held, "firing", "pending"))

        self.next_step, self.since = last + 1, int(since[-1]) if met[-1] else _NO_RUN
        needed = self.ts > at[-1] - spec.lookback_us
        self.ts, self.value = self.ts[needed], self.value[needed]
        rows = pd.DataFrame({"step": steps, "value": np.where(met, values, np.nan), "since": since, "state": state})
        return rows[met | before]


class _AlertState(StatefulProcessor):
    """Keeps a ``_Series`` for each key and judges its steps as the watermark passes them."""

    def __init__(self, spec: AlertSpec):
        self._spec = spec

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._stored = handle.getValueState("series", _STATE)

    def _keep(self, series: _Series) -> None:
        self._stored.update((series.ts.tolist(), series.value.tolist(), series.next_step, series.since))
        next_us = self._spec.start_us + series.next_step * self._spec.step_us
        self._handle.registerTimer(-(-next_us // 1000))

    def _load(self) -> _Series:
        ts, value, next_step, since = self._stored.get()
        return _Series(np.array(ts, dtype="int64"), np.array(value, dtype="float64"), next_step, since)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows))
        first = self._spec.first_step(int(arrived["ts_us"].min()))
        series = self._load() if self._stored.exists() else _Series(np.array([]), np.array([]), first, _NO_RUN)
        series.add(arrived["ts_us"].to_numpy(), arrived["value"].to_numpy())
        # Samples behind the watermark never get here, so an earlier step is one not judged yet.
        series.next_step = min(series.next_step, first)
        self._keep(series)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self._stored.exists():
            return
        series = self._load()
        rows = series.judge(self._spec, self._spec.last_step(timerValues.getCurrentWatermarkInMs() * 1000))
        if len(series.ts):
            self._keep(series)
        else:
            self._stored.clear()
        yield rows.assign(series=key[0])[_ROW_NAMES]

    def close(self) -> None:
        pass


def _alerts(rows: DataFrame, spec: AlertSpec) -> DataFrame:
    """Judged steps in the shape of the batch ``sustained_alerts``."""
    at = lambda step: F.timestamp_micros(F.lit(spec.start_us) + F.col(step) * F.lit(spec.step_us))
    return rows.select(
        F.lit(spec.metric).alias("metric"), F.map_from_entries(F.from_json("series", _LABELS)).alias("labels"), at("step").alias("t"),
        F.when(F.col("state") != "resolved", F.col("value")).alias("value"), at("since").alias("active_since"), "state",
    )


def start_sustained_alerts(
    samples: DataFrame, out: str, checkpoint: str, spec: AlertSpec = AlertSpec(), trigger: dict | None = None
) -> StreamingQuery:
    """Write the alert rows of a stream of raw samples to ``out``, each once it is final.

    Keyed state needs Spark's RocksDB state store, which this sets for the session.
    """
    samples.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    parsed = S.parse_samples(samples).withWatermark("ts", f"{int(spec.delay_s * 1000)} milliseconds")
    # All metrics move the watermark: a filter that looks at the time stays behind it.
    own = parsed.where(F.when(F.col("metric") == spec.metric, F.col("ts")).isNotNull())
    keyed = own.select(F.to_json("lkey").alias("series"), "ts", "ts_us", "value").groupBy("series")
    rows = keyed.transformWithStateInPandas(_AlertState(spec), _ROWS, outputMode="Append", timeMode="EventTime")
    return (
        _alerts(rows, spec).writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def sustained_alerts_result(spark: SparkSession, out: str, checkpoint: str, end: Column, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """All alert rows up to the time ``end`` in microseconds, usually that of the latest sample.

    Rows that the stream has written are final. Those of the steps after its
    watermark come from its stored state and may change while samples arrive.
    """

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                series = _Series(np.array(row.ts), np.array(row.value), row.next_step, row.since)
                yield series.judge(spec, spec.last_step(row.end)).assign(series=row.series)[_ROW_NAMES]

    state = spark.read.format("statestore").option("stateVarName", "series").load(checkpoint)
    open_steps = state.select("key.series", "value.*", end.alias("end")).mapInPandas(judge, _ROWS)
    return spark.read.parquet(out).unionByName(_alerts(open_steps, spec))
