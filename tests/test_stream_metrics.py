"""Streamed roll-ups and rates against the same work done at once, across restarts and with a short watermark."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ferrule.operators import series as S
from ferrule.session import scratch_path
from ferrule.streaming import metrics as SM

T0 = datetime(2024, 3, 18, tzinfo=timezone.utc)
SAMPLES = "metric string, labels string, ts timestamp, value double"
EVENTS = "ts timestamp, name string, metric_type string, value double, sample_rate double"


@pytest.fixture
def replay(spark):
    """Streams rows in four restarts of one query; returns its folder of results and the source as a table."""
    work = scratch_path(spark, "test-stream-metrics")

    def run(rows, schema, start):
        for part in range(4):
            some = rows[len(rows) * part // 4: len(rows) * (part + 1) // 4]
            spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(f"{work}/source")
            start(spark.readStream.schema(schema).parquet(f"{work}/source"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
        return f"{work}/out", spark.read.parquet(f"{work}/source")

    return run


def test_rates_equal_the_batch_rates(spark, replay):
    rnd = random.Random(5)
    rows, total = [], {"a": 0.0, "b": 50.0}
    for at in range(0, 3600, 5):
        for host in total:
            # Host b restarts its counter now and then and misses many scrapes.
            total[host] = 1.0 if host == "b" and rnd.random() < 0.05 else total[host] + rnd.randrange(9)
            if host == "a" or rnd.random() < 0.2:
                rows.append(("requests", f'{{host="{host}"}}', T0 + timedelta(seconds=at), total[host]))
    rows.append(rows[100])
    rows.append(("requests", '{host="a"}', T0 + timedelta(seconds=3601), math.nan))
    rows = sorted(rows, key=lambda r: r[2] + timedelta(seconds=rnd.randrange(120)))
    out, table = replay(rows, SAMPLES, lambda s, o, c: SM.start_counter_rate(s, o, c, watermark="3 minutes"))

    grid = S.Grid(0, 15 * S.SECOND, S.Grid.latest_us(table))
    whole = S.counter_rate(S.parse_samples(table), grid, 300)
    rows_of = lambda df, host: {(host(r), r["t"]): r["value"] for r in df.collect()}
    want = rows_of(whole, lambda r: r["lkey"][0]["value"])
    result = SM.counter_rate_result(spark, out, table)
    got = rows_of(result, lambda r: r["labels"]["host"])
    assert result.count() == len(got) and got.keys() == want.keys() and len(want) > 400
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) or math.isnan(got[k]) and math.isnan(want[k]) for k in want)
    assert spark.read.parquet(out).count() > 300


def test_rollup_writes_each_window_once(spark, replay):
    rnd = random.Random(6)
    kinds = {"c": "made.up.count", "g": "made.up.level", "ms": "made.up.time"}
    rows = [(T0 + timedelta(seconds=at), kinds[kind], kind, float(rnd.randrange(1, 99)), rnd.choice([None, 0.5, 1.0]))
            for at in range(0, 1800, 2) for kind in [rnd.choice(list(kinds))]]
    arrival = sorted(rows, key=lambda r: r[0] + timedelta(seconds=rnd.randrange(60)))
    out, table = replay(arrival, EVENTS, lambda s, o, c: SM.start_metric_rollup(s, o, c, watermark="2 minutes"))

    want = {}
    for ts, _, kind, value, rate in rows:
        found = want.setdefault((kind, int((ts - T0).total_seconds()) // 15), [0.0, 0.0])
        weight = 1 / (rate or 1)
        if kind == "g":
            found[0] = value
        else:
            found[0] += weight * (value if kind == "c" else 1)
            found[1] += weight * value / 1000 if kind == "ms" else 0
    window = ((F.unix_seconds("window_start") - int(T0.timestamp())) / 15).cast("long").alias("window")
    got = SM.metric_rollup_result(spark, out, table).select("*", window).collect()
    assert len(got) == len(want)
    for r in got:
        value, total = want[r["metric_type"], r["window"]]
        assert math.isclose(r["count"] if r["metric_type"] == "ms" else r["value"], value)
        assert r["metric_type"] != "ms" or math.isclose(r["sum"], total)
    assert len(want) * 0.7 < spark.read.parquet(out).count() < len(want)


def test_a_sample_is_not_copied_into_every_step_of_its_range(spark, replay):
    rows = [("requests", '{host="a"}', T0 + timedelta(seconds=at), float(at)) for at in range(0, 3600, 15)]
    runs = []

    def start(samples, out, checkpoint):
        runs.append(SM.start_counter_rate(samples, out, checkpoint, watermark="3 minutes"))
        return runs[-1]

    out, _ = replay(rows, SAMPLES, start)
    kept = sum(state["numRowsUpdated"] for run in runs for batch in run.recentProgress for state in batch["stateOperators"])
    assert 0 < kept < len(rows)
    assert spark.read.parquet(out).count() > 150
