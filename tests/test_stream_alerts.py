"""Streaming threshold alerts against a brute force, across a stop and restart."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ferrule.operators import series as S
from ferrule.streaming import alerts as SA

T0 = datetime(2024, 3, 18, tzinfo=timezone.utc)
SCHEMA = "metric string, labels string, ts timestamp, value double"


def _rows():
    rnd = random.Random(11)
    rows = []
    # Series a: holds for a while, then falls silent for good.
    for s in range(0, 420, 15):
        rows.append(("node_load1", '{host="a",job="node"}', s, 2.0))
    # Series b: random values around the threshold, labels written in two orders,
    # one exact repeat and a gap longer than the lookback.
    t = 0
    while t < 1800:
        t += rnd.choice([15, 15, 15, 30, 400])
        labels = rnd.choice(['{host="b",job="node"}', '{job="node",host="b"}'])
        rows.append(("node_load1", labels, t, rnd.choice([1.0, 1.6, 2.5, 1.5])))
    rows.append(rows[-3])
    # Another metric: ignored by the test, but its latest sample ends the grid.
    rows.append(("node_load5", '{host="a",job="node"}', 1830, 9.0))
    return rows


def _brute(rows, hold=300, step=15, look=300, threshold=1.5):
    end = max(r[2] for r in rows)
    series = {}
    for metric, labels, ts, v in rows:
        if metric != "node_load1":
            continue
        key = tuple(sorted(tuple(x.strip('"') for x in p.split("=")) for p in labels.strip("{}").split(",")))
        series.setdefault(key, {})[ts] = v
    out = set()
    for key, pts in series.items():
        since = None
        for k in range(0, end // step + 1):
            t = k * step
            inside = [ts for ts in pts if t - look < ts <= t]
            v = pts[max(inside)] if inside else None
            if v is not None and v > threshold:
                since = k if since is None else since
                state = "firing" if (k - since) * step >= hold else "pending"
                out.add((key, t, v, since * step, state))
            elif since is not None:
                out.add((key, t, None, since * step, "resolved"))
                since = None
    return out


@pytest.mark.parametrize("delay_s", [1200, 420])
def test_stream_matches_brute_force_across_restart(spark, delay_s):
    """With the short delay most steps are judged by the stream, with the long one most are still open."""
    # Every other sample arrives up to 300 s late.
    rows = sorted(_rows(), key=lambda r: r[2] + 300 * (r[2] % 2))
    spec = SA.AlertSpec(delay_s=delay_s)
    work = tempfile.mkdtemp(prefix="stream-alerts-", dir="/tmp")
    src, out, ckpt = (os.path.join(work, d) for d in ("source", "out", "checkpoint"))

    def land(part):
        data = [(m, lab, T0 + timedelta(seconds=ts), v) for m, lab, ts, v in part]
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(src)

    half = len(rows) // 2
    for part in (rows[: half // 2], rows[half // 2: half]):
        land(part)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    SA.start_sustained_alerts(stream, out, ckpt, spec).awaitTermination()
    land(rows[half:])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    SA.start_sustained_alerts(stream, out, ckpt, spec).awaitTermination()

    got = set()
    for r in SA.sustained_alerts_result(spark, out, ckpt, S.Grid.latest_us(spark.read.parquet(src)), spec).withColumn("l", F.map_entries("labels")).collect():
        key = tuple(sorted((e["key"], e["value"]) for e in r.l))
        t = int((r.t.replace(tzinfo=timezone.utc) - T0).total_seconds())
        since = int((r.active_since.replace(tzinfo=timezone.utc) - T0).total_seconds())
        got.add((key, t, r.value, since, r.state))
    want = _brute(rows)
    assert got == want
    assert any(w[4] == "resolved" and w[0][0][1] == "a" for w in want)


def test_a_silent_series_is_resolved_by_the_time_of_others(spark):
    work = tempfile.mkdtemp(prefix="stream-alerts-", dir="/tmp")
    src, out, ckpt = (os.path.join(work, d) for d in ("source", "out", "checkpoint"))
    late = ("node_load1", '{host="a"}', 45, 9.0)
    for metric, labels, at, value in [("node_load1", '{host="a"}', 30, 2.0), ("node_load5", '{host="b"}', 7200, 0.0), late]:
        spark.createDataFrame([(metric, labels, T0 + timedelta(seconds=at), value)], SCHEMA).coalesce(1).write.mode("append").parquet(src)
        SA.start_sustained_alerts(spark.readStream.schema(SCHEMA).parquet(src), out, ckpt).awaitTermination()
    written = spark.read.parquet(out).orderBy("t").collect()
    assert [r["state"] for r in written] == ["pending"] * 20 + ["resolved"]
    assert {r["value"] for r in written} == {2.0, None}
