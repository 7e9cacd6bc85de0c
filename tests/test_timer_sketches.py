"""Quantiles merged from the sketches of short steps against the exact ranks."""

import random
from datetime import datetime, timedelta, timezone

from ferrule.operators import statsd

T0 = datetime(2024, 3, 18, tzinfo=timezone.utc)
SCHEMA = "metric string, lkey array<struct<key:string,value:string>>, metric_type string, ts timestamp, value double"


def test_merged_steps_keep_exact_ranks(spark):
    rnd = random.Random(7)
    measured = [(s, rnd.lognormvariate(6, 1)) for s in range(0, 4 * 3600, 1) for _ in range(2)]
    rows = [("made_up_seconds", [("task", "a")], "ms", T0 + timedelta(seconds=s), v) for s, v in measured]
    odd = [("made_up_seconds", [("task", "a")], "ms", T0, v) for v in (None, float("nan"))]
    other = [("made_up_seconds", [], "ms", T0, 5000.0), ("made_up_total", [], "c", T0, 1.0)]
    sketches = statsd.timer_sketches(spark.createDataFrame(rows + odd + other, SCHEMA)).checkpoint()
    assert sketches.count() == 4 * 12 + 1

    for hours in (1, 4):
        found = [r for r in statsd.period_quantiles(sketches, f"{hours} hours").collect() if r["labels"]]
        assert len(found) == 4 // hours
        for r in found:
            start = (r["period_start"].replace(tzinfo=timezone.utc) - T0).total_seconds()
            values = [v / 1000 for s, v in measured if start <= s < start + hours * 3600]
            assert r["observations"] == len(values)
            for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
                assert abs(sum(v <= r[name] for v in values) / len(values) - q) < 0.01
    lone = [r for r in statsd.period_quantiles(sketches, "1 hour").collect() if not r["labels"]]
    assert [(r["observations"], r["p50"], r["p99"]) for r in lone] == [(1, 5.0, 5.0)]
