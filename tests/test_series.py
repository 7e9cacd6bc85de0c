"""Grid, counter and alert-state operators against hand-worked values and a brute force."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ferrule.operators import alerts
from ferrule.operators import series as S

T0 = datetime(2024, 3, 18, tzinfo=timezone.utc)


def _samples(spark, rows, labels='{job="x"}', metric="m"):
    data = [(metric, labels, T0 + timedelta(seconds=s), float(v)) for s, v in rows]
    return S.parse_samples(spark.createDataFrame(data, "metric string, labels string, ts timestamp, value double"))


def _at(df, second):
    want = T0 + timedelta(seconds=second)
    return [r.value for r in df.collect() if r.t.replace(tzinfo=timezone.utc) == want]


def test_counter_functions_worked_example(spark):
    s = _samples(spark, [(15, 10), (30, 40), (45, 5), (60, 35)])
    grid = S.Grid(S._micros(T0), 15 * S.SECOND, F.lit(S._micros(T0 + timedelta(seconds=60))))
    assert _at(S.counter_rate(s, grid, 60), 60) == [pytest.approx(1.25)]
    assert _at(S.counter_increase(s, grid, 60), 60) == [pytest.approx(75)]
    assert _at(S.counter_irate(s, grid, 60), 60) == [pytest.approx(2)]


def test_grid_values_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows, t = [], -20.0
    while t < 900:
        t += rnd.choice([3, 15, 15, 16, 40, 200])
        rows.append((round(t, 3), rnd.random()))
    rows.append(rows[5])  # an exact repeat counts once
    s = _samples(spark, rows)
    end = T0 + timedelta(seconds=900)
    grid = S.Grid(S._micros(T0), 15 * S.SECOND, F.lit(S._micros(end)))
    got = {r.t.replace(tzinfo=timezone.utc): r.value for r in S.grid_values(s, grid, 60).collect()}
    want = {}
    for k in range(0, 61):
        tk = k * 15
        inside = [(ts, v) for ts, v in rows if tk - 60 < ts <= tk]
        if inside:
            want[T0 + timedelta(seconds=tk)] = max(inside)[1]
    assert got == pytest.approx(want)


def test_rate_with_resets_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows, t, v = [], 0.0, 0.0
    for _ in range(120):
        t += rnd.choice([14.5, 15, 15.5, 30])
        v = v + rnd.random() * 10 if rnd.random() > 0.05 else rnd.random()
        rows.append((t, v))
    s = _samples(spark, rows)
    end = T0 + timedelta(seconds=t)
    grid = S.Grid(S._micros(T0), 15 * S.SECOND, F.lit(S._micros(end)))
    got = {r.t.replace(tzinfo=timezone.utc): r.value for r in S.counter_increase(s, grid, 300).collect()}

    def brute(tk, rng):
        pts = [(ts, val) for ts, val in rows if tk - rng < ts <= tk]
        if len(pts) < 2:
            return None
        growth = pts[-1][1] - pts[0][1] + sum(a[1] for a, b in zip(pts, pts[1:]) if b[1] < a[1])
        sampled = pts[-1][0] - pts[0][0]
        gap = sampled / (len(pts) - 1)
        to_start = pts[0][0] - (tk - rng)
        start = to_start if to_start < 1.1 * gap else gap / 2
        if growth > 0 and pts[0][1] >= 0:
            start = min(start, sampled * pts[0][1] / growth)
        to_end = tk - pts[-1][0]
        end_ext = to_end if to_end < 1.1 * gap else gap / 2
        return growth * (sampled + start + end_ext) / sampled

    want = {}
    k = 0
    while k * 15 <= t:
        b = brute(k * 15, 300)
        if b is not None:
            want[T0 + timedelta(seconds=k * 15)] = b
        k += 1
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == pytest.approx(want[key], rel=1e-9)


def test_sustained_worked_example(spark):
    s = _samples(spark, [(0, 1), (30, 1), (60, 1), (90, 0), (120, 1)])
    grid = S.Grid(S._micros(T0), 30 * S.SECOND, F.lit(S._micros(T0 + timedelta(seconds=120))))
    vals = S.grid_values(s, grid, 1)
    cond = vals.where(F.col("value") > 0.5).select("lkey", "k", "t", "value")
    rows = S.sustained(cond, ["lkey"], grid, 60).orderBy("k").collect()
    assert [(r.k, r.state) for r in rows] == [(0, "pending"), (1, "pending"), (2, "firing"), (4, "pending")]


def test_label_order_does_not_split_series(spark):
    data = [
        ("m", '{a="1",b="x\\"y"}', T0, 1.0),
        ("m", '{b="x\\"y",a="1"}', T0 + timedelta(seconds=15), 2.0),
    ]
    s = S.parse_samples(spark.createDataFrame(data, "metric string, labels string, ts timestamp, value double"))
    keys = {tuple(tuple(e) for e in r.lkey) for r in s.collect()}
    assert keys == {(("a", "1"), ("b", 'x"y'))}


def _window_rows(df):
    """The row types that windows sort and hold."""
    waiting, found = [df._jdf.queryExecution().optimizedPlan()], []
    while waiting:
        node = waiting.pop()
        waiting += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            found.append(node.schema().simpleString())
    return found


@pytest.mark.parametrize("operator", [S.counter_increase, S.counter_rate, S.counter_irate, S.grid_values])
def test_sorted_rows_hold_no_labels(spark, operator):
    s = _samples(spark, [(0, 1), (15, 2)])
    rows = _window_rows(operator(s, S.Grid.over(s), 60))
    assert rows and not [r for r in rows if "array" in r or "string,string" in r]


def test_missing_and_empty_labels_are_two_series(spark):
    data = [("m", labels, T0 + timedelta(seconds=at), float(at)) for labels in (None, "{}", '{a="1"}') for at in (0, 15)]
    s = S.parse_samples(spark.createDataFrame(data, "metric string, labels string, ts timestamp, value double"))
    found = S.counter_irate(s, S.Grid.over(s), 60).collect()
    assert sorted(str(r.lkey) for r in found) == ["None", "[Row(key='a', value='1')]", "[]"]


def test_longer_tables_get_more_tasks_instead_of_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(S, "_TASK_ROWS", 10)
    s = _samples(spark, [(3600 * hour, hour) for hour in range(95)])
    for operator in (S.counter_increase, S.grid_values):
        assert operator(S.numbered(s), S.Grid.over(s), 60).rdd.getNumPartitions() == 10


def test_alert_rules_sort_no_labels_and_get_more_tasks_for_longer_tables(spark, monkeypatch):
    monkeypatch.setattr(S, "_TASK_ROWS", 10)
    data = [("up", f'{{instance="h{host}"}}', T0 + timedelta(seconds=15 * at), 0.0) for host in range(5) for at in range(39)]
    states = alerts.evaluate_all(S.parse_samples(spark.createDataFrame(data, "metric string, labels string, ts timestamp, value double")))
    rows = _window_rows(states)
    assert rows and not [r for r in rows if "array" in r or "string,string" in r]
    assert states.rdd.getNumPartitions() == 20


def test_labels_parsed_once_are_those_parsed_with_every_sample(spark):
    texts = (None, "{}", '{a="1",b="2"}', '{b="2",a="1"}', '{a="1",b="2"}')
    data = [("m", labels, T0 + timedelta(seconds=at), float(at)) for at, labels in enumerate(texts)]
    raw = spark.createDataFrame(data, "metric string, labels string, ts timestamp, value double")
    once = S.parse_once(raw)
    assert sorted(map(str, once.collect())) == sorted(map(str, S.parse_samples(raw).drop("label_text").collect()))
    # Rows with their samples hold no step that parses text.
    assert "regexp" not in once._jdf.queryExecution().optimizedPlan().toString()
