"""Each alert rule on a sick and on a healthy installation, and hosts that only their instance tells apart."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ferrule.functions.labels import label_key
from ferrule.operators import alerts, relabel
from ferrule.operators import series as S
from ferrule.plans import telemetry

START = datetime(2024, 3, 18, tzinfo=timezone.utc)
SCHEMA = "metric string, labels string, ts timestamp, value double"


def samples(spark, series, minutes=20):
    """Made-up samples every 15 seconds; each series gives its value at a number of seconds."""
    times = [(s, START + timedelta(seconds=s)) for s in range(0, minutes * 60 + 1, 15)]
    return spark.createDataFrame([(metric, labels, ts, float(value(s))) for metric, labels, value in series for s, ts in times], SCHEMA)


def installation(sick):
    node, gauge = 'node_name="n1",instance="h1:9100",job="node-exporter"', lambda bad, good: lambda s: bad if sick else good
    disk = [(f"node_filesystem_{part}_bytes", f'{{{node},mountpoint="{mount}",fstype="{kind}"}}', value)
            for mount, kind in (("/", "ext4"), ("/var/lib/docker/aufs", "aufs")) for part, value in (("avail", gauge(5, 50)), ("free", gauge(5, 50)), ("size", gauge(100, 100)))]
    memory = [(f"node_memory_{part}_bytes", f"{{{node}}}", value) for part, value in
              (("MemAvailable", gauge(5, 60)), ("MemFree", gauge(2, 30)), ("Buffers", gauge(1, 10)), ("Cached", gauge(2, 20)), ("MemTotal", gauge(100, 100)))]
    services = [("up", f'{{job="airflow",service="{name}",instance="{name}:8080"}}', gauge(0, 1)) for name in ("airflow-webserver", "airflow-scheduler")]
    return disk + memory + services + [
        ("up", f"{{{node}}}", gauge(0, 1)), ("pg_up", '{instance="db:9187"}', gauge(0, 1)), ("redis_up", '{instance="queue:9121"}', gauge(0, 1)),
        ("node_load1", f"{{{node}}}", gauge(2, 0.5)), ("node_cpu_seconds_total", f'{{{node},cpu="0",mode="idle"}}', lambda s: s / 10 if sick else s),
        ("container_last_seen", '{name="web"}', lambda s: START.timestamp() + (0 if sick else s)),
        ("container_cpu_usage_seconds_total", '{name="web"}', lambda s: 3 * s if sick else s / 3),
        ("airflow_task_instance_failed", '{instance="statsd:9102"}', lambda s: s / 15 if sick else s / 300),
    ]


def test_every_rule_fires_on_a_sick_installation_and_none_on_a_healthy_one(spark):
    for sick, expected in ((True, {rule.name for rule in alerts.ALERT_RULES}), (False, set())):
        states = alerts.evaluate_all(S.parse_samples(samples(spark, installation(sick))))
        assert {r["alertname"] for r in states.where("state = 'firing'").select("alertname").distinct().collect()} == expected


def test_one_host_down_among_three_stays_one_alert(spark):
    up = [("up", f'{{instance="h{i}:9100",job="node-exporter"}}', lambda s, i=i: i != 2) for i in range(1, 4)]
    relabelled = relabel.relabel(samples(spark, up, 5), [relabel.PORT_OF_INSTANCE])
    parsed = relabelled.select("metric", label_key(F.col("labels")).alias("lkey"), "ts", F.unix_micros("ts").alias("ts_us"), "value")
    firing = alerts.evaluate_rule(parsed, alerts.RULES_BY_QUERY["alert_node_down"]).where("state = 'firing'")
    assert {r["labels"]["instance"] for r in firing.collect()} == {"h2:9100"}


def test_inhibition_evaluates_the_rules_once(spark, tmp_path):
    samples(spark, installation(sick=True), 5).write.parquet(f"{tmp_path}/metric_samples.parquet")
    kept = telemetry.inhibit_alerts(spark, str(tmp_path))
    # Alert states come from windows; what is left reads their stored rows.
    assert "Window" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert "NodeDown" in {r["alertname"] for r in kept.collect()}


def test_a_nan_sample_spoils_only_ranges_that_hold_it(spark):
    at = 600
    counter = samples(spark, [("c", "{}", lambda s: float("nan") if s == at else 2 * s)])
    parsed = S.parse_samples(counter)
    grid = S.Grid.over(parsed, 15)
    for rate, span in ((S.counter_rate, 300), (S.counter_irate, 30)):
        values = {(r["t"] - START.replace(tzinfo=None)).total_seconds(): r["value"] for r in rate(parsed, grid, span).collect()}
        clean = {t: v for t, v in values.items() if t >= span and not at <= t < at + span}
        assert len(clean) > 40 and all(abs(v - 2) < 1e-9 for v in clean.values())
