"""Notification times of one alert, and NaN samples."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ferrule.operators import alerts

START = datetime(2024, 3, 18, 12, 0)


def firing(spark, name, severity, step, minutes):
    times = [(START + timedelta(seconds=s),) for s in range(0, minutes * 60 + 1, step)]
    return spark.createDataFrame(times, "t timestamp").select(
        F.lit(name).alias("alertname"), F.lit(severity).alias("severity"), F.create_map(F.lit("node_name"), F.lit("n1")).alias("labels"),
        "t", F.lit(0.0).alias("value"), F.lit(START).alias("active_since"), F.lit("firing").alias("state"),
    )


def test_an_alert_of_over_two_hours_gives_one_first_notice_repeats_and_one_resolution(spark):
    rows = alerts.notifications(alerts.route(firing(spark, "NodeDown", "critical", 30, 130))).orderBy("notify_at").collect()
    assert [(r["kind"], (r["notify_at"] - START).total_seconds()) for r in rows] == [
        ("firing", 30), ("repeat", 3630), ("repeat", 7230), ("resolved", 130 * 60 + 30),
    ]


def test_nan_meets_no_threshold(spark):
    rows = spark.createDataFrame([(1, 1, 1, float("nan")), (2, 1, 1, 9.0)], "lkey int, k int, t int, value double")
    assert [r["lkey"] for r in rows.where(alerts.meets(F.col("value"), "> 5")).collect()] == [2]


def of_hosts(spark, *times):
    """Firing rows of one warning; for each host the seconds from which and until which it fires."""
    rows = [(f"n{i}", START + timedelta(seconds=s)) for i, (first, last) in enumerate(times) for s in range(first, last + 1, 30)]
    return spark.createDataFrame(rows, "host string, t timestamp").select(
        F.lit("HighCPUUsage").alias("alertname"), F.lit("warning").alias("severity"), F.create_map(F.lit("node_name"), "host").alias("labels"), "t",
    )


def test_a_notice_counts_the_alerts_of_its_own_time(spark):
    rows = alerts.notifications(alerts.route(of_hosts(spark, (0, 600), (0, 150), (60, 150)))).orderBy("notify_at").collect()
    assert [((r["notify_at"] - START).total_seconds(), r["kind"], r["firing_alerts"]) for r in rows] == [(30, "firing", 2), (330, "firing", 1)]


def test_an_alert_that_ends_within_the_wait_is_never_mentioned(spark):
    assert alerts.notifications(alerts.route(of_hosts(spark, (0, 0)))).count() == 0


def test_inhibition_needs_a_critical_alert_of_the_same_name_cluster_and_time(spark):
    rows = [("A", "critical", "c1", 0), ("A", "warning", "c1", 0), ("A", "warning", "c1", 30), ("A", "warning", None, 0), ("B", "warning", "c1", 0), ("B", "info", "c1", 0)]
    firing = spark.createDataFrame(rows, "alertname string, severity string, cluster string, t int")
    firing = firing.withColumn("labels", F.map_filter(F.create_map(F.lit("cluster"), "cluster"), lambda k, v: v.isNotNull()))
    kept = alerts.inhibit(firing).select("alertname", "severity", "cluster", "t").collect()
    assert sorted(map(tuple, kept), key=str) == sorted((r for r in rows if r != ("A", "warning", "c1", 0)), key=str)


def test_every_route(spark):
    rows = [("NodeDown", "critical", ""), ("X", "warning", "airflow"), ("X", "critical", "airflow"), ("X", "warning", ""), ("high_cpu_load", "warning", "airflow")]
    firing = spark.createDataFrame(rows, "alertname string, severity string, service string").withColumn("labels", F.create_map(F.lit("service"), "service"))
    assert [r["receiver"] for r in alerts.route(firing).collect()] == ["critical-receiver", "airflow-receiver", "critical-receiver", "default-receiver", "slack"]
