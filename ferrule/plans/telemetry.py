"""Telemetry jobs over ``metric_samples``, ``statsd_events``, ``log_lines`` and ``docker_containers``.

Each public function takes ``(spark, root)`` and returns one query's DataFrame.
Grid defaults: start 2024-03-18T00:00:00Z, step 15 s, end the latest sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.labels import key_to_map
from ferrule.operators import alerts as A
from ferrule.operators import relabel as RL
from ferrule.operators import series as S
from ferrule.operators import statsd as SD
from ferrule.session import checkpoint_root, read_table
from ferrule.sources.logs import label_logs


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return S.parse_samples(read_table(spark, root, "metric_samples"))


def _alert_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples for the alert rules, which read them several times."""
    checkpoint_root(spark)
    return S.parse_once(read_table(spark, root, "metric_samples"))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statsd_events")


def _out(df: DataFrame, *cols: str) -> DataFrame:
    """Series rows with the label map rebuilt from the grouping key."""
    return df.select("metric", key_to_map(F.col("lkey")).alias("labels"), *cols)


# ---- StatsD -------------------------------------------------------------------


def map_statsd_names_exporter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct StatsD names mapped by the exporter's 46 rules."""
    return SD.map_names(_events(spark, root), SD.EXPORTER_RULES)


def map_statsd_names_airflow(spark: SparkSession, root: str) -> DataFrame:
    """Distinct StatsD names mapped by the scheduler stack's 8 rules."""
    return SD.map_names(_events(spark, root), SD.AIRFLOW_RULES)


def rollup_statsd_events(spark: SparkSession, root: str, step_seconds: int = 15) -> DataFrame:
    """Per-step series values: running counter totals, last gauges, running timer count and sum."""
    return SD.rollup(SD.mapped_events(_events(spark, root), SD.EXPORTER_RULES), step_seconds)


def timer_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of each timer series (seconds)."""
    return SD.timer_quantiles(SD.mapped_events(_events(spark, root), SD.EXPORTER_RULES))


def timer_quantiles_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly observations, median, 90th and 99th percentile of each timer series, merged from five-minute sketches."""
    return SD.period_quantiles(SD.timer_sketches(SD.mapped_events(_events(spark, root), SD.EXPORTER_RULES)), "1 hour")


def task_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Per day and scheduled task: finishes, failures, retries and running times."""
    return SD.task_reliability(SD.mapped_events(_events(spark, root), SD.EXPORTER_RULES))


# ---- samples ------------------------------------------------------------------


def relabel_series(spark: SparkSession, root: str) -> DataFrame:
    """Samples with relabel rules applied and installation labels attached."""
    return RL.relabel(read_table(spark, root, "metric_samples"))


def label_container_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log lines tagged with shipper labels."""
    return label_logs(read_table(spark, root, "log_lines"), read_table(spark, root, "docker_containers"))


DEFAULT_SELECT = ("node_filesystem_avail_bytes", [("mountpoint", "=", "/"), ("fstype", "!~", "tmpfs|aufs")])


def select_series(spark: SparkSession, root: str, metric: str = DEFAULT_SELECT[0], matchers=DEFAULT_SELECT[1]) -> DataFrame:
    """Samples of one metric whose labels satisfy the matchers, repeats collapsed."""
    picked = S.select_metric(_samples(spark, root), metric, matchers)
    return _out(picked.dropDuplicates(["metric", "lkey", "ts_us", "value"]), "ts", "value")


def sample_on_grid(spark: SparkSession, root: str, lookback_s: float = 300, step_s: float = 15) -> DataFrame:
    """Latest sample within the look-back at each grid time, per series."""
    samples = _samples(spark, root)
    grid = S.Grid.over(samples, step_s)
    return _out(S.grid_values(samples, grid, lookback_s), "t", "value", "sample_ts")


def _range_query(fn, default_range):
    def run(spark: SparkSession, root: str, range_s: float = default_range, step_s: float = 15) -> DataFrame:
        samples = _samples(spark, root)
        grid = S.Grid.over(samples, step_s)
        return _out(fn(samples, grid, range_s), "t", "value")

    return run


counter_rate = _range_query(S.counter_rate, 300)
counter_rate.__doc__ = "Per-second counter growth over a sliding range, reset-corrected and extrapolated."
counter_increase = _range_query(S.counter_increase, 600)
counter_increase.__doc__ = "Counter growth over a sliding range, reset-corrected and extrapolated."
counter_irate = _range_query(S.counter_irate, 300)
counter_irate.__doc__ = "Instant per-second rate from the last two samples in the range."


def aggregate_series(
    spark: SparkSession, root: str, metric: str = "nginx_connections_current", fn: str = "sum", by=("state",)
) -> DataFrame:
    """fn over the grid values of a metric's series per t, by labels."""
    samples = _samples(spark, root)
    grid = S.Grid.over(samples)
    vals = S.grid_values(S.select_metric(samples, metric), grid)
    return S.aggregate_by(vals, fn, list(by)).select("t", "group", "value")


def combine_series(
    spark: SparkSession,
    root: str,
    left: str = "node_memory_MemAvailable_bytes",
    op: str = "/",
    right: str | float = "node_memory_MemTotal_bytes",
) -> DataFrame:
    """left op right, series matched one to one on labels and time (or with a constant)."""
    samples = _samples(spark, root)
    grid = S.Grid.over(samples)
    lv = S.grid_values(S.select_metric(samples, left), grid)
    rv = S.grid_values(S.select_metric(samples, right), grid) if isinstance(right, str) else right
    out = S.combine(lv, rv, op)
    return out.select(key_to_map(F.col("lkey")).alias("labels"), "t", "value")


def stale_series(spark: SparkSession, root: str, max_age_s: float = 60) -> DataFrame:
    """Containers whose last-seen time is over ``max_age_s`` old at each grid time."""
    samples = _samples(spark, root)
    grid = S.Grid.over(samples)
    seen = S.grid_values(S.select_metric(samples, "container_last_seen"), grid)
    age = F.unix_micros("t") / F.lit(S.SECOND) - F.col("value")
    return seen.where((age > max_age_s) & ~F.isnan("value")).select(key_to_map(F.col("lkey")).alias("labels"), "t", age.alias("age_seconds"))


def sustained_alerts(
    spark: SparkSession, root: str, metric: str = "node_load1", op: str = ">", threshold: float = 1.5,
    hold_s: float = 300, step_s: float = 15,
) -> DataFrame:
    """Pending/firing rows of a threshold test held over time."""
    samples = _samples(spark, root)
    grid = S.Grid.over(samples, step_s)
    vals = S.grid_values(S.select_metric(samples, metric), grid)
    cond = vals.where(A.meets(F.col("value"), f"{op} {threshold}")).select("metric", "lkey", "k", "t", "value")
    states = S.sustained(cond, ["metric", "lkey"], grid, hold_s)
    return _out(states, "t", "value", "active_since", "state")


def series_summary(spark: SparkSession, root: str, window_s: float = 900) -> DataFrame:
    """Min, max, mean, latest value and count per series over the last window."""
    samples = _samples(spark, root)
    end = samples.select(F.max("ts_us")).scalar()
    return _out(S.summary(samples, end, window_s), "min_value", "max_value", "mean_value", "last_value", "samples")


# ---- alerts -------------------------------------------------------------------


def _alert(query: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return A.evaluate_rule(_alert_samples(spark, root), A.RULES_BY_QUERY[query])

    run.__name__ = query
    run.__doc__ = f"Alert rows of {A.RULES_BY_QUERY[query].name}."
    return run


alert_node_down = _alert("alert_node_down")
alert_high_cpu_usage = _alert("alert_high_cpu_usage")
alert_high_memory_usage = _alert("alert_high_memory_usage")
alert_disk_space_low = _alert("alert_disk_space_low")
alert_container_down = _alert("alert_container_down")
alert_high_container_cpu = _alert("alert_high_container_cpu")
alert_airflow_webserver_down = _alert("alert_airflow_webserver_down")
alert_airflow_scheduler_down = _alert("alert_airflow_scheduler_down")
alert_too_many_failed_tasks = _alert("alert_too_many_failed_tasks")
alert_postgres_down = _alert("alert_postgres_down")
alert_redis_down = _alert("alert_redis_down")
alert_monitor_service_down = _alert("alert_monitor_service_down")
alert_high_cpu_load = _alert("alert_high_cpu_load")
alert_high_memory_load = _alert("alert_high_memory_load")
alert_high_storage_load = _alert("alert_high_storage_load")


def evaluate_alert_rules(spark: SparkSession, root: str) -> DataFrame:
    """All fifteen rules with names, severities, states and descriptions."""
    return A.evaluate_all(_alert_samples(spark, root))


def _firing(spark, root):
    return A.evaluate_all(_alert_samples(spark, root)).where(F.col("state") == "firing").select(*A.ALERT_COLS)


def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Firing alerts with the receiver the routing tree picks."""
    return A.route(_firing(spark, root))


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Every time an alert fired: from when to when, its worst value and who was told."""
    samples = _alert_samples(spark, root)
    return A.incidents(A.evaluate_all(samples), S.Grid.latest_us(samples))


def inhibit_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Firing alerts left after inhibition of warnings by criticals.

    Inhibition reads the firing alerts three times, so they are checkpointed first.
    """
    return A.inhibit(_firing(spark, root).checkpoint())


def group_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notifications due per receiver and alert group.

    The firing alerts are checkpointed first: inhibition, routing and the
    notification schedule each read them, and the fifteen rule plans are
    evaluated once.
    """
    checkpoint_root(spark)
    firing = _firing(spark, root).checkpoint(eager=True)
    return A.notifications(A.route(A.inhibit(firing)))


# ---- dashboard panels -----------------------------------------------------------


def _by_label(df: DataFrame, name: str, missing_as=None) -> DataFrame:
    v = F.try_element_at(key_to_map(F.col("lkey")), F.lit(name))
    if missing_as is not None:
        v = F.coalesce(v, F.lit(missing_as))
    return df.withColumn(name, v)


def panel_requests_per_sec(spark: SparkSession, root: str) -> DataFrame:
    """Summed instant rate of processed connections at stage 'any'."""
    samples = _samples(spark, root)
    grid = S.Grid.over(samples)
    picked = S.select_metric(samples, "nginx_connections_processed_total", [("stage", "=", "any")])
    rate = _by_label(S.counter_irate(picked, grid, 300), "stage")
    return rate.groupBy("t", "stage").agg(F.sum("value").alias("value"))


def panel_connections(spark: SparkSession, root: str) -> DataFrame:
    """Current connections summed by state."""
    samples = _samples(spark, root)
    grid = S.Grid.over(samples)
    vals = _by_label(S.grid_values(S.select_metric(samples, "nginx_connections_current"), grid), "state")
    return vals.groupBy("t", "state").agg(F.sum("value").alias("value"))


def panel_connections_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second rate of processed connections summed per stage other than 'any'."""
    samples = _samples(spark, root)
    grid = S.Grid.over(samples)
    picked = S.select_metric(samples, "nginx_connections_processed_total", [("stage", "!=", "any")])
    rate = _by_label(S.counter_irate(picked, grid, 300), "stage")
    return rate.groupBy("t", "stage").agg(F.sum("value").alias("value"))


def panel_nginx_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Web server container CPU as a percentage of the host CPU count."""
    samples = _samples(spark, root)
    grid = S.Grid.over(samples)
    cpu = S.counter_rate(S.select_metric(samples, "container_cpu_usage_seconds_total", [("name", "=~", "nginx")]), grid, 300)
    num = cpu.groupBy("k", "t").agg(F.sum("value").alias("num"))
    cores = S.grid_values(S.select_metric(samples, "node_cpu_seconds_total", [("mode", "=", "system")]), grid)
    den = cores.groupBy("k").agg(F.count(F.lit(1)).alias("den"))
    j = num.join(den, "k").where(F.col("den") != 0)
    return j.select("t", (F.lit(100.0) * F.col("num") / F.col("den")).alias("value"))


def alert_notification_chain(spark: SparkSession, root: str) -> DataFrame:
    """Whole telemetry job: StatsD names mapped and rolled up into series, rules evaluated on
    the relabelled samples, then inhibition, routing and grouped notifications.

    The StatsD roll-up feeds the scheduler's failed-task counter series; the
    samples gain the installation labels and their port before the rules run.
    They keep their instance, which is all that tells some hosts apart.
    """
    checkpoint_root(spark)
    samples = S.parse_once(read_table(spark, root, "metric_samples"), lambda labels: RL.relabelled(labels, [RL.PORT_OF_INSTANCE]))
    rolled = SD.rollup(SD.mapped_events(_events(spark, root), SD.EXPORTER_RULES), 15)
    failed = rolled.where(F.col("metric") == "af_agg_ti_failures").select(
        F.lit("airflow_task_instance_failed").alias("metric"),
        F.array_sort(F.map_entries("labels")).alias("lkey"),
        F.col("window_end").alias("ts"),
        F.unix_micros("window_end").alias("ts_us"),
        "value",
    )
    firing = A.evaluate_all(samples.unionByName(failed)).where(F.col("state") == "firing").select(*A.ALERT_COLS).checkpoint(eager=True)
    return A.notifications(A.route(A.inhibit(firing)))
