"""Alert rules of both monitoring stacks, routing, inhibition and notifications.

Rules are data: SQL expressions over named readings of the samples. All rules
are evaluated together. One pass lines up the readings of each label set and
grid time in one row, every rule is tested on those rows, and only rows that
meet a test, or that a rule still has to sum up, go on.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.labels import key_to_map, label, label_key, with_labels
from ferrule.operators import series as S

SCHEDULER_STACK_LABELS = {"cluster": "airflow-swarm", "environment": "production"}
HOST_STACK_LABELS = {"monitor": "docker-host-alpha"}

# What rules can read: the latest value of a metric, or its growth per second over so many seconds.
READINGS: dict[str, tuple[str, int | None]] = {
    "up": ("up", None),
    "warehouse_up": ("pg_up", None),
    "queue_up": ("redis_up", None),
    "load": ("node_load1", None),
    "last_seen": ("container_last_seen", None),
    "memory": ("node_memory_MemTotal_bytes", None),
    "memory_available": ("node_memory_MemAvailable_bytes", None),
    "memory_free": ("node_memory_MemFree_bytes", None),
    "memory_buffers": ("node_memory_Buffers_bytes", None),
    "memory_cached": ("node_memory_Cached_bytes", None),
    "disk": ("node_filesystem_size_bytes", None),
    "disk_available": ("node_filesystem_avail_bytes", None),
    "disk_free": ("node_filesystem_free_bytes", None),
    "cpu_rate": ("node_cpu_seconds_total", 300),
    "container_cpu_rate": ("container_cpu_usage_seconds_total", 300),
    "failure_rate": ("airflow_task_instance_failed", 600),
}


@dataclass(frozen=True)
class AlertRule:
    """An alert: tested value, hold, severity, grid step, description and stack labels.

    ``value`` is SQL over the readings of one label set; the alert holds while
    it meets ``test``. ``labels`` are values that the label set must have.
    With ``by``, label sets that agree in those labels share one result: the
    mean of their values or, with ``share_of``, the percentage that the sum of
    their values leaves of the sum of that reading.
    """

    name: str
    query: str
    severity: str
    hold_s: float
    step_s: int
    value: str
    test: str
    description: str
    stack_labels: dict[str, str] = field(default_factory=dict)
    stack: str = "scheduler"
    labels: dict[str, str] = field(default_factory=dict)
    by: tuple[str, ...] | None = None
    share_of: str | None = None

    def readings(self) -> set[str]:
        return set(re.findall(r"\w+", f"{self.value} {self.share_of}")) & READINGS.keys()


# The fifteen rules: eleven of the scheduler stack (30 s grid), four of the host stack (15 s grid).
ALERT_RULES: list[AlertRule] = [
    AlertRule("NodeDown", "alert_node_down", "critical", 120, 30, "up", "= 0",
              "No scrape of node {node_name} has succeeded for two minutes", SCHEDULER_STACK_LABELS, labels={"job": "node-exporter"}),
    AlertRule("HighCPUUsage", "alert_high_cpu_usage", "warning", 300, 30, "100 - 100 * cpu_rate", "> 80",
              "{node_name} has kept its processors over 80% busy for five minutes; latest {value}%", SCHEDULER_STACK_LABELS, labels={"mode": "idle"}, by=("node_name",)),
    AlertRule("HighMemoryUsage", "alert_high_memory_usage", "warning", 300, 30, "100 * (1 - try_divide(memory_available, memory))", "> 85",
              "{node_name} has used over 85% of its memory for five minutes; latest {value}%", SCHEDULER_STACK_LABELS),
    AlertRule("DiskSpaceLow", "alert_disk_space_low", "critical", 300, 30, "100 * try_divide(disk_available, disk)", "< 10",
              "Under a tenth of the root disk of {node_name} is free; latest {value}%", SCHEDULER_STACK_LABELS, labels={"mountpoint": "/"}),
    AlertRule("ContainerDown", "alert_container_down", "warning", 60, 30, "unix_micros(t) / 1e6 - last_seen", "> 60",
              "Last sign of container {name} came {value} seconds ago", SCHEDULER_STACK_LABELS),
    AlertRule("HighContainerCPU", "alert_high_container_cpu", "warning", 300, 30, "100 * container_cpu_rate", "> 200",
              "Container {name} has kept more than two cores busy for five minutes; latest {value}%", SCHEDULER_STACK_LABELS),
    AlertRule("AirflowWebserverDown", "alert_airflow_webserver_down", "critical", 60, 30,
              "up", "= 0", "The scheduler web page at {instance} gives no answer since a minute",
              SCHEDULER_STACK_LABELS, labels={"service": "airflow-webserver"}),
    AlertRule("AirflowSchedulerDown", "alert_airflow_scheduler_down", "critical", 60, 30,
              "up", "= 0", "The scheduler process at {instance} gives no answer since a minute",
              SCHEDULER_STACK_LABELS, labels={"service": "airflow-scheduler"}),
    AlertRule("TooManyFailedTasks", "alert_too_many_failed_tasks", "warning", 300, 30, "600 * failure_rate", "> 10",
              "Failed tasks within ten minutes: {value}", SCHEDULER_STACK_LABELS),
    AlertRule("PostgresDown", "alert_postgres_down", "critical", 60, 30, "warehouse_up", "= 0",
              "The warehouse database behind {instance} refuses connections", SCHEDULER_STACK_LABELS),
    AlertRule("RedisDown", "alert_redis_down", "critical", 60, 30, "queue_up", "= 0",
              "The task queue behind {instance} refuses connections", SCHEDULER_STACK_LABELS),
    AlertRule("monitor_service_down", "alert_monitor_service_down", "critical", 30, 15, "up", "= 0",
              "Scrapes of {instance} fail", HOST_STACK_LABELS, "host"),
    AlertRule("high_cpu_load", "alert_high_cpu_load", "warning", 30, 15, "load", "> 1.5",
              "One-minute load {value} on {instance} ({job})",
              HOST_STACK_LABELS, "host"),
    AlertRule("high_memory_load", "alert_high_memory_load", "warning", 30, 15, "memory_free + memory_buffers + memory_cached", "> 85",
              "{value}% of the host memory is taken", HOST_STACK_LABELS, "host", by=(), share_of="memory"),
    AlertRule("high_storage_load", "alert_high_storage_load", "warning", 30, 15, "100 * try_divide(disk - disk_free, disk)", "> 85",
              "{value}% of the storage of {instance} is taken ({job})",
              HOST_STACK_LABELS, "host", labels={"fstype": "aufs"}),
]
RULES_BY_QUERY = {r.query: r for r in ALERT_RULES}

ALERT_COLS = ["alertname", "severity", "labels", "t", "value", "active_since", "state"]


def describe(rule: AlertRule) -> Column:
    """The rule's text with label and value placeholders filled."""
    parts, pos = [], 0
    for m in re.finditer(r"\{(\w+)\}", rule.description):
        if m.start() > pos:
            parts.append(F.lit(rule.description[pos : m.start()]))
        key = m.group(1)
        if key == "value":
            parts.append(F.format_number(F.col("value"), 2))
        else:
            parts.append(F.coalesce(F.try_element_at(F.col("labels"), F.lit(key)), F.lit("")))
        pos = m.end()
    parts.append(F.lit(rule.description[pos:]))
    return F.concat(*parts)


def _read_by(rules: list[AlertRule], samples: DataFrame) -> DataFrame:
    """Samples of the metrics that the rules read."""
    return samples.where(F.col("metric").isin(sorted({READINGS[name][0] for rule in rules for name in rule.readings()})))


def _line_up(samples: DataFrame, rules: list[AlertRule], tasks: int) -> DataFrame:
    """(lkey, t) with one column for each reading of the rules, NULL where a label set lacks it.

    Readings of one kind share a grid, the finest that their rules need. Label
    sets are numbers until their readings stand in one row.
    """
    end_us = S.Grid.latest_us(samples)
    steps: dict[int | None, int] = {}
    for rule in rules:
        for _, span in map(READINGS.get, rule.readings()):
            steps[span] = min(steps.get(span, rule.step_s), rule.step_s)
    names = sorted(set().union(*[rule.readings() for rule in rules]))
    read = _read_by(rules, samples)
    keyed, parts = S.numbered(read), []
    for span, step in steps.items():
        grid = S.Grid.over(samples, step, end_us=end_us)
        own = keyed.where(F.col("metric").isin([READINGS[name][0] for name in names if READINGS[name][1] == span]))
        values = S.grid_values(own, grid) if span is None else S.counter_rate(own, grid, span)
        parts.append(values.select("metric", "lkey", "t", "value"))
    of = lambda name: F.max(F.when(F.col("metric") == READINGS[name][0], F.col("value")))
    dealt = reduce(DataFrame.union, parts).repartition(tasks, "lkey", "t")
    return S.named(dealt.groupBy("lkey", "t").agg(*[of(name).alias(name) for name in names]), read)


def meets(value: Column, test: str) -> Column:
    """Whether a value meets a test like ``> 80``; NaN, which Spark ranks above every number, never does."""
    op, bound = test.split()
    compare = {"=": value == float(bound), "==": value == float(bound), ">": value > float(bound), "<": value < float(bound)}
    return compare[op] & ~F.isnan(value)


def _shared(by: tuple[str, ...] | None) -> Column:
    """What a label set has in common with those that it shares a rule's result with."""
    return F.col("lkey") if by is None else F.filter("lkey", lambda e: e["key"].isin(*by) if by else F.lit(False))


def _results(readings: DataFrame, rules: list[AlertRule], tasks: int) -> DataFrame:
    """(alertname, lkey, t, value) wherever a rule's condition holds, label sets as numbers."""
    labels = key_to_map(F.col("lkey"))

    def candidate(rule: AlertRule) -> Column:
        value, whole = F.expr(rule.value).cast("double"), F.expr(rule.share_of or "NULL").cast("double")
        on_grid = (F.unix_micros("t") - F.lit(S._micros(S.GRID_START))) % F.lit(rule.step_s * S.SECOND) == 0
        wanted = meets(value, rule.test) if rule.by is None else value.isNotNull() | whole.isNotNull()
        for name, text in rule.labels.items():
            wanted = wanted & (label(labels, name) == text)
        row = F.struct(F.lit(rule.name).alias("alertname"), _shared(rule.by).alias("lkey"), value.alias("value"), whole.alias("whole"))
        return F.when(on_grid & wanted, row)

    found = S.numbered(readings.select("t", F.inline(F.array_compact(F.array(*[candidate(rule) for rule in rules])))))
    summed = found.repartition(tasks, "alertname", "lkey", "t").groupBy("alertname", "lkey", "t").agg(
        F.avg("value").alias("mean"), F.sum("value").alias("part"), F.sum("whole").alias("whole")
    )
    share = F.try_divide(F.col("whole") - F.col("part"), F.col("whole")) * 100
    value = F.when(F.col("alertname").isin([rule.name for rule in rules if rule.share_of]), share).otherwise(F.col("mean"))
    results = summed.select("alertname", "lkey", "t", value.alias("value"))
    return results.where(_of_rule(rules, lambda rule: meets(F.col("value"), rule.test)))


def _of_rule(rules: list[AlertRule], column: Callable[[AlertRule], Column]) -> Column:
    """A column that depends on the row's rule."""
    return F.coalesce(*[F.when(F.col("alertname") == rule.name, column(rule)) for rule in rules])


def evaluate_all(samples: DataFrame, rules: list[AlertRule] = ALERT_RULES) -> DataFrame:
    """Pending and firing rows of all rules with a filled description.

    Every grid ends at the latest of all samples. Until the states are known,
    numbers stand for label sets, which take far more room than the values.
    """
    read = _read_by(rules, samples)
    tasks = S.tasks_for(read)
    results = _results(_line_up(samples, rules, tasks), rules, tasks).withColumns(
        {"step_us": _of_rule(rules, lambda rule: F.lit(rule.step_s * S.SECOND)), "hold_s": _of_rule(rules, lambda rule: F.lit(float(rule.hold_s)))}
    )
    grid = S.Grid(S._micros(S.GRID_START), F.col("step_us"), F.lit(None))
    k = ((F.unix_micros("t") - F.lit(grid.start_us)) / grid.step_us).cast("long")
    series = ["alertname", "lkey"]
    held = S.sustained(results.withColumn("k", k).repartition(tasks, *series), series, grid, F.col("hold_s"))
    shared = F.array(*[_shared(by) for by in dict.fromkeys(rule.by for rule in rules)])
    states = S.named(held, S.label_sets(read).select(F.explode(shared).alias("lkey")))

    named = with_labels(key_to_map(F.col("lkey")), {"alertname": F.col("alertname"), "severity": F.col("severity")})
    of_stack = [
        F.when(F.col("alertname").isin([rule.name for rule in rules if rule.stack == stack]), with_labels(named, extra, only_if_absent=True))
        for stack, extra in {rule.stack: rule.stack_labels for rule in rules}.items()
    ]
    severe = states.withColumn("severity", _of_rule(rules, lambda rule: F.lit(rule.severity)))
    labelled = severe.withColumn("labels", F.coalesce(*of_stack))
    return labelled.select(*ALERT_COLS, _of_rule(rules, describe).alias("description"))


def evaluate_rule(samples: DataFrame, rule: AlertRule) -> DataFrame:
    """Pending and firing rows of one rule."""
    return evaluate_all(samples, [rule]).select(*ALERT_COLS)


HOST_RULES = {r.name for r in ALERT_RULES if r.stack == "host"}


def route(firing: DataFrame) -> DataFrame:
    """Receiver of each alert: first matching route of its stack's routing tree."""
    service = F.coalesce(F.try_element_at(F.col("labels"), F.lit("service")), F.lit(""))
    receiver = (
        F.when(F.col("alertname").isin(list(HOST_RULES)), F.lit("slack"))
        .when(F.col("severity") == "critical", F.lit("critical-receiver"))
        .when(service == "airflow", F.lit("airflow-receiver"))
        .otherwise(F.lit("default-receiver"))
    )
    return firing.withColumn("receiver", receiver)


# Alerts on a value that is too low; the others fire on one that is too high.
LOW_VALUE_ALERTS = ["DiskSpaceLow"]


def incidents(alerts: DataFrame, end_us: int | None) -> DataFrame:
    """One row per run of an alert that fired, pending time included.

    ``alerts`` holds pending and firing rows of any rules; ``end_us`` is the
    latest sample time, which ends every rule's grid. An incident is ongoing if
    it still held at its rule's last evaluation.
    """
    runs = alerts.groupBy("alertname", "severity", label_key(F.col("labels")).alias("lkey"), "active_since").agg(
        F.min(F.when(F.col("state") == "firing", F.col("t"))).alias("fired_at"),
        F.max("t").alias("last_active"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )
    steps = F.create_map(*[F.lit(x) for r in ALERT_RULES for x in (r.name, int(r.step_s * S.SECOND))])
    since_last_step = F.lit(end_us) - F.unix_micros("last_active")
    fired = runs.where(F.col("fired_at").isNotNull()).withColumn("labels", key_to_map(F.col("lkey")))
    return route(fired).select(
        "alertname", "labels", "active_since", "severity", "receiver", "fired_at", "last_active",
        (F.unix_seconds("last_active") - F.unix_seconds("active_since")).alias("duration_seconds"),
        F.when(F.col("alertname").isin(LOW_VALUE_ALERTS), F.col("_low")).otherwise(F.col("_high")).alias("worst_value"),
        (since_last_step < F.element_at(steps, F.col("alertname"))).alias("ongoing"),
    )


def inhibit(firing: DataFrame, equal: tuple[str, ...] = ("alertname", "cluster")) -> DataFrame:
    """Drop warnings while a critical alert with equal ``equal`` labels fires at the same t."""

    def lab(name):
        if name == "alertname":
            return F.col("alertname")
        return F.try_element_at(F.col("labels"), F.lit(name))

    keyed = firing.withColumns({f"_e{i}": lab(n) for i, n in enumerate(equal)})
    crit = keyed.where(F.col("severity") == "critical").select("t", *[F.col(f"_e{i}").alias(f"_c{i}") for i in range(len(equal))]).distinct()
    cond = F.col("t") == F.col("_ct")
    for i in range(len(equal)):
        cond = cond & F.col(f"_e{i}").eqNullSafe(F.col(f"_c{i}"))
    warn = keyed.where(F.col("severity") == "warning")
    kept_warn = warn.join(crit.withColumnRenamed("t", "_ct"), cond, "left_anti")
    others = keyed.where(F.col("severity") != "warning")
    return others.unionByName(kept_warn).select(*firing.columns)


@dataclass(frozen=True)
class RouteTiming:
    """Notification timing of a receiver."""

    group_wait_s: int = 30
    group_interval_s: int = 300
    repeat_interval_s: int = 4 * 3600
    send_resolved: bool = False


RECEIVER_TIMING = {
    "default-receiver": RouteTiming(),
    "critical-receiver": RouteTiming(repeat_interval_s=3600, send_resolved=True),
    "airflow-receiver": RouteTiming(send_resolved=True),
    "slack": RouteTiming(),
}


def _lookup(values: dict[str, Column], key: str, default: Column) -> Column:
    return F.coalesce(F.try_element_at(F.create_map(*[x for name, value in values.items() for x in (F.lit(name), value)]), F.col(key)), default)


def notifications(routed: DataFrame) -> DataFrame:
    """Notices due per (receiver, alertname, cluster) group: notify_at, kind and the alerts firing at that time.

    An episode is a run of evaluation times with at least one firing alert. A
    group is looked at ``group_wait`` after its episode starts and then every
    ``group_interval`` until it ends. A look sends a notice if other alerts
    fire than at the look before, or if nothing was sent for
    ``repeat_interval``. An episode that ends before its first look is never
    mentioned; for receivers that send resolutions, any other is resolved when
    it ends. Windows are per group, over evaluation times and looks.
    """
    group = ["receiver", "alertname", "cluster"]
    cluster = F.coalesce(F.try_element_at(F.col("labels"), F.lit("cluster")), F.lit(""))
    alert = F.to_json(F.array_sort(F.map_entries("labels")))
    states = routed.groupBy("receiver", "alertname", cluster.alias("cluster"), F.unix_seconds("t").alias("at")).agg(
        F.sort_array(F.collect_set(alert)).alias("alerts")
    ).select(*group, "at", F.size("alerts").alias("firing"), F.xxhash64("alerts").alias("which"))

    step = _lookup({r.name: F.lit(int(r.step_s)) for r in ALERT_RULES}, "alertname", F.lit(15))
    in_order = Window.partitionBy(*group).orderBy("at")
    new = F.coalesce(F.lag("at").over(in_order) < F.col("at") - F.col("step"), F.lit(True))
    marked = states.withColumn("step", step).withColumn("start", F.when(new, F.col("at")))
    episodes = marked.withColumn("start", F.last("start", ignorenulls=True).over(in_order))
    until = F.least(F.coalesce(F.lead("at").over(in_order), F.col("at") + F.col("step")), F.col("at") + F.col("step"))

    timing = {name: F.struct(*[F.lit(v).alias(k) for k, v in vars(timing).items()]) for name, timing in RECEIVER_TIMING.items()}
    timed = episodes.withColumn("until", until).withColumn("timing", _lookup(timing, "receiver", timing["default-receiver"]))
    first, interval = F.col("start") + F.col("timing.group_wait_s"), F.col("timing.group_interval_s")
    # Each state answers the looks from its own time until the next evaluation.
    low, high = F.greatest(F.ceil((F.col("at") - first) / interval), F.lit(0)), F.ceil((F.col("until") - first) / interval) - 1
    looks = timed.withColumn("look", F.explode(F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))))
    by_look = Window.partitionBy(*group, "start").orderBy("look")
    changed = looks.withColumn("change", F.when(F.coalesce(F.lag("which").over(by_look) != F.col("which"), F.lit(True)), F.col("look")))
    since = changed.withColumn("since", F.col("look") - F.last("change", ignorenulls=True).over(by_look))
    due = since.where(F.col("since") % F.ceil(F.col("timing.repeat_interval_s") / interval) == 0)
    sent = due.select(*group, (first + F.col("look") * interval).alias("at"), F.when(F.col("since") == 0, "firing").otherwise("repeat").alias("kind"), "firing")

    ends = timed.groupBy(*group, "start", "timing").agg(F.max("until").alias("at"))
    resolved = ends.where(F.col("timing.send_resolved") & (F.col("at") > first)).select(*group, "at", F.lit("resolved").alias("kind"), F.lit(0).alias("firing"))
    return sent.union(resolved).select(*group, F.timestamp_seconds("at").alias("notify_at"), "kind", F.col("firing").cast("long").alias("firing_alerts"))
