"""StatsD events: name mapping to metric names and labels, roll-ups and timer quantiles.

Mapping runs on the distinct (name, metric_type) pairs only and is joined back
to the events, so the regex work grows with the vocabulary of names, not with
the event count. Rules are tried in order (glob rules before regex rules) and
the first match wins; each becomes one ``rlike`` test in a CASE chain and its
templates become ``regexp_extract`` calls.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.labels import label_key
from ferrule.operators.keys import broadcast_if_small
from ferrule.session import checkpoint_root

TYPE_CODES = {"counter": "c", "gauge": "g", "observer": "ms"}


@dataclass(frozen=True)
class MappingRule:
    """One mapping: a glob (``*`` = one non-empty dot-free segment) or regex, with templates."""

    match: str
    name: str
    labels: dict[str, str] = field(default_factory=dict)
    match_type: str = "glob"
    metric_type: str | None = None

    def pattern(self) -> str:
        if self.match_type == "regex":
            body = self.match[:-1] if self.match.endswith("$") else self.match
            return f"^(?:{body})$"
        parts = [re.escape(p) for p in self.match.split("*")]
        return "^" + "([^.]+)".join(parts) + "$"

    def groups(self) -> int:
        return re.compile(self.pattern()).groups


def _rules(spec: list[tuple]) -> list[MappingRule]:
    out = []
    for item in spec:
        match, mtype, name, labels = item[:4]
        kind = item[4] if len(item) > 4 else "glob"
        out.append(MappingRule(match, name, labels, kind, mtype))
    return out


# The exporter's 46 mappings in file order: (match, metric type, name, labels[, "regex"]).
EXPORTER_RULES = _rules(
    [
        (r"(.+)\.(.+)_start$", "counter", "af_agg_job_start", {"airflow_id": "$1", "job_name": "$2"}, "regex"),
        (r"(.+)\.(.+)_end$", "counter", "af_agg_job_end", {"airflow_id": "$1", "job_name": "$2"}, "regex"),
        (r"(.+)\.operator_failures_(.+)$", "counter", "af_agg_operator_failures", {"airflow_id": "$1", "operator_name": "$2"}, "regex"),
        (r"(.+)\.operator_successes_(.+)$", "counter", "af_agg_operator_successes", {"airflow_id": "$1", "operator_name": "$2"}, "regex"),
        ("*.ti_failures", "counter", "af_agg_ti_failures", {"airflow_id": "$1"}),
        ("*.ti_successes", "counter", "af_agg_ti_successes", {"airflow_id": "$1"}),
        ("*.zombies_killed", "counter", "af_agg_zombies_killed", {"airflow_id": "$1"}),
        ("*.scheduler_heartbeat", "counter", "af_agg_scheduler_heartbeat", {"airflow_id": "$1"}),
        ("*.dag_processing.processes", "counter", "af_agg_dag_processing_processes", {"airflow_id": "$1"}),
        ("*.scheduler.tasks.killed_externally", "counter", "af_agg_scheduler_tasks_killed_externally", {"airflow_id": "$1"}),
        ("*.scheduler.tasks.running", "counter", "af_agg_scheduler_tasks_running", {"airflow_id": "$1"}),
        ("*.scheduler.tasks.starving", "counter", "af_agg_scheduler_tasks_starving", {"airflow_id": "$1"}),
        ("*.scheduler.orphaned_tasks.cleared", "counter", "af_agg_scheduler_orphaned_tasks_cleared", {"airflow_id": "$1"}),
        ("*.scheduler.orphaned_tasks.adopted", "counter", "af_agg_scheduler_orphaned_tasks_adopted", {"airflow_id": "$1"}),
        ("*.scheduler.critical_section_busy", "counter", "af_agg_scheduler_critical_section_busy", {"airflow_id": "$1"}),
        ("*.sla_email_notification_failure", "counter", "af_agg_sla_email_notification_failure", {"airflow_id": "$1"}),
        ("*.ti.start.*.*", "counter", "af_agg_ti_start", {"airflow_id": "$1", "dag_id": "$2", "task_id": "$3"}),
        ("*.ti.finish.*.*.*", "counter", "af_agg_ti_finish", {"airflow_id": "$1", "dag_id": "$2", "task_id": "$3", "state": "$4"}),
        ("*.dag.callback_exceptions", "counter", "af_agg_dag_callback_exceptions", {"airflow_id": "$1"}),
        ("*.celery.task_timeout_error", "counter", "af_agg_celery_task_timeout_error", {"airflow_id": "$1"}),
        ("*.dagbag_size", "gauge", "af_agg_dagbag_size", {"airflow_id": "$1"}),
        ("*.dag_processing.import_errors", "gauge", "af_agg_dag_processing_import_errors", {"airflow_id": "$1"}),
        ("*.dag_processing.total_parse_time", "gauge", "af_agg_dag_processing_total_parse_time", {"airflow_id": "$1"}),
        ("*.dag_processing.last_runtime.*", "gauge", "af_agg_dag_processing_last_runtime", {"airflow_id": "$1", "dag_file": "$2"}),
        ("*.dag_processing.last_run.seconds_ago.*", "gauge", "af_agg_dag_processing_last_run_seconds", {"airflow_id": "$1", "dag_file": "$2"}),
        ("*.dag_processing.processor_timeouts", "gauge", "af_agg_dag_processing_processor_timeouts", {"airflow_id": "$1"}),
        ("*.executor.open_slots", "gauge", "af_agg_executor_open_slots", {"airflow_id": "$1"}),
        ("*.executor.queued_tasks", "gauge", "af_agg_executor_queued_tasks", {"airflow_id": "$1"}),
        ("*.executor.running_tasks", "gauge", "af_agg_executor_running_tasks", {"airflow_id": "$1"}),
        ("*.pool.open_slots.*", "gauge", "af_agg_pool_open_slots", {"airflow_id": "$1", "pool_name": "$2"}),
        ("*.pool.queued_slots.*", "gauge", "af_agg_pool_queued_slots", {"airflow_id": "$1", "pool_name": "$2"}),
        ("*.pool.running_slots.*", "gauge", "af_agg_pool_running_slots", {"airflow_id": "$1", "pool_name": "$2"}),
        ("*.pool.starving_tasks.*", "gauge", "af_agg_pool_starving_tasks", {"airflow_id": "$1", "pool_name": "$2"}),
        ("*.smart_sensor_operator.poked_tasks", "gauge", "af_agg_smart_sensor_operator_poked_tasks", {"airflow_id": "$1"}),
        ("*.smart_sensor_operator.poked_success", "gauge", "af_agg_smart_sensor_operator_poked_success", {"airflow_id": "$1"}),
        ("*.smart_sensor_operator.poked_exception", "gauge", "af_agg_smart_sensor_operator_poked_exception", {"airflow_id": "$1"}),
        ("*.smart_sensor_operator.exception_failures", "gauge", "af_agg_smart_sensor_operator_exception_failures", {"airflow_id": "$1"}),
        ("*.smart_sensor_operator.infra_failures", "gauge", "af_agg_smart_sensor_operator_infra_failures", {"airflow_id": "$1"}),
        ("*.dagrun.dependency-check.*", "observer", "af_agg_dagrun_dependency_check", {"airflow_id": "$1", "dag_id": "$2"}),
        ("*.dag.*.*.duration", "observer", "af_agg_dag_task_duration", {"airflow_id": "$1", "dag_id": "$2", "task_id": "$3"}),
        ("*.dag_processing.last_duration.*", "observer", "af_agg_dag_processing_duration", {"airflow_id": "$1", "dag_file": "$2"}),
        ("*.dagrun.duration.success.*", "observer", "af_agg_dagrun_duration_success", {"airflow_id": "$1", "dag_id": "$2"}),
        ("*.dagrun.duration.failed.*", "observer", "af_agg_dagrun_duration_failed", {"airflow_id": "$1", "dag_id": "$2"}),
        ("*.dagrun.schedule_delay.*", "observer", "af_agg_dagrun_schedule_delay", {"airflow_id": "$1", "dag_id": "$2"}),
        ("*.scheduler.critical_section_duration", "observer", "af_agg_scheduler_critical_section_duration", {"airflow_id": "$1"}),
        ("*.dagrun.*.first_task_scheduling_delay", "observer", "af_agg_dagrun_first_task_scheduling_delay", {"airflow_id": "$1", "dag_id": "$2"}),
    ]
)

# The scheduler stack's 8 mappings in file order, all globs without a type filter.
AIRFLOW_RULES = _rules(
    [
        ("airflow.*.*.*.*", None, "airflow_${2}_${3}", {"job": "airflow", "component": "${1}", "task": "${4}"}),
        ("airflow.dag.*.*.*", None, "airflow_dag_${2}_${3}", {"dag_id": "${1}"}),
        ("airflow.task.*.*.*.*", None, "airflow_task_${2}_${3}", {"dag_id": "${1}", "task_id": "${4}"}),
        ("airflow.*.operator_successes.*", None, "airflow_operator_successes", {"operator": "${3}"}),
        ("airflow.*.operator_failures.*", None, "airflow_operator_failures", {"operator": "${3}"}),
        ("airflow.pool.*.*", None, "airflow_pool_${2}", {"pool": "${1}"}),
        ("airflow.executor.*", None, "airflow_executor_${1}", {}),
        ("airflow.celery.*", None, "airflow_celery_${1}", {}),
    ]
)

_VAR = re.compile(r"\$\{(\w+)\}|\$(\w+)")


def expand(template: str, name: Column, pattern: str, groups: int) -> Column:
    """A template with ``$n``/``${n}`` replaced by captures of ``pattern`` in ``name``.

    A variable naming a capture the pattern does not have gives ''.
    """
    parts: list[Column] = []
    pos = 0
    for m in _VAR.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        var = m.group(1) or m.group(2)
        if var.isdigit() and 0 < int(var) <= groups:
            parts.append(F.regexp_extract(name, pattern, int(var)))
        else:
            parts.append(F.lit(""))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    if not parts:
        return F.lit("")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def ordered(rules: list[MappingRule]) -> list[MappingRule]:
    """Glob rules first, then regex rules, each in their given order."""
    return [r for r in rules if r.match_type == "glob"] + [r for r in rules if r.match_type != "glob"]


def rule_index(rules: list[MappingRule]) -> Column:
    """Position of the first rule (glob rules first) matching ``name``/``metric_type``, NULL if none."""
    name, mtype = F.col("name"), F.col("metric_type")
    idx = None
    for i, r in enumerate(ordered(rules)):
        cond = name.rlike(r.pattern())
        if r.metric_type is not None:
            cond = cond & (mtype == TYPE_CODES[r.metric_type])
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    return idx


def rule_outputs(rules: list[MappingRule], rule_col: str = "_rule") -> tuple[Column, Column, Column]:
    """(metric, labels, matched) from the rule index column and ``name``."""
    name, rule = F.col("name"), F.col(rule_col)
    metric_expr = F.regexp_replace(name, "[^A-Za-z0-9_]", "_")
    label_expr = F.create_map().cast("map<string,string>")
    for i, r in enumerate(ordered(rules)):
        p, g = r.pattern(), r.groups()
        m = expand(r.name, name, p, g)
        if r.labels:
            lm = F.create_map(*[x for k, v in r.labels.items() for x in (F.lit(k), expand(v, name, p, g))])
        else:
            lm = F.create_map().cast("map<string,string>")
        metric_expr = F.when(rule == i, m).otherwise(metric_expr)
        label_expr = F.when(rule == i, lm).otherwise(label_expr)
    return metric_expr, label_expr, rule.isNotNull()


def apply_mapping(df: DataFrame, rules: list[MappingRule]) -> DataFrame:
    """``df`` with metric, labels and matched added; the rule match is evaluated once per row."""
    metric_expr, label_expr, matched = rule_outputs(rules)
    with_rule = df.withColumn("_rule", rule_index(rules))
    return with_rule.select(
        *df.columns, metric_expr.alias("metric"), label_expr.alias("labels"), matched.alias("matched")
    )


def map_names(pairs: DataFrame, rules: list[MappingRule]) -> DataFrame:
    """(name, metric_type, metric, labels, matched) for each distinct (name, metric_type) row."""
    return apply_mapping(pairs.select("name", "metric_type").distinct(), rules)


def mapped_events(events: DataFrame, rules: list[MappingRule]) -> DataFrame:
    """Events with metric, labels and lkey from the mapping of their distinct names.

    The mapped names are pinned: the rules run once per name, and later filters
    on the metric read the result instead of repeating every rule.
    """
    checkpoint_root(events.sparkSession)
    names = map_names(events, rules).checkpoint()
    return events.join(broadcast_if_small(names), ["name", "metric_type"]).withColumn(
        "lkey", label_key(F.col("labels"))
    )


def _weight() -> Column:
    """How many events one stands for; a rate that is missing, NaN or not above 0 counts as 1."""
    rate = F.col("sample_rate")
    return F.when((rate > 0) & ~F.isnan(rate), 1 / rate).otherwise(1.0)


def window_rollup(events: DataFrame, step_seconds: int) -> DataFrame:
    """Per (metric, lkey, metric_type, window): weighted sums and the latest gauge value.

    Windows are [start, start + step) aligned to the Unix epoch. They are cut
    from ``ts`` itself, as a cast would lose a stream's watermark.
    """
    w = F.window("ts", f"{int(step_seconds)} seconds")
    is_timer = F.col("metric_type") == "ms"
    return events.groupBy("metric", "lkey", "metric_type", w.alias("w")).agg(
        F.sum(F.when(~is_timer, F.col("value") * _weight())).alias("wsum"),
        F.sum(F.when(is_timer, _weight())).alias("tcount"),
        F.sum(F.when(is_timer, F.col("value") / 1000.0 * _weight())).alias("tsum"),
        F.max_by(F.col("value"), F.struct(F.col("ts"), F.col("value"))).alias("last"),
    )


def rollup(events: DataFrame, step_seconds: int = 15) -> DataFrame:
    """Running counter totals, last gauge values and running timer count/sum per window.

    The running totals are a window over each series' non-empty windows,
    bounded by the time span divided by the step.
    """
    per = window_rollup(events.withColumn("ts", F.col("ts").cast("timestamp")), step_seconds)
    series = Window.partitionBy("metric", "lkey", "metric_type").orderBy("window_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per = per.withColumn("window_end", F.col("w.end"))
    mt = F.col("metric_type")
    value = F.when(mt == "c", F.sum("wsum").over(series)).when(mt == "g", F.col("last").cast("double"))
    return per.select(
        "metric",
        F.map_from_entries("lkey").alias("labels"),
        "metric_type",
        "window_end",
        value.cast("double").alias("value"),
        F.when(mt == "ms", F.sum("tcount").over(series)).cast("double").alias("count"),
        F.when(mt == "ms", F.sum("tsum").over(series)).cast("double").alias("sum"),
    )


def timer_sketches(events: DataFrame, step_seconds: int = 300, k: int = 1000) -> DataFrame:
    """(metric, lkey, window_start, sketch): what each timer series measured per step, in seconds.

    A sketch takes some kilobytes however many events it has seen, so it can be
    stored in place of them; ``k`` sets its size and accuracy (1000: ranks
    within about 0.3%). Values that are NULL or NaN count for nothing.
    """
    timers = events.where((F.col("metric_type") == "ms") & ~F.isnan("value"))
    step = F.window(F.col("ts").cast("timestamp"), f"{int(step_seconds)} seconds")
    steps = timers.groupBy("metric", "lkey", step.alias("w")).agg(F.kll_sketch_agg_double(F.col("value") / 1000.0, k).alias("sketch"))
    return steps.select("metric", "lkey", F.col("w.start").alias("window_start"), "sketch")


def period_quantiles(sketches: DataFrame, period: str, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of each timer series per period, any multiple of the sketches' step, without the events."""
    merged = sketches.groupBy("metric", "lkey", F.window("window_start", period).alias("w")).agg(
        F.kll_merge_agg_double("sketch").alias("sketch")
    )
    at = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(f"p{q * 100:g}".replace(".", "_"))
    return merged.select(
        "metric", F.map_from_entries("lkey").alias("labels"), F.col("w.start").alias("period_start"),
        F.kll_sketch_get_n_double("sketch").alias("observations"), *[at(q) for q in quantiles],
    )


def timer_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each timer series in seconds (observed values, rank error 1/accuracy)."""
    timers = events.where(F.col("metric_type") == "ms")
    agg = timers.groupBy("metric", "lkey").agg(
        F.percentile_approx(F.col("value") / 1000.0, list(quantiles), accuracy).alias("_q")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        "metric",
        F.map_from_entries("lkey").alias("labels"),
        F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_q").alias("value"))).alias("z"),
    ).select("metric", "labels", F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"))


def task_reliability(mapped: DataFrame) -> DataFrame:
    """Per UTC day and task: weighted finishes, failures, retries and running times in seconds.

    An event stands for 1/sample_rate events; a rate that is missing, NaN or
    not above 0 counts as 1.
    """
    weight = _weight()
    finish = F.col("metric") == "af_agg_ti_finish"
    timed = F.col("metric") == "af_agg_dag_task_duration"
    state = F.try_element_at("labels", F.lit("state"))
    seconds = F.col("value") / 1000

    def finished(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("value") * weight).otherwise(0.0))

    per_task = mapped.where(finish | timed).groupBy(
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("ts").cast("timestamp")) / 86400).cast("int")).alias("day"),
        F.element_at("labels", F.lit("dag_id")).alias("dag_id"),
        F.element_at("labels", F.lit("task_id")).alias("task_id"),
    ).agg(
        finished(finish).alias("finished"),
        finished(finish & (state == "failed")).alias("failed"),
        finished(finish & (state == "up_for_retry")).alias("retried"),
        F.sum(F.when(timed, seconds * weight)).alias("_seconds"),
        F.sum(F.when(timed, weight)).alias("_runs"),
        F.max(F.when(timed, seconds)).alias("max_seconds"),
    )
    return per_task.select(
        "day", "dag_id", "task_id", "finished", "failed", "retried",
        F.when(F.col("finished") != 0, F.col("failed") / F.col("finished")).alias("failure_share"),
        (F.col("_seconds") / F.col("_runs")).alias("mean_seconds"),
        "max_seconds",
    )
