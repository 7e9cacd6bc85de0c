from ferrule.operators import statsd as SD


def _map(spark, rules, rows):
    df = spark.createDataFrame(rows, "name string, metric_type string")
    return {(r.name, r.metric_type): (r.metric, dict(r.labels), r.matched) for r in SD.map_names(df, rules).collect()}


def test_exporter_rules(spark):
    got = _map(
        spark,
        SD.EXPORTER_RULES,
        [
            ("airflow.ti.finish.etl.load.success", "c"),
            ("airflow.ti.finish.etl.load.success", "g"),
            ("airflow.LocalTaskJob_start", "c"),
            ("airflow.dag.etl.load.duration", "ms"),
            ("weird-name.x", "c"),
        ],
    )
    assert got[("airflow.ti.finish.etl.load.success", "c")] == (
        "af_agg_ti_finish",
        {"airflow_id": "airflow", "dag_id": "etl", "task_id": "load", "state": "success"},
        True,
    )
    assert got[("airflow.ti.finish.etl.load.success", "g")] == ("airflow_ti_finish_etl_load_success", {}, False)
    assert got[("airflow.LocalTaskJob_start", "c")] == (
        "af_agg_job_start", {"airflow_id": "airflow", "job_name": "LocalTaskJob"}, True)
    assert got[("airflow.dag.etl.load.duration", "ms")][0] == "af_agg_dag_task_duration"
    assert got[("weird-name.x", "c")] == ("weird_name_x", {}, False)


def test_airflow_rules_first_match_and_missing_capture(spark):
    got = _map(spark, SD.AIRFLOW_RULES, [("airflow.dag.etl.load.duration", "ms"), ("airflow.x.operator_failures.Bash", "c")])
    assert got[("airflow.dag.etl.load.duration", "ms")] == (
        "airflow_etl_load", {"job": "airflow", "component": "dag", "task": "duration"}, True)
    assert got[("airflow.x.operator_failures.Bash", "c")] == ("airflow_operator_failures", {"operator": ""}, True)


def test_rollup_running_totals(spark):
    from datetime import datetime, timedelta, timezone

    t0 = datetime(2024, 3, 18, tzinfo=timezone.utc)
    rows = [
        (t0 + timedelta(seconds=1), "a.ti_failures", "c", 1.0, 0.5, "h"),
        (t0 + timedelta(seconds=20), "a.ti_failures", "c", 1.0, None, "h"),
        (t0 + timedelta(seconds=2), "a.dagbag_size", "g", 3.0, None, "h"),
        (t0 + timedelta(seconds=2), "a.dagbag_size", "g", 5.0, None, "h"),
        (t0 + timedelta(seconds=3), "a.scheduler.critical_section_duration", "ms", 500.0, None, "h"),
        (t0 + timedelta(seconds=33), "a.scheduler.critical_section_duration", "ms", 1500.0, None, "h"),
    ]
    ev = spark.createDataFrame(rows, "ts timestamp, name string, metric_type string, value double, sample_rate double, host string")
    out = {(r.metric, r.window_end.second): (r["value"], r["count"], r["sum"]) for r in SD.rollup(SD.mapped_events(ev, SD.EXPORTER_RULES), 15).collect()}
    assert out[("af_agg_ti_failures", 15)] == (2.0, None, None)
    assert out[("af_agg_ti_failures", 30)] == (3.0, None, None)
    assert out[("af_agg_dagbag_size", 15)] == (5.0, None, None)
    assert out[("af_agg_scheduler_critical_section_duration", 15)] == (None, 1.0, 0.5)
    assert out[("af_agg_scheduler_critical_section_duration", 45)] == (None, 2.0, 2.0)
