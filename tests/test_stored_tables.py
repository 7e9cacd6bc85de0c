"""Jobs leave their result as a table, and a repeated run replaces it."""

from ferrule.plans import catalog, warehouse
from ferrule.session import scratch_path
from ferrule.sources.sinks import read_current


def _rows(df, *open_ids):
    return sorted(map(repr, df.drop(*open_ids).collect()))


def test_repeated_jobs_replace_their_table(spark, data_dir):
    root, target = f"{data_dir}/sf0.001", scratch_path(spark, "test-tables")
    for job, ids in ((warehouse.load_raw_sales, ["raw_id"]), (warehouse.dim_clients, []), (warehouse.fact_sales, ["sale_id"]), (warehouse.feed_violations, [])):
        first = _rows(job(spark, root, target=target), *ids)
        assert first and _rows(job(spark, root, target=target), *ids) == first
        assert _rows(read_current(spark, f"{target}/{job.__name__}"), *ids) == first


def test_the_daily_refresh_changes_the_stored_fact(spark, data_dir):
    target = scratch_path(spark, "test-daily")
    rows = warehouse.replace_day_sales(spark, f"{data_dir}/sf0.001", target=target)
    assert _rows(rows) == _rows(read_current(spark, f"{target}/daily_fact_sales"))
    assert rows.select("sale_id").distinct().count() == rows.count()


def test_the_refresh_reports_true_counts(spark, data_dir):
    root, target = f"{data_dir}/sf0.001", scratch_path(spark, "test-refresh")
    counts = {r.table_name: r.row_count for r in warehouse.run_refresh(spark, root, target).collect()}
    assert len(counts) == 18
    assert all(read_current(spark, f"{target}/{name}").count() == n for name, n in counts.items())
    assert counts["sales_brand_mart"] == warehouse.sales_brand_mart(spark, root, target=target).count()


def test_the_quality_log_grows_with_every_run(spark, data_dir):
    target = scratch_path(spark, "test-quality")
    rows = [catalog.load_quality_log(spark, f"{data_dir}/sf0.001", target=target).count() for _ in range(2)]
    assert rows[0] > 0 and spark.read.parquet(f"{target}/load_quality").count() == sum(rows)
