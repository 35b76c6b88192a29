"""Physical plan properties: pushdown, no Python in SQL work, partial top-k."""

import pytest

from martwright.plans import quality, records, rollups, scoring, shop

from .conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_outside_record_functions(spark):
    base = data_dir("sf0.001")
    for job in (shop.customer_analytics_report, shop.customer_segment_history, quality.check_not_null,
                scoring.group_zscore, rollups.mart_rollup, records.explode_roster_people,
                records.region_run_summary):
        plan = plan_of(job(spark, base))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
    assert "MapInArrow" in plan_of(records.map_roster_records(spark, base))


def test_id_filter_reaches_the_scan(spark):
    plan = plan_of(scoring.score_rows_id_range(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(id), LessThanOrEqual(id,10000)]" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    for df in (scoring.lowest_z_per_group(spark, data_dir("sf0.001")),
               shop.top_customers_by_month(spark, data_dir("sf0.001"))):
        assert "WindowGroupLimit" in plan_of(df)


def test_large_groups_are_cut_before_they_meet_in_a_task(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as for large tables
    try:
        plan = plan_of(scoring.lowest_z_per_group(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    last = plan.index("Exchange hashpartitioning(group_id")         # the last shuffle is printed first
    assert "WindowGroupLimit" in plan[last:]


def test_staging_prunes_columns(spark):
    plan = plan_of(shop.customer_segments(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,loaded_at:timestamp_ntz>" in plan   # customers: names unused


def test_report_has_no_unbounded_join_fan_out(spark):
    df = shop.customer_analytics_report(spark, data_dir("sf0.001"))
    rows = df.count()
    assert rows == df.select("order_month", "frequency_segment", "value_segment").distinct().count()


def test_partition_counts_push_date_ranges_to_the_scan(spark):
    from martwright.operators import records as rec
    base = data_dir("sf0.001")
    df = rec.partition_row_counts(spark, rec.read_manifest(spark, base), base)
    df.collect()
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(order_date), Or(" in plan or "GreaterThanOrEqual(order_date" in plan


def test_command_line_runner_writes_a_job_result(spark, scratch_dir):
    from martwright.__main__ import main, resolve
    assert resolve("shop.build_orders_mart") is shop.build_orders_mart
    with pytest.raises(SystemExit):
        resolve("nowhere.job")
    main(["quality.check_relationships", data_dir("sf0.001"), "--output", f"{scratch_dir}/out"])
    assert spark.read.parquet(f"{scratch_dir}/out").columns == ["order_id", "customer_id"]
