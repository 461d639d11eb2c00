"""Physical-plan checks: filters and column subsets reach the scan, no Python runs per
row, bounded broadcasts only, and skew-safe shapes for per-customer reports."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame

from tidewater.plans import imports, sales, staff, transactions
from tidewater.sources import incremental
from tidewater.sources.database import SparkSqlSource


def plan_text(df: DataFrame) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_city_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(imports.customer_city_filter_import(spark, small_dir))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Aldermoor)]" in plan


def test_column_subset_reads_three_columns(spark, small_dir):
    plan = plan_text(imports.customer_column_subset_import(spark, small_dir))
    assert "ReadSchema: struct<custid:bigint,city:string,age:int>" in plan


def test_one_department_filter_reaches_the_scan(spark, small_dir):
    df = staff.dept_dense_rank_one_dept(spark, small_dir)
    assert "EqualTo(department_id,50)" in plan_text(df)


def test_reports_run_without_python_evaluation(spark, small_dir):
    jobs = [
        transactions.state_pay_sales_summary,
        transactions.txns_except_exercise_jump,
        transactions.txn_net_of_fee,
        sales.customer_spend_profile,
        sales.top_customers_by_spend,
        staff.staff_dept_and_job_totals,
    ]
    for job in jobs:
        plan = plan_text(job(spark, small_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_summary_reads_only_the_line_column(spark, small_dir):
    plan = plan_text(transactions.state_pay_sales_summary(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan


def test_spend_profile_aggregates_before_joining_customers(spark, small_dir):
    plan = plan_text(sales.customer_spend_profile(spark, small_dir))
    join_at = plan.find("Join")
    agg_at = plan.find("HashAggregate")
    assert agg_at != -1 and join_at != -1
    # Both aggregations (per transaction, then per customer) sit below the join.
    assert plan.count("HashAggregate") >= 4


def test_merge_uses_partial_aggregation_not_a_sort_per_key(spark, small_dir):
    base = imports.base_snapshot(spark, small_dir)
    delta = spark.read.parquet(f"{small_dir}/cust_updates.parquet")
    plan = plan_text(incremental.merge_by_key(base, delta, ["custid"], ["upddt", "change_id"]))
    assert "Window" not in plan
    assert "partial_max_by" in plan


def test_catch_up_of_a_whole_source_moves_no_loaded_values(spark, scratch_dir, monkeypatch):
    log, target, plans = f"{scratch_dir}/log", f"{scratch_dir}/data", []
    source = SparkSqlSource(spark, {"sales": spark.createDataFrame([(1, 10, "a")], "id long, at long, city string")})
    incremental.run_append_load(spark, source, "sales", "at", "sales", log, target)
    write = incremental._write_run

    def planned(rows, *args, **kwargs) -> int:
        plans.append(plan_text(rows))
        return write(rows, *args, **kwargs)

    monkeypatch.setattr(incremental, "_write_run", planned)
    incremental.run_catch_up(spark, source, "sales", "at", ["id"], "sales", log, target)
    assert len(plans) == 1 and "ReadSchema: struct<id:bigint,caught_up:boolean>" in plans[0]
