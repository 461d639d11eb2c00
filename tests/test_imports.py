"""Imports, incremental loads and merges against DuckDB statements over the source tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows

from tidewater.plans import imports as im
from tidewater.sinks.layout import read_current
from tidewater.sources import database, incremental

CASES = [
    (im.customer_split_import, im.CUSTOMER_TABLE_SQL),
    (im.customer_split_by_city_import, im.CUSTOMER_TABLE_SQL),
    (im.customer_city_filter_import, im.CUSTOMER_CITY_FILTER_IMPORT_SQL),
    (im.customer_column_subset_import, im.CUSTOMER_COLUMN_SUBSET_IMPORT_SQL),
    (im.customer_query_import, im.CUSTOMER_QUERY_IMPORT_SQL),
    (im.customer_full_import, im.CUSTOMER_TABLE_SQL),
    (im.import_count_reconcile, im.IMPORT_COUNT_RECONCILE_SQL),
    (im.source_database_import, im.SOURCE_DATABASE_IMPORT_SQL),
    (im.customer_import_compressed, im.CUSTOMER_TABLE_SQL),
    (im.customer_import_custom_delimiters, im.CUSTOMER_IMPORT_CUSTOM_DELIMITERS_SQL),
    (im.customer_import_null_tokens, im.CUSTOMER_IMPORT_NULL_TOKENS_SQL),
    (im.import_save_modes, im.IMPORT_SAVE_MODES_SQL),
    (im.customer_hourly_slice_import, im.CUSTOMER_HOURLY_SLICE_IMPORT_SQL),
    (im.master_detail_join_import, im.MASTER_DETAIL_JOIN_IMPORT_SQL),
    (im.city_sales_import, im.CITY_SALES_IMPORT_SQL),
    (im.customer_append_increment, im.CUSTOMER_APPEND_INCREMENT_SQL),
    (im.customer_changes_since, im.CUSTOMER_CHANGES_SINCE_SQL),
    (im.customer_merge_by_key, im.CUSTOMER_MERGE_BY_KEY_SQL),
    (im.customer_lastmodified_merge_job, im.CUSTOMER_LASTMODIFIED_MERGE_JOB_SQL),
    (im.customer_least_amount, im.CUSTOMER_LEAST_AMOUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 5000])
def test_split_count_does_not_change_rows(spark, odd_dir, n):
    assert_same_rows(im.customer_split_import(spark, odd_dir, num_splits=n), odd_dir, im.CUSTOMER_TABLE_SQL)


@pytest.mark.parametrize("n", [1, 2, 5, 40])
def test_text_split_count_does_not_change_rows(spark, odd_dir, n):
    assert_same_rows(im.customer_split_by_city_import(spark, odd_dir, num_splits=n), odd_dir, im.CUSTOMER_TABLE_SQL)


def test_numeric_predicates_are_disjoint_and_cover_null():
    preds = database.numeric_split_predicates("k", 0, 10, 4)
    assert len(preds) == 4
    assert "IS NULL" in preds[0] and all("IS NULL" not in p for p in preds[1:])
    assert database.numeric_split_predicates("k", 5, 5, 3) == ["(k IS NULL OR k IS NOT NULL)"]


def test_text_predicates_quote_literals():
    preds = database.text_split_predicates("city", ["O'Brien", "Z"])
    assert preds[0] == "(city < 'O''Brien' OR city IS NULL)"
    assert preds[-1] == "(city >= 'Z')"


def test_split_without_column_is_refused(spark, small_dir):
    with pytest.raises(ValueError):
        database.split_read(im.lake_source(spark, small_dir), "cust_master", None, 3)


def test_append_resume_after_stop(spark, small_dir, scratch_dir):
    src = im.lake_source(spark, small_dir)
    state = incremental.StateTable(spark, f"{scratch_dir}/_state")
    # A run that fixed its bounds and wrote part of its data but stopped before committing.
    plan = incremental.plan_run(state, "l", f"{scratch_dir}/data", 0, lambda low: 120)
    incremental.append_rows(src, "cust_master", "custid", plan.low, plan.high).limit(3).write.parquet(plan.path)
    again = incremental.run_append_load(spark, src, "cust_master", "custid", "l", f"{scratch_dir}/_state", f"{scratch_dir}/data")
    assert again.resumed and again.high == "120"
    final = incremental.run_append_load(spark, src, "cust_master", "custid", "l", f"{scratch_dir}/_state", f"{scratch_dir}/data")
    empty = incremental.run_append_load(spark, src, "cust_master", "custid", "l", f"{scratch_dir}/_state", f"{scratch_dir}/data")
    assert not final.resumed
    assert state.committed_mark("l", 0) == empty.high
    schema = spark.read.parquet(f"{small_dir}/cust_master.parquet").schema
    got = incremental.read_committed(spark, f"{scratch_dir}/_state", "l", schema)
    assert_same_rows(got, small_dir, "SELECT * FROM cust_master WHERE custid > 0")


def test_merge_job_does_not_depend_on_run_count(spark, odd_dir):
    one = im.customer_lastmodified_merge_job(spark, odd_dir, cutoffs=["2030-01-01 00:00:00"])
    assert_same_rows(one, odd_dir, im.CUSTOMER_LASTMODIFIED_MERGE_JOB_SQL)


def test_append_load_refuses_a_text_check_column(spark, small_dir, scratch_dir):
    with pytest.raises(ValueError):
        incremental.run_append_load(
            spark, im.lake_source(spark, small_dir), "cust_master", "city", "l", f"{scratch_dir}/s", f"{scratch_dir}/d"
        )


def test_merge_job_rerun_after_stop_before_commit(spark, odd_dir, scratch_dir):
    from tidewater.sinks.key_ranges import merge_into_snapshot, read_snapshot, start_snapshot

    src = im.lake_source(spark, odd_dir)
    base = scratch_dir
    start_snapshot(im.base_snapshot(spark, odd_dir), f"{base}/snapshot", "custid")
    im.run_lastmodified_merge(spark, src, "m", base, "2024-03-15 00:00:00")
    # The second run publishes its snapshot and stops before committing its mark.
    state = incremental.StateTable(spark, f"{base}/_state")
    plan = incremental.plan_run(state, "m", f"{base}/runs", None, lambda low: "2030-01-01 00:00:00")
    delta = incremental.lastmodified_rows(src, "cust_updates", "upddt", plan.low, plan.high)
    delta.write.mode("overwrite").parquet(plan.path)
    merge_into_snapshot(spark.read.parquet(plan.path), f"{base}/snapshot", ["upddt", "change_id"])
    # The rerun takes the pending bounds again and commits.
    im.run_lastmodified_merge(spark, src, "m", base, "2031-01-01 00:00:00")
    assert state.committed_mark("m", None) == "2030-01-01 00:00:00"
    assert_same_rows(read_snapshot(spark, f"{base}/snapshot"), odd_dir, im.CUSTOMER_LASTMODIFIED_MERGE_JOB_SQL)


def test_a_database_is_copied_as_the_source_describes_it(spark, scratch_dir, monkeypatch):
    tables = {"b": spark.createDataFrame([(1, "x"), (None, "y")], "k int, v string"), "empty": spark.createDataFrame([], "t timestamp_ntz")}

    def copied() -> set[tuple]:
        return {tuple(r) for r in im.source_database_import(spark, "", scratch_dir, database.SparkSqlSource(spark, tables)).collect()}

    first = {("b", "k", 1, "int", 2, 2, 1), ("b", "v", 2, "string", 2, 2, 0), ("empty", "t", 1, "timestamp_ntz", 0, 0, 0)}
    assert copied() == first
    tables["b"] = spark.createDataFrame([(7, None, 1.5)], "k int, v string, w double")
    tables["new"] = spark.createDataFrame([(1,)], "id long")
    assert {row[:2] for row in copied()} == {("b", "k"), ("b", "v"), ("b", "w"), ("empty", "t"), ("new", "id")}
    monkeypatch.setattr(im, "row_count", lambda *_: 5)
    with pytest.raises(im.ImportCountMismatch):
        copied()
    assert [tuple(r) for r in read_current(spark, f"{scratch_dir}/b").collect()] == [(7, None, 1.5)]


def test_later_runs_read_only_days_that_can_hold_new_rows(spark, scratch_dir):
    rows = spark.range(96).selectExpr("id", "timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval(0, int(id)) AS at")
    rows.selectExpr("*", "to_date(at) AS day").write.partitionBy("day").parquet(f"{scratch_dir}/source")
    kept = spark.read.schema("id long, at timestamp_ntz, day date").parquet(f"{scratch_dir}/source")
    state, target = f"{scratch_dir}/state", f"{scratch_dir}/data"
    for hours, new in ((30, 30), (30, 0), (80, 50)):
        source = database.SparkSqlSource(spark, {"t": kept.where(f"id < {hours}")})
        plan = incremental.run_append_load(spark, source, "t", "at", "l", state, target, day_column="day")
        assert new == 0 or spark.read.parquet(plan.path).count() == new
    later = incremental.append_rows(source, "t", "at", "2024-03-02 05:00:00", "2024-03-04 07:00:00", True, day_column="day")
    assert later.columns == ["id", "at"]
    scan = later._jdf.queryExecution().executedPlan().toString()
    assert "day" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r[0] for r in incremental.read_committed(spark, state, "l", rows.schema).select("id").collect()) == [*range(80)]
