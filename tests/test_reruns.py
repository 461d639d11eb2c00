"""Reruns and unusual text: emptied hours, unreadable logs, backslashes, carriage returns."""

from __future__ import annotations

import os

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from tidewater.functions.text import split_dropping_trailing_empty
from tidewater.plans import feeds, imports, sales, transactions
from tidewater.sinks.layout import write_sized_by_count
from tidewater.sources import incremental
from tidewater.sources.database import SparkSqlSource
from tidewater.sources.incremental import StateTable, read_committed, run_append_load, run_lastmodified_load


def test_an_hour_without_rows_is_emptied(spark, small_dir, scratch_dir):
    txns = spark.read.parquet(f"{small_dir}/cust_txns.parquet")
    day, hour = txns.orderBy("txn_id").select("createdt", "hr").first()
    left = txns.where((F.col("createdt") != F.lit(day)) | (F.col("hr") != hour))
    slices = {
        name: imports.customer_hourly_slice_import(
            spark, small_dir, str(day), [hour], f"{scratch_dir}/slice", SparkSqlSource(spark, {"cust_txns": table})
        ).count()
        for name, table in (("before", txns), ("after", left))
    }
    assert slices["before"] > 0 and slices["after"] == 0
    key = f"{day:%Y%m%d}{hour:02d}"
    sales.publish_hourly(txns, f"{scratch_dir}/hours")
    sales.publish_hourly(left.limit(0), f"{scratch_dir}/hours", [key])
    published = spark.read.parquet(f"{scratch_dir}/hours")
    assert published.count() == left.count() and published.where(F.col("datadt") == key).isEmpty()


def test_an_unreadable_log_is_not_an_empty_one(spark, scratch_dir):
    root = f"{scratch_dir}/log"
    log = StateTable(spark, root)
    assert log.entries("load") == []
    log.record("load", 1, "committed", None, "5", 5, "data")
    with open(os.path.join(root, "broken.json"), "w") as file:  # deliberately damaged for this test
        file.write('{"load": "lo')
    with pytest.raises(Exception, match="(?i)malformed"):
        log.entries("load")


@pytest.mark.parametrize("city", ["a\\b", "it's", "\\' OR 1=1 -- "])
def test_a_city_is_matched_as_a_value(spark, small_dir, city):
    master = spark.read.parquet(f"{small_dir}/cust_master.parquet")
    changed = master.withColumn("city", F.when(F.col("custid") == 2, city).otherwise(F.col("city")))
    found = imports.customer_city_filter_import(spark, small_dir, city, source=SparkSqlSource(spark, {"cust_master": changed}))
    assert [r["custid"] for r in found.collect()] == [2]


def test_a_final_carriage_return_is_a_field(spark):
    line = spark.createDataFrame([("a,b,c,d,e,\r",), ("a,b,c,d,e,",)], "value string")
    assert sorted(r[0] for r in line.select(F.size(split_dropping_trailing_empty("value"))).collect()) == [5, 6]


def test_compaction_keeps_the_parallelism_of_its_input(spark, scratch_dir):
    rows = spark.range(0, 1000, 1, 8).select("id", F.spark_partition_id().alias("task"))
    assert write_sized_by_count(rows, f"{scratch_dir}/compact") == 2
    written = spark.read.parquet(f"{scratch_dir}/compact")
    assert written.select("task").distinct().count() == 8
    assert len([f for f in os.listdir(f"{scratch_dir}/compact") if f.startswith("part-")]) == 2


def test_a_cutoff_before_the_mark_is_refused(spark, small_dir, scratch_dir):
    source = imports.lake_source(spark, small_dir)

    def run(cutoff: str) -> None:
        run_lastmodified_load(spark, source, "cust_updates", "upddt", "changes", f"{scratch_dir}/log", f"{scratch_dir}/data", cutoff)

    run("2024-03-10 00:00:00")
    with pytest.raises(ValueError, match="before the mark"):
        run("2024-03-05 00:00:00")
    run("2024-03-12 00:00:00")


def test_the_merge_job_runs_again_without_moving_its_mark_back(spark, small_dir, scratch_dir):
    for cutoffs in (["2024-03-08 00:00:00", "2024-03-15 00:00:00"], None):
        imports.customer_lastmodified_merge_job(spark, small_dir, cutoffs, root=scratch_dir)
    marks = [e["high"] for e in StateTable(spark, f"{scratch_dir}/_state").entries("customer_merge") if e["status"] == "committed"]
    assert marks == sorted(marks) and len(marks) == 5
    with pytest.raises(ValueError, match="before the mark"):
        imports.run_lastmodified_merge(
            spark, imports.lake_source(spark, small_dir), "customer_merge", scratch_dir, "2024-03-05 00:00:00"
        )


def test_append_loads_on_a_timestamp(spark, small_dir, scratch_dir):
    changes = spark.read.parquet(f"{small_dir}/cust_updates.parquet")
    first = changes.where("upddt < timestamp_ntz'2024-03-10 00:00:00'")
    for table in (first, changes, changes):
        source = SparkSqlSource(spark, {"cust_updates": table})
        run_append_load(spark, source, "cust_updates", "upddt", "changes", f"{scratch_dir}/log", f"{scratch_dir}/data")
    loaded = read_committed(spark, f"{scratch_dir}/log", "changes", changes.schema)
    assert 0 < first.count() < loaded.count()
    assert_same_rows(loaded, small_dir, "SELECT * FROM cust_updates WHERE upddt IS NOT NULL")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (feeds.feed_last_lines, feeds.FEED_LAST_LINES_SQL),
        (transactions.txn_files_without_range, transactions.TXN_FILES_WITHOUT_RANGE_SQL),
        (transactions.txn_file_line_range, transactions.TXN_FILE_LINE_RANGE_SQL),
    ],
)
def test_line_ranges_of_files(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_catch_up_merges_late_rows_and_later_runs_go_on(spark, scratch_dir, monkeypatch):
    schema = "id long, at long, city string"

    def source(rows: list[tuple]) -> SparkSqlSource:
        return SparkSqlSource(spark, {"sales": spark.createDataFrame(rows, schema)})

    def loaded() -> list[tuple]:
        rows = read_committed(spark, log, "sales", spark.createDataFrame([], schema).schema, with_caught_up=True)
        return sorted(map(tuple, rows.collect()))

    log, target = f"{scratch_dir}/log", f"{scratch_dir}/data"
    first, late, again = [(1, 10, "a"), (2, 20, None)], [(3, 15, "late"), (1, 10, "a")], [(2, 20, "b"), (4, 30, "d")]
    run_append_load(spark, source(first), "sales", "at", "sales", log, target)
    run_append_load(spark, source(first + late), "sales", "at", "sales", log, target)
    assert loaded() == [(1, 10, "a", False), (2, 20, None, False)]

    def catch_up(rows: list[tuple], rewind_to: int | None = None) -> None:
        incremental.run_catch_up(spark, source(rows), "sales", "at", ["id"], "sales", log, target, rewind_to)

    with monkeypatch.context() as stopped:  # its data is written, but not its commit
        stopped.setattr(incremental, "commit_run", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            catch_up(first[:1] + late + again[:1])
    assert len(loaded()) == 2
    merged = [(1, 10, "a", False), (2, 20, "b", False), (3, 15, "late", True)]
    for _ in range(2):
        catch_up(first[:1] + late + again[:1])
        assert loaded() == merged
    run_append_load(spark, source(first[:1] + late + again), "sales", "at", "sales", log, target)
    assert loaded() == [*merged, (4, 30, "d", False)]
    catch_up([(5, 25, "e"), (4, 30, "dd"), (6, 5, "too old")], rewind_to=20)
    assert loaded() == [*merged, (4, 30, "dd", False), (5, 25, "e", True)]


def test_catch_up_keeps_rows_the_source_has_lost(spark, scratch_dir):
    schema = "id long, at long, city string"
    log, target = f"{scratch_dir}/log", f"{scratch_dir}/data"
    lost, still_there = [(None, 10, "no id"), (1, 20, "a"), (1, 20, "a")], [(2, 30, None), (2, 30, None)]
    source = SparkSqlSource(spark, {"sales": spark.createDataFrame(lost + still_there, schema)})
    run_append_load(spark, source, "sales", "at", "sales", log, target)
    source = SparkSqlSource(spark, {"sales": spark.createDataFrame([*still_there, (3, 5, "late"), (3, 5, "late")], schema)})
    plan = incremental.run_catch_up(spark, source, "sales", "at", ["id"], "sales", log, target)
    rows = read_committed(spark, log, "sales", spark.createDataFrame([], schema).schema, with_caught_up=True)
    expected = {(None, 10, "no id", False), (1, 20, "a", False), (2, 30, None, False), (3, 5, "late", True)}
    assert rows.count() == 4 and set(map(tuple, rows.collect())) == expected
    assert {e["rows"] for e in StateTable(spark, log).entries("sales") if e["run"] == plan.run} == {None, 4}
