"""Snapshots in key ranges: merges rewrite what changed, and nothing else."""

from __future__ import annotations

import glob

from tidewater.sinks.key_ranges import merge_into_snapshot, read_snapshot, start_snapshot

SCHEMA = "id long, city string"


def test_a_merge_rewrites_only_the_ranges_with_changes(spark, scratch_dir):
    start_snapshot(spark.createDataFrame([(n, "old") for n in range(100)], SCHEMA), scratch_dir, "id", rows_per_range=10)

    def files() -> set[str]:
        return set(glob.glob(f"{scratch_dir}/version=*/key_range=*/part-*"))

    def merge(rows: list[tuple]) -> int:
        return merge_into_snapshot(spark.createDataFrame(rows, f"{SCHEMA}, change long"), scratch_dir, ["change"])

    before = files()
    assert len(before) == 10
    assert merge([(42, "second", 2), (42, "first", 1)]) == 1
    assert len(files() - before) == 1 and before <= files()
    assert merge([(-5, None, 1), (250, "new", 1)]) == 2
    assert merge([]) == 0
    want = {n: "old" for n in range(100)} | {42: "second", -5: None, 250: "new"}
    found = read_snapshot(spark, scratch_dir).collect()
    assert len(found) == len(want) and {r["id"]: r["city"] for r in found} == want


def test_a_snapshot_may_start_empty(spark, scratch_dir):
    start_snapshot(spark.createDataFrame([], SCHEMA), scratch_dir, "id")
    assert read_snapshot(spark, scratch_dir).isEmpty()
    merge_into_snapshot(spark.createDataFrame([(7, "a", 1)], f"{SCHEMA}, change long"), scratch_dir, ["change"])
    assert [tuple(r) for r in read_snapshot(spark, scratch_dir).collect()] == [(7, "a")]
