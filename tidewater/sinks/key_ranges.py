"""Snapshots stored in key ranges, so that a merge rewrites only the ranges that it changes.

A snapshot has one row per key. Its rows lie in folders by key range, and a log names the folder
that holds each range now. A merge reads the ranges that its rows fall into, writes these to new
folders and then adds one log entry for all of them. Readers see the snapshot before or after the
merge, and no folder that is being read is ever written to.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sinks.layout import new_load_id, rebalanced
from tidewater.sources.incremental import merge_by_key
from tidewater.sources.lake import read_if_written

_LOG, _DEFINITION = "_ranges", "_definition"
_ENTRY = "version string, key_range bigint, path string"


class Definition(NamedTuple):
    """What stays the same for all versions of a snapshot."""

    key: str
    width: int
    schema: str


#: Rows of a range when the snapshot starts. Ranges are as wide as that takes on average.
ROWS_PER_RANGE = 1_000_000


def _range_of(key: str, width: int) -> Column:
    return F.coalesce(F.expr(f"`{key}` div {width}L"), F.lit(0).cast("bigint"))


def _definition(spark: SparkSession, root: str) -> Definition:
    schema = "key string, width bigint, schema string"
    found = read_if_written(lambda: spark.read.schema(schema).option("mode", "FAILFAST").json(f"{root}/{_DEFINITION}"))
    if found is None:
        raise FileNotFoundError(f"no snapshot was started at {root}")
    return Definition(*found.first())


def _write_ranges(rows: DataFrame, root: str, known: Definition) -> None:
    spark, version = rows.sparkSession, new_load_id()
    folder = f"{root}/version={version}"
    placed = rows.withColumn("key_range", _range_of(known.key, known.width))
    rebalanced(placed, ["key_range"]).write.partitionBy("key_range").parquet(folder)
    ranges = spark.read.schema("key_range bigint").parquet(folder).distinct()
    path = F.concat(F.lit(f"{folder}/key_range="), F.col("key_range").cast("string"))
    entries = ranges.select(F.lit(version).alias("version"), "key_range", path.alias("path"))
    entries.coalesce(1).write.mode("append").json(f"{root}/{_LOG}")


def start_snapshot(rows: DataFrame, root: str, key: str, rows_per_range: int = ROWS_PER_RANGE) -> None:
    """Store the first version of a snapshot; ``key`` is an integer column without repeated values."""
    spark = rows.sparkSession
    low, high, count = rows.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    width = max(1, -(-(high - low + 1) * rows_per_range // count)) if low is not None else rows_per_range
    known = Definition(key, width, rows.schema.json())
    _write_ranges(rows, root, known)
    spark.createDataFrame([known]).coalesce(1).write.json(f"{root}/{_DEFINITION}")


def read_snapshot(spark: SparkSession, root: str, ranges: list[int] | None = None) -> DataFrame:
    """The snapshot's current rows, or those of some ranges."""
    schema = StructType.fromJson(json.loads(_definition(spark, root).schema))
    log = spark.read.schema(_ENTRY).option("mode", "FAILFAST").json(f"{root}/{_LOG}")
    latest = log.groupBy("key_range").agg(F.max_by("path", "version").alias("path"))
    # One path for each range, about ROWS_PER_RANGE rows.
    wanted = latest if ranges is None else latest.where(F.col("key_range").isin(ranges))
    paths = [row["path"] for row in wanted.orderBy("key_range").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_into_snapshot(delta: DataFrame, root: str, order: list[str]) -> int:
    """Upsert rows into the snapshot and return how many ranges were rewritten.

    Per key, the row with the greatest ``order`` replaces the stored one as a whole. ``delta`` is
    read twice, so pass a written table or a plain scan.
    """
    spark = delta.sparkSession
    known = _definition(spark, root)
    touched = [row[0] for row in delta.select(_range_of(known.key, known.width)).distinct().collect()]
    if touched:
        _write_ranges(merge_by_key(read_snapshot(spark, root, touched), delta, [known.key], order), root, known)
    return len(touched)
