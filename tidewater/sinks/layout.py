"""Dataset layout on write: hourly partitions, file counts, and table versions."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.session import new_run_dir
from tidewater.sources.lake import read_if_written


def write_hourly_partitions(df: DataFrame, path: str, partition_cols: list[str] | None = None, fmt: str = "parquet") -> None:
    """Publish rows under ``<col>=<value>`` partition folders.

    Dynamic partition overwrite replaces only the partitions present in ``df``, so
    a rerun of some hours leaves every other hour untouched.
    """
    cols = partition_cols or ["datadt"]
    (
        rebalanced(df, cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def empty_missing_hours(df: DataFrame, path: str, hours: list[str], column: str = "datadt") -> None:
    """Replace the folders of the given hours that ``df`` has no rows for by empty ones.

    Dynamic overwrite leaves such hours as they were; a rerun of an hour whose rows are gone
    must not leave the old ones published.
    """
    present = {row[0] for row in df.select(column).where(df[column].isin(hours)).distinct().collect()}
    for hour in sorted(set(hours) - present):
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={hour}")


def rebalanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes a file into every partition it holds rows of. The
    rebalance hint shuffles by the partition columns and lets adaptive execution
    split a very large partition over several tasks and merge small ones.
    """
    return df.hint("rebalance", *partition_cols)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned dataset with a declared schema, partition columns included.

    Declaring the schema keeps a partition value such as ``2024030107`` as text
    instead of letting discovery infer an integer.
    """
    return spark.read.schema(schema).format(fmt).load(path)


def with_string_partition(schema: StructType, name: str) -> StructType:
    return StructType([f for f in schema.fields if f.name != name] + [StructField(name, StringType())])


def files_for_row_count(rows: int) -> int:
    """File count tier: at most 2 files up to 10,000 rows, 3 below 50,000, else 6."""
    if rows <= 10_000:
        return 2
    if rows < 50_000:
        return 3
    return 6


def write_sized_by_count(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> int:
    """Write ``df`` into a file count chosen from its row count; returns the count.

    The rows are computed once, by as many tasks as the input has, and kept under the
    shared folder. Only then are they counted and dealt out to ``n`` files, so a small
    result doesn't squeeze the work behind it into a few tasks.
    """
    spark = df.sparkSession
    kept = new_run_dir(spark, "sized-by-count")
    df.write.parquet(kept)
    rows = spark.read.schema(df.schema).parquet(kept)
    n = files_for_row_count(rows.count())
    rows.repartition(n).write.mode(mode).format(fmt).save(path)
    return n


# Versioned tables: each version is its own folder; a small append-only log names the
# versions in commit order and the current one is the latest entry. A writer never
# overwrites the folder that readers (or its own plan) read.

_LOG = "_versions"


def _log_schema() -> StructType:
    return StructType(
        [StructField("version", StringType()), StructField("path", StringType()), StructField("committed_at", StringType())]
    )


def current_version_path(spark: SparkSession, table_root: str) -> str | None:
    """Path of the table's current version, or None before the first commit."""
    log = read_if_written(lambda: spark.read.schema(_log_schema()).option("mode", "FAILFAST").json(f"{table_root}/{_LOG}"))
    if log is None:
        return None
    row = log.orderBy(F.col("version").desc()).select("path").first()
    return row["path"] if row else None


def publish_version(
    df: DataFrame, table_root: str, fmt: str = "parquet", check: Callable[[DataFrame], None] | None = None
) -> str:
    """Write ``df`` as a new version of the table, then switch the table to it.

    ``check`` gets the written rows before the switch; when it raises, the table stays as it was.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_root}/version={version}"
    df.write.mode("errorifexists").format(fmt).save(path)
    if check:
        check(spark.read.schema(df.schema).format(fmt).load(path))
    entry = spark.createDataFrame([(version, path, time.strftime("%Y-%m-%dT%H:%M:%S"))], _log_schema())
    entry.coalesce(1).write.mode("append").json(f"{table_root}/{_LOG}")
    return path


# Load manifests: a load writes all its output under folders of its own (partition ``load``), which
# readers ignore until one entry in the manifest names the load. That entry switches everything the
# load wrote at once; a load that stops before it has changed nothing.

_LOADS = "_loads"
_LOAD_ENTRY = "load string, committed bigint"


def new_load_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_load(spark: SparkSession, root: str, load: str) -> None:
    """Make everything that a load wrote visible."""
    entry = spark.createDataFrame([(load, time.time_ns())], _LOAD_ENTRY)
    entry.coalesce(1).write.mode("append").json(f"{root}/{_LOADS}")


def committed_loads(spark: SparkSession, root: str) -> DataFrame:
    """The loads that count, with the time in nanoseconds at which each was committed first."""
    log = read_if_written(lambda: spark.read.schema(_LOAD_ENTRY).option("mode", "FAILFAST").json(f"{root}/{_LOADS}"))
    entries = spark.createDataFrame([], _LOAD_ENTRY) if log is None else log
    return entries.groupBy("load").agg(F.min("committed").alias("committed"))


def read_current(spark: SparkSession, table_root: str, fmt: str = "parquet") -> DataFrame:
    path = current_version_path(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"table at {table_root} has no committed version")
    return spark.read.format(fmt).load(path)
