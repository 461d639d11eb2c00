"""Streaming upsert of customer change rows into the customer snapshot.

The snapshot is a starting version plus a change log. Each micro-batch is reduced
to its greatest ``(upddt, change_id)`` row per customer and written to the log under
its own ``batch_id`` partition (dynamic overwrite, so a replayed batch rewrites only
its own partition). The current snapshot is, per custid, the row with the greatest
``(upddt, change_id)`` over the starting rows (change 0) and the log: a maximum, so
neither replays nor micro-batch boundaries change it.

A micro-batch costs in proportion to its own size, not to the snapshot's; reading
the snapshot is one aggregation that reduces each key on the map side. ``compact``
folds the log into a new starting version when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.ranking import latest_per_key
from tidewater.sinks.layout import publish_version, read_current
from tidewater.sources.lake import read_if_written

SNAPSHOT_KEY = ["custid"]
SNAPSHOT_ORDER = ["upddt", "change_id"]


def _paths(root: str) -> tuple[str, str]:
    return f"{root}/base", f"{root}/log"


def start_snapshot(base: DataFrame, root: str) -> str:
    """Publish the starting snapshot; its rows count as change 0."""
    return publish_version(base.withColumn("change_id", F.lit(0).cast("bigint")), _paths(root)[0])


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Per custid, the row with the greatest (upddt, change_id) among snapshot and changes."""
    cols = current.columns
    return latest_per_key(current.unionByName(changes.select(*cols)), SNAPSHOT_KEY, SNAPSHOT_ORDER)


def _log_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    reduced = latest_per_key(batch, SNAPSHOT_KEY, SNAPSHOT_ORDER)
    (
        reduced.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(_paths(root)[1])
    )


def start_snapshot_upsert(
    spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, schema: str, available_now: bool = True
) -> StreamingQuery:
    """Start the upsert stream over Parquet files of change rows landed under ``landing_dir``."""
    stream = spark.readStream.schema(schema).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: _log_batch(df, bid, root)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _log(spark: SparkSession, root: str, columns: list[str]) -> DataFrame | None:
    """The logged changes, or None before the first micro-batch."""
    return read_if_written(lambda: spark.read.parquet(_paths(root)[1]).select(*columns))


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot now: starting rows merged with every logged change."""
    base = read_current(spark, _paths(root)[0])
    log = _log(spark, root, base.columns)
    merged = base if log is None else merge_changes(base, log)
    return merged.drop("change_id")


def compact(spark: SparkSession, root: str) -> str:
    """Fold the logged changes into a new starting version.

    The log is kept: merging it again into the new version changes nothing, because
    the merge keeps the greatest row per key.
    """
    base = read_current(spark, _paths(root)[0])
    log = _log(spark, root, base.columns)
    if log is None:
        return _paths(root)[0]
    return publish_version(merge_changes(base, log), _paths(root)[0])
