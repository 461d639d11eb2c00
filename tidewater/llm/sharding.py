"""Dealing rows out to shards by jump consistent hashing.

The shard of a key follows from the key and the number of shards alone. Adding a shard moves only
the rows that the new shard takes, about one in ``shards + 1``, and no table of a ring is kept. The
method walks through the shard counts at which the key would have moved; the steps grow, so a key
takes about ``ln(shards)`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.lake import read_table

#: The generator of the published method: state * multiplier + 1, modulo 2^64.
_MULTIPLIER = 2862933555777941757
_TWO_64 = 2**64

#: Rows of a shard are numbered in this many independent slices.
SLICES = 1024


def _exact(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(20,0)")


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a 64-bit key: the last jump of its walk below ``shards``.

    The state is an unsigned 64-bit number and is kept as a decimal, because a long overflows.
    """
    unsigned = key.cast("decimal(20,0)") + F.when(key < 0, _exact(_TWO_64)).otherwise(_exact(0))
    start = F.struct(
        unsigned.cast("decimal(20,0)").alias("state"), F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next")
    )

    def jump(walk: Column, _: Column) -> Column:
        state = ((walk["state"] * _exact(_MULTIPLIER) + 1) % _exact(_TWO_64)).cast("decimal(20,0)")
        draw = F.floor(state / _exact(2**33)).cast("double") + 1
        step = F.floor((walk["next"] + 1).cast("double") * (F.lit(float(2**31)) / draw)).cast("long")
        moved = F.struct(state.alias("state"), walk["next"].alias("shard"), step.alias("next"))
        return F.when(walk["next"] < shards, moved).otherwise(walk)

    # Every jump goes up by one at least, so `shards` jumps always reach the end.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda walk: walk["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``), ``grown_shard`` (with one more shard) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. A shard may be far larger than a task
    should sort, so its rows are numbered in slices by key, and each slice starts where the one
    before it ends; the table of starts has ``shards * SLICES`` rows. Rows with equal or null keys
    share a shard. Input columns with the names of the three new ones are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    hashed = F.xxhash64(F.col(key).cast("string"))
    kept = [c for c in rows.columns if c not in ("shard", "grown_shard", "slot", "_hash", "_slice", "_start")]

    def placed(columns: list[str]) -> DataFrame:
        return (
            rows.select(*columns, hashed.alias("_hash"))
            .withColumn("shard", jump_shard(F.col("_hash"), shards))
            .withColumn("_slice", F.pmod(F.shiftrightunsigned("_hash", 7), F.lit(SLICES)).cast("int"))
        )

    sizes = placed([]).groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_slice").orderBy("_hash")
    return (
        placed(kept)
        .withColumn("grown_shard", jump_shard(F.col("_hash"), shards + 1))
        .withColumn("slot", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "_slice"])
        .select(*kept, "shard", (F.col("_start") + F.col("slot")).alias("slot"), "grown_shard")
    )


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` column under ``shard=<n>`` folders, several files per large shard."""
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 40 shards, with the size and checksum of its text."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, "doc_id", 40)
