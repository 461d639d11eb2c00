"""Numbering, ranking, bucketing, deduplication and top-k.

Spark evaluates a window without ``PARTITION BY`` in a single task, and a window
partitioned by a hot key (one department holding a third of the staff) sorts that
whole group in one task. The functions here avoid both:

- ``global_positions`` numbers rows in a total order with a range partitioning
  (hot keys are split because the order includes a unique tie-breaker), a sort
  within each partition, a checkpoint that pins the result, and per-partition
  offsets computed from a table with one row per partition.
- Ranks come from positions: the rank of a key is the first position of that key;
  the dense rank is the position of the key among the distinct keys.
- Numbering within a group subtracts the group's first position.
- Deduplication keeps the greatest row per key with ``max_by``, which reduces each
  key's rows on the map side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import join_per_key
from tidewater.session import shared_dir

_POS = "_pos"


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def global_positions(
    df: DataFrame, order: list[Column], out: str = _POS, num_partitions: int | None = None
) -> DataFrame:
    """Add the 1-based position of every row in ``order``.

    ``order`` must be total (end with a unique tie-breaker) for the positions to be
    repeatable. Work is spread over ``num_partitions`` range partitions.
    """
    shared_dir(df.sparkSession)  # makes sure checkpoints have a home
    n = num_partitions or _default_partitions(df)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    with_ids = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    local = with_ids.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ).drop("_mid")
    pinned = local.checkpoint(eager=True)
    sizes = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.coalesce(
                F.sum("_size").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    # One row per range partition: a size bound known before the join.
    return (
        pinned.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        raise ValueError("keys must not be empty")
    r = right
    renamed = {k: f"_r_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    return left.join(r, cond, "inner").drop(*renamed.values())


def row_number_global(df: DataFrame, order: list[Column], out: str = "row_num") -> DataFrame:
    """Number all rows 1..n in a total order."""
    return global_positions(df, order, out).withColumn(out, F.col(out).cast("int"))


def rank_global(
    df: DataFrame, key_cols: list[str], order: list[Column], tiebreak: list[Column], out: str = "rank"
) -> DataFrame:
    """Rank with gaps over all rows: 1 plus the number of rows strictly before the key.

    ``order`` orders the rank keys; ``tiebreak`` makes the order total. Rows with
    equal keys (NULLs together) share the rank of the first of them.
    """
    pos = global_positions(df, order + tiebreak)
    first = pos.groupBy(*key_cols).agg(F.min(_POS).alias(out))
    return _null_safe_join(pos.drop(_POS), first, key_cols).withColumn(out, F.col(out).cast("int"))


def rank_in_groups(
    df: DataFrame,
    group_cols: list[str],
    key_cols: list[str],
    key_order: list[Column],
    tiebreak: list[Column],
    out: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Rank (or dense-rank) rows within groups by a key, without per-group sorting.

    Group and key NULLs each form one value. ``key_order`` gives the direction and
    NULL placement of the key columns.
    """
    group_order = [F.col(g).asc_nulls_first() for g in group_cols]
    if dense:
        keys = df.select(*group_cols, *key_cols).distinct()
        kpos = global_positions(keys, group_order + key_order)
        gfirst = kpos.groupBy(*group_cols).agg(F.min(_POS).alias("_gfirst"))
        ranked_keys = _null_safe_join(kpos, gfirst, group_cols).select(
            *group_cols, *key_cols, (F.col(_POS) - F.col("_gfirst") + 1).cast("int").alias(out)
        )
        return _null_safe_join(df, ranked_keys, group_cols + key_cols)
    pos = global_positions(df, group_order + key_order + tiebreak)
    kfirst = pos.groupBy(*group_cols, *key_cols).agg(F.min(_POS).alias("_kfirst"))
    gfirst = pos.groupBy(*group_cols).agg(F.min(_POS).alias("_gfirst"))
    key_ranks = _null_safe_join(kfirst, gfirst, group_cols).select(
        *group_cols, *key_cols, (F.col("_kfirst") - F.col("_gfirst") + 1).cast("int").alias(out)
    )
    return _null_safe_join(pos.drop(_POS), key_ranks, group_cols + key_cols)


def row_number_in_groups(
    df: DataFrame, group_cols: list[str], order: list[Column], out: str = "row_num", with_group_size: bool = False
) -> DataFrame:
    """Number rows 1, 2, ... within each group in a total order."""
    group_order = [F.col(g).asc_nulls_first() for g in group_cols]
    pos = global_positions(df, group_order + order)
    aggs = [F.min(_POS).alias("_gfirst")]
    if with_group_size:
        aggs.append(F.count(F.lit(1)).alias("_gsize"))
    gstats = pos.groupBy(*group_cols).agg(*aggs)
    joined = join_per_key(pos, gstats, group_cols)
    return joined.withColumn(out, (F.col(_POS) - F.col("_gfirst") + 1).cast("int")).drop(_POS, "_gfirst")


def ntile_in_groups(
    df: DataFrame, group_cols: list[str], order: list[Column], buckets: int, out: str = "tile"
) -> DataFrame:
    """Cut each group, in a total order, into ``buckets`` consecutive buckets.

    Bucket sizes differ by at most one and the larger buckets come first; a group
    smaller than ``buckets`` gets buckets 1..n.
    """
    numbered = row_number_in_groups(df, group_cols, order, "_rn", with_group_size=True)
    n = F.col("_gsize")
    q = F.floor(n / buckets).cast("bigint")
    r = (n % buckets).cast("bigint")
    rn = F.col("_rn")
    big = r * (q + 1)
    tile = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rn - big - 1) / q) + 1
    )
    return numbered.withColumn(out, tile.cast("int")).drop("_rn", "_gsize")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (compared left to right).

    Uses ``max_by`` so that each key's rows are reduced on the map side before the
    shuffle; a hot key costs no more than a cold one.
    """
    others = [c for c in df.columns]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in others])


def top_n(df: DataFrame, order: list[Column], n: int, pos: str = "pos") -> DataFrame:
    """Exactly the first ``n`` rows in a total order, numbered 1..n.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own first ``n``
    rows and only those meet in one task.
    """
    first = df.orderBy(*order).limit(n)
    return first.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_ranks(
    df: DataFrame, key: str, descending: bool, n: int, out: str = "rank"
) -> DataFrame:
    """Rows whose rank (with gaps, NULL keys last) is at most ``n``; ties at the limit kept.

    Only the first ``n`` distinct keys can have a rank up to ``n``. They are found
    from per-key counts (partial aggregation), ranked in one task of at most ``n``
    rows, and joined back with a broadcast of at most ``n`` rows.
    """
    k = F.col(key)
    key_order = k.desc_nulls_last() if descending else k.asc_nulls_last()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_cnt"))
    top_keys = counts.orderBy(key_order).limit(n)
    w = Window.orderBy(key_order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_keys.select(
        key, (F.coalesce(F.sum("_cnt").over(w), F.lit(0)) + 1).cast("int").alias(out)
    ).where(F.col(out) <= n)
    r = ranked.withColumnRenamed(key, "_rk")
    return df.join(F.broadcast(r), df[key].eqNullSafe(r["_rk"]), "inner").drop("_rk")
