"""Joins and lookups.

All joins are equi-joins. Spark picks broadcast or sort-merge join from size
statistics and adaptive execution revises the choice at run time from the real
shuffle sizes. Where rows meet figures of their own group, one group may hold a third
of all rows: ``join_per_key`` finds such keys and splits them itself.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ON_MISSING = ("error", "null", "drop")

#: Rows of one key that stay together in a join, as a share of all rows. Larger keys are split.
SHARE_PER_TASK = 0.001


def join_per_key(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of rows to a table with one row per key, where NULL keys match each other.

    A key with more than ``SHARE_PER_TASK`` of all rows is dealt into shares by a hash of the whole
    row, and its table row is repeated for each share. At most 1,000 keys are that large, and they
    have at most 2,000 shares, so the table hardly grows. ``rows`` is read three times; rows that are
    equal in every column stay together.
    """
    limit = max(1, int(rows.count() * SHARE_PER_TASK))
    counts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("_shares"))
    named = [F.col(key).alias(f"_key{n}") for n, key in enumerate(keys)]
    large = rows.sparkSession.createDataFrame(
        counts.where("_shares > 1").select(*named, "_shares").collect(), counts.select(*named, "_shares").schema
    )

    def with_shares(side: DataFrame) -> DataFrame:
        same = reduce(and_, [side[key].eqNullSafe(large[f"_key{n}"]) for n, key in enumerate(keys)])
        return side.join(F.broadcast(large), same, "left").withColumn("_shares", F.coalesce("_shares", F.lit(1))).drop(*large.columns[:-1])

    dealt = with_shares(rows).withColumn("_share", F.pmod(F.xxhash64(*rows.columns), F.col("_shares").cast("bigint"))).drop("_shares")
    repeated = with_shares(table).select(
        *[F.col(c).alias(f"_table_{c}") if c in keys else F.col(c) for c in table.columns],
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_shares").cast("bigint") - 1)).alias("_table_share"),
    )
    same = reduce(and_, [dealt[key].eqNullSafe(repeated[f"_table_{key}"]) for key in keys])
    joined = dealt.join(repeated, same & (dealt["_share"] == repeated["_table_share"]))
    return joined.drop("_share", "_table_share", *[f"_table_{key}" for key in keys])


def lookup_literal_map(
    df: DataFrame, key: str, mapping: Mapping[str, float | int], out: str, on_missing: str = "error"
) -> DataFrame:
    """Add ``out`` = ``mapping[key]``, from a literal map compiled into the plan.

    ``on_missing``: ``error`` fails the job on a key that the map lacks, ``null``
    gives NULL and ``drop`` removes the row.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    looked = F.element_at(m, F.col(key)) if mapping else F.lit(None)
    present = F.col(key).isin(list(mapping.keys())) if mapping else F.lit(False)
    if on_missing == "error":
        looked = F.when(present, looked).otherwise(
            F.raise_error(F.concat(F.lit("lookup key missing from map: "), F.coalesce(F.col(key).cast("string"), F.lit("NULL"))))
        )
    out_df = df.withColumn(out, looked)
    if on_missing == "drop":
        out_df = out_df.where(present)
    return out_df


def lookup_dimension(
    facts: DataFrame,
    fact_key: str,
    dimension: DataFrame,
    dim_key: str,
    value_cols: list[str],
    on_missing: str = "null",
) -> DataFrame:
    """Enrich facts with columns of a dimension that has one row per key.

    The dimension must already be unique per key (see ``latest_per_key``), so the
    join cannot multiply fact rows. Spark broadcasts it when its size in bytes allows.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    dim = dimension.select(F.col(dim_key).alias("_dim_key"), *value_cols, F.lit(True).alias("_found"))
    joined = facts.join(dim, facts[fact_key] == dim["_dim_key"], "left").drop("_dim_key")
    if on_missing == "error":
        # A filter is always evaluated, unlike a column that a later projection drops.
        joined = joined.where(
            F.when(F.col("_found").isNull(), F.raise_error(
                F.concat(F.lit("no dimension row for key "), F.coalesce(F.col(fact_key).cast("string"), F.lit("NULL")))
            )).otherwise(F.lit(True))
        )
    elif on_missing == "drop":
        joined = joined.where(F.col("_found"))
    return joined.drop("_found")


def not_in(df: DataFrame, column: str, subquery: DataFrame, sub_column: str) -> DataFrame:
    """Rows where ``column NOT IN (subquery)`` is true under SQL rules.

    An empty subquery keeps every row, NULL keys included; a subquery holding NULL
    keeps none; otherwise NULL keys drop out and the rest is a left anti join. Only
    two counts reach the driver; the anti join itself is an ordinary distributed
    join (Spark's null-aware anti join would broadcast the subquery whatever its size).
    """
    stats = subquery.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(sub_column).isNull()).alias("nulls")
    ).first()
    if stats["n"] == 0:
        return df
    if stats["nulls"] > 0:
        return df.where(F.lit(False))
    keys = subquery.select(F.col(sub_column).alias("_sub_key")).distinct()
    return (
        df.where(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_sub_key"), "left_anti")
    )


def outer_join_small_dimension(
    dim: DataFrame,
    facts: DataFrame,
    dim_key: str,
    fact_key: str,
    how: str,
) -> DataFrame:
    """``dim [how] JOIN facts`` on equal keys, shaped for a small dimension and skewed facts.

    ``how`` is ``inner``, ``left`` (every dimension row), ``right`` (every fact row) or
    ``full``. A sort-merge outer join would send all facts of a hot key to one
    task. Here the facts are the outer side, so Spark can broadcast a small dimension
    to them or split a hot key, and dimension rows without facts are found against the
    facts' distinct keys, which are aggregated partially before any shuffle.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError("how must be inner, left, right or full")
    d = dim.alias("_d")
    f = facts.alias("_f")
    cond = F.col(f"_d.{dim_key}") == F.col(f"_f.{fact_key}")
    fact_side = "left" if how in ("right", "full") else "inner"
    joined = f.join(d, cond, fact_side)
    out = joined.select(*[F.col(f"_d.{c}").alias(c) for c in dim.columns], *[F.col(f"_f.{c}").alias(c) for c in facts.columns])
    if how in ("left", "full"):
        keys = facts.select(F.col(fact_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        lonely = dim.join(keys, dim[dim_key] == keys["_k"], "left_anti").select(
            *dim.columns, *[F.lit(None).cast(t).alias(c) for c, t in facts.dtypes]
        )
        out = out.unionByName(lonely)
    return out


def join_as_of(events: DataFrame, versions: DataFrame, key: str, time: str, since: str) -> DataFrame:
    """Add to every event the columns of its key's latest version at or before its time, else NULL.

    ``versions`` has one row per key and ``since``. Events meet versions day by day, so a key with
    very many events is spread over as many tasks as it has days; what a day starts with is carried
    over from the days before in a table of one row per key and day.
    """
    added = [c for c in versions.columns if c != key]
    version = F.struct(since, *[c for c in added if c != since])
    kind = versions.select(version.alias("v")).schema["v"].dataType
    event = F.struct(*events.columns)
    starts = versions.select(key, F.col(since).alias("_at"), version.alias("_version"))
    rows = events.select(key, F.col(time).alias("_at"), event.alias("_event"))
    both = starts.unionByName(rows, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))

    days = (
        starts.select(key, F.to_date("_at").alias("_day"), "_version")
        .unionByName(events.select(key, F.to_date(time).alias("_day"), F.lit(None).cast(kind).alias("_version")))
        .groupBy(key, "_day")
        .agg(F.max("_version").alias("_version"))
    )
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        F.col(key).alias("_key"), F.col("_day").alias("_on"), F.last("_version", ignorenulls=True).over(earlier).alias("_carried")
    )

    # A version that starts at an event's very time holds for it, so versions come first.
    so_far = Window.partitionBy(key, "_day").orderBy("_at", F.col("_event").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_same_day", F.last("_version", ignorenulls=True).over(so_far)).where(F.col("_event").isNotNull())
    return (
        found.join(carried, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on")), "left")
        .withColumn("_valid", F.coalesce("_same_day", "_carried"))
        .select("_event.*", *[F.col(f"_valid.{c}").alias(c) for c in added])
    )
