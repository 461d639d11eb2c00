"""Aggregations.

Every report is one ``agg`` over one scan, so Spark computes all statistics in a
single partial (map-side) and final aggregation instead of one job per statistic.
Money is decimal, so totals do not depend on how the input is partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sales_summary(df: DataFrame, amount: str = "amt") -> DataFrame:
    """Count, exact total, minimum, maximum and mean of an amount column.

    The mean is the exact total converted to double divided by the count. Empty
    input gives count 0 and NULL elsewhere.
    """
    a = F.col(amount)
    total = F.sum(a)
    return df.agg(
        F.count(F.lit(1)).alias("txn_count"),
        total.cast("decimal(20,2)").alias("total_amt"),
        F.min(a).alias("min_amt"),
        F.max(a).alias("max_amt"),
        (total.cast("double") / F.count(F.lit(1))).alias("avg_amt"),
    )


def min_max_sum(
    df: DataFrame,
    amount: str = "amt",
    empty_min: Decimal | float = Decimal("0.00"),
    empty_max: Decimal | float = Decimal("1.00"),
    empty_sum: Decimal | float = Decimal("0.00"),
) -> DataFrame:
    """Minimum, maximum and sum, with fixed defaults when there is no input row."""
    a = F.col(amount)
    return df.agg(
        F.coalesce(F.min(a), F.lit(empty_min).cast("decimal(10,2)")).cast("decimal(10,2)").alias("min_amt"),
        F.coalesce(F.max(a), F.lit(empty_max).cast("decimal(10,2)")).cast("decimal(10,2)").alias("max_amt"),
        F.coalesce(F.sum(a), F.lit(empty_sum).cast("decimal(20,2)")).cast("decimal(20,2)").alias("sum_amt"),
    )


def threshold_sums(df: DataFrame, thresholds: list[float], amount: str = "amt") -> DataFrame:
    """For each threshold t, the sum of amounts strictly above t (0 when none).

    Column names are ``sum_over_<t>``.
    """
    a = F.col(amount)
    cols = []
    for t in thresholds:
        label = str(int(t)) if float(t).is_integer() else str(t).replace(".", "_")
        cols.append(
            F.coalesce(F.sum(F.when(a > F.lit(t), a)), F.lit(0).cast("decimal(20,2)"))
            .cast("decimal(20,2)")
            .alias(f"sum_over_{label}")
        )
    return df.agg(*cols)


def count_by_dimensions(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Row counts per value of each dimension, stacked: ``dimension, value, n``.

    One scan feeds every dimension: the rows are expanded into one (dimension, value)
    pair per dimension and counted in a single aggregation.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    )
    return (
        df.select(pairs.alias("p"))
        .groupBy(F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sum_by_key(df: DataFrame, keys: list[str], amount: str, out: str = "total_amt") -> DataFrame:
    """Exact sum per key; NULL amounts are ignored and an all-NULL group sums to NULL."""
    return df.groupBy(*keys).agg(F.sum(amount).cast("decimal(20,2)").alias(out))


def extreme_by_key(df: DataFrame, keys: list[str], amount: str, fn: str = "max", out: str | None = None) -> DataFrame:
    """Largest (``fn='max'``) or smallest (``fn='min'``) value per key."""
    agg = F.max if fn == "max" else F.min
    return df.groupBy(*keys).agg(agg(amount).alias(out or f"{fn}_{amount}"))


def count_and_distinct(df: DataFrame) -> DataFrame:
    """Number of rows and number of distinct rows, in one row.

    One aggregation counts copies per distinct tuple (partially on the map side);
    a second, global one adds the copies and counts the tuples.
    """
    per_tuple = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_tuple.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("projected_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
