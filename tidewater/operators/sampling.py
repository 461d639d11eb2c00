"""Seeded sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ranking import row_number_in_groups


def md5_draw(seed: int | str, i: Column) -> Column:
    """The integer value of the first 15 hex digits of md5('<seed>:<i>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), i.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def sample_with_replacement(
    df: DataFrame, group: str, order: list[Column], n: int, seed: int | str, draw_col: str = "draw"
) -> DataFrame:
    """Draw exactly ``n`` rows with replacement; draw ``i`` takes row ``md5_draw(seed, i) mod c``.

    Rows are numbered 0..c-1 by ``group`` (such as the file) and then in ``order``, which must be
    total within a group. Only the groups' sizes are counted over all rows; the at most ``n`` groups
    that a draw falls into are then read and numbered.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    c = df.count()
    if c == 0 or n <= 0:
        return df.where(F.lit(False)).withColumn(draw_col, F.lit(None).cast("int"))
    earlier = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_at"), F.struct(F.col(group).alias("name")).alias("_group"))
    draws = df.sparkSession.range(n).select(
        F.pmod(md5_draw(seed, F.col("id")), F.lit(c)).alias("_at"), F.col("id").cast("int").alias(draw_col)
    )
    # One row per group and draw: each draw belongs to the last group that starts at or before it.
    so_far = Window.orderBy("_at", F.col(draw_col).isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.last(F.when(F.col("_group").isNotNull(), F.col("_at")), ignorenulls=True).over(so_far)
    wanted = (
        starts.unionByName(draws, allowMissingColumns=True)
        .select(draw_col, F.last("_group", ignorenulls=True).over(so_far)["name"].alias("_in"), (F.col("_at") - start + 1).alias("_want"))
        .where(F.col(draw_col).isNotNull())
    )
    drawn_from = df.join(F.broadcast(wanted.select("_in").distinct()), F.col(group).eqNullSafe(F.col("_in")), "left_semi")
    numbered = row_number_in_groups(drawn_from, [group], order, "_number")
    # The draws table has exactly n rows, so broadcasting it is bounded by n.
    return numbered.join(
        F.broadcast(wanted), F.col(group).eqNullSafe(F.col("_in")) & (F.col("_number") == F.col("_want"))
    ).drop("_in", "_want", "_number")
