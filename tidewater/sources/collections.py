"""Distributing a local collection as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def distribute_values(spark: SparkSession, values: Sequence[int], num_slices: int | None = None) -> DataFrame:
    """A one-column (``value bigint``) DataFrame of a literal list; an empty list gives no rows."""
    df = spark.createDataFrame([(int(v),) for v in values], "value bigint")
    return df.repartition(num_slices) if num_slices else df


def plus_ten(df: DataFrame) -> DataFrame:
    """Each value with ten added."""
    return df.select("value", (F.col("value") + 10).alias("plus_ten"))
