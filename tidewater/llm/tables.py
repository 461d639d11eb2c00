"""What several corpus steps share: stored tables, words, joins with hot keys, and ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_run_dir

#: Words are separated by ASCII white space (space, tab, line feed, vertical tab, form feed, return).
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"

#: A key is hot when it holds more than this share of all rows, so there are at most 1,000 of them.
HOT_SHARE = 0.001


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and return it as read back.

    Later jobs and retried tasks read the files instead of computing the rows again, and Spark
    knows the table's true size when it chooses a join.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The text's words as an array; a null or blank text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def look_up(rows: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Left join of ``rows`` to a table that has one row per key, safe for hot keys.

    Rows whose key holds more than ``HOT_SHARE`` of all rows never meet in one task: at most
    1,000 such keys exist, and their table rows are broadcast. The rest is an ordinary join.
    ``rows`` is read three times, so pass a stored table.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.count()
    hot = counts.where((F.col("_n") > HOT_SHARE * total) & F.col(key).isNotNull()).select(F.col(key).alias("_hot"))
    hot_rows = table.join(F.broadcast(hot), table[table_key] == F.col("_hot"), "right").drop(table_key)
    hot_joined = rows.join(F.broadcast(hot_rows), rows[key] == F.col("_hot"), "inner").drop("_hot")
    cold = rows.join(F.broadcast(hot), rows[key] == F.col("_hot"), "left_anti")
    return cold.join(table, cold[key] == table[table_key], "left").drop(table_key).unionByName(hot_joined)


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
