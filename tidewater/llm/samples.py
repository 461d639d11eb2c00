"""Labelled documents for training: a bounded sample, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """Whether a row is kept away from training: one in five, by a checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_ids(labels: DataFrame, label: str, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Up to ``rows`` ids with their 0/1 label (``_label``), none of them held out, chosen by a hash."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    return known.groupBy(id_col).agg(F.max(label).cast("int").alias("_label")).orderBy(F.xxhash64(id_col), id_col).limit(rows)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = 8000, max_chars: int = 20_000, id_col: str = "doc_id"
) -> list[tuple[str, int]]:
    """Up to ``rows`` texts with their 0/1 label, none of them held out, in a repeatable order.

    The sample is bounded so that the driver can learn from it whatever the corpus holds; texts
    over ``max_chars`` characters only train nothing, they are scored like all others. Of rows that
    repeat an id, the text that sorts first counts.
    """
    chosen = labelled_ids(labels, label, rows, id_col)
    texts = docs.select(F.col(id_col), F.col("text").alias("_text")).where(F.length("_text") <= max_chars)
    known = texts.join(F.broadcast(chosen), id_col).groupBy(id_col).agg(F.min("_text").alias("_text"), F.max("_label").alias("_label"))
    return [(row["_text"], row["_label"]) for row in sorted(known.collect(), key=lambda row: row[id_col])]
