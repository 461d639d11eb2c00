"""Raw text files as a line table ``(src_file, line_no, value)``.

Spark's text reader gives lines but no line numbers, and a large file is read as
several splits by different tasks. Line numbers are rebuilt without gathering a
file in one task:

1. Directly after the scan, each line gets the file, the split's start offset and a
   monotonically increasing id; the ids of one split are consecutive because one
   task reads a split front to back.
2. A table with one row per split holds its first id and its line count; a running
   sum over the splits of each file (in offset order) gives each split's first line
   number. That table is small (one row per split) and is broadcast.
3. ``line_no`` = split's first line number + (id - split's first id).

Lines are split at ``\\n`` only, so a carriage return stays part of its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: What a scan has to keep of each line's origin for ``number_lines``.
_ORIGIN = {"_path": "file_path", "_name": "file_name", "_block": "file_block_start", "_size": "file_size"}


def _origin() -> list[Column]:
    return [F.col(f"_metadata.{field}").alias(name) for name, field in _ORIGIN.items()]


def split_starts(scanned: DataFrame) -> DataFrame:
    """Per file split, the id and number of its first line, and whether its file began with a byte-order mark."""
    tagged = scanned.withColumn("_id", F.monotonically_increasing_id())
    blocks = tagged.groupBy("_path", "_block", "_size").agg(
        F.min("_id").alias("_first_id"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
    )
    per_file = Window.partitionBy("_path")
    before = per_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # The last line may lack its line feed.
    has_mark = (F.col("_size") - F.sum("_bytes").over(per_file)).isin(2, 3)
    return blocks.select(
        "_path", "_block", "_first_id", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).alias("_first_line"), has_mark.alias("_mark")
    )


def number_lines(
    scanned: DataFrame,
    name_only: bool = True,
    file_col: str = "src_file",
    restore_marks: bool = False,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Give scanned lines their file and 1-based line number, instead of the ``_ORIGIN`` columns.

    Spark's reader drops a byte-order mark at the start of a file. ``restore_marks`` puts it back:
    the file is then three bytes longer than its lines. Sizes of compressed files tell nothing
    about their lines, so it only suits uncompressed ones. A caller that reads the numbered lines
    several times can persist their ``split_starts`` and pass them, so lines are counted once.
    """
    extra = [c for c in scanned.columns if c != "value" and c not in _ORIGIN]
    tagged = scanned.withColumn("_id", F.monotonically_increasing_id())
    starts = split_starts(scanned) if starts is None else starts
    line_no = (F.col("_first_line") + F.col("_id") - F.col("_first_id")).cast("bigint")
    value = F.when(F.col("_mark") & (line_no == 1), F.concat(F.lit("\ufeff"), F.col("value"))).otherwise(F.col("value"))
    # One row per file split: bounded by the number of splits, not by the data.
    return tagged.join(F.broadcast(starts), ["_path", "_block"]).select(
        F.col("_name" if name_only else "_path").alias(file_col),
        line_no.alias("line_no"),
        value.alias("value") if restore_marks else F.col("value"),
        *extra,
    )


def read_lines(
    spark: SparkSession, paths: str | list[str], name_only: bool = True, file_col: str = "src_file", restore_marks: bool = False
) -> DataFrame:
    """Read text files into ``(src_file, line_no, value)`` with 1-based line numbers.

    ``file_col`` holds the file name (``name_only``) or its full path. Partition
    columns discovered from folder names (``key=value``) are kept. See ``number_lines``.
    """
    raw = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, list) else [paths])
    scanned = raw.select("*", *_origin())
    return number_lines(scanned, name_only, file_col, restore_marks)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of text files that land in ``folder``, with their origin and landing time.

    Number them in each micro-batch with ``number_lines``: a large file is read in pieces, whose
    order is only known there.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_ts")
    return reader.text(folder).select("value", landed, *_origin())
