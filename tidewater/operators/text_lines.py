"""Operators over line datasets ``(file, line_no, line)``: search, counts, ranges, fields.

These are the usual command-line text tools restated as distributed operators: a
file's lines may sit in many partitions, and every per-file figure is an
aggregation by file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import field

# Whitespace that separates words: space, tab, line feed, carriage return,
# vertical tab and form feed.
_WORD = r"[^ \t\n\r\x0B\f]+"
# Characters that make up a word for whole-word matching.
_WORD_CHARS = "A-Za-z0-9_"


def search_condition(
    line: Column, pattern: str, ignore_case: bool = False, whole_word: bool = False, literal: bool = False
) -> Column:
    """True where the line matches ``pattern`` (a Java regular expression or a literal)."""
    p = re.escape(pattern) if literal else pattern
    if whole_word:
        p = f"(?<![{_WORD_CHARS}])(?:{p})(?![{_WORD_CHARS}])"
    if ignore_case:
        # Unicode-aware case folding, not only ASCII.
        p = "(?iu)" + p
    return line.rlike(p)


def search_lines(
    df: DataFrame,
    pattern: str,
    ignore_case: bool = False,
    whole_word: bool = False,
    invert: bool = False,
    line_col: str = "value",
) -> DataFrame:
    """Keep lines that match (or, with ``invert``, do not match) the pattern."""
    cond = search_condition(F.col(line_col), pattern, ignore_case, whole_word)
    return df.where(~cond if invert else cond)


def files_matching(
    df: DataFrame,
    pattern: str,
    ignore_case: bool = True,
    literal: bool = True,
    file_col: str = "src_file",
    line_col: str = "value",
) -> DataFrame:
    """Files with at least one matching line, their matching-line count, and whether
    some line does not match."""
    m = search_condition(F.col(line_col), pattern, ignore_case, literal=literal)
    return (
        df.groupBy(file_col)
        .agg(F.count_if(m).alias("matching_lines"), F.bool_or(~m).alias("has_nonmatching"))
        .where(F.col("matching_lines") > 0)
    )


def word_counts(df: DataFrame, file_col: str = "src_file", line_col: str = "value") -> DataFrame:
    """Lines, words and bytes per file; every line is taken to end in one newline byte."""
    v = F.col(line_col)
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.regexp_count(v, F.lit(_WORD))), F.lit(0)).cast("bigint").alias("words"),
        (F.coalesce(F.sum(F.octet_length(v)), F.lit(0)) + F.count(F.lit(1))).cast("bigint").alias("bytes"),
    )


def head_then_tail(
    df: DataFrame, head: int, tail: int, file_col: str = "src_file", line_no_col: str = "line_no"
) -> DataFrame:
    """Per file, the last ``tail`` of the first ``head`` lines (``head -h | tail -t``)."""
    counts = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    m = F.least(F.lit(head), F.col("_n"))
    lo = F.greatest(F.lit(1), m - tail + 1)
    return (
        df.where(F.col(line_no_col) <= head)
        .join(counts, file_col)
        .where(F.col(line_no_col).between(lo, m))
        .drop("_n")
    )


def last_lines(df: DataFrame, n: int, file_col: str = "src_file", line_no_col: str = "line_no") -> DataFrame:
    """Per file, the ``n`` lines with the highest numbers; a shorter file is kept whole.

    Spark applies the limit in every task before the shuffle, so a large file sends a few lines.
    """
    newest = Window.partitionBy(file_col).orderBy(F.col(line_no_col).desc())
    return df.withColumn("_from_end", F.row_number().over(newest)).where(F.col("_from_end") <= n).drop("_from_end")


def line_range(df: DataFrame, first: int, last: int, delete: bool = False, line_no_col: str = "line_no") -> DataFrame:
    """Keep (or with ``delete``, remove) lines ``first`` to ``last`` of every file."""
    cond = F.col(line_no_col).between(first, last)
    return df.where(~cond if delete else cond)


def extract_field(df: DataFrame, n: int, sep: str = ",", line_col: str = "value", out: str = "field") -> DataFrame:
    """Field ``n`` of every line, empty when the line has fewer fields."""
    return df.withColumn(out, field(F.col(line_col), n, sep))
