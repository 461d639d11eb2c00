"""Row filters and predicates.

Each function returns a filtered DataFrame built from native column expressions, so
Catalyst can push comparisons into the scan and fold constants. Three of the negated
text filters look alike but search different things (the raw line, any whole field,
one field); they are kept apart on purpose.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_all, split_dropping_trailing_empty


def equals_all(df: DataFrame, **values) -> DataFrame:
    """Keep rows where every named column equals its value (AND of equalities)."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def contains_or_prefix(
    df: DataFrame, contains_col: str, word: str, prefix_col: str, prefix: str
) -> DataFrame:
    """Ignoring case, ``contains_col`` contains ``word`` or ``prefix_col`` starts with ``prefix``."""
    return df.where(contains_or_prefix_condition(contains_col, word, prefix_col, prefix))


def contains_or_prefix_condition(contains_col: str, word: str, prefix_col: str, prefix: str) -> Column:
    return F.upper(F.col(contains_col)).contains(word.upper()) | F.upper(
        F.col(prefix_col)
    ).startswith(prefix.upper())


def line_lacks(df: DataFrame, substring: str, line_col: str = "value") -> DataFrame:
    """Drop rows whose whole line contains ``substring`` (case-sensitive)."""
    return df.where(~F.col(line_col).contains(substring))


def no_field_equals(df: DataFrame, value: str, line_col: str = "value", sep: str = ",") -> DataFrame:
    """Drop rows in which any whole field equals ``value`` exactly (no trimming)."""
    return df.where(~F.array_contains(split_all(F.col(line_col), sep), value))


def field_lacks(
    df: DataFrame, field_no: int, substring: str, line_col: str = "value", sep: str = ","
) -> DataFrame:
    """Keep rows that have field ``field_no`` and whose field does not contain ``substring``."""
    parts = split_all(F.col(line_col), sep)
    f = F.get(parts, field_no - 1)
    return df.where((F.size(parts) >= field_no) & ~f.contains(substring))


def field_not_equal(
    df: DataFrame, field_no: int, value: str, line_col: str = "value", sep: str = ","
) -> DataFrame:
    """Keep rows that have field ``field_no`` and whose field is not exactly ``value``."""
    parts = split_all(F.col(line_col), sep)
    f = F.get(parts, field_no - 1)
    return df.where((F.size(parts) >= field_no) & (f != F.lit(value)))


def equals_or_greater(df: DataFrame, eq_col: str, eq_value, gt_col: str, gt_value) -> DataFrame:
    """``eq_col = eq_value OR gt_col > gt_value``; a row where neither is true is dropped."""
    return df.where((F.col(eq_col) == F.lit(eq_value)) | (F.col(gt_col) > F.lit(gt_value)))


def in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Membership of a literal list; NULL never matches."""
    return df.where(F.col(column).isin(list(values)))


def field_count_is(df: DataFrame, n: int, line_col: str = "value", sep: str = ",") -> DataFrame:
    """Keep lines with exactly ``n`` fields, trailing empty fields not counted."""
    return df.where(F.size(split_dropping_trailing_empty(F.col(line_col), sep)) == n)
