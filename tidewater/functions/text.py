"""Column helpers for delimited text: trimming, splitting and field access."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a JVM String.trim() removes from both ends.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020 (spaces, tabs, CR, ...).

    Spark's ``trim`` removes spaces only, so tabs would survive it.
    """
    return F.regexp_replace(col_of(c), _CONTROL_EDGES, "")


def split_all(c: Column | str, sep: str = ",") -> Column:
    """Split at every occurrence of a literal separator, keeping empty fields."""
    return F.split(col_of(c), re.escape(sep), -1)


def split_dropping_trailing_empty(c: Column | str, sep: str = ",") -> Column:
    """Split like JVM ``String.split``: trailing empty fields are dropped.

    ``'a,b,c,d,'`` has 4 fields; an empty or all-separator line has none.
    """
    stripped = F.regexp_replace(col_of(c), "(" + re.escape(sep) + r")+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep), -1)
    )


def field(c: Column | str, n: int, sep: str = ",") -> Column:
    """Field ``n`` (1-based) of a delimited value; the empty string when missing.

    Unlike ``awk``, separators are literal and consecutive separators give empty
    fields.
    """
    return F.split_part(col_of(c), F.lit(sep), F.lit(n))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _day_key(d: Column) -> Column:
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), _two(F.month(d)), _two(F.dayofmonth(d)))


def batch_hour_key(ts: Column | str) -> Column:
    """The batch key ``yyyyMMddHH`` of a local timestamp, on a 24-hour clock.

    Built from the calendar fields, so no session time zone (or daylight-saving
    gap) changes it, as formatting through a zoned timestamp would.
    """
    t = col_of(ts)
    return F.concat(_day_key(t), _two(F.hour(t)))


def date_hour_key(day: Column | str, hour: Column | str) -> Column:
    """The batch key ``yyyyMMddHH`` from a date column and an hour-of-day column."""
    return F.concat(_day_key(col_of(day)), _two(col_of(hour)))
