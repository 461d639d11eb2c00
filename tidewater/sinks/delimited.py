"""Delimited text output and its exact read-back.

Two forms are offered, both with one line per row, so that large files are read by many tasks:

- Plain lines (``write_delimited``): any separators, no quoting. A text that contains a
  separator could not be read back, so such rows are reported as rejects.
- Quoted, comma-separated text (``write_csv``): any text at all.

NULL is written as ``\\N``. A backslash in a text is doubled, so a text ``\\N`` stays a text;
``write_csv`` also writes line breaks as ``\\n`` and ``\\r``. Values are otherwise written
exactly as they are: no padding or trimming, and decimals with their scale.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Stands for NULL in written text (the Hive convention).
NULL_TOKEN = r"\N"

SAVE_MODES = ("errorifexists", "overwrite", "append", "ignore")


def _is_string(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def escaped(text: Column, line_breaks: bool = False) -> Column:
    """Text with its backslashes doubled, and on request with line breaks as ``\\n`` and ``\\r``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    if line_breaks:
        text = F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return text


def unescaped(text: Column, line_breaks: bool = False) -> Column:
    """Undo ``escaped``."""

    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    # Every backslash starts a pair, so cutting at double ones leaves only those of line breaks.
    parts = F.split(text, r"\\\\", -1)
    whole = F.array_join(F.transform(parts, breaks) if line_breaks else parts, "\\")
    return F.when(text.contains("\\"), whole).otherwise(text)


def delimited_line(df: DataFrame, sep: str = ",") -> Column:
    """The line for each row: the columns' text joined by ``sep``."""
    texts = [escaped(F.col(name)) if _is_string(df, name) else F.col(name).cast("string") for name in df.columns]
    return F.concat_ws(sep, *[F.coalesce(text, F.lit(NULL_TOKEN)) for text in texts])


def contains_separator(df: DataFrame, separators: list[str]) -> Column:
    """True for rows with a text that contains one of the separators."""
    found = [F.coalesce(F.col(name).contains(s), F.lit(False)) for name in df.columns if _is_string(df, name) for s in separators]
    return reduce(lambda a, b: a | b, found, F.lit(False))


def write_lines(
    lines: DataFrame,
    path: str,
    mode: str = "errorifexists",
    line_sep: str = "\n",
    compression: str | None = None,
) -> None:
    """Write a one-column DataFrame of lines as text files."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    w = lines.write.mode(mode).option("lineSep", line_sep)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    line_sep: str = "\n",
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write rows as delimited text lines (see ``delimited_line``)."""
    write_lines(df.select(delimited_line(df, sep).alias("value")), path, mode, line_sep, compression)


def split_delimited_checked(df: DataFrame, sep: str, line_sep: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (writable, rejected) for plain delimited output."""
    if "\\" in sep + line_sep:
        raise ValueError("a backslash can't separate fields or lines: it marks NULL and escaped text")
    bad = contains_separator(df, [sep, line_sep])
    return df.where(~bad), df.where(bad)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",", line_sep: str = "\n") -> DataFrame:
    """Read delimited text written by ``write_delimited`` back into typed columns.

    Fields are split at every separator (no quoting) and cast to their types in ``schema``.
    Compressed files are decompressed by their extension.
    """
    lines = spark.read.option("lineSep", line_sep).text(path)
    parts = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        value = unescaped(raw) if isinstance(f.dataType, StringType) else raw.cast(f.dataType)
        cols.append(F.when(raw != NULL_TOKEN, value).alias(f.name))
    return lines.select(*cols)


def with_null_tokens(df: DataFrame, string_token: str, other_token: str) -> DataFrame:
    """All columns as text, NULL replaced by one token in text columns and another in the rest."""
    return df.select(
        *[
            F.coalesce(F.col(c).cast("string"), F.lit(string_token if _is_string(df, c) else other_token)).alias(c)
            for c in df.columns
        ]
    )


# NULL is written as the NULL token and the empty string as "", so both survive a
# round trip; padding is kept and timestamps keep their microseconds.
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None, sep: str = ","
) -> None:
    """Write rows as quoted, comma-separated text that ``read_csv`` reads back exactly."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    texts = {name: escaped(F.col(name), line_breaks=True) for name in df.columns if _is_string(df, name)}
    w = df.withColumns(texts).write.mode(mode).options(**{**_CSV_OPTIONS, "sep": sep})
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read text written by ``write_csv`` with the source schema."""
    rows = (
        spark.read.schema(schema)
        .options(**{**_CSV_OPTIONS, "sep": sep, "emptyValue": ""})
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return rows.withColumns({name: unescaped(F.col(name), line_breaks=True) for name in rows.columns if _is_string(rows, name)})
