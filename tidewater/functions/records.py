"""Typed parsing of raw transaction lines.

A transaction line is ``tid,dt,cid,amt,cat,prod,city,state,transtype``: tid and cid
zero-padded integers, dt as ``MM-dd-yyyy``, amt a zero-padded decimal such as
``045.10`` and transtype ``cash`` or ``credit``. Files are dirty, so every rule is a
column expression and a line that breaks one becomes a reject with a reason instead
of failing the job. Everything stays inside Spark's generated code: no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_all

TXN_FIELDS = ["tid", "dt", "cid", "amt", "cat", "prod", "city", "state", "transtype"]
TXN_DATE_FORMAT = "MM-dd-yyyy"
TRANSTYPES = ["cash", "credit"]

_DIGITS_18 = r"^[0-9]{1,18}\z"
_DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
_AMOUNT_SHAPE = r"^[0-9]{1,8}(\.[0-9]{1,2})?\z"
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# The whole-line rule as one regular expression: nine comma-separated fields, each
# allowed leading and trailing characters U+0000 to U+0020. Possessive quantifiers
# keep matching linear in the line length.
_PAD = r"[\x00-\x20]*+"
_TEXT = r"[\x00-\x20]*+[^,\x00-\x20][^,]*+"
VALID_LINE_PATTERN = (
    "^"
    + ",".join(
        [
            _PAD + r"[0-9]{1,18}" + _PAD,
            _PAD + r"[0-9]{2}-[0-9]{2}-[0-9]{4}" + _PAD,
            _PAD + r"[0-9]{1,18}" + _PAD,
            _PAD + r"[0-9]{1,8}(?:\.[0-9]{1,2})?" + _PAD,
            _TEXT,
            _TEXT,
            _TEXT,
            _TEXT,
            _PAD + "(?:cash|credit)" + _PAD,
        ]
    )
    + r"\z"
)


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _CONTROL_EDGES, "")


def is_valid_line(value: Column) -> Column:
    """True for a valid record line: one pattern match plus a calendar check of the date."""
    day = _trim(F.split_part(value, F.lit(","), F.lit(2)))
    return value.rlike(VALID_LINE_PATTERN) & F.try_to_date(day, TXN_DATE_FORMAT).isNotNull()


def _reject_reason(value: Column) -> Column:
    """The first rule a line breaks (evaluated for rejects only)."""
    parts = split_all(value, ",")
    f = [_trim(F.get(parts, i)) for i in range(len(TXN_FIELDS))]
    tid, dt, cid, amt, cat, prod, city, state, transtype = f
    return (
        F.when(F.size(parts) != len(TXN_FIELDS), F.lit("field_count"))
        .when(~tid.rlike(_DIGITS_18), F.lit("bad_tid"))
        .when(~dt.rlike(_DATE_SHAPE) | F.try_to_date(dt, TXN_DATE_FORMAT).isNull(), F.lit("bad_date"))
        .when(~cid.rlike(_DIGITS_18), F.lit("bad_cid"))
        .when(~amt.rlike(_AMOUNT_SHAPE), F.lit("bad_amount"))
        .when((cat == "") | (prod == "") | (city == "") | (state == ""), F.lit("empty_text"))
        .otherwise(F.lit("bad_transtype"))
    )


def _typed(df: DataFrame, value_col: str) -> DataFrame:
    """Typed fields of lines: each line split once, each field trimmed once.

    The split array is its own projection (Spark keeps it apart rather than
    repeating the split per field), and the fields are trimmed with plain column
    expressions so the whole stage stays in generated code.
    """
    split = df.select("*", split_all(F.col(value_col), ",").alias("_p"))
    f = [_trim(F.get(F.col("_p"), i)) for i in range(len(TXN_FIELDS))]
    tid, dt, cid, amt, cat, prod, city, state, transtype = f
    return split.select(
        *df.columns,
        tid.try_cast("bigint").alias("tid"),
        F.try_to_date(dt, TXN_DATE_FORMAT).alias("dt"),
        cid.try_cast("bigint").alias("cid"),
        amt.try_cast("decimal(10,2)").alias("amt"),
        cat.alias("cat"),
        prod.alias("prod"),
        city.alias("city"),
        state.alias("state"),
        transtype.alias("transtype"),
    )


def parse_txn_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add typed transaction columns and a ``reject_reason`` to raw text lines.

    ``reject_reason`` is NULL for a valid record; the typed columns are only
    meaningful for valid records. All input columns are kept.

    Validity is one regular-expression match over the raw line, so a filter on it
    runs right after the scan; the line is then split and trimmed once, and the
    detailed reason is worked out only for lines that fail.
    """
    value = F.col(value_col)
    flagged = lines.select("*", is_valid_line(value).alias("_valid"))
    typed = _typed(flagged, value_col)
    return typed.select(
        *[c for c in typed.columns if c != "_valid"],
        F.when(F.col("_valid"), F.lit(None).cast("string")).otherwise(_reject_reason(value)).alias("reject_reason"),
    )


TXN_RECORD_COLUMNS = ["src_file", "line_no"] + TXN_FIELDS


def valid_txn_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The valid records of raw transaction lines, typed; repeated lines stay repeated.

    The validity filter sits directly on the scan; only valid lines are split.
    """
    kept = lines.where(is_valid_line(F.col(value_col)))
    return _typed(kept, value_col).select(*TXN_RECORD_COLUMNS)


# DuckDB SQL stating the same rule, used by tests to check the Spark parser.
VALID_TXN_RECORDS_SQL = r"""
SELECT src_file, line_no,
       CAST(f[1] AS BIGINT) AS tid,
       CAST(strptime(f[2], '%m-%d-%Y') AS DATE) AS dt,
       CAST(f[3] AS BIGINT) AS cid,
       CAST(f[4] AS DECIMAL(10,2)) AS amt,
       f[5] AS cat, f[6] AS prod, f[7] AS city, f[8] AS state, f[9] AS transtype
FROM (
  SELECT src_file, line_no,
         list_transform(string_split(value, ','),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM txn_lines
) s
WHERE len(f) = 9
  AND regexp_full_match(f[1], '[0-9]{1,18}')
  AND regexp_full_match(f[2], '[0-9]{2}-[0-9]{2}-[0-9]{4}')
  AND try_strptime(f[2], '%m-%d-%Y') IS NOT NULL
  AND regexp_full_match(f[3], '[0-9]{1,18}')
  AND regexp_full_match(f[4], '[0-9]{1,8}(\.[0-9]{1,2})?')
  AND f[5] <> '' AND f[6] <> '' AND f[7] <> '' AND f[8] <> ''
  AND f[9] IN ('cash', 'credit')
"""
