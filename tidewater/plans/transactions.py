"""Transaction-file jobs: parse raw ``txn_lines``, filter, summarise, subtract, enrich.

Raw transaction files arrive as lines ``(src_file, line_no, value)``. Every report
starts from the same parse (``tidewater.functions.records``) and is one Spark plan:
a scan, native expressions, and at most the shuffles its grouping needs. Each job
is a function of ``(spark, data_dir)`` plus keyword parameters, returning a
DataFrame. Jobs that write take a fresh folder under the session's shared folder.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the lake tables;
the tests compare the job with it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import (
    TXN_RECORD_COLUMNS,
    VALID_TXN_RECORDS_SQL,
    is_valid_line,
    parse_txn_lines as parse_lines,
    valid_txn_records,
)
from tidewater.functions.text import split_all, split_dropping_trailing_empty, strip_controls
from tidewater.operators import aggregates, filters, joins, sampling, sets, text_lines
from tidewater.operators.ranking import latest_per_key, top_n
from tidewater.session import new_run_dir
from tidewater.sinks.delimited import write_lines
from tidewater.sinks.layout import write_sized_by_count
from tidewater.sources.lake import read_table

#: Fee subtracted from a transaction amount, by payment type.
DEFAULT_FEES = {"credit": 2, "cash": 0}

# Words of the "exercise or jump" selection: category contains the first, product
# starts with the second, both ignoring case.
EXERCISE_WORD = "EXERCISE"
JUMP_PREFIX = "JUMP"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_lines")


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_txn_records(_lines(spark, data_dir))


def _exercise_or_jump(records: DataFrame) -> DataFrame:
    return filters.contains_or_prefix(records, "cat", EXERCISE_WORD, "prod", JUMP_PREFIX)


_VALID = f"WITH valid AS ({VALID_TXN_RECORDS_SQL})"
_EXJ = f"(upper(cat) LIKE '%{EXERCISE_WORD}%' OR starts_with(upper(prod), '{JUMP_PREFIX}'))"


# --- parsing --------------------------------------------------------------------


def parse_txn_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse transaction lines into typed records; invalid lines go to a rejects output.

    One pass writes both outputs, split by a status partition column; the valid
    records are returned from what was written.
    """
    out = out_dir or new_run_dir(spark, "parse_txn_lines")
    parsed = parse_lines(_lines(spark, data_dir)).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("reject"))
    )
    parsed.select(*TXN_RECORD_COLUMNS, "value", "reject_reason", "status").write.mode(
        "errorifexists"
    ).partitionBy("status").parquet(out)
    return spark.read.parquet(f"{out}/status=valid").select(*TXN_RECORD_COLUMNS)


PARSE_TXN_LINES_SQL = VALID_TXN_RECORDS_SQL


def txn_selected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, date, customer and amount of each valid record."""
    return valid_records(spark, data_dir).select("src_file", "line_no", "tid", "dt", "cid", "amt")


TXN_SELECTED_FIELDS_SQL = f"{_VALID} SELECT src_file, line_no, tid, dt, cid, amt FROM valid"


# --- filters ----------------------------------------------------------------------


def txn_state_pay_filter(
    spark: SparkSession, data_dir: str, state: str = "Coastland", transtype: str = "cash"
) -> DataFrame:
    """Valid records of one state paid by one payment type."""
    kept = filters.equals_all(valid_records(spark, data_dir), state=state, transtype=transtype)
    return kept.select("src_file", "line_no", "tid", "cid", "amt", "state", "transtype")


TXN_STATE_PAY_FILTER_SQL = (
    f"{_VALID} SELECT src_file, line_no, tid, cid, amt, state, transtype FROM valid "
    "WHERE state = 'Coastland' AND transtype = 'cash'"
)


def txn_exercise_or_jump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose category contains EXERCISE or product starts with JUMP, any case."""
    return _exercise_or_jump(valid_records(spark, data_dir)).select("src_file", "line_no", "tid", "cat", "prod")


TXN_EXERCISE_OR_JUMP_LINES_SQL = f"{_VALID} SELECT src_file, line_no, tid, cat, prod FROM valid WHERE {_EXJ}"


def txn_lines_without_cred(spark: SparkSession, data_dir: str, s: str = "cred") -> DataFrame:
    """Raw lines that do not contain ``s`` anywhere (case-sensitive)."""
    return filters.line_lacks(_lines(spark, data_dir), s).select("src_file", "line_no", "value")


TXN_LINES_WITHOUT_CRED_SQL = "SELECT src_file, line_no, value FROM txn_lines WHERE NOT contains(value, 'cred')"


def txn_lines_no_credit_field(spark: SparkSession, data_dir: str, v: str = "credit") -> DataFrame:
    """Raw lines in which no whole comma field equals ``v``."""
    return filters.no_field_equals(_lines(spark, data_dir), v).select("src_file", "line_no", "value")


TXN_LINES_NO_CREDIT_FIELD_SQL = (
    "SELECT src_file, line_no, value FROM txn_lines WHERE NOT list_contains(string_split(value, ','), 'credit')"
)


def txn_lines_paytype_lacks_red(spark: SparkSession, data_dir: str, s: str = "red") -> DataFrame:
    """Raw lines with at least 9 fields whose ninth field does not contain ``s``."""
    return filters.field_lacks(_lines(spark, data_dir), 9, s).select("src_file", "line_no", "value")


TXN_LINES_PAYTYPE_LACKS_RED_SQL = (
    "SELECT src_file, line_no, value FROM txn_lines "
    "WHERE len(string_split(value, ',')) >= 9 AND NOT contains(string_split(value, ',')[9], 'red')"
)


def txn_lines_not_credit(spark: SparkSession, data_dir: str, v: str = "credit") -> DataFrame:
    """Raw lines with at least 9 fields whose ninth field is not exactly ``v``."""
    return filters.field_not_equal(_lines(spark, data_dir), 9, v).select("src_file", "line_no", "value")


TXN_LINES_NOT_CREDIT_SQL = (
    "SELECT src_file, line_no, value FROM txn_lines "
    "WHERE len(string_split(value, ',')) >= 9 AND string_split(value, ',')[9] <> 'credit'"
)


def customer_lines_five_fields(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Customer file lines with exactly ``n`` fields, trailing empty fields not counted."""
    return filters.field_count_is(read_table(spark, data_dir, "cust_lines"), n).select("line_no", "value")


CUSTOMER_LINES_FIVE_FIELDS_SQL = (
    "SELECT line_no, value FROM cust_lines "
    "WHERE regexp_replace(value, ',+$', '') <> '' "
    "AND len(string_split(regexp_replace(value, ',+$', ''), ',')) = 5"
)


# --- aggregates -------------------------------------------------------------------


def state_pay_sales_summary(
    spark: SparkSession, data_dir: str, state: str = "Coastland", transtype: str = "cash"
) -> DataFrame:
    """Count, exact total, minimum, maximum and mean amount for one state and payment type."""
    kept = filters.equals_all(valid_records(spark, data_dir), state=state, transtype=transtype)
    return aggregates.sales_summary(kept, "amt")


STATE_PAY_SALES_SUMMARY_SQL = f"""{_VALID}
SELECT count(*) AS txn_count, CAST(sum(amt) AS DECIMAL(20,2)) AS total_amt,
       min(amt) AS min_amt, max(amt) AS max_amt,
       CAST(sum(amt) AS DOUBLE) / count(*) AS avg_amt
FROM valid WHERE state = 'Coastland' AND transtype = 'cash'"""


def sales_min_max_sum(
    spark: SparkSession,
    data_dir: str,
    state: str = "Coastland",
    transtype: str = "cash",
    empty_min: Decimal = Decimal("0.00"),
    empty_max: Decimal = Decimal("1.00"),
    empty_sum: Decimal = Decimal("0.00"),
) -> DataFrame:
    """Minimum, maximum and sum of one state's cash amounts; fixed defaults for no rows."""
    kept = filters.equals_all(valid_records(spark, data_dir), state=state, transtype=transtype)
    return aggregates.min_max_sum(kept, "amt", empty_min, empty_max, empty_sum)


SALES_MIN_MAX_SUM_SQL = f"""{_VALID}
SELECT CAST(coalesce(min(amt), 0.00) AS DECIMAL(10,2)) AS min_amt,
       CAST(coalesce(max(amt), 1.00) AS DECIMAL(10,2)) AS max_amt,
       CAST(coalesce(sum(amt), 0.00) AS DECIMAL(20,2)) AS sum_amt
FROM valid WHERE state = 'Coastland' AND transtype = 'cash'"""


def sales_above_thresholds(
    spark: SparkSession, data_dir: str, state: str = "Coastland", transtype: str = "cash", low: int = 20, high: int = 30
) -> DataFrame:
    """Sums of one state's cash amounts strictly above ``low`` and above ``high``."""
    kept = filters.equals_all(valid_records(spark, data_dir), state=state, transtype=transtype)
    sums = aggregates.threshold_sums(kept, [low, high], "amt")
    return sums.select(
        F.col(f"sum_over_{low}").alias("sum_over_20"), F.col(f"sum_over_{high}").alias("sum_over_30")
    )


SALES_ABOVE_THRESHOLDS_SQL = f"""{_VALID}
SELECT CAST(coalesce(sum(amt) FILTER (WHERE amt > 20), 0) AS DECIMAL(20,2)) AS sum_over_20,
       CAST(coalesce(sum(amt) FILTER (WHERE amt > 30), 0) AS DECIMAL(20,2)) AS sum_over_30
FROM valid WHERE state = 'Coastland' AND transtype = 'cash'"""


def txn_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines, valid records and exercise-or-jump records in one pass, plus an emptiness test.

    Only the validity pattern and two fields are evaluated; nothing else is parsed.
    """
    lines = _lines(spark, data_dir)
    valid = is_valid_line(F.col("value"))
    cat = strip_controls(F.split_part(F.col("value"), F.lit(","), F.lit(5)))
    prod = strip_controls(F.split_part(F.col("value"), F.lit(","), F.lit(6)))
    match = valid & (F.upper(cat).contains(EXERCISE_WORD) | F.upper(prod).startswith(JUMP_PREFIX))
    return lines.agg(
        F.count(F.lit(1)).alias("all_lines"),
        F.count_if(valid).alias("valid_records"),
        F.count_if(match).alias("matching_records"),
    ).withColumn("no_matching", F.col("matching_records") == 0)


TXN_LINE_COUNTS_SQL = f"""{_VALID}
SELECT (SELECT count(*) FROM txn_lines) AS all_lines,
       (SELECT count(*) FROM valid) AS valid_records,
       (SELECT count(*) FROM valid WHERE {_EXJ}) AS matching_records,
       (SELECT count(*) FROM valid WHERE {_EXJ}) = 0 AS no_matching"""


def txn_counts_by_city_and_paytype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-record counts per city and, separately, per payment type, from one scan."""
    return aggregates.count_by_dimensions(valid_records(spark, data_dir), ["city", "transtype"])


TXN_COUNTS_BY_CITY_AND_PAYTYPE_SQL = f"""{_VALID}
SELECT 'city' AS dimension, city AS value, count(*) AS n FROM valid GROUP BY city
UNION ALL
SELECT 'transtype' AS dimension, transtype AS value, count(*) AS n FROM valid GROUP BY transtype"""


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total valid amount per city."""
    return aggregates.sum_by_key(valid_records(spark, data_dir), ["city"], "amt")


SALES_BY_CITY_SQL = f"{_VALID} SELECT city, CAST(sum(amt) AS DECIMAL(20,2)) AS total_amt FROM valid GROUP BY city"


def max_sale_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest valid amount per city."""
    return aggregates.extreme_by_key(valid_records(spark, data_dir), ["city"], "amt", "max", "max_amt")


MAX_SALE_BY_CITY_SQL = f"{_VALID} SELECT city, max(amt) AS max_amt FROM valid GROUP BY city"


_TUPLE = ["tid", "dt", "cid", "cat", "city"]


def distinct_txn_projection_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of projected (tid, dt, cid, cat, city) tuples and of distinct ones."""
    return aggregates.count_and_distinct(valid_records(spark, data_dir).select(*_TUPLE))


DISTINCT_TXN_PROJECTION_COUNT_SQL = f"""{_VALID}
SELECT (SELECT count(*) FROM valid) AS projected_rows,
       (SELECT count(*) FROM (SELECT DISTINCT tid, dt, cid, cat, city FROM valid)) AS distinct_rows"""


# --- set operations and lookups -----------------------------------------------------


def txns_except_exercise_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transaction tuples minus every copy of the exercise-or-jump tuples."""
    records = valid_records(spark, data_dir)
    left = records.select(*_TUPLE)
    right = _exercise_or_jump(records).select(*_TUPLE)
    return sets.subtract_all_copies(left, right)


TXNS_EXCEPT_EXERCISE_JUMP_SQL = f"""{_VALID}
SELECT l.tid, l.dt, l.cid, l.cat, l.city FROM valid l
WHERE NOT EXISTS (
  SELECT 1 FROM valid r WHERE {_EXJ.replace('cat', 'r.cat').replace('prod', 'r.prod')}
    AND r.tid IS NOT DISTINCT FROM l.tid AND r.dt IS NOT DISTINCT FROM l.dt
    AND r.cid IS NOT DISTINCT FROM l.cid AND r.cat IS NOT DISTINCT FROM l.cat
    AND r.city IS NOT DISTINCT FROM l.city)"""


def txn_net_of_fee(
    spark: SparkSession, data_dir: str, fees: dict[str, int] | None = None, on_missing: str = "error"
) -> DataFrame:
    """Each valid amount minus the fee of its payment type (a literal map in the plan)."""
    fee_map = DEFAULT_FEES if fees is None else fees
    looked = joins.lookup_literal_map(valid_records(spark, data_dir), "transtype", fee_map, "_fee", on_missing)
    return looked.select(
        "src_file", "line_no", "tid", "dt", (F.col("amt") - F.col("_fee")).cast("decimal(11,2)").alias("net_amt")
    )


TXN_NET_OF_FEE_SQL = f"""{_VALID}
SELECT src_file, line_no, tid, dt,
       CAST(amt - CASE transtype WHEN 'credit' THEN 2 WHEN 'cash' THEN 0 END AS DECIMAL(11,2)) AS net_amt
FROM valid"""


def profession_lookup(cust_lines: DataFrame) -> DataFrame:
    """Customer number to profession from the customer file, one row per number.

    Only lines with exactly 5 fields (trailing empty fields not counted) count; the
    number is field 1 trimmed, the profession field 5 trimmed. A number on several
    lines takes the profession of its highest line number.
    """
    fields = split_dropping_trailing_empty(F.col("value"), ",")
    five = cust_lines.where(F.size(fields) == 5).select(
        "line_no",
        strip_controls(F.get(fields, 0)).try_cast("bigint").alias("custno"),
        strip_controls(F.get(fields, 4)).alias("profession"),
    )
    keyed = five.where(F.col("custno").isNotNull())
    return latest_per_key(keyed, ["custno"], ["line_no"]).select("custno", "profession")


def txn_professions(spark: SparkSession, data_dir: str, on_missing: str = "null", records: DataFrame | None = None) -> DataFrame:
    """Valid records with the profession of their customer (``tid, transtype, profession``)."""
    recs = valid_records(spark, data_dir) if records is None else records
    lookup = profession_lookup(read_table(spark, data_dir, "cust_lines"))
    enriched = joins.lookup_dimension(recs, "cid", lookup, "custno", ["profession"], on_missing=on_missing)
    return enriched.select("tid", "transtype", "profession")


def tuple_lines(df: DataFrame, cols: list[str]) -> DataFrame:
    """Lines of the form ``(a,b,c)`` with NULL printed as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value"))


def txn_profession_tuple_export(
    spark: SparkSession, data_dir: str, on_missing: str = "null", out_dir: str | None = None
) -> DataFrame:
    """Enrich valid records with the customer's profession and write ``(tid,transtype,profession)`` lines.

    The output folder is replaced. Returns the enriched rows.
    """
    if on_missing not in ("null", "error"):
        raise ValueError("on_missing must be 'null' or 'error'")
    enriched = txn_professions(spark, data_dir, on_missing)
    out = out_dir or new_run_dir(spark, "txn_profession_tuples")
    write_lines(tuple_lines(enriched, ["tid", "transtype", "profession"]), out, mode="overwrite")
    return enriched


TXN_PROFESSION_TUPLE_EXPORT_SQL = f"""{_VALID},
five AS (
  SELECT line_no,
         try_cast(regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS BIGINT) AS custno,
         regexp_replace(f[5], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS profession
  FROM (SELECT line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM cust_lines
        WHERE regexp_replace(value, ',+$', '') <> '')
  WHERE len(f) = 5
),
lookup AS (
  SELECT custno, arg_max(profession, line_no) AS profession FROM five WHERE custno IS NOT NULL GROUP BY custno
)
SELECT v.tid, v.transtype, l.profession FROM valid v LEFT JOIN lookup l ON v.cid = l.custno"""


def filtered_txn_compaction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the exercise-or-jump records into a file count chosen from their row count."""
    kept = _exercise_or_jump(valid_records(spark, data_dir))
    out = out_dir or new_run_dir(spark, "filtered_txn_compaction")
    write_sized_by_count(kept, out)
    return spark.read.parquet(out)


FILTERED_TXN_COMPACTION_SQL = f"{_VALID} SELECT * FROM valid WHERE {_EXJ}"


def customer_numbers(cust_lines: DataFrame) -> DataFrame:
    """Customer file lines whose first field, trimmed, is all digits, with that number."""
    first = strip_controls(F.split_part(F.col("value"), F.lit(","), F.lit(1)))
    return (
        cust_lines.select("line_no", first.alias("_first"))
        .where(F.col("_first").rlike(r"^[0-9]+\z"))
        .select("line_no", F.col("_first").try_cast("bigint").alias("custno"))
        .where(F.col("custno").isNotNull())
    )


def txn_customer_join_export(
    spark: SparkSession,
    data_dir: str,
    state: str = "Coastland",
    transtype: str = "cash",
    out_dir: str | None = None,
) -> DataFrame:
    """End-to-end transaction file job.

    Parses and validates the lines (rejects written apart), writes the sales
    summary of one state and payment type, writes profession-enriched tuples, and
    writes the records joined to the customer file as ``custno~amt`` lines, replacing
    the output folder. Returns the joined ``(custno, amt)`` rows.
    """
    out = out_dir or new_run_dir(spark, "txn_customer_join_export")
    lines = _lines(spark, data_dir)
    # The parsed lines feed four writes; keep them instead of parsing four times.
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    parsed.where(F.col("reject_reason").isNotNull()).select("src_file", "line_no", "value", "reject_reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/rejects")
    records = parsed.where(F.col("reject_reason").isNull()).select(*TXN_RECORD_COLUMNS)
    summary = aggregates.sales_summary(filters.equals_all(records, state=state, transtype=transtype), "amt")
    summary.write.mode("overwrite").json(f"{out}/summary")
    write_lines(
        tuple_lines(txn_professions(spark, data_dir, "null", records), ["tid", "transtype", "profession"]),
        f"{out}/professions",
        mode="overwrite",
    )
    custs = customer_numbers(read_table(spark, data_dir, "cust_lines"))
    joined = records.join(custs, records["cid"] == custs["custno"], "inner").select(
        "custno", F.col("amt").cast("decimal(10,2)").alias("amt")
    )
    write_lines(
        joined.select(F.concat_ws("~", F.col("custno").cast("string"), F.col("amt").cast("string")).alias("value")),
        f"{out}/custno_amt",
        mode="overwrite",
    )
    parsed.unpersist()
    return read_custno_amt(spark, f"{out}/custno_amt")


def read_custno_amt(spark: SparkSession, path: str) -> DataFrame:
    """``custno~amt`` lines read back as typed rows."""
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "~", 1).cast("bigint").alias("custno"),
        F.substring_index("value", "~", -1).cast("decimal(10,2)").alias("amt"),
    )


TXN_CUSTOMER_JOIN_EXPORT_SQL = f"""{_VALID},
custs AS (
  SELECT try_cast(t AS BIGINT) AS custno FROM (
    SELECT regexp_replace(split_part(value, ',', 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM cust_lines)
  WHERE regexp_full_match(t, '[0-9]+')
)
SELECT c.custno, v.amt FROM valid v JOIN custs c ON v.cid = c.custno"""


# --- SQL over a file --------------------------------------------------------------


CUSTOMER_FILE_SCHEMA = "custno BIGINT, firstname STRING, lastname STRING, age STRING, profession STRING"

# Headerless, unquoted comma-separated text: every comma splits, nothing is trimmed
# and an empty field is NULL.
_PLAIN_CSV = {
    "sep": ",",
    "quote": "\u0000",
    "escape": "\u0000",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_customer_file(lines: DataFrame) -> DataFrame:
    """Customer file lines parsed as CSV records with the file's schema.

    The number is parsed as text and then converted, so a number that is not an
    integer becomes NULL without touching the other fields of its line.
    """
    text_schema = CUSTOMER_FILE_SCHEMA.replace("custno BIGINT", "custno STRING")
    parsed = lines.select(F.from_csv(F.col("value"), text_schema, _PLAIN_CSV).alias("r")).select("r.*")
    # A cast would trim the field first, and " 12" is not a number in this file.
    number = F.when(F.col("custno").rlike(r"^[+-]?[0-9]+\z"), F.col("custno").try_cast("bigint"))
    return parsed.select(
        number.alias("custno"), "firstname", "lastname", "age", "profession"
    )


def customer_file_sql_prefix(spark: SparkSession, data_dir: str, prefix: str = "Ka") -> DataFrame:
    """Read the customer file as headerless CSV with a schema, then select by last-name prefix in SQL."""
    records = read_customer_file(read_table(spark, data_dir, "cust_lines"))
    view = "customer_file_records"
    records.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT custno, firstname, lastname, age, profession FROM {view} WHERE startswith(lastname, :prefix)",
        args={"prefix": prefix},
    )


CUSTOMER_FILE_SQL_PREFIX_SQL = """
SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS custno, nullif(f[2], '') AS firstname, nullif(f[3], '') AS lastname,
       nullif(f[4], '') AS age, nullif(f[5], '') AS profession
FROM (SELECT string_split(value, ',') AS f FROM cust_lines)
WHERE starts_with(nullif(f[3], ''), 'Ka')"""


# --- ordering, sampling and line tools -------------------------------------------


def _file_order():
    return [F.col("src_file").asc(), F.col("line_no").asc()]


def txn_first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines by file name (byte order) then line number."""
    return top_n(_lines(spark, data_dir), _file_order(), n, "pos").select("pos", "src_file", "line_no", "value")


TXN_FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY src_file, line_no) AS INTEGER) AS pos, src_file, line_no, value
FROM txn_lines ORDER BY src_file, line_no LIMIT 10"""


def txn_sample_with_replacement(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 110) -> DataFrame:
    """Exactly ``n`` seeded draws, with replacement, of transaction lines."""
    drawn = sampling.sample_with_replacement(_lines(spark, data_dir), "src_file", [F.col("line_no")], n, seed, "draw")
    return drawn.select("draw", "src_file", "line_no", "value")


TXN_SAMPLE_WITH_REPLACEMENT_SQL = """
WITH numbered AS (
  SELECT row_number() OVER (ORDER BY src_file, line_no) - 1 AS rn, src_file, line_no, value FROM txn_lines
), c AS (SELECT count(*) AS c FROM txn_lines),
draws AS (
  SELECT i AS draw, ('0x' || substr(md5('110:' || CAST(i AS VARCHAR)), 1, 15))::BIGINT % (SELECT c FROM c) AS rn
  FROM range(10) t(i)
)
SELECT CAST(d.draw AS INTEGER) AS draw, n.src_file, n.line_no, n.value FROM draws d JOIN numbered n ON d.rn = n.rn"""


def txn_category_trim_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with at least 5 fields: the first four fields and the cleaned, upper-cased category."""
    parts = split_all(F.col("value"), ",")
    return (
        _lines(spark, data_dir)
        .where(F.size(parts) >= 5)
        .select(
            "src_file",
            "line_no",
            *[F.get(parts, i).alias(f"f{i + 1}") for i in range(4)],
            F.upper(strip_controls(F.get(parts, 4))).alias("cat_clean"),
        )
    )


TXN_CATEGORY_TRIM_UPPER_SQL = """
SELECT src_file, line_no, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4,
       upper(regexp_replace(f[5], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS cat_clean
FROM (SELECT src_file, line_no, string_split(value, ',') AS f FROM txn_lines) WHERE len(f) >= 5"""


def txn_file_line_range(spark: SparkSession, data_dir: str, head: int = 15, tail: int = 6) -> DataFrame:
    """Per file, the last ``tail`` of the first ``head`` lines."""
    return text_lines.head_then_tail(_lines(spark, data_dir), head, tail).select("src_file", "line_no", "value")


TXN_FILE_LINE_RANGE_SQL = """
WITH n AS (SELECT src_file, count(*) AS n FROM txn_lines GROUP BY src_file)
SELECT t.src_file, t.line_no, t.value FROM txn_lines t JOIN n USING (src_file)
WHERE t.line_no BETWEEN greatest(1, least(15, n.n) - 6 + 1) AND least(15, n.n)"""


def txn_files_without_range(spark: SparkSession, data_dir: str, first: int = 4, last: int = 10) -> DataFrame:
    """Every transaction file without its lines ``first`` to ``last``; the rest keep their numbers."""
    kept = text_lines.line_range(_lines(spark, data_dir), first, last, delete=True)
    return kept.select("src_file", "line_no", "value")


TXN_FILES_WITHOUT_RANGE_SQL = "SELECT src_file, line_no, value FROM txn_lines WHERE line_no NOT BETWEEN 4 AND 10"


def txn_line_third_field(spark: SparkSession, data_dir: str, sep: str = ",", n: int = 3) -> DataFrame:
    """Field ``n`` of every line, empty when missing."""
    return text_lines.extract_field(_lines(spark, data_dir), n, sep).select("src_file", "line_no", "field")


TXN_LINE_THIRD_FIELD_SQL = (
    "SELECT src_file, line_no, coalesce(string_split(value, ',')[3], '') AS field FROM txn_lines"
)
