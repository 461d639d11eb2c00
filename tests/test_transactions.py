"""Transaction-file jobs against their DuckDB statements, on the small and odd tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows

from tidewater.plans import transactions as tx

CASES = [
    (tx.parse_txn_lines, tx.PARSE_TXN_LINES_SQL),
    (tx.txn_selected_fields, tx.TXN_SELECTED_FIELDS_SQL),
    (tx.txn_state_pay_filter, tx.TXN_STATE_PAY_FILTER_SQL),
    (tx.txn_exercise_or_jump_lines, tx.TXN_EXERCISE_OR_JUMP_LINES_SQL),
    (tx.txn_lines_without_cred, tx.TXN_LINES_WITHOUT_CRED_SQL),
    (tx.txn_lines_no_credit_field, tx.TXN_LINES_NO_CREDIT_FIELD_SQL),
    (tx.txn_lines_paytype_lacks_red, tx.TXN_LINES_PAYTYPE_LACKS_RED_SQL),
    (tx.txn_lines_not_credit, tx.TXN_LINES_NOT_CREDIT_SQL),
    (tx.customer_lines_five_fields, tx.CUSTOMER_LINES_FIVE_FIELDS_SQL),
    (tx.state_pay_sales_summary, tx.STATE_PAY_SALES_SUMMARY_SQL),
    (tx.sales_min_max_sum, tx.SALES_MIN_MAX_SUM_SQL),
    (tx.sales_above_thresholds, tx.SALES_ABOVE_THRESHOLDS_SQL),
    (tx.txn_line_counts, tx.TXN_LINE_COUNTS_SQL),
    (tx.txn_counts_by_city_and_paytype, tx.TXN_COUNTS_BY_CITY_AND_PAYTYPE_SQL),
    (tx.sales_by_city, tx.SALES_BY_CITY_SQL),
    (tx.max_sale_by_city, tx.MAX_SALE_BY_CITY_SQL),
    (tx.distinct_txn_projection_count, tx.DISTINCT_TXN_PROJECTION_COUNT_SQL),
    (tx.txns_except_exercise_jump, tx.TXNS_EXCEPT_EXERCISE_JUMP_SQL),
    (tx.txn_net_of_fee, tx.TXN_NET_OF_FEE_SQL),
    (tx.txn_profession_tuple_export, tx.TXN_PROFESSION_TUPLE_EXPORT_SQL),
    (tx.filtered_txn_compaction, tx.FILTERED_TXN_COMPACTION_SQL),
    (tx.txn_customer_join_export, tx.TXN_CUSTOMER_JOIN_EXPORT_SQL),
    (tx.customer_file_sql_prefix, tx.CUSTOMER_FILE_SQL_PREFIX_SQL),
    (tx.txn_first_rows, tx.TXN_FIRST_ROWS_SQL),
    (tx.txn_sample_with_replacement, tx.TXN_SAMPLE_WITH_REPLACEMENT_SQL),
    (tx.txn_category_trim_upper, tx.TXN_CATEGORY_TRIM_UPPER_SQL),
    (tx.txn_file_line_range, tx.TXN_FILE_LINE_RANGE_SQL),
    (tx.txn_line_third_field, tx.TXN_LINE_THIRD_FIELD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_parser_matches_sql_on_larger_table(spark, mid_dir):
    assert_same_rows(tx.valid_records(spark, mid_dir), mid_dir, tx.PARSE_TXN_LINES_SQL)


def test_reject_reasons(spark):
    from tidewater.functions.records import parse_txn_lines

    # Made-up transaction lines, one per rule, plus padded valid ones.
    lines = [
        ("0001,01-15-2024,42,045.10,Gym,Jump Rope,Ivel,North,cash", None),
        (" 0002 ,\t02-29-2024 , 42 , 7 , Gym , Mat , Ivel , North ,\tcredit\r", None),
        ("0003,02-30-2024,42,1.00,Gym,Mat,Ivel,North,cash", "bad_date"),
        ("0004,2024-01-01,42,1.00,Gym,Mat,Ivel,North,cash", "bad_date"),
        ("x5,01-01-2024,42,1.00,Gym,Mat,Ivel,North,cash", "bad_tid"),
        ("0006,01-01-2024,42,1.00a,Gym,Mat,Ivel,North,cash", "bad_amount"),
        ("0007,01-01-2024,42,1.00,Gym, ,Ivel,North,cash", "empty_text"),
        ("0008,01-01-2024,42,1.00,Gym,Mat,Ivel,North,Cash", "bad_transtype"),
        ("0009,01-01-2024,42,1.00,Gym,Mat,Ivel,North,cash,", "field_count"),
        ("", "field_count"),
        ("# comment", "field_count"),
        ("0012,01-01-2024,x,1.00,Gym,Mat,Ivel,North,cash", "bad_cid"),
        ("0013,01-01-2024,42,123456789.00,Gym,Mat,Ivel,North,cash", "bad_amount"),
    ]
    df = spark.createDataFrame([("f", i + 1, v) for i, (v, _) in enumerate(lines)], "src_file string, line_no long, value string")
    got = {r["line_no"]: r for r in parse_txn_lines(df).collect()}
    for i, (_, reason) in enumerate(lines):
        assert got[i + 1]["reject_reason"] == reason, (i, got[i + 1]["reject_reason"])
    assert got[2]["transtype"] == "credit" and got[2]["tid"] == 2 and str(got[2]["amt"]) == "7.00"


def test_compaction_file_count_follows_tiers(spark, mid_dir, scratch_dir):
    import glob

    out = f"{scratch_dir}/compacted"
    rows = tx.filtered_txn_compaction(spark, mid_dir, out_dir=out).count()
    files = glob.glob(f"{out}/part-*")
    limit = 2 if rows <= 10_000 else 3 if rows < 50_000 else 6
    assert 1 <= len(files) <= limit


def test_summary_of_no_records(spark, small_dir):
    row = tx.state_pay_sales_summary(spark, small_dir, state="No Such State").collect()
    assert [tuple(r) for r in row] == [(0, None, None, None, None)]
    mms = tx.sales_min_max_sum(spark, small_dir, state="No Such State").collect()
    assert [tuple(map(str, r)) for r in mms] == [("0.00", "1.00", "0.00")]
    sums = tx.sales_above_thresholds(spark, small_dir, state="No Such State").collect()
    assert [tuple(map(str, r)) for r in sums] == [("0.00", "0.00")]


def test_customer_numbers_are_not_trimmed(spark):
    lines = spark.createDataFrame([(f"{n},Ann,Kay,1,x",) for n in ("12", " 12", "12\t", "-3", "1.0", "9" * 30, "")], "value string")
    assert [r["custno"] for r in tx.read_customer_file(lines).collect()] == [12, None, None, -3, None, None, None]
