"""Customers over time: versions, details as of a transaction, and differences between snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same_rows

from tidewater.operators.joins import join_as_of
from tidewater.plans import history, staff

CASES = [
    (history.customer_version_history, history.CUSTOMER_VERSION_HISTORY_SQL),
    (history.txn_customer_as_of, history.TXN_CUSTOMER_AS_OF_SQL),
    (history.customer_snapshot_diff, history.CUSTOMER_SNAPSHOT_DIFF_SQL),
    (staff.staff_insert_rejects, staff.STAFF_INSERT_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_the_latest_version_holds_from_its_very_time_and_over_days(spark):
    day = dt.datetime(2024, 3, 1)
    hours = [(1, 0, "a"), (1, 30, None), (1, 31, "c"), (2, 5, "z")]
    versions = spark.createDataFrame([(k, day + dt.timedelta(hours=h), v) for k, h, v in hours], "k int, since timestamp_ntz, v string")
    asked = [(1, -1), (1, 0), (1, 29), (1, 30), (1, 31), (1, 400), (2, 4), (3, 9), (None, 9)]
    events = spark.createDataFrame(
        [(n, k, day + dt.timedelta(hours=h)) for n, (k, h) in enumerate(asked)] + [(99, 1, None)], "n int, k int, at timestamp_ntz"
    )
    found = {r["n"]: (r["since"] and (r["since"] - day).total_seconds() / 3600, r["v"]) for r in join_as_of(events, versions, "k", "at", "since").collect()}
    nothing = (None, None)
    assert found == {
        0: nothing, 1: (0, "a"), 2: (0, "a"), 3: (30, None), 4: (31, "c"), 5: (31, "c"), 6: nothing, 7: nothing, 8: nothing, 99: nothing,
    }


def test_rows_in_quarantine_keep_their_values_and_name_every_broken_rule(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(f"{small_dir}/staff.parquet")
    one = rows.limit(1).selectExpr("* except (last_name, email)", "cast(null as string) last_name", "repeat('x', 26) email")
    table, rejects = staff.insert_checked(one.select(*rows.columns), scratch_dir)
    kept = spark.table(rejects).first()
    assert spark.table(table).isEmpty()
    assert kept["email"] == "x" * 26 and kept["reasons"][:2] == ["last_name_null", "email_too_long"]
