"""Local timestamps without zone give the same results whatever the session time zone,
including across a daylight-saving change (2024-03-10 in New York)."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows

from tidewater.plans import feeds, imports, sales


@pytest.fixture()
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "job,sql",
    [
        (imports.customer_changes_since, imports.CUSTOMER_CHANGES_SINCE_SQL),
        (imports.customer_merge_by_key, imports.CUSTOMER_MERGE_BY_KEY_SQL),
        (feeds.feed_batch_audit, feeds.FEED_BATCH_AUDIT_SQL),
        (sales.txn_batch_hour_keys, sales.TXN_BATCH_HOUR_KEYS_SQL),
        (sales.txn_hourly_publish, sales.TXN_HOURLY_PUBLISH_SQL),
        (imports.customer_full_import, imports.CUSTOMER_TABLE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_results_do_not_depend_on_session_zone(new_york, odd_dir, job, sql):
    assert_same_rows(job(new_york, odd_dir), odd_dir, sql)
