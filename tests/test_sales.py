"""Reports over the source transaction table, against DuckDB statements and exact counts."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck

from tidewater.plans import sales

CASES = [
    (sales.sales_by_city_hour, sales.SALES_BY_CITY_HOUR_SQL),
    (sales.txn_dedup_by_id, sales.TXN_DEDUP_BY_ID_SQL),
    (sales.txn_batch_hour_keys, sales.TXN_BATCH_HOUR_KEYS_SQL),
    (sales.txn_hourly_publish, sales.TXN_HOURLY_PUBLISH_SQL),
    (sales.top_customers_by_spend, sales.TOP_CUSTOMERS_BY_SPEND_SQL),
    (sales.customer_spend_profile, sales.CUSTOMER_SPEND_PROFILE_SQL),
    (sales.txn_daily_sales_restatements, sales.TXN_DAILY_SALES_RESTATEMENTS_SQL),
    (sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_distinct_estimate_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["city"]: r["est_customers"] for r in sales.approx_distinct_customers_by_city(spark, data_dir).collect()}
    _, exact = duck(data_dir, "SELECT city, count(DISTINCT custid) FROM cust_txns GROUP BY city")
    assert set(got) == {c for c, _ in exact}
    for city, n in exact:
        assert abs(got[city] - n) <= 0.05 * n, (city, got[city], n)


def test_distinct_estimate_ignores_partitioning(spark, small_dir):
    a = sales.approx_distinct_customers_by_city(spark, small_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sales.approx_distinct_customers_by_city(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = sales.approx_amount_quantiles_by_state(spark, data_dir).collect()
    _, groups = duck(data_dir, "SELECT state, list(amount ORDER BY amount) FROM cust_txns WHERE amount IS NOT NULL GROUP BY state")
    amounts = {s: a for s, a in groups}
    assert {r["state"] for r in rows} == set(amounts)
    for r in rows:
        vals = amounts[r["state"]]
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r["state"], got)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (r["state"], q, got)
