"""Customer-table reports against their DuckDB statements."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows

from tidewater.plans import customers

CASES = [
    (customers.customer_city_or_age_filter, customers.CUSTOMER_CITY_OR_AGE_FILTER_SQL),
    (customers.customer_city_in_list, customers.CUSTOMER_CITY_IN_LIST_SQL),
    (customers.customer_latest_change, customers.CUSTOMER_LATEST_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
