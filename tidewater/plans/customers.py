"""Reports over the customer tables ``cust_master`` and ``cust_updates``.

Each ``*_SQL`` constant states the same result in DuckDB SQL; tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import filters
from tidewater.operators.ranking import latest_per_key
from tidewater.sources.lake import read_table


def customer_city_or_age_filter(spark: SparkSession, data_dir: str, city: str = "Kelbrook", age: int = 80) -> DataFrame:
    """Customers of one city (exact, case-sensitive) or older than an age; unknown tests drop the row."""
    master = read_table(spark, data_dir, "cust_master")
    return filters.equals_or_greater(master, "city", city, "age", age).select("custid", "city", "age")


CUSTOMER_CITY_OR_AGE_FILTER_SQL = "SELECT custid, city, age FROM cust_master WHERE city = 'Kelbrook' OR age > 80"


def customer_city_in_list(spark: SparkSession, data_dir: str, cities: list[str] | None = None) -> DataFrame:
    """Customers whose city is in a literal list (exact, untrimmed; NULL never matches)."""
    master = read_table(spark, data_dir, "cust_master")
    return filters.in_list(master, "city", cities if cities is not None else ["Ivel", "Pellin"]).select("custid", "city")


CUSTOMER_CITY_IN_LIST_SQL = "SELECT custid, city FROM cust_master WHERE city IN ('Ivel', 'Pellin')"


def customer_latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the change row with the greatest upddt, then the larger change_id.

    ``max_by`` reduces each customer's versions on the map side, so a customer with
    very many versions costs no more than one with a few.
    """
    changes = read_table(spark, data_dir, "cust_updates")
    return latest_per_key(changes, ["custid"], ["upddt", "change_id"]).select(*changes.columns)


CUSTOMER_LATEST_CHANGE_SQL = """
SELECT change_id, custid, firstname, city, age, transactamt, upddt FROM (
  SELECT *, row_number() OVER (PARTITION BY custid ORDER BY upddt DESC, change_id DESC) AS rn FROM cust_updates)
WHERE rn = 1"""
