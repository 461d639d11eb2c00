"""Customers over time: every version with its period, details as of a transaction, and what a merge changed.

Each ``*_SQL`` constant states the same result in DuckDB SQL; tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import join_as_of
from tidewater.operators.ranking import latest_per_key
from tidewater.plans.imports import base_snapshot, customer_lastmodified_merge_job
from tidewater.plans.sales import unique_txns
from tidewater.sources.lake import read_table

DETAILS = ["firstname", "city", "age", "transactamt"]


def customer_versions(master: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per customer and change time; of changes at the same time the last one counts."""
    columns = ["custid", "change_id", "upddt", *DETAILS]
    first = master.withColumn("change_id", F.lit(0).cast("bigint")).select(*columns)
    return latest_per_key(first.unionByName(updates.select(*columns)), ["custid", "upddt"], ["change_id"])


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_versions(read_table(spark, data_dir, "cust_master"), read_table(spark, data_dir, "cust_updates"))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer with the period in which it was valid.

    A version ends when the customer's next one begins; the newest has no end.
    """
    following = F.lead("upddt").over(Window.partitionBy("custid").orderBy("upddt"))
    return (
        _versions(spark, data_dir)
        .withColumn("valid_to", following)
        .select("custid", F.col("upddt").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), "change_id", *DETAILS)
    )


CUSTOMER_VERSION_HISTORY_SQL = """
SELECT custid, upddt AS valid_from, lead(upddt) OVER w AS valid_to, lead(upddt) OVER w IS NULL AS is_current, change_id,
       firstname, city, age, transactamt
FROM (SELECT DISTINCT ON (custid, upddt) * FROM (
        SELECT custid, 0 AS change_id, upddt, firstname, city, age, transactamt FROM cust_master
        UNION ALL SELECT custid, change_id, upddt, firstname, city, age, transactamt FROM cust_updates)
      ORDER BY custid, upddt, change_id DESC)
WINDOW w AS (PARTITION BY custid ORDER BY upddt)"""


def txn_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with the customer's city and age as they stood at its time.

    Transactions before a customer's first version keep their row, with these details NULL.
    """
    versions = _versions(spark, data_dir).select(
        "custid", F.col("upddt").alias("version_from"), F.col("city").alias("customer_city"), F.col("age").alias("customer_age")
    )
    txns = unique_txns(read_table(spark, data_dir, "cust_txns")).select("txn_id", "custid", "txn_ts", "amount")
    return join_as_of(txns, versions, "custid", "txn_ts", "version_from")


TXN_CUSTOMER_AS_OF_SQL = f"""
SELECT t.txn_id, t.custid, t.txn_ts, t.amount, h.valid_from AS version_from, h.city AS customer_city, h.age AS customer_age
FROM (SELECT DISTINCT ON (txn_id) txn_id, custid, txn_ts, amount FROM cust_txns ORDER BY txn_id, createdt DESC, hr DESC) t
LEFT JOIN ({CUSTOMER_VERSION_HISTORY_SQL}) h
  ON t.custid = h.custid AND t.txn_ts >= h.valid_from AND (h.valid_to IS NULL OR t.txn_ts < h.valid_to)"""


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or that differ from it, with the names of the columns that differ."""
    before = old.select(F.col(key).alias("_key"), F.struct(*compared).alias("_old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in compared]))
    is_new = F.col("_old").isNull()
    return (
        new.join(before, F.col(key) == F.col("_key"), "left")
        .select(
            key,
            F.when(is_new, "new").otherwise("changed").alias("change"),
            F.when(is_new, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        )
        .where((F.col("change") == "new") | (F.size("changed_columns") > 0))
    )


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the merge of all change rows did to the customer snapshot."""
    old = latest_per_key(base_snapshot(spark, data_dir), ["custid"], ["upddt"])
    return snapshot_diff(old, customer_lastmodified_merge_job(spark, data_dir), "custid", DETAILS)


CUSTOMER_SNAPSHOT_DIFF_SQL = """
WITH u AS (SELECT DISTINCT ON (custid) * FROM cust_updates ORDER BY custid, upddt DESC, change_id DESC),
d AS (SELECT u.custid, m.custid IS NULL AS is_new, list_filter([
        CASE WHEN u.firstname IS DISTINCT FROM m.firstname THEN 'firstname' END,
        CASE WHEN u.city IS DISTINCT FROM m.city THEN 'city' END,
        CASE WHEN u.age IS DISTINCT FROM m.age THEN 'age' END,
        CASE WHEN u.transactamt IS DISTINCT FROM m.transactamt THEN 'transactamt' END], lambda x: x IS NOT NULL) AS cols
      FROM u LEFT JOIN cust_master m USING (custid))
SELECT custid, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change,
       CASE WHEN is_new THEN CAST([] AS VARCHAR[]) ELSE cols END AS changed_columns
FROM d WHERE is_new OR len(cols) > 0"""
