"""Reports over the source transaction table ``cust_txns``.

This is the largest table, with one house customer holding about a tenth of all
rows and about 0.5% of rows repeated. Every report removes repeats and reduces
per customer *before* anything joins or sorts by customer, so the hot customer is
one pre-aggregated row by the time it meets a shuffle keyed on customer alone.

Each ``*_SQL`` constant states the same result in DuckDB SQL; tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import batch_hour_key, date_hour_key
from tidewater.operators.ranking import latest_per_key, top_n
from tidewater.session import new_run_dir
from tidewater.sinks.layout import empty_missing_hours, read_partitioned, with_string_partition, write_hourly_partitions
from tidewater.sources.lake import read_table

TXN_COLUMNS = [
    "txn_id", "custid", "city", "state", "category", "product", "paytype", "amount", "txn_ts", "createdt", "hr",
]


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cust_txns")


def unique_txns(txns: DataFrame) -> DataFrame:
    """One row per txn_id; should copies ever differ, the latest (createdt, hr) wins."""
    return latest_per_key(txns, ["txn_id"], ["createdt", "hr"])


def per_customer_spend(txns: DataFrame) -> DataFrame:
    """Per custid: distinct transactions, total of non-NULL amounts, first and last txn_ts.

    Repeats are removed on the composite key (custid, txn_id), which spreads a hot
    customer over many tasks; the per-customer step then aggregates partially on the
    map side, so the hot customer arrives as a handful of partial rows.
    """
    per_txn = txns.groupBy("custid", "txn_id").agg(
        F.max("amount").alias("amount"), F.min("txn_ts").alias("first_ts"), F.max("txn_ts").alias("last_ts")
    )
    return per_txn.groupBy("custid").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amt"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def sales_by_city_hour(spark: SparkSession, data_dir: str, cities: list[str] | None = None) -> DataFrame:
    """Sum of amounts and row count per (city as stored, creation hour); repeats counted."""
    txns = _txns(spark, data_dir)
    if cities is not None:
        txns = txns.where(F.col("city").isin(cities))
    return txns.groupBy("city", "hr").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_amt"), F.count(F.lit(1)).alias("txns")
    )


SALES_BY_CITY_HOUR_SQL = """
SELECT city, hr, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amt, count(*) AS txns FROM cust_txns GROUP BY city, hr"""


def txn_dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id with all its columns."""
    return unique_txns(_txns(spark, data_dir)).select(*TXN_COLUMNS)


TXN_DEDUP_BY_ID_SQL = """
SELECT txn_id, custid, city, state, category, product, paytype, amount, txn_ts, createdt, hr FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY createdt DESC, hr DESC) AS rn FROM cust_txns)
WHERE rn = 1"""


def txn_batch_hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch key yyyyMMddHH and hour of day of every transaction's timestamp."""
    return _txns(spark, data_dir).select(
        "txn_id", batch_hour_key("txn_ts").alias("datadt"), F.hour("txn_ts").alias("hour_of_day")
    )


TXN_BATCH_HOUR_KEYS_SQL = """
SELECT txn_id, strftime(txn_ts, '%Y%m%d%H') AS datadt, CAST(hour(txn_ts) AS INTEGER) AS hour_of_day FROM cust_txns"""


def publish_hourly(txns: DataFrame, target: str, hours: list[str] | None = None) -> None:
    """Publish rows under ``datadt=yyyyMMddHH`` of their load hour; reruns replace only their hours.

    ``hours`` names the hours that the rows are all there is of; those without rows become empty.
    """
    keyed = txns.withColumn("datadt", date_hour_key("createdt", "hr"))
    if hours:
        empty_missing_hours(keyed, target, hours)
    write_hourly_partitions(keyed, target, ["datadt"])


def txn_hourly_publish(
    spark: SparkSession, data_dir: str, target: str | None = None, hours: list[str] | None = None
) -> DataFrame:
    """Publish transactions by load hour and read the published data back.

    With ``hours``, only those yyyyMMddHH hours are (re)published.
    """
    out = target or new_run_dir(spark, "txn_hourly")
    txns = _txns(spark, data_dir)
    if hours is not None:
        txns = txns.where(date_hour_key("createdt", "hr").isin(hours))
    publish_hourly(txns, out, hours)
    return read_partitioned(spark, out, with_string_partition(txns.schema, "datadt")).select(*TXN_COLUMNS, "datadt")


TXN_HOURLY_PUBLISH_SQL = """
SELECT *, strftime(createdt, '%Y%m%d') || lpad(CAST(hr AS VARCHAR), 2, '0') AS datadt FROM cust_txns"""


#: Relative standard deviation of the distinct-count sketch. The reported estimate
#: must stay within 5% of the exact count; 1% keeps that bound five deviations away.
DISTINCT_RSD = 0.01


def approx_distinct_customers_by_city(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per city (HyperLogLog++), independent of partitioning."""
    return _txns(spark, data_dir).groupBy("city").agg(
        F.approx_count_distinct("custid", rsd).cast("double").alias("est_customers")
    )


#: Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles_by_state(
    spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 95th percentile of non-NULL amounts per state, with exact counts."""
    txns = _txns(spark, data_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return txns.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "state",
        "n",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p95"),
    )


def top_customers_by_spend(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total amount (repeats counted once), house account included."""
    spend = per_customer_spend(_txns(spark, data_dir))
    order = [F.col("total_amt").desc_nulls_last(), F.col("custid").asc()]
    return top_n(spend, order, n, "pos").select("pos", "custid", "total_amt", "txns")


TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM cust_txns),
s AS (SELECT custid, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amt, count(DISTINCT txn_id) AS txns FROM t GROUP BY custid)
SELECT CAST(row_number() OVER (ORDER BY total_amt DESC NULLS LAST, custid) AS INTEGER) AS pos, custid, total_amt, txns
FROM s ORDER BY total_amt DESC NULLS LAST, custid LIMIT 10"""


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per known customer: distinct transactions, total, first and last transaction time.

    Spend is reduced to one row per customer before the join to ``cust_master``, so
    the join has one row per key on both sides whatever the skew of the facts.
    """
    spend = per_customer_spend(_txns(spark, data_dir))
    master = read_table(spark, data_dir, "cust_master").select("custid", "city")
    return spend.join(master, "custid", "inner").select("custid", "city", "txns", "total_amt", "first_ts", "last_ts")


CUSTOMER_SPEND_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM cust_txns)
SELECT t.custid, m.city, count(DISTINCT t.txn_id) AS txns, CAST(sum(t.amount) AS DECIMAL(20,2)) AS total_amt,
       min(t.txn_ts) AS first_ts, max(t.txn_ts) AS last_ts
FROM t JOIN cust_master m ON t.custid = m.custid GROUP BY t.custid, m.city"""


def txn_daily_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """A business day's transactions and sales as known on each day on which more of them arrived."""
    arrived = (
        unique_txns(_txns(spark, data_dir))
        .groupBy(F.to_date("txn_ts").alias("sale_date"), F.col("createdt").alias("as_of"))
        .agg(F.count(F.lit(1)).alias("added_txns"), F.sum("amount").alias("added_amt"))
    )
    until = Window.partitionBy("sale_date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrived.select(
        "sale_date",
        "as_of",
        F.sum("added_txns").over(until).alias("txns"),
        F.sum("added_amt").over(until).cast("decimal(20,2)").alias("total_amt"),
        "added_txns",
    )


TXN_DAILY_SALES_RESTATEMENTS_SQL = """
SELECT sale_date, as_of, CAST(sum(added_txns) OVER w AS BIGINT) AS txns,
       CAST(sum(added_amt) OVER w AS DECIMAL(20,2)) AS total_amt, added_txns
FROM (SELECT CAST(txn_ts AS DATE) AS sale_date, createdt AS as_of, count(*) AS added_txns, sum(amount) AS added_amt
      FROM (SELECT DISTINCT ON (txn_id) * FROM cust_txns ORDER BY txn_id, createdt DESC, hr DESC) GROUP BY ALL)
WINDOW w AS (PARTITION BY sale_date ORDER BY as_of)"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of products, the baskets (one customer, one day) with both, and with either.

    Baskets with the same products are counted first, so pairs are formed once per different
    set of products and not once per basket.
    """
    baskets = _txns(spark, data_dir).groupBy("custid", F.to_date("txn_ts").alias("day")).agg(
        F.sort_array(F.collect_set("product")).alias("products")
    )
    sets = baskets.groupBy("products").agg(F.count(F.lit(1)).alias("baskets"))
    single = sets.select(F.explode("products").alias("product"), "baskets").groupBy("product").agg(F.sum("baskets").alias("baskets"))
    pairs = (
        sets.select("products", "baskets", F.posexplode("products").alias("place", "product_a"))
        .select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"), "baskets")
        .groupBy("product_a", "product_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return (
        pairs.join(single.toDF("product_a", "baskets_a"), "product_a")
        .join(single.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT custid, CAST(txn_ts AS DATE) AS day, product FROM cust_txns WHERE product IS NOT NULL),
n AS (SELECT product, count(*) AS baskets FROM b GROUP BY product),
p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.custid IS NOT DISTINCT FROM y.custid AND x.day IS NOT DISTINCT FROM y.day AND x.product < y.product
      GROUP BY ALL)
SELECT product_a, product_b, p.baskets, na.baskets AS baskets_a, nb.baskets AS baskets_b
FROM p JOIN n na ON na.product = product_a JOIN n nb ON nb.product = product_b"""
