"""The JDBC source hands split predicates, options and credentials to Spark's JDBC reader.

No database is reached: the reader is replaced by a recorder. The connection
details below are made up for the test.
"""

from __future__ import annotations

from tidewater.sources import database


class _Recorder:
    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append((url, table, predicates, dict(properties or {})))
        return self


class _FakeSpark:
    def __init__(self):
        self.read = _Recorder()


def test_split_read_sends_one_predicate_per_split():
    spark = _FakeSpark()
    src = database.JdbcSource(spark, "jdbc:example://db/retail", user="reader", password="not-a-secret", fetchsize=3000)
    preds = database.numeric_split_predicates("custid", 1, 100, 4)
    src.read("customer", preds)
    url, table, sent, props = spark.read.calls[0]
    assert (url, table, sent) == ("jdbc:example://db/retail", "customer", preds)
    assert props == {"fetchsize": "3000", "preferTimestampNTZ": "true", "user": "reader", "password": "not-a-secret"}


def test_small_queries_are_wrapped_as_subqueries():
    spark = _FakeSpark()
    src = database.JdbcSource(spark, "jdbc:example://db/retail")
    src.small_query("SELECT MIN(custid) AS lo, MAX(custid) AS hi FROM customer")
    assert spark.read.calls[0][1] == "(SELECT MIN(custid) AS lo, MAX(custid) AS hi FROM customer) small_q"


def test_lake_splits_are_one_scan_and_quoted_table_names_stay(spark):
    cities = ["a", "b", "t", "c\\", "it's", None]
    table = spark.createDataFrame([(i, c) for i, c in enumerate(cities)], "k int, city string")
    src = database.SparkSqlSource(spark, {"t": table})
    assert src.read("(SELECT t.k FROM t WHERE t.city = 't') q").count() == 1
    for column, is_text in (("k", False), ("city", True)):
        split = database.split_read(src, "t", column, 4, is_text)
        assert sorted(r["k"] for r in split.collect()) == list(range(len(cities)))
        assert "Union" not in split._jdf.queryExecution().optimizedPlan().toString()


def test_text_cut_points_share_out_the_rows(spark):
    cities = [f"{chr(97 + n % 20)}town{n % 3}" for n in range(400)] + ["b"] * 100 + [None, "", "it's"]
    table = spark.createDataFrame([(c,) for c in cities], "city string")
    src = database.SparkSqlSource(spark, {"t": table})
    cuts = database.text_cut_points(src, "t", "city", 5)
    assert len(cuts) == 4 and cuts == sorted(cuts)
    preds = database.text_split_predicates("city", cuts)
    sizes = [table.where(p).count() for p in preds]
    assert sum(sizes) == len(cities) and max(sizes) < 0.4 * len(cities)
    assert database.text_cut_points(src, "t", "city", 1) == database.text_cut_points(src, "(SELECT * FROM t WHERE 1 = 0) q", "city", 4) == []


def test_numeric_predicates_partition_every_value(spark):
    preds = database.numeric_split_predicates("k", -5, 17, 6)
    values = spark.createDataFrame([(v,) for v in range(-20, 40)] + [(None,)], "k int")
    hits = values.selectExpr("k", " + ".join(f"CAST(coalesce({p}, false) AS INT)" for p in preds) + " AS hits")
    assert {r["hits"] for r in hits.collect()} == {1}
