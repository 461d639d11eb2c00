"""Database-to-lake imports, incremental loads and merges of the customer tables.

Every job reads through a ``tidewater.sources.database`` source, so the same code
imports from a database over JDBC or from lake tables with Spark SQL. The jobs
below are bound to the lake copies of the source tables (``cust_master``,
``cust_updates``, ``cust_txns``) through ``lake_source``; pass a ``JdbcSource`` to
import from the database itself.

Each ``*_SQL`` constant states the expected rows in DuckDB SQL over the source
tables; tests compare the imported data with it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidewater.session import new_run_dir
from tidewater.sinks.delimited import (
    read_csv,
    read_delimited,
    split_delimited_checked,
    with_null_tokens,
    write_csv,
    write_delimited,
)
from tidewater.sinks.key_ranges import merge_into_snapshot, read_snapshot, start_snapshot
from tidewater.sinks.layout import publish_version, read_partitioned
from tidewater.sources import incremental
from tidewater.sources.database import Source, SparkSqlSource, row_count, split_read, sql_literal
from tidewater.sources.lake import read_table

SOURCE_TABLES = ["cust_master", "cust_updates", "cust_txns"]

SNAPSHOT_COLUMNS = ["custid", "firstname", "city", "age", "transactamt", "upddt"]


def lake_source(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> SparkSqlSource:
    """The source tables of the lake folder, queried with Spark SQL."""
    return SparkSqlSource(spark, {n: read_table(spark, data_dir, n) for n in (names or SOURCE_TABLES)})


class ImportCountMismatch(RuntimeError):
    """The written import does not hold as many rows as the source."""


def reconcile(source: Source, relation: str, written: DataFrame) -> tuple[int, int]:
    """Source and target row counts; raises ``ImportCountMismatch`` when they differ."""
    src, tgt = row_count(source, relation), written.count()
    if src != tgt:
        raise ImportCountMismatch(f"source has {src} rows, target has {tgt}")
    return src, tgt


# --- whole-table and split imports ------------------------------------------------------


def customer_split_import(
    spark: SparkSession, data_dir: str, num_splits: int = 4, target: str | None = None, source: Source | None = None
) -> DataFrame:
    """Import the customer table in ``num_splits`` parallel custid ranges, replacing the target."""
    src = source or lake_source(spark, data_dir)
    out = target or new_run_dir(spark, "customer_split_import")
    split_read(src, "cust_master", "custid", num_splits).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CUSTOMER_TABLE_SQL = "SELECT * FROM cust_master"


def customer_split_by_city_import(
    spark: SparkSession, data_dir: str, num_splits: int = 3, target: str | None = None, source: Source | None = None
) -> DataFrame:
    """Import the customer table in parallel reads split on ranges of the text column city."""
    src = source or lake_source(spark, data_dir)
    out = target or new_run_dir(spark, "customer_split_by_city")
    split_read(src, "cust_master", "city", num_splits, text_column=True).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def customer_city_filter_import(
    spark: SparkSession, data_dir: str, city: str = "Aldermoor", source: Source | None = None
) -> DataFrame:
    """Import the customers of one city; the equality is evaluated by the source."""
    src = source or lake_source(spark, data_dir)
    return src.read("cust_master", [f"city = {sql_literal(city)}"])


CUSTOMER_CITY_FILTER_IMPORT_SQL = "SELECT * FROM cust_master WHERE city = 'Aldermoor'"


def customer_column_subset_import(spark: SparkSession, data_dir: str, source: Source | None = None) -> DataFrame:
    """Import custid, city, age in that order; the source reads only those columns."""
    src = source or lake_source(spark, data_dir)
    return src.read("(SELECT custid, city, age FROM cust_master) q")


CUSTOMER_COLUMN_SUBSET_IMPORT_SQL = "SELECT custid, city, age FROM cust_master"


CUSTOMER_QUERY = (
    "SELECT custid, CONCAT(firstname, ' ', lastname) AS fullname, city, age FROM cust_master "
    "WHERE city = {city} OR age > {age}"
)


def customer_query_import(
    spark: SparkSession,
    data_dir: str,
    city: str = "Brackwell",
    age: int = 33,
    num_splits: int = 4,
    source: Source | None = None,
) -> DataFrame:
    """Import a free-form query (computed name, OR filter) in parallel custid ranges.

    The query is wrapped as a subquery and the ranges apply outside it, so the OR
    keeps its meaning inside every split.
    """
    src = source or lake_source(spark, data_dir)
    query = CUSTOMER_QUERY.format(city=sql_literal(city), age=int(age))
    return split_read(src, f"({query}) q", "custid", num_splits)


CUSTOMER_QUERY_IMPORT_SQL = """
SELECT custid, firstname || ' ' || lastname AS fullname, city, age FROM cust_master WHERE city = 'Brackwell' OR age > 33"""


def customer_full_import(
    spark: SparkSession, data_dir: str, num_splits: int = 4, target: str | None = None, source: Source | None = None
) -> DataFrame:
    """Copy the customer table to the lake as comma-separated text, in parallel custid ranges.

    The target folder is replaced; afterwards the source and written row counts are
    reconciled and a difference fails the job. Returns the written data read back.
    """
    src = source or lake_source(spark, data_dir)
    out = target or new_run_dir(spark, "customer_full_import")
    write_csv(split_read(src, "cust_master", "custid", num_splits), out, mode="overwrite")
    written = read_csv(spark, out, src.read("cust_master").schema)
    reconcile(src, "cust_master", written)
    return written


def import_count_reconcile(
    spark: SparkSession, data_dir: str, target: str | None = None, source: Source | None = None
) -> DataFrame:
    """Import the customer table, then report source rows, written rows and whether they match.

    The report row is written next to the data; a mismatch then fails the job.
    """
    src = source or lake_source(spark, data_dir)
    out = target or new_run_dir(spark, "import_count_reconcile")
    write_csv(src.read("cust_master"), f"{out}/data", mode="overwrite")
    written = read_csv(spark, f"{out}/data", src.read("cust_master").schema)
    src_rows, tgt_rows = row_count(src, "cust_master"), written.count()
    report = spark.createDataFrame(
        [(src_rows, tgt_rows, src_rows == tgt_rows)], "source_rows bigint, target_rows bigint, matched boolean"
    )
    report.coalesce(1).write.mode("overwrite").json(f"{out}/reconcile")
    if src_rows != tgt_rows:
        raise ImportCountMismatch(f"source has {src_rows} rows, target has {tgt_rows}")
    return spark.read.schema(report.schema).json(f"{out}/reconcile")


def copy_table(source: Source, table: str, target: str, num_splits: int = 8) -> list[tuple]:
    """Copy one source table into the lake as the table's new version; returns a row for each column.

    The source tells the columns and their types. It is read in ranges of its first integer column,
    if it has one. The new version only takes the place of the earlier one once it has as many rows
    as the source.
    """
    schema = source.read(table).schema
    split_by = next((field.name for field in schema if isinstance(field.dataType, IntegralType)), None)
    source_rows = row_count(source, table)
    figures = {}

    def check(written: DataFrame) -> None:
        nulls = [F.count_if(F.col(f"`{field.name}`").isNull()) for field in schema]
        target_rows, *figures["nulls"] = written.agg(F.count(F.lit(1)), *nulls).first()
        if target_rows != source_rows:
            raise ImportCountMismatch(f"{table}: source has {source_rows} rows, target has {target_rows}")

    publish_version(split_read(source, table, split_by, num_splits if split_by else 1), target, check=check)
    return [
        (table, field.name, n + 1, field.dataType.simpleString(), source_rows, source_rows, figures["nulls"][n])
        for n, field in enumerate(schema)
    ]


def source_database_import(
    spark: SparkSession, data_dir: str, target: str | None = None, source: Source | None = None
) -> DataFrame:
    """Copy every table of the source database into the lake and report each column of each copy.

    Tables, columns and types are learned from the source at run time, so a new table or column is
    part of the next run. Copies lie in ``target`` under the table's name (``read_current``).
    """
    src = source or lake_source(spark, data_dir, [*SOURCE_TABLES, "staff", "depts"])
    out = target or new_run_dir(spark, "source_database")
    columns = [row for table in src.table_names() for row in copy_table(src, table, f"{out}/{table}")]
    return spark.createDataFrame(
        columns,
        "table_name string, column_name string, position int, column_type string, "
        "source_rows bigint, target_rows bigint, target_nulls bigint",
    )


def _column_report_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.column_name, c.ordinal_position AS position,
       CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(c.data_type) END AS column_type,
       (SELECT count(*) FROM {table}) AS source_rows, (SELECT count(*) FROM {table}) AS target_rows,
       (SELECT count(*) FROM {table}) - n.filled AS target_nulls
FROM (SELECT column_name, ordinal_position, data_type FROM information_schema.columns WHERE table_name = '{table}') c
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled) n USING (column_name)"""


SOURCE_DATABASE_IMPORT_SQL = " UNION ALL ".join(map(_column_report_sql, [*SOURCE_TABLES, "staff", "depts"]))


IMPORT_COUNT_RECONCILE_SQL = """
SELECT count(*) AS source_rows, count(*) AS target_rows, true AS matched FROM cust_master"""


def customer_import_compressed(
    spark: SparkSession, data_dir: str, target: str | None = None, source: Source | None = None
) -> DataFrame:
    """Import the customer table as gzip-compressed comma-separated text and read it back."""
    src = source or lake_source(spark, data_dir)
    out = target or new_run_dir(spark, "customer_import_gzip")
    write_csv(src.read("cust_master"), out, mode="overwrite", compression="gzip")
    return read_csv(spark, out, src.read("cust_master").schema)


DELIMITED_COLUMNS = ["custid", "firstname", "city", "age", "transactamt"]


def customer_import_custom_delimiters(
    spark: SparkSession,
    data_dir: str,
    sep: str = "~",
    line_sep: str = "\n",
    target: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Import customers as text with chosen field and line separators.

    Rows whose text contains a separator cannot be read back and are written to a
    rejects folder instead. Returns the written rows read back.
    """
    src = source or lake_source(spark, data_dir)
    out = target or new_run_dir(spark, "customer_import_delimiters")
    rows = src.read(f"(SELECT {', '.join(DELIMITED_COLUMNS)} FROM cust_master) q")
    good, rejects = split_delimited_checked(rows, sep, line_sep)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    write_delimited(good, f"{out}/data", sep=sep, line_sep=line_sep, mode="overwrite")
    return read_delimited(spark, f"{out}/data", rows.schema, sep=sep, line_sep=line_sep)


CUSTOMER_IMPORT_CUSTOM_DELIMITERS_SQL = """
SELECT custid, firstname, city, age, transactamt FROM cust_master
WHERE NOT (coalesce(contains(firstname, '~') OR contains(firstname, chr(10)), false)
        OR coalesce(contains(city, '~') OR contains(city, chr(10)), false))"""


def customer_import_null_tokens(
    spark: SparkSession,
    data_dir: str,
    null_string: str = "NA",
    null_non_string: str = "0",
    target: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Import customers as text, NULL strings written 'NA' and other NULLs '0'; read back as text.

    Texts with a comma are quoted, so every line keeps its five fields.
    """
    src = source or lake_source(spark, data_dir)
    out = target or new_run_dir(spark, "customer_import_null_tokens")
    rows = src.read(f"(SELECT {', '.join(DELIMITED_COLUMNS)} FROM cust_master) q")
    texts = with_null_tokens(rows, null_string, null_non_string)
    write_csv(texts, out, mode="overwrite")
    return read_csv(spark, out, texts.schema)


CUSTOMER_IMPORT_NULL_TOKENS_SQL = """
SELECT CAST(custid AS VARCHAR) AS custid, coalesce(firstname, 'NA') AS firstname, coalesce(city, 'NA') AS city,
       coalesce(CAST(age AS VARCHAR), '0') AS age, coalesce(CAST(transactamt AS VARCHAR), '0') AS transactamt
FROM cust_master"""


def import_save_modes(spark: SparkSession, data_dir: str, target: str | None = None, source: Source | None = None) -> DataFrame:
    """Create-only import, a refused second create-only import, a replacing import, an appending import.

    Returns the target after the four steps: every source row twice.
    """
    src = source or lake_source(spark, data_dir)
    out = target or new_run_dir(spark, "import_save_modes")
    rows = src.read("(SELECT custid, city, age FROM cust_master) q")
    write_csv(rows, out, mode="errorifexists")
    refused = False
    try:
        write_csv(rows, out, mode="errorifexists")
    except Exception as err:  # the target exists: the import is refused
        if "already exists" not in str(err) and "PATH_ALREADY_EXISTS" not in str(err):
            raise
        refused = True
    if not refused:
        raise RuntimeError("a create-only import into an existing target was not refused")
    write_csv(rows, out, mode="overwrite")
    write_csv(rows, out, mode="append")
    return read_csv(spark, out, rows.schema)


IMPORT_SAVE_MODES_SQL = """
SELECT custid, city, age FROM cust_master UNION ALL SELECT custid, city, age FROM cust_master"""


# --- partitioned, joined and aggregated imports ---------------------------------------


def customer_hourly_slice_import(
    spark: SparkSession,
    data_dir: str,
    day: str = "2024-02-15",
    hours: list[int] | None = None,
    target: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Import chosen creation hours of the transaction table into one target partitioned by
    (createdt, hr), one hour after another; loading an hour again replaces only that hour."""
    src = source or lake_source(spark, data_dir)
    out = target or new_run_dir(spark, "customer_hourly_slice")
    for h in hours if hours is not None else [7, 8]:
        rows = src.read("cust_txns", [f"createdt = DATE {sql_literal(day)} AND hr = {int(h)}"])
        # Written to the hour's own folder, so an hour that has become empty is emptied there too.
        rows.drop("createdt", "hr").write.mode("overwrite").parquet(f"{out}/createdt={day}/hr={int(h)}")
    schema = src.read("cust_txns").schema
    return read_partitioned(spark, out, schema).select(*schema.fieldNames())


CUSTOMER_HOURLY_SLICE_IMPORT_SQL = "SELECT * FROM cust_txns WHERE createdt = DATE '2024-02-15' AND hr IN (7, 8)"


MASTER_DETAIL_QUERY = (
    "SELECT m.custid AS master_custid, m.firstname, m.age, m.city, d.custid AS detail_custid, m.createdt, "
    "m.fulladdress, d.category, CAST(d.txn_ts AS DATE) AS transactiondt, d.amount AS transactamt "
    "FROM cust_master m JOIN cust_txns d ON m.custid = d.custid"
)
MASTER_BOUNDS_QUERY = "SELECT MIN(custid) AS lo, MAX(custid) AS hi FROM cust_master"


def master_detail_join_import(
    spark: SparkSession, data_dir: str, num_splits: int = 3, source: Source | None = None
) -> DataFrame:
    """Import the customer-to-transaction join in parallel master custid ranges.

    The split bounds come from a cheap bounds query on the master table and also
    limit the rows, as a boundary query does.
    """
    src = source or lake_source(spark, data_dir)
    return split_read(
        src,
        f"({MASTER_DETAIL_QUERY}) q",
        "master_custid",
        num_splits,
        bounding_query=MASTER_BOUNDS_QUERY,
        limit_to_bounds=True,
    )


MASTER_DETAIL_JOIN_IMPORT_SQL = """
SELECT m.custid AS master_custid, m.firstname, m.age, m.city, d.custid AS detail_custid, m.createdt, m.fulladdress,
       d.category, CAST(d.txn_ts AS DATE) AS transactiondt, d.amount AS transactamt
FROM cust_master m JOIN cust_txns d ON m.custid = d.custid"""


CITY_SALES_QUERY = "SELECT city, CAST(SUM(transactamt) AS DECIMAL(20,2)) AS total_amt FROM cust_master GROUP BY city"


def city_sales_import(spark: SparkSession, data_dir: str, num_splits: int = 3, source: Source | None = None) -> DataFrame:
    """Import the per-city sum of customer amounts computed by the source, split on city.

    Each split's range on the group key is pushed below the aggregation, so every
    split aggregates only its own cities.
    """
    src = source or lake_source(spark, data_dir)
    return split_read(src, f"({CITY_SALES_QUERY}) q", "city", num_splits, text_column=True)


CITY_SALES_IMPORT_SQL = """
SELECT city, CAST(sum(transactamt) AS DECIMAL(20,2)) AS total_amt FROM cust_master GROUP BY city"""


# --- incremental loads and merges ------------------------------------------------------------


def customer_append_increment(
    spark: SparkSession,
    data_dir: str,
    last_value: int = 100,
    root: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """One incremental append run: customers with last_value < custid <= highest custid at start."""
    src = source or lake_source(spark, data_dir)
    base = root or new_run_dir(spark, "customer_append")
    incremental.run_append_load(
        spark, src, "cust_master", "custid", "customer_append", f"{base}/_state", f"{base}/data", initial=last_value
    )
    return incremental.read_committed(spark, f"{base}/_state", "customer_append", src.read("cust_master").schema)


CUSTOMER_APPEND_INCREMENT_SQL = "SELECT * FROM cust_master WHERE custid > 100"


def customer_changes_since(
    spark: SparkSession,
    data_dir: str,
    last_value: str = "2024-03-10 00:00:00",
    cutoff: str = "2024-03-20 00:00:00",
    root: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """One last-modified run: change rows with last_value <= upddt < cutoff, every version kept."""
    src = source or lake_source(spark, data_dir)
    base = root or new_run_dir(spark, "customer_changes")
    incremental.run_lastmodified_load(
        spark, src, "cust_updates", "upddt", "customer_changes", f"{base}/_state", f"{base}/data", cutoff, initial=last_value
    )
    return incremental.read_committed(
        spark, f"{base}/_state", "customer_changes", src.read("cust_updates").schema
    )


CUSTOMER_CHANGES_SINCE_SQL = """
SELECT * FROM cust_updates WHERE upddt >= TIMESTAMP '2024-03-10 00:00:00' AND upddt < TIMESTAMP '2024-03-20 00:00:00'"""


def base_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cust_master").select(*SNAPSHOT_COLUMNS)


def customer_merge_by_key(
    spark: SparkSession,
    data_dir: str,
    low: str = "2024-03-01 00:00:00",
    cutoff: str = "2024-03-16 00:00:00",
    table_root: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Upsert the change rows of ``[low, cutoff)`` into the customer snapshot, one row per custid.

    The key ranges with changes are published as a new version; the others stay as they are.
    """
    src = source or lake_source(spark, data_dir)
    root = table_root or new_run_dir(spark, "customer_snapshot")
    if table_root is None:
        start_snapshot(base_snapshot(spark, data_dir), root, "custid")
    delta = incremental.lastmodified_rows(src, "cust_updates", "upddt", low, cutoff)
    merge_into_snapshot(delta, root, ["upddt", "change_id"])
    return read_snapshot(spark, root)


def _merge_sql(where: str) -> str:
    return f"""
WITH d AS (SELECT * FROM cust_updates WHERE {where}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY custid ORDER BY upddt DESC, change_id DESC) AS rn
                          FROM d) WHERE rn = 1)
SELECT custid, firstname, city, age, transactamt, upddt FROM latest
UNION ALL
SELECT custid, firstname, city, age, transactamt, upddt FROM cust_master WHERE custid NOT IN (SELECT custid FROM latest)"""


CUSTOMER_MERGE_BY_KEY_SQL = _merge_sql(
    "upddt >= TIMESTAMP '2024-03-01 00:00:00' AND upddt < TIMESTAMP '2024-03-16 00:00:00'"
)


def run_lastmodified_merge(
    spark: SparkSession,
    source: Source,
    load: str,
    root: str,
    cutoff,
    initial=None,
) -> int:
    """One run of the saved last-modified merge load: read ``[mark, cutoff)`` of the change
    table, merge it into the current snapshot by custid, publish the changed key ranges, commit.
    Returns how many ranges were rewritten."""
    state = incremental.StateTable(spark, f"{root}/_state")
    plan = incremental.plan_run(state, load, f"{root}/runs", initial, incremental.not_before_mark(cutoff, load))
    delta = incremental.lastmodified_rows(source, "cust_updates", "upddt", plan.low, plan.high)
    delta.write.mode("overwrite").parquet(plan.path)
    staged = spark.read.parquet(plan.path)
    rewritten = merge_into_snapshot(staged, f"{root}/snapshot", ["upddt", "change_id"])
    incremental.commit_run(state, plan, staged.count(), advance=True)
    return rewritten


def customer_lastmodified_merge_job(
    spark: SparkSession,
    data_dir: str,
    cutoffs: list[str] | None = None,
    root: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Saved last-modified merge load run over successive upddt windows.

    By default the runs cut at each week of March 2024 and finish with a cutoff just
    past the latest change, so together they cover every change row. Windows that earlier
    runs of the job have covered are left out. Returns the snapshot after the last run.
    """
    src = source or lake_source(spark, data_dir)
    base = root or new_run_dir(spark, "customer_merge_job")
    state = incremental.StateTable(spark, f"{base}/_state")
    if state.entries("customer_merge") == []:
        start_snapshot(base_snapshot(spark, data_dir), f"{base}/snapshot", "custid")
    if cutoffs is None:
        last = src.small_query("SELECT MAX(upddt) AS hi FROM cust_updates").first()[0]
        cutoffs = ["2024-03-08 00:00:00", "2024-03-15 00:00:00", "2024-03-22 00:00:00"]
        if last is not None:
            cutoffs.append(str(last + datetime.timedelta(seconds=1)))
    for c in cutoffs:
        mark = state.committed_mark("customer_merge", None)
        if mark is None or datetime.datetime.fromisoformat(c) >= datetime.datetime.fromisoformat(mark):
            run_lastmodified_merge(spark, src, "customer_merge", base, c)
    return read_snapshot(spark, f"{base}/snapshot")


CUSTOMER_LASTMODIFIED_MERGE_JOB_SQL = _merge_sql("true")


def customer_least_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change row of a known customer: the smaller of the snapshot and changed amounts."""
    changes = read_table(spark, data_dir, "cust_updates").select("change_id", "custid", F.col("transactamt").alias("_new"))
    master = read_table(spark, data_dir, "cust_master").select("custid", F.col("transactamt").alias("_old"))
    return changes.join(master, "custid", "inner").select(
        "change_id", "custid", F.least("_old", "_new").cast("decimal(10,2)").alias("least_amt")
    )


CUSTOMER_LEAST_AMOUNT_SQL = """
SELECT u.change_id, u.custid, least(m.transactamt, u.transactamt) AS least_amt
FROM cust_updates u JOIN cust_master m ON u.custid = m.custid"""
