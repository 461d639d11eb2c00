"""Relational sources and parallel (split) imports.

An import speaks SQL to its source, as a database import tool does: a bounds
query, a row count, and one range query per split. Two sources implement it:

- ``JdbcSource`` sends the SQL to a database through Spark's JDBC reader; each
  split predicate becomes one partition, read in parallel by the executors.
- ``SparkSqlSource`` runs the same SQL with Spark over lake tables (temporary
  views). Spark reads their files in parallel anyway, so all splits are one scan. It
  serves lake-to-lake copies and lets the import logic be exercised without a database.

Split rules:

- Numeric column: cut ``[lo, hi]`` into ``n`` ranges of near-equal width; the first
  range is open below and also takes NULL keys, the last is open above, so every
  row lands in exactly one split whatever the bounds.
- Text column: the source counts its rows by the first characters of the text and
  returns ``n - 1`` cut points between them, in its own ordering; ranges are half-open,
  the first also takes NULL. Nothing is sorted but those beginnings. Lake tables need
  no cut points.
- A free-form query is wrapped as ``(query) q`` and the ranges apply outside it,
  so no placeholder token is needed and OR filters inside it keep their meaning.

Only bounds, cut points and counts reach the driver.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def sql_literal(value) -> str:
    """A value as SQL text, for Spark SQL and MySQL, where a backslash starts an escape."""
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "''") + "'"


def numeric_split_predicates(column: str, lo: int | None, hi: int | None, n: int) -> list[str]:
    """``n`` disjoint predicates covering every value of an integer column, NULL included."""
    if n < 1:
        raise ValueError("the number of splits must be at least 1")
    if lo is None or hi is None or n == 1 or hi <= lo:
        return [f"({column} IS NULL OR {column} IS NOT NULL)"]
    span = hi - lo
    cuts = sorted({lo + (span * i) // n for i in range(1, n)} - {lo})
    preds = []
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        a, b = bounds[i], bounds[i + 1]
        parts = []
        if a is not None:
            parts.append(f"{column} >= {a}")
        if b is not None:
            parts.append(f"{column} < {b}")
        pred = " AND ".join(parts)
        if i == 0:
            pred = f"({pred} OR {column} IS NULL)"
        preds.append(f"({pred})")
    return preds


def text_split_predicates(column: str, cut_points: list[str]) -> list[str]:
    """Disjoint half-open ranges between sorted cut points; the first also takes NULL."""
    cuts = list(cut_points)
    if not cuts:
        return [f"({column} IS NULL OR {column} IS NOT NULL)"]
    preds = [f"({column} < {sql_literal(cuts[0])} OR {column} IS NULL)"]
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"({column} >= {sql_literal(a)} AND {column} < {sql_literal(b)})")
    preds.append(f"({column} >= {sql_literal(cuts[-1])})")
    return preds


@dataclass
class JdbcSource:
    """A database reached over JDBC. Credentials come from the caller and are never stored."""

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    fetchsize: int = 10_000
    extra: dict = field(default_factory=dict)
    #: Lists the database's own tables. The default suits MySQL; other databases name the schema in another way.
    catalog_query: str = (
        "SELECT table_name FROM information_schema.tables WHERE table_type = 'BASE TABLE' AND table_schema = DATABASE()"
    )

    def table_names(self) -> list[str]:
        return sorted(row[0] for row in self.small_query(self.catalog_query).collect())

    def _props(self) -> dict:
        # Times in the source have no zone, and none is made up for them.
        props = {"fetchsize": str(self.fetchsize), "preferTimestampNTZ": "true", **self.extra}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props

    def read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        if predicates:
            return self.spark.read.jdbc(self.url, relation, predicates=predicates, properties=self._props())
        return self.spark.read.jdbc(self.url, relation, properties=self._props())

    def small_query(self, sql: str) -> DataFrame:
        """A query whose result is a handful of rows (bounds, counts, cut points)."""
        return self.spark.read.jdbc(self.url, f"({sql}) small_q", properties=self._props())

    @staticmethod
    def timestamp_literal(value) -> str:
        """A timestamp literal in standard SQL."""
        return f"TIMESTAMP {sql_literal(str(value))}"


@dataclass
class SparkSqlSource:
    """Lake tables queried with Spark SQL, registered as temporary views under their names."""

    spark: SparkSession
    tables: dict[str, DataFrame]

    def __post_init__(self):
        self._prefix = f"src_{uuid.uuid4().hex[:6]}_"
        for name, df in self.tables.items():
            df.createOrReplaceTempView(self._prefix + name)

    def table_names(self) -> list[str]:
        return sorted(self.tables)

    def _sql(self, text: str) -> str:
        out = text
        for name in sorted(self.tables, key=len, reverse=True):
            out = _replace_identifier(out, name, self._prefix + name)
        return out

    def read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        """Rows that meet any of the predicates, in one scan."""
        where = f" WHERE {' OR '.join(f'({p})' for p in predicates)}" if predicates else ""
        return self.spark.sql(f"SELECT * FROM {self._sql(relation)}{where}")

    def small_query(self, sql: str) -> DataFrame:
        return self.spark.sql(self._sql(sql))

    @staticmethod
    def timestamp_literal(value) -> str:
        """A local timestamp literal without zone, so no session time zone shifts it."""
        return f"TIMESTAMP_NTZ {sql_literal(str(value))}"


def _replace_identifier(text: str, name: str, new: str) -> str:
    """Rename a table in SQL text; quoted text that reads like it stays."""
    quoted_or_name = rf"'(?:[^'\\]|\\.)*'|(?<![\w.`]){re.escape(name)}(?![\w`])"
    return re.sub(quoted_or_name, lambda found: new if found[0] == name else found[0], text, flags=re.DOTALL)


Source = JdbcSource | SparkSqlSource


def column_bounds(source: Source, relation: str, column: str, bounding_query: str | None = None) -> tuple:
    """Lowest and highest value of ``column``; from ``bounding_query`` when given."""
    sql = bounding_query or f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}"
    row = source.small_query(sql).first()
    return (row[0], row[1]) if row is not None else (None, None)


def row_count(source: Source, relation: str) -> int:
    return int(source.small_query(f"SELECT COUNT(*) AS n FROM {relation}").first()[0])


def text_cut_points(source: Source, relation: str, column: str, n: int, prefix: int = 4) -> list[str]:
    """At most ``n - 1`` cut points that divide the rows into near-equal shares.

    Rows are counted by the first ``prefix`` characters, so values that begin alike stay in one
    range. The source does the counting and the cutting; only the cut points come back.
    """
    if n <= 1:
        return []
    start = f"SUBSTR({column}, 1, {prefix})"
    counts = f"SELECT {start} AS v, COUNT(*) AS n FROM {relation} WHERE {column} IS NOT NULL GROUP BY {start}"
    before = "(SUM(n) OVER (ORDER BY v) - n)"
    shares = f"SELECT v, FLOOR({before} * {n} / SUM(n) OVER ()) AS share FROM ({counts}) counts"
    firsts = source.small_query(f"SELECT MIN(v) AS v FROM ({shares}) shares GROUP BY share ORDER BY share").collect()
    return [row[0] for row in firsts[1:]]


def split_read(
    source: Source,
    relation: str,
    split_by: str | None,
    num_splits: int,
    text_column: bool = False,
    bounding_query: str | None = None,
    limit_to_bounds: bool = False,
) -> DataFrame:
    """Read ``relation`` in ``num_splits`` parallel, disjoint range reads on ``split_by``.

    With ``limit_to_bounds`` the rows are also restricted to the bounds, as a
    boundary query restricts a database import.
    """
    if num_splits > 1 and split_by is None:
        raise ValueError("more than one split needs a split column")
    if split_by is None or num_splits == 1:
        df = source.read(relation)
    elif text_column and isinstance(source, SparkSqlSource):
        df = source.read(relation)  # its files are read in parallel anyway
    elif text_column:
        preds = text_split_predicates(split_by, text_cut_points(source, relation, split_by, num_splits))
        df = source.read(relation, preds)
    else:
        lo, hi = column_bounds(source, relation, split_by, bounding_query)
        preds = numeric_split_predicates(split_by, lo, hi, num_splits)
        if limit_to_bounds and lo is not None:
            preds = [f"({p} AND {split_by} BETWEEN {sql_literal(lo)} AND {sql_literal(hi)})" for p in preds]
        df = source.read(relation, preds)
    return df
