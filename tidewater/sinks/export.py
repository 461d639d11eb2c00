"""Exports from lake files into existing database tables.

The target table must exist beforehand: an export never creates or replaces it,
it only appends rows. File fields map to the named target columns; target columns
that are not named get the table's own default, or NULL without one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingTargetTable(RuntimeError):
    """The export target does not exist."""


@dataclass
class CatalogTable:
    """A table of the Spark catalog (for example a warehouse table)."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def columns(self) -> list[str]:
        return self.spark.table(self.name).columns

    def append(self, df: DataFrame) -> None:
        columns = ", ".join(f"`{c}`" for c in df.columns)
        self.spark.sql(f"INSERT INTO {self.name} ({columns}) SELECT * FROM {{rows}}", rows=df)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


@dataclass
class JdbcTable:
    """A table in a database reached over JDBC. Credentials come from the caller."""

    spark: SparkSession
    url: str
    name: str
    properties: dict = field(default_factory=dict)

    def exists(self) -> bool:
        try:
            self.read().schema
        except Exception:  # the database reports a missing table as an error
            return False
        return True

    def columns(self) -> list[str]:
        return self.read().columns

    def append(self, df: DataFrame) -> None:
        df.write.jdbc(self.url, self.name, mode="append", properties=self.properties)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.name, properties=self.properties)


def export_rows(rows: DataFrame, target: CatalogTable | JdbcTable, columns: list[str] | None = None) -> None:
    """Append ``rows`` to an existing table, mapping them to ``columns`` (default: all, in order).

    Target columns left out of ``columns`` receive their defaults.
    """
    if not target.exists():
        raise MissingTargetTable(f"export target {target.name} does not exist")
    target_cols = target.columns()
    named = columns or target_cols[: len(rows.columns)]
    if len(named) != len(rows.columns):
        raise ValueError("give one target column per exported field")
    unknown = [c for c in named if c not in target_cols]
    if unknown:
        raise ValueError(f"unknown target columns: {unknown}")
    types = dict(target.read().dtypes)
    target.append(rows.toDF(*named).select(*[F.col(c).cast(types[c]) for c in named]))
