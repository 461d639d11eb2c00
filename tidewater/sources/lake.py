"""Reading the lake's Parquet tables.

A lake folder holds one ``<name>.parquet`` dataset per table. Reads are lazy, so the
filters and column selections of the calling job reach the Parquet scan
(``PushedFilters`` and ``ReadSchema`` in the physical plan).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one lake table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when nothing has been written at its path yet.

    Any other failure is raised: a log that can't be read is not an empty log.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
