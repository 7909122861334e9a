"""Reading the project's parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Selecting columns and filtering afterwards is enough: Catalyst pushes both into
    the parquet scan (``ReadSchema`` and ``PushedFilters`` in the plan).
    """
    return spark.read.parquet(table_path(tables_dir, name))
