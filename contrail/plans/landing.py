"""Writing a raw feed's lines once: accepted ones typed, rejected ones as captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import run_folder
from contrail.operators import ingest as ing
from contrail.sources.tables import read_table


def ingest_once(spark: SparkSession, feed: DataFrame, fmt: ing.LineFormat, run: str) -> DataFrame:
    """Write the classified feed (raw line kept only for rejects) and return its
    accepted rows read back."""
    return store_classified(spark, ing.classify(feed, fmt), run).select(fmt.id_col, *fmt.columns)


def store_classified(spark: SparkSession, classified: DataFrame, run: str) -> DataFrame:
    """Write an already classified feed like :func:`ingest_once` and return its accepted
    rows with all their columns."""
    slim = classified.where(F.col("status") != ing.HEADER).withColumn(
        "value", F.when(F.col("status") == ing.REJECTED, F.col("value")))
    ing.write_classified(slim, f"{run}/classified")
    stored = spark.read.schema(slim.schema).parquet(f"{run}/classified")
    return stored.where(F.col("status") == ing.ACCEPTED)


def rejects(spark: SparkSession, run: str, id_col: str = "msg_id") -> DataFrame:
    """The rejected lines that :func:`ingest_once` kept: id, raw value and reason."""
    kept = f"{id_col} bigint, value string, reason string, status string"
    stored = spark.read.schema(kept).parquet(f"{run}/classified")
    return stored.where(F.col("status") == ing.REJECTED).select(id_col, "value", "reason")


def ingest_table(spark: SparkSession, tables_dir: str, table: str, fmt: ing.LineFormat,
                 on_error: str = "drop", folder: str | None = None) -> DataFrame:
    """The accepted lines of a feed, typed. The feed is written once to ``folder`` (by
    default a new run folder), where :func:`rejects` finds the rejected lines. With
    ``on_error="fail"`` the first rejected line stops the run instead."""
    feed = read_table(spark, tables_dir, table)
    if on_error != "drop":
        return ing.ingest(feed, fmt, on_error).accepted
    return ingest_once(spark, feed, fmt, folder or run_folder(spark, f"ingest_{fmt.name}"))
