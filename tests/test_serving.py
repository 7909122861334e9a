"""Serving tables: reference SQL, repeatable publishing and idempotent batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from contrail.sinks.snapshots import BatchPublisher, SnapshotTable
from tests.compare import  spark_rows


def test_batch_publisher_ignores_repeated_and_stale_batches(spark, scratch_dir):
    table = SnapshotTable(spark, f"{scratch_dir}/board")
    publish = BatchPublisher(table)
    b0 = spark.createDataFrame([("A", 1)], "k string, n int")
    b1 = spark.createDataFrame([("A", 2)], "k string, n int")
    publish(b0, 0)
    publish(b1, 1)
    publish(b1.withColumn("n", F.lit(99)), 1)   # the same batch id again
    publish(b0, 0)                              # an older batch delivered late
    assert spark_rows(table.read()) == [("A", 2)]
    assert table.versions() == [1, 2]


def test_uncommitted_attempt_is_ignored(spark, scratch_dir):
    table = SnapshotTable(spark, f"{scratch_dir}/t")
    good = spark.createDataFrame([("A", 1)], "k string, n int")
    table.publish(good, version=1)
    # an attempt of version 2 that died before committing: data but no _SUCCESS
    spark.createDataFrame([("A", 9)], "k string, n int").write.parquet(
        f"{table.path(2)}/attempt=crashed")
    import os
    os.remove(f"{table.path(2)}/attempt=crashed/_SUCCESS")
    assert table.versions() == [1]
    assert spark_rows(table.read()) == [("A", 1)]
    table.publish(spark.createDataFrame([("A", 2)], "k string, n int"), version=2)
    assert spark_rows(table.read()) == [("A", 2)]


def test_merging_publisher_replaces_touched_keys_only(spark, scratch_dir):
    from contrail.sinks.snapshots import MergingPublisher
    table = SnapshotTable(spark, f"{scratch_dir}/counts")
    table.publish(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n bigint"), version=0)
    publish = MergingPublisher(table, key=["k"], start=table.read())
    publish(spark.createDataFrame([("b", 5), ("c", 2)], "k string, n bigint"), 0)
    publish(spark.createDataFrame([("c", 3)], "k string, n bigint"), 1)
    publish(spark.createDataFrame([("a", 99)], "k string, n bigint"), 1)   # repeated batch id
    publish(spark.createDataFrame([("a", 98)], "k string, n bigint"), 0)   # stale batch id
    assert sorted(spark_rows(table.read())) == [("a", 1), ("b", 5), ("c", 3)]
    assert table.versions() == [0, 1, 2]
