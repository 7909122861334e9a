"""Journeys from stored legs, and counts that move to other numbers of partitions."""

from __future__ import annotations

import random

from contrail.operators import ingest as ing
from contrail.plans import stream_jobs, weblogs, weblogs_sql
from contrail.sinks.keyed import KeyedTable
from contrail.sources.tables import read_table
from contrail.streaming.resize import ResizableCounts
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_resized_state_matches_reference_sql(spark, sf01, duck_sf01):
    assert_same_rows(spark_rows(stream_jobs.resize_stream_state_job(spark, sf01, 2)),
                     duck_rows(duck_sf01, weblogs_sql.REQUESTS_BY_IP))


def test_counts_survive_any_resize(spark, sf01, scratch_dir):
    log = read_table(spark, sf01, "access_log_lines")
    parts = log.randomSplit([0.4, 0.3, 0.3], seed=3)
    stream = lambda: spark.readStream.schema(log.schema).parquet(f"{scratch_dir}/in")
    table = KeyedTable(spark, f"{scratch_dir}/counts", ["ip_address"])
    start = lambda: ResizableCounts(spark, f"{scratch_dir}/job", table, ing.ACCESS_LOG, "ip_address", 2)
    sizes = (5, 1, 3)
    for part, size in zip(parts, sizes):
        part.write.mode("append").parquet(f"{scratch_dir}/in")
        counts = start()  # as after a restart
        counts.run(stream())
        counts.resize(size)
    assert_same_rows(spark_rows(counts.run(stream())), spark_rows(weblogs.requests_by_ip(spark, sf01)))
    for epoch, size in enumerate((2, *sizes)):
        state = spark.read.format("state-metadata").load(counts.checkpoint(epoch))
        assert {r.numPartitions for r in state.collect()} == {size}
    assert_same_rows(spark_rows(counts.rejects()), spark_rows(ing.ingest_access_log(log).rejected))
