"""Clients whose requests fail in bursts."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import stream_jobs, weblogs_sql
from contrail.plans.streams import Job
from contrail.sinks.snapshots import SnapshotTable
from contrail.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_bursts_match_reference_sql_however_lines_arrive(spark, sf01, duck_sf01, scratch_dir):
    expected = duck_rows(duck_sf01, weblogs_sql.FAILING_CLIENTS)
    assert max(r[2] for r in expected) > 1
    log = read_table(spark, sf01, "access_log_lines")
    job = Job(folder=f"{scratch_dir}/job")
    for part in (1, 0, 2):  # a client's lines arrive in three runs, out of order
        log.where(F.pmod(F.hash("line_id"), F.lit(3)) == part).write.mode("append").parquet(
            f"{scratch_dir}/access_log_lines.parquet")
        got = stream_jobs.failing_clients_job(spark, scratch_dir, limit=2, job=job)
    assert_same_rows(spark_rows(got), expected)
    alerts = SnapshotTable(spark, f"{scratch_dir}/job/alerts").read_all()
    assert sorted(r.ip_address for r in alerts.collect()) == sorted(r[0] for r in expected if r[2] > 2)
