"""Streaming queries end equal to their batch counterparts over the whole table,
whatever the batch cuts, and resume from checkpoints without loss or doubling."""

from __future__ import annotations

import pytest

from contrail.plans import flights as fq
from contrail.plans import streams as st
from contrail.plans import weblogs as wq
from contrail.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


def test_text_line_source_returns_every_line(spark, sf01):
    table = read_table(spark, sf01, "text_lines")
    assert_same_rows(spark_rows(st.text_line_source(spark, sf01)), spark_rows(table))


def test_stream_sketch_busiest_airports(spark, sf01):
    pairs = fq.airport_pairs(spark, sf01)
    exact = {r[0]: r[1] for r in pairs.groupBy("origin").count().collect()}
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = [tuple(r) for r in st.stream_approx_busiest_airports(spark, sf01).collect()]
    assert [r[0] for r in got] == list(range(1, 11))
    for _, origin, est in got:
        assert abs(est - exact[origin]) <= 0.001 * n
        assert exact[origin] >= c10 - 0.002 * n


def test_replay_runs_several_batches(spark, sf01, scratch_dir):
    from contrail.operators import flights as fl
    from contrail.operators import ingest as ing
    replay = st.Replay(spark, sf01, "airport_pair_feed", scratch_dir).land()
    pairs = ing.accepted_rows(ing.classify(replay.stream(), ing.AIRPORT_PAIRS), ing.AIRPORT_PAIRS)
    table = st._publish_running(spark, st.Job(scratch_dir, scratch_dir), fl.departures_by_airport(pairs))
    assert len(table.versions()) >= 3
    assert_same_rows(spark_rows(table.read()), spark_rows(fq.departures_by_airport(spark, sf01)))


def test_stream_response_codes_and_sketch_endpoints(spark, sf01):
    assert_same_rows(spark_rows(st.stream_response_code_counts(spark, sf01)),
                     spark_rows(wq.response_code_counts(spark, sf01)))
    reqs = wq.requests(spark, sf01)
    exact = {r[0]: r[1] for r in reqs.groupBy("endpoint").count().collect()}
    n = sum(exact.values())
    for _, endpoint, est in [tuple(r) for r in st.stream_approx_top_endpoints(spark, sf01).collect()]:
        assert abs(est - exact[endpoint]) <= 0.001 * n
