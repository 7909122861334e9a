"""Hand-worked cases of exact means, tokens, empty feeds and rejects. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions.text import space_tokens
from contrail.operators import flights as fl
from contrail.operators import weblogs
from contrail.plans import flights, landing, stream_jobs, streams

FEED = ("msg_id long, topic string, kafka_partition int, kafka_offset long, ingested_at timestamp, "
        "msg_key string, value string")


def write_feed(spark, folder, name, lines, topic="ontime.live"):
    rows = [(i, topic, 0, i, dt.datetime(2026, 3, 2, 12, 0, i), None, line)
            for i, line in enumerate(lines)]
    spark.createDataFrame(rows, FEED).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_equal_means_rank_by_name(spark):
    rows = [("AA", 0.1)] * 3 + [("BB", 0.1)]
    ontime = spark.createDataFrame(rows, "carrier string, arr_delay double")
    board = fl.top_ontime_carriers(fl.carrier_arrival_delay(ontime)).collect()
    assert [(r.carrier, r.avg_delay) for r in board] == [("AA", 0.1), ("BB", 0.1)]


def test_integer_mean_of_a_large_size(spark):
    sizes = spark.createDataFrame([(9007199254740993,)], "content_size long")
    assert weblogs.content_size_stats(sizes).first().avg_size == 9007199254740993


def test_delays_of_any_length_have_a_mean(spark, scratch_dir):
    # Made-up lines: 13 digits, 7 decimals, and more digits than any number type holds.
    line = '2021,3,14,2021-03-14,"{}","KIX","OSL",{},{}'
    delays = {"AA": ["9999999999999", "1"], "BB": ["0.0000004", "0.0000004"], "CC": ["20.10"] * 3,
              "DD": ["20.10"], "EE": ["9" * 400, "1.5"]}
    lines = [line.format(c, d, d) for c, values in delays.items() for d in values]
    write_feed(spark, scratch_dir, "flight_feed", lines)
    means = {"AA": 5e12, "BB": 4e-7, "CC": 20.1, "DD": 20.1, "EE": 4.995e17}
    for query in (flights.carrier_arrival_delay, streams.stream_running_mean):
        got = {r.carrier: r.avg_delay for r in query(spark, scratch_dir).collect()}
        assert got == pytest.approx(means, rel=1e-15)
        assert got["CC"] == got["DD"]
    job = streams.Job(folder=f"{scratch_dir}/board")
    for _ in range(2):  # the second run resumes the first
        board = stream_jobs.origin_carrier_board_job(spark, scratch_dir, job=job).collect()
        assert [r.carrier for r in board] == ["BB", "CC", "DD", "AA", "EE"]
        write_feed(spark, scratch_dir, "flight_feed", lines[:1])


def test_tokens_before_a_line_end(spark):
    lines = spark.createDataFrame([("  \r",), ("  ",), ("",)], "value string")
    tokens = [r[0] for r in lines.select(space_tokens(F.col("value"))).collect()]
    assert tokens == [["", "", "\r"], [], [""]]


def test_rejects_are_kept(spark, scratch_dir):
    write_feed(spark, scratch_dir, "airport_pair_feed", ['"KIX","OSL"', "junk", None])
    good = flights.ingest_airport_pairs(spark, scratch_dir, folder=f"{scratch_dir}/out")
    assert [(r.origin, r.dest) for r in good.collect()] == [("KIX", "OSL")]
    kept = landing.rejects(spark, f"{scratch_dir}/out").orderBy("msg_id").collect()
    assert [(r.value, r.reason) for r in kept] == [("junk", "malformed"), (None, "null")]
    with pytest.raises(Exception, match="malformed"):
        flights.ingest_airport_pairs(spark, scratch_dir, on_error="fail").collect()


def test_a_job_resumes_in_its_folder_and_a_new_one_replaces_its_table(spark, scratch_dir):
    line = '2021,3,14,2021-03-14,"{}","KIX","OSL",{},5.00'
    write_feed(spark, scratch_dir, "flight_feed", [line.format("QQ", "4.00")])
    job = streams.Job(folder=f"{scratch_dir}/job", store=f"{scratch_dir}/store")
    board = lambda j: [(r.carrier, r.avg_delay) for r in stream_jobs.origin_carrier_board_job(
        spark, scratch_dir, job=j).collect()]
    assert board(job) == [("QQ", 4.0)]
    write_feed(spark, scratch_dir, "flight_feed", [line.format("QQ", "8.00"),
                                                   line.format("ZZ", "1.00")])
    assert board(job) == [("ZZ", 1.0), ("QQ", 6.0)]
    assert board(job) == [("ZZ", 1.0), ("QQ", 6.0)]
    only_new = lambda: spark.readStream.schema(FEED).parquet(f"{scratch_dir}/other")
    spark.createDataFrame([(9, "t", 0, 9, dt.datetime(2026, 3, 3), None, line.format("NN", "2.00"))],
                          FEED).write.parquet(f"{scratch_dir}/other")
    fresh = streams.Job(folder=f"{scratch_dir}/job2", store=f"{scratch_dir}/store", source=only_new)
    assert board(fresh) == [("NN", 2.0)]
