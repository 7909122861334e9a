"""Replay and Kafka sources: restarts neither repeat nor skip lines, and Kafka
records decode to the feed's columns."""

from __future__ import annotations

import datetime as dt

from contrail.operators import ingest as ing
from contrail.plans import streams as st
from contrail.sources.feeds import decode_feed_records, kafka_to_feed
from contrail.sources.tables import read_table
from contrail.streaming.runner import run_to_files
from tests.compare import assert_same_rows, spark_rows


def test_replay_restart_neither_repeats_nor_skips(spark, sf01, scratch_dir):
    replay = st.Replay(spark, sf01, "text_lines", scratch_dir, slices=5)
    out, ckpt = f"{scratch_dir}/lines", f"{scratch_dir}/ckpt"
    replay.land(0, 2)
    run_to_files(replay.stream(), ckpt, out)
    replay.land(2, None)
    run_to_files(replay.stream(), ckpt, out)
    run_to_files(replay.stream(), ckpt, out)      # nothing new: no change
    got = spark.read.parquet(out).select("line_id", "received_at", "value")
    assert_same_rows(spark_rows(got), spark_rows(read_table(spark, sf01, "text_lines")))


def test_kafka_records_decode_like_the_feed(spark):
    # Made-up Kafka source rows (key, value, topic, partition, offset, timestamp).
    ts = dt.datetime(2026, 3, 2, 0, 0, 1)
    rows = [(b"IAL", b'2021,3,14,2021-03-14,"EC","IAL","QAO",20.00,22.00', "ontime.live", 0, 5, ts),
            (None, None, "ontime.live", 0, 6, ts)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp")
    feed = kafka_to_feed(records)
    lines = decode_feed_records(feed).collect()
    assert [(r.topic, r.kafka_partition, r.kafka_offset) for r in lines] == [("ontime.live", 0, 5)]
    accepted = ing.ingest_ontime(feed).accepted.collect()
    assert [(r.carrier, r.dep_delay) for r in accepted] == [("EC", 20.0)]


def test_text_file_stream_word_counts(spark, scratch_dir):
    import os
    from contrail.operators import words as wd
    from contrail.sinks.snapshots import BatchPublisher, SnapshotTable
    from contrail.sources.replay import text_file_stream
    from contrail.streaming.runner import run_foreach_batch
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    # Made-up text lines, landed as two files.
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("hello spark\n\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write(" spark  streams\n")
    seed = spark.createDataFrame([("hello", 1), ("world", 1)], "word string, n bigint")
    table = SnapshotTable(spark, os.path.join(scratch_dir, "counts"))
    run_foreach_batch(wd.word_counts(text_file_stream(spark, folder, files_per_trigger=1)),
                      os.path.join(scratch_dir, "ckpt"),
                      BatchPublisher(table, lambda c: wd.add_seed(c, seed)), output_mode="complete")
    got = {r.word: r.n for r in table.read().collect()}
    assert got == {"hello": 2, "world": 1, "spark": 2, "streams": 1, "": 3}
    assert len(table.versions()) == 2
