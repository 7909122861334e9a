"""Captured message feeds and Kafka topics.

A feed is a table of message records: ``msg_id, topic, kafka_partition,
kafka_offset, ingested_at, msg_key, value``. Live, the same records come from
Kafka; :func:`kafka_records` reads them and :func:`kafka_to_feed` gives them the
feed's shape, so every downstream operator runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = ["msg_id", "topic", "kafka_partition", "kafka_offset", "ingested_at",
                "msg_key", "value"]
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def decode_feed_records(feed: DataFrame) -> DataFrame:
    """Lines of a feed with their record coordinates; tombstones (null value) give
    no line. The producer key is dropped and the line is kept byte for byte."""
    return (feed.where(F.col("value").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "ingested_at",
                    F.col("value").alias("line")))


def dedupe_feed_records(feed: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset).

    A record captured twice gives identical rows, so any one of them represents it.
    Records with equal values but different offsets are separate publications and
    both stay. Spark plans this as a two-phase aggregate: duplicates collapse before
    the shuffle.
    """
    return feed.dropDuplicates(RECORD_KEY).select(*FEED_COLUMNS)


def kafka_records(spark: SparkSession, brokers: str, topics: str,
                  starting_offsets: str = "earliest", streaming: bool = True) -> DataFrame:
    """Records of a comma-separated list of Kafka topics, from the earliest offset
    unless told otherwise. Needs the spark-sql-kafka package on the classpath;
    once a checkpoint exists, a stream resumes from it instead."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .load())


def kafka_to_feed(records: DataFrame) -> DataFrame:
    """Give Kafka source rows (key, value, topic, partition, offset, timestamp) the
    feed's columns. ``msg_id`` is a hash of the record coordinates."""
    return records.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"),
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("ingested_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
