"""Streaming sources and running aggregates. Each query takes ``(spark, tables_dir)``.

Streaming jobs with serving tables are in :mod:`contrail.plans.stream_jobs`, and
streaming journeys and the per-interval leaderboard in
:mod:`contrail.plans.stream_journeys`.

The table's files are streamed into the same operators the batch queries use; state
lives in the query checkpoint and the results are published after every micro-batch as
snapshot tables.

By default a call works in a new run folder under ``spark.checkpoint.dir``, reads the
whole table and returns the final published result. A :class:`Job` changes that: give it
a folder and a later call resumes where the last one stopped; a store, and the tables are
published there; a source, and the job reads that stream, for example Kafka
(:func:`contrail.sources.feeds.kafka_records`, then
:func:`~contrail.sources.feeds.kafka_to_feed`); an interval, and it runs until stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import run_folder
from contrail.operators import flights as fl
from contrail.operators import ingest as ing
from contrail.operators import weblogs as wl
from contrail.operators import words as wd
from contrail.operators import sketches as sk
from contrail.sinks.keyed import KeyedPublisher, KeyedTable
from contrail.sinks.snapshots import BatchPublisher, SnapshotTable
from contrail.sources.replay import (land_in_order, longest_slice_seconds, replay_stream,
                                     table_stream, time_range)
from contrail.sources.tables import read_table, table_path
from contrail.streaming import console
from contrail.streaming.runner import await_all, run_foreach_batch, run_to_files, written_rows

DEFAULT_SLICES = 4
ORDER_COLUMN = {"flight_feed": "ingested_at", "schedule_feed": "ingested_at",
                "airport_pair_feed": "ingested_at", "access_log_lines": "received_at",
                "text_lines": "received_at"}


@dataclass(frozen=True)
class Feed:
    """A feed that can be streamed any number of times."""

    stream: Callable[[], DataFrame]


@dataclass(frozen=True)
class Job:
    """Where and how a streaming job runs.

    ``folder`` holds checkpoints and rejects, ``store`` the published tables (the folder,
    unless given). ``source`` returns a new stream with the feed's columns on each call.
    ``interval``, such as ``10 seconds``, keeps the job running until it is stopped.
    ``show``, such as ``print``, receives the published rows as text after every batch, and
    how many lines of it were accepted and rejected.
    """

    folder: str | None = None
    store: str | None = None
    source: Callable[[], DataFrame] | None = None
    interval: str | None = None
    show: Callable[[str], None] | None = None

    def located(self, spark: SparkSession, name: str) -> "Job":
        folder = (self.folder or run_folder(spark, name)).rstrip("/")
        return replace(self, folder=folder, store=(self.store or folder).rstrip("/"))

    def feed(self, spark: SparkSession, tables_dir: str, table: str) -> Feed:
        return Feed(self.source or (lambda: table_stream(spark, table_path(tables_dir, table))))

    def table(self, spark: SparkSession, name: str) -> SnapshotTable:
        return SnapshotTable(spark, f"{self.store}/{name}")

    def keyed_table(self, spark: SparkSession, name: str, key: list[str] | None = None,
                    fold=None) -> KeyedTable:
        return KeyedTable(spark, f"{self.store}/{name}", key, fold)

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def watched(self, handler, text: Callable[[], str]):
        """A ``foreachBatch`` function that also shows ``text()`` once the batch is published."""
        if self.show is None:
            return handler

        def handle(batch: DataFrame, batch_id: int) -> None:
            handler(batch, batch_id)
            self.show(text())
        return handle

    def keep_rejects(self, classified: DataFrame, fmt: ing.LineFormat, name: str = "rejects",
                     path: str = "rejects"):
        """Start a query that appends the rejected lines of a stream to ``path`` in the folder."""
        if self.show:
            classified = console.count_lines(classified, fmt.name)
        return run_to_files(ing.rejected_rows(classified, fmt), self.checkpoint(name),
                            f"{self.folder}/{path}", processing_time=self.interval, wait=False)

    @contextmanager
    def line_counts(self, spark: SparkSession, *queries):
        """While it is open, the counts of accepted and rejected lines are shown."""
        if self.show is None:
            yield
            return
        listener = console.LineCounts(self.show)
        spark.streams.addListener(listener)
        try:
            yield
        finally:
            spark.streams.removeListener(listener)
            # A short query can end before the listener hears of its batches.
            for query in queries:
                for progress in query.recentProgress:
                    listener.report(progress)

    def wait(self, spark: SparkSession, *queries) -> None:
        """Wait for the queries of the job and raise the first failure."""
        with self.line_counts(spark, *queries):
            await_all(*queries)


class Replay:
    """A table landed in time-ordered slices under ``run/landing`` and read back
    as a stream; :meth:`land` may be called in parts to stop and resume."""

    def __init__(self, spark: SparkSession, tables_dir: str, table: str, run: str,
                 slices: int = DEFAULT_SLICES, files_per_trigger: int | None = None):
        self.spark = spark
        self.df = read_table(spark, tables_dir, table)
        self.order_col = ORDER_COLUMN[table]
        self.landing = f"{run}/landing/{table}"
        self.slices = slices
        # A slice is written by as many tasks as read the table: one slice per micro-batch.
        self.files_per_trigger = files_per_trigger or max(1, self.df.rdd.getNumPartitions())
        self.bounds: list[int] | None = None

    def land(self, first: int = 0, last: int | None = None) -> "Replay":
        self.bounds = land_in_order(self.df, self.order_col, self.landing, self.slices,
                                    first, last, self.bounds)
        return self

    def safe_lateness_seconds(self, margin: int = 60) -> int:
        """A watermark delay under which no replayed row is late: the widest slice
        plus a margin (see :func:`contrail.sources.replay.longest_slice_seconds`)."""
        lo, hi = time_range(self.df, self.order_col)
        return longest_slice_seconds(self.bounds, lo, hi) + margin

    def stream(self) -> DataFrame:
        return replay_stream(self.spark, self.landing, self.df.schema, self.files_per_trigger)


def _publish_running(spark: SparkSession, job: Job, running: DataFrame, transform=None,
                     name: str = "published", cluster_by=None) -> SnapshotTable:
    table = job.table(spark, name)
    publish = BatchPublisher(table, transform, cluster_by, job.checkpoint(name))
    run_foreach_batch(running, job.checkpoint(name),
                      job.watched(publish, lambda: console.preview(name, table.read())),
                      output_mode="complete", processing_time=job.interval)
    return table


def accepted_stream(stream: DataFrame, fmt: ing.LineFormat, keep=()) -> DataFrame:
    return ing.accepted_rows(ing.classify(stream, fmt, keep=keep), fmt, keep=keep)


# -- sources -----------------------------------------------------------------

def text_line_source(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """text_lines read as a stream in capture order and collected batch by batch."""
    job = job.located(spark, "text_line_source")
    lines = job.feed(spark, tables_dir, "text_lines").stream().select(
        "line_id", "received_at", "value")
    out = f"{job.store}/lines"
    run_to_files(lines, job.checkpoint("lines"), out, processing_time=job.interval)
    return written_rows(lines, out)


# -- running aggregates -----------------------------------------------------

def stream_running_counts(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """All-time departures per origin, published in full after every batch."""
    job = job.located(spark, "stream_running_counts")
    pairs = accepted_stream(job.feed(spark, tables_dir, "airport_pair_feed").stream(),
                      ing.AIRPORT_PAIRS)
    return _publish_running(spark, job, fl.departures_by_airport(pairs)).read()


def stream_top_k(spark: SparkSession, tables_dir: str, k: int = fl.DEFAULT_K,
                 job: Job = Job()) -> DataFrame:
    """The 10 busiest origins, re-ranked from all-time counts after every batch."""
    job = job.located(spark, "stream_top_k")
    pairs = accepted_stream(job.feed(spark, tables_dir, "airport_pair_feed").stream(),
                      ing.AIRPORT_PAIRS)
    return _publish_running(spark, job, fl.departures_by_airport(pairs),
                            lambda counts: fl.top_airports(counts, "origin", k)).read()


def stream_running_mean(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """All-time arrival delay sum, count and mean per carrier."""
    job = job.located(spark, "stream_running_mean")
    ontime = accepted_stream(job.feed(spark, tables_dir, "flight_feed").stream(), ing.ONTIME)
    return _publish_running(spark, job, fl.carrier_arrival_delay(ontime)).read()


def stream_leaderboard(spark: SparkSession, tables_dir: str, k: int = fl.DEFAULT_K,
                       job: Job = Job()) -> DataFrame:
    """Carriers per origin re-ranked on all-time means after every batch."""
    job = job.located(spark, "stream_leaderboard")
    ontime = accepted_stream(job.feed(spark, tables_dir, "flight_feed").stream(), ing.ONTIME)
    return _publish_running(spark, job, fl.origin_carrier_delay(ontime),
                            lambda s: fl.delay_board(s, ["origin"], "carrier", k)).read()


def stream_size_stats(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """All-time response size figures; no row while nothing is accepted."""
    job = job.located(spark, "stream_size_stats")
    reqs = accepted_stream(job.feed(spark, tables_dir, "access_log_lines").stream(),
                     ing.ACCESS_LOG)
    return _publish_running(spark, job, wl.size_figures(reqs), wl.with_integer_mean).read()


def stream_frequent_ips(spark: SparkSession, tables_dir: str,
                        threshold: int = wl.FREQUENT_THRESHOLD, job: Job = Job()) -> DataFrame:
    """Addresses with more than ``threshold`` requests so far. The per-address
    counts run in update mode: a batch carries only the addresses it touched, and
    those now above the threshold join the published set (counts only grow, so an
    address never leaves it)."""
    job = job.located(spark, "stream_frequent_ips")
    reqs = accepted_stream(job.feed(spark, tables_dir, "access_log_lines").stream(),
                     ing.ACCESS_LOG)
    return _publish_updates(spark, job, wl.requests_by_ip(reqs), "ip_address", "frequent_ips",
                            lambda updates: wl.frequent_ips(updates, threshold))


def stream_seeded_word_counts(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """Running word counts plus the seed counts. The published table starts as the
    seed itself, so seed words are present before and after every batch; the
    counts run in update mode, and each batch replaces only the words it touched
    with their running count plus seed."""
    job = job.located(spark, "stream_seeded_word_counts")
    seed = read_table(spark, tables_dir, "seed_words").select(
        "word", F.col("n").cast("bigint").alias("n"))
    lines = job.feed(spark, tables_dir, "text_lines").stream()

    def with_seed(updates: DataFrame) -> DataFrame:
        seeded = updates.join(seed.withColumnRenamed("n", "seed_n"), on="word", how="left")
        return seeded.select("word", (F.col("n") + F.coalesce("seed_n", F.lit(0)))
                             .cast("bigint").alias("n"))

    return _publish_updates(spark, job, wd.word_counts(lines), "word", "word_counts", with_seed, seed)


def seeded_word_count_job(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    return stream_seeded_word_counts(spark, tables_dir, job)


def stream_running_arrivals(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """All-time arrivals per destination, the arrivals side of the running counts."""
    job = job.located(spark, "stream_running_arrivals")
    pairs = accepted_stream(job.feed(spark, tables_dir, "airport_pair_feed").stream(),
                      ing.AIRPORT_PAIRS)
    return _publish_running(spark, job, fl.arrivals_by_airport(pairs)).read()


def stream_endpoint_counts(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """All-time requests per endpoint for endpoint sets too large to re-emit every
    batch: the aggregate runs in update mode, so a micro-batch carries only the
    endpoints it touched, and only these are written."""
    job = job.located(spark, "stream_endpoint_counts")
    reqs = accepted_stream(job.feed(spark, tables_dir, "access_log_lines").stream(),
                     ing.ACCESS_LOG)
    return _publish_updates(spark, job, wl.endpoint_counts(reqs), "endpoint", "endpoint_counts")


def stream_requests_by_ip(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """All-time requests per client address, published like the endpoint counts."""
    job = job.located(spark, "stream_requests_by_ip")
    reqs = accepted_stream(job.feed(spark, tables_dir, "access_log_lines").stream(),
                           ing.ACCESS_LOG)
    return _publish_updates(spark, job, wl.requests_by_ip(reqs), "ip_address", "requests_by_ip")


def _publish_updates(spark: SparkSession, job: Job, counts: DataFrame, key: str, name: str,
                     transform=None, start: DataFrame | None = None) -> DataFrame:
    """Run counts per ``key`` in update mode and append the changed rows of each batch."""
    table = job.keyed_table(spark, name, [key])
    if start is None:
        table.full.ensure((transform(counts) if transform else counts).schema)
    else:
        table.full.publish(start, version=0)
    publish = KeyedPublisher(table, job.checkpoint(name), transform, start)
    run_foreach_batch(counts, job.checkpoint(name),
                      job.watched(publish, lambda: console.preview(name, table.read())),
                      output_mode="update", processing_time=job.interval)
    return table.read()


def stream_approx_busiest_airports(spark: SparkSession, tables_dir: str,
                                   k: int = fl.DEFAULT_K, job: Job = Job()) -> DataFrame:
    """The 10 busiest origins estimated from a frequent-items sketch kept as the
    stream's only state row: state stays bounded however many airports appear."""
    job = job.located(spark, "stream_approx_busiest_airports")
    pairs = accepted_stream(job.feed(spark, tables_dir, "airport_pair_feed").stream(),
                      ing.AIRPORT_PAIRS)
    return _publish_running(spark, job, sk.sketch_state(pairs, "origin"),
                            lambda state: sk.top_from_state(state, "origin", k)).read()


def stream_approx_top_endpoints(spark: SparkSession, tables_dir: str,
                                k: int = wl.DEFAULT_K, job: Job = Job()) -> DataFrame:
    """The 10 most requested endpoints estimated from a frequent-items sketch kept
    as the stream's only state row, however many distinct endpoints appear."""
    job = job.located(spark, "stream_approx_top_endpoints")
    reqs = accepted_stream(job.feed(spark, tables_dir, "access_log_lines").stream(),
                     ing.ACCESS_LOG)
    return _publish_running(spark, job, sk.sketch_state(reqs, "endpoint"),
                            lambda state: sk.top_from_state(state, "endpoint", k)).read()


def stream_response_code_counts(spark: SparkSession, tables_dir: str,
                                job: Job = Job()) -> DataFrame:
    """All-time requests per status code, published in full after every batch."""
    job = job.located(spark, "stream_response_code_counts")
    reqs = accepted_stream(job.feed(spark, tables_dir, "access_log_lines").stream(),
                     ing.ACCESS_LOG)
    return _publish_running(spark, job, wl.response_code_counts(reqs)).read()


def legs_stream(replay: Feed | Replay, keep=()) -> DataFrame:
    return accepted_stream(replay.stream(), ing.SCHEDULE, keep=keep)
