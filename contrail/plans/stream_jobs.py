"""Streaming jobs: one raw feed streamed into serving tables, with rejects kept
and progress in checkpoints. Each takes ``(spark, tables_dir)`` and, optionally, a
:class:`~contrail.plans.streams.Job` that says where it runs, reads and publishes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators import flights as fl
from contrail.operators import ingest as ing
from contrail.operators import journeys as jr
from contrail.operators import traffic as tr
from contrail.operators import weblogs as wl
from contrail.operators.aggregate import DELAY, count_by, exact, mean, sum_count
from contrail.operators.ranking import top_k, top_k_per_group
from contrail.plans.streams import Feed, Job, Replay, legs_stream
from contrail.sinks import serving as sv
from contrail.sinks.keyed import KeyedPublisher
from contrail.sinks.snapshots import BatchPublisher, MergingPublisher
from contrail.streaming.console import LINES, labelled, preview, report_lines
from contrail.streaming.legs import LegStore
from contrail.streaming.resize import PARTITIONS, ResizableCounts
from contrail.streaming.runner import run_foreach_batch

# -- board jobs ---------------------------------------------------------------

BOARDS = {
    # board: (delay statistics, group columns, member column, serving rows)
    "origin_airline": (fl.origin_carrier_delay, ["origin"], "carrier", sv.origin_airline_rows),
    "origin_destination": (fl.origin_dest_delay, ["origin"], "dest", sv.origin_destination_rows),
    "top_carriers_route": (fl.route_carrier_delay, ["origin", "dest"], "carrier",
                           sv.top_carriers_route_rows),
}


class BoardJob:
    """Stream an on-time feed into one serving board.

    Two queries read the feed: one appends rejected lines (with msg_id and raw
    value) to ``rejects``, the other keeps (group, member) sums and counts in its
    state store and, after every batch, ranks them and publishes the board as the
    snapshot of that batch id. Stopping and starting again with the same run folder
    resumes both from their checkpoints.

    ``source`` has a method ``stream`` that returns a new streaming DataFrame with the
    feed's columns each time it is called."""

    def __init__(self, spark: SparkSession, source: Feed | Replay, job: Job, board: str,
                 k: int = 10):
        self.spark = spark
        self.source = source
        self.job = job
        self.board = board
        self.k = k
        self.table = job.table(spark, board)
        self.table.ensure(sv.SCHEMAS[board])

    def publisher(self) -> BatchPublisher:
        _, group, member, rows = BOARDS[self.board]
        return BatchPublisher(self.table,
                              lambda s: rows(fl.delay_board(s, group, member, self.k)),
                              cluster_by=sv.CLUSTERING[self.board],
                              job=self.job.checkpoint(self.board))

    def run_once(self) -> None:
        """Run both queries, concurrently, until the input present is processed or, with
        an interval, until they are stopped."""
        classified = ing.classify(self.source.stream(), ing.ONTIME)
        rejects = self.job.keep_rejects(classified, ing.ONTIME)
        stats_fn = BOARDS[self.board][0]
        stats = stats_fn(ing.accepted_rows(ing.classify(self.source.stream(), ing.ONTIME),
                                           ing.ONTIME))
        publish = self.job.watched(self.publisher(), lambda: preview(self.board, self.read()))
        board = run_foreach_batch(stats, self.job.checkpoint(self.board), publish,
                                  output_mode="complete", processing_time=self.job.interval,
                                  wait=False)
        self.job.wait(self.spark, board, rejects)

    def read(self) -> DataFrame:
        return self.table.read().orderBy(*sv.CLUSTERING[self.board])


def _board_job(spark: SparkSession, tables_dir: str, board: str, job: Job) -> DataFrame:
    job = job.located(spark, f"{board}_board_job")
    board_job = BoardJob(spark, job.feed(spark, tables_dir, "flight_feed"), job, board)
    board_job.run_once()
    return board_job.read()


def origin_carrier_board_job(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    return _board_job(spark, tables_dir, "origin_airline", job)


def origin_destination_board_job(spark: SparkSession, tables_dir: str,
                                 job: Job = Job()) -> DataFrame:
    return _board_job(spark, tables_dir, "origin_destination", job)


def route_carrier_board_job(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    return _board_job(spark, tables_dir, "top_carriers_route", job)


def restart_board_job_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carriers-per-origin board job stopped after half the feed and started
    again on the same checkpoints once the rest has landed."""
    place = Job().located(spark, "restart_board_job")
    replay = Replay(spark, tables_dir, "flight_feed", place.folder)
    half = replay.slices // 2
    replay.land(0, half)
    BoardJob(spark, replay, place, "origin_airline").run_once()
    replay.land(half, None)
    job = BoardJob(spark, replay, place, "origin_airline")
    job.run_once()
    return job.read()


def idempotent_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board job, after which its last batch and its first batch are delivered
    to the sink again, as after a crash: the published board must not change."""
    place = Job().located(spark, "idempotent_batch_replay")
    replay = Replay(spark, tables_dir, "flight_feed", place.folder).land()
    job = BoardJob(spark, replay, place, "origin_airline")
    job.run_once()
    last_batch = max(job.table.job_batches(place.checkpoint("origin_airline")))
    # A stale state: the statistics of the first landed slice only.
    first_bound = replay.bounds[0] if replay.bounds else None
    early = replay.df
    if first_bound is not None:
        early = early.where(F.col(replay.order_col) < F.timestamp_micros(F.lit(first_bound)))
    stale_state = fl.origin_carrier_delay(ing.ingest_ontime(early).accepted)
    publish = job.publisher()
    publish(stale_state, last_batch)
    publish(stale_state, 0)
    return job.read()


# -- access log report ----------------------------------------------------

def access_log_report_job(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """Running size figures, requests per status code, frequent clients (first 100
    in ascending order) and the 10 most requested endpoints from one read of the
    log stream: every request contributes one row per statistic kind to a single
    streaming aggregate. A batch hands on only the counts it changed, and each report, none
    of which is long, follows from its last form and these. Rejected lines are appended to
    ``rejects``."""
    job = job.located(spark, "access_log_report_job")
    replay = job.feed(spark, tables_dir, "access_log_lines")
    classified = ing.classify(replay.stream(), ing.ACCESS_LOG)
    rejects = job.keep_rejects(classified, ing.ACCESS_LOG)
    reqs = ing.accepted_rows(ing.classify(replay.stream(), ing.ACCESS_LOG), ing.ACCESS_LOG)
    kinds = F.array(
        F.struct(F.lit("size").alias("kind"), F.lit(None).cast("string").alias("key")),
        F.struct(F.lit("code").alias("kind"), F.col("response_code").cast("string").alias("key")),
        F.struct(F.lit("ip").alias("kind"), F.col("ip_address").alias("key")),
        F.struct(F.lit("endpoint").alias("kind"), F.col("endpoint").alias("key")))
    stats = (reqs.select(F.explode(kinds).alias("s"), "content_size")
             .groupBy("s.kind", "s.key")
             .agg(*wl.size_columns()))
    label, kind, key = job.checkpoint("report"), F.col("kind"), F.col("key")
    counts_of = lambda name, column: lambda changed: changed.where(kind == name).select(
        column, "n")
    smallest_ips = lambda old, new: wl.capped_report(
        new if old is None else old.union(new).distinct(), "ip_address")
    # A batch without requests changes nothing.
    latest_size = lambda old, new: wl.latest_figures(new if old is None else old.unionByName(new))
    size_table = job.table(spark, "size_stats")
    reports = [
        MergingPublisher(job.table(spark, "response_codes"), ["response_code"], job=label,
                         transform=counts_of("code", key.cast("int").alias("response_code"))),
        MergingPublisher(job.table(spark, "frequent_ips"), merge=smallest_ips, job=label,
                         transform=lambda changed: wl.frequent_ips(
                             counts_of("ip", key.alias("ip_address"))(changed))),
        MergingPublisher(job.table(spark, "top_endpoints"), merge=wl.top_endpoints_so_far, job=label,
                         transform=counts_of("endpoint", key.alias("endpoint"))),
        MergingPublisher(size_table, merge=latest_size, job=label,
                         transform=lambda changed: wl.with_integer_mean(
                             changed.where(kind == "size"))),
    ]

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        for report in reports:
            report(changed, batch_id)
        changed.unpersist()

    shown = job.watched(publish, lambda: labelled(log_report_lines(spark, job)))
    report = run_foreach_batch(stats, label, shown, output_mode="update",
                               processing_time=job.interval, wait=False)
    job.wait(spark, report, rejects)
    return size_table.read()


def log_report_lines(spark: SparkSession, job: Job) -> DataFrame:
    """The reports that :func:`access_log_report_job` published to the job's store, as lines."""
    read = lambda name: job.table(spark, name).read()
    number = lambda order: F.row_number().over(Window.orderBy(order))  # short reports
    size, n = read("size_stats"), F.col("n")
    return (report_lines(size, "Content Size", F.lit(1), "Avg: ", F.col("avg_size"), ", Min: ",
                         F.col("min_size"), ", Max: ", F.col("max_size"))
            .unionByName(report_lines(read("response_codes"), "Response code counts",
                                      number("response_code"), "(", F.col("response_code"), ",", n, ")"))
            .unionByName(report_lines(read("frequent_ips"), "All IPAddresses > 10 times",
                                      number("ip_address"), F.col("ip_address")))
            .unionByName(report_lines(read("top_endpoints"), "Top Endpoints", F.col("rank"), "(",
                                      F.col("endpoint"), ",", n, ")")))


def airport_report_lines(counts: DataFrame, k: int = fl.DEFAULT_K) -> DataFrame:
    """The busiest airports as lines, from counts per ``label`` and ``airport``."""
    top = top_k_per_group(counts, ["label"], [F.desc("n"), "airport"], k)
    return top.select("label", F.col("rank").cast("int").alias("line_no"), F.concat(
        F.lit("("), "airport", F.lit(","), F.col("n").cast("string"), F.lit(")")).alias("text"))


def carrier_report_lines(totals: DataFrame, k: int = fl.DEFAULT_K) -> DataFrame:
    """The most punctual carriers as lines, from exact sums ``total`` per carrier. Mean and sum
    are rounded half up from their decimal values."""
    top = top_k(totals.withColumn("avg_delay", mean("total")), [F.col("avg_delay"), F.col("carrier")], k)
    shown = lambda value: F.round(value, 2).cast("decimal(38,2)")
    total, n = F.col("total"), F.col("n")
    average = F.coalesce(shown(total.try_cast(DELAY) / n), shown(total / n))
    return report_lines(top, "Top 10 Carriers by arrival Performance", F.col("rank"), "(",
                        F.col("carrier"), ",Avg: ", average, ", Sum: ", shown(total), ", Size: ", n, ")")


def console_reports_job(spark: SparkSession, tables_dir: str, job: Job = Job(show=print)) -> DataFrame:
    """Stream the route feed, the on-time feed and the access log, show the labelled reports of
    each after every batch, and return the lines of the last ones: ``label, line_no, text``.

    All reports cover all records so far. The job runs each stream in a folder of its own, so
    with an interval, start the three streams' own jobs instead."""
    job = job.located(spark, "console_reports_job")

    def run(table: str, fmt: ing.LineFormat, totals, lines) -> DataFrame:
        own = replace(job, folder=f"{job.folder}/{table}", store=f"{job.store}/{table}")
        feed = own.feed(spark, tables_dir, table)
        accepted = ing.accepted_rows(ing.classify(feed.stream(), fmt), fmt)
        reports, label = own.table(spark, "reports"), own.checkpoint("reports")
        reports.publish(spark.createDataFrame([], LINES), version=0)
        publish = own.watched(BatchPublisher(reports, lines, job=label), lambda: labelled(reports.read()))
        rejects = own.keep_rejects(ing.classify(feed.stream(), fmt), fmt)
        main = run_foreach_batch(totals(accepted), label, publish, output_mode="complete", wait=False)
        own.wait(spark, main, rejects)
        return reports.read()

    ends = F.array(*(F.struct(F.lit(f"Top 10 Airport (by {name})").alias("label"),
                              F.col(column).alias("airport"))
                     for name, column in (("Origin", "origin"), ("Destination", "dest"))))
    airports = run("airport_pair_feed", ing.AIRPORT_PAIRS,
                   lambda pairs: count_by(pairs.select(F.inline(ends)), "label", "airport"),
                   airport_report_lines)
    carriers = run("flight_feed", ing.ONTIME_STRICT_CARRIER,
                   lambda ontime: sum_count(ontime, ["carrier"], {"total": "arr_delay"}),
                   carrier_report_lines)
    logs = replace(job, folder=f"{job.folder}/access_log_lines", store=f"{job.store}/access_log_lines")
    access_log_report_job(spark, tables_dir, logs)
    return airports.unionByName(carriers).unionByName(log_report_lines(spark, logs))


def route_schedule_stream_job(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """The route_schedule job as a stream: journeys found among stored legs
    are folded, batch by batch, into one journey per (route, delay) (a minimum, so
    the fold does not depend on the batch cuts), and the serving table is published
    after each batch. Schedule rejects are appended to ``rejects``."""
    job = job.located(spark, "route_schedule_stream_job")
    replay = job.feed(spark, tables_dir, "schedule_feed")
    classified = ing.classify(replay.stream(), ing.SCHEDULE)
    rejects = job.keep_rejects(classified, ing.SCHEDULE)
    store = LegStore(spark, f"{job.folder}/legs")
    best = job.keyed_table(spark, "best_per_route_delay", fold=jr.route_schedule)
    serving = job.table(spark, "route_schedule")
    serving.ensure(sv.SCHEMAS["route_schedule"])

    label = job.checkpoint("journeys")
    add = KeyedPublisher(best, label)

    def handle(batch: DataFrame, batch_id: int) -> None:
        add(store.schedule(batch, batch_id), batch_id)
        if max(serving.job_batches(label), default=-1) < batch_id:
            serving.publish(sv.route_schedule_rows(best.read()), batch=(label, batch_id),
                            cluster_by=sv.CLUSTERING["route_schedule"])

    shown = job.watched(handle, lambda: preview("route_schedule", serving.read()))
    main = run_foreach_batch(legs_stream(replay), job.checkpoint("journeys"), shown,
                             output_mode="append", processing_time=job.interval, wait=False)
    job.wait(spark, main, rejects)
    return serving.read().orderBy(*sv.CLUSTERING["route_schedule"])


# -- rankings and traffic --------------------------------------------------

def live_rankings_job(spark: SparkSession, tables_dir: str, k: int = fl.DEFAULT_K,
                      job: Job = Job(),
                      ontime_source: Callable[[], DataFrame] | None = None) -> DataFrame:
    """The busiest airports by departures and by arrivals and the most punctual carriers,
    all published to the table ``rankings`` after every batch.

    Both feeds run through one aggregate, whose state is a row per airport and carrier.
    ``job.source`` streams the route feed and ``ontime_source`` the on-time feed."""
    job = job.located(spark, "live_rankings_job")
    routes = job.feed(spark, tables_dir, "airport_pair_feed")
    flights = replace(job, source=ontime_source).feed(spark, tables_dir, "flight_feed")
    feeds = ((routes, ing.AIRPORT_PAIRS), (flights, ing.ONTIME_STRICT_CARRIER))
    rejects = [job.keep_rejects(ing.classify(feed.stream(), fmt), fmt, f"rejects_{fmt.name}",
                                f"rejects/{fmt.name}") for feed, fmt in feeds]
    pairs, ontime = (ing.accepted_rows(ing.classify(feed.stream(), fmt), fmt)
                     for feed, fmt in feeds)
    ends = F.array(F.struct(F.lit("departures").alias("ranking"), F.col("origin").alias("member")),
                   F.struct(F.lit("arrivals").alias("ranking"), F.col("dest").alias("member")))
    entries = pairs.select(F.inline(ends)).withColumn(
        "delay", F.lit(None).cast(DELAY)).unionByName(ontime.select(
            F.lit("ontime_carriers").alias("ranking"), F.col("carrier").alias("member"),
            exact("arr_delay").alias("delay")))
    totals = entries.groupBy("ranking", "member").agg(
        F.count(F.lit(1)).alias("n"), F.sum("delay").alias("sum_delay"))
    table = job.table(spark, "rankings")
    publish = BatchPublisher(table, lambda t: fl.with_rankings(t.withColumn("avg_delay", mean()), k),
                             job=job.checkpoint("rankings"))
    publish = job.watched(publish, lambda: preview("rankings", table.read()))
    main = run_foreach_batch(totals, job.checkpoint("rankings"), publish, output_mode="complete",
                             processing_time=job.interval, wait=False)
    job.wait(spark, main, *rejects)
    return table.read()


def traffic_monitor_job(spark: SparkSession, tables_dir: str, job: Job = Job()) -> DataFrame:
    """Requests, server errors, bytes and distinct clients per web server and hour of
    request, published to the table ``traffic`` after every batch.

    The state is a row per server, hour and client, so that clients are counted exactly and
    a late line corrects its hour however old that is. A batch writes the clients and hours
    that it changed and counts only these hours again. Rejected lines, those without a real
    time among them, are appended to ``rejects``."""
    job = job.located(spark, "traffic_monitor_job")
    feed = job.feed(spark, tables_dir, "access_log_lines")
    rejects = job.keep_rejects(tr.classify_timed(feed.stream()), ing.ACCESS_LOG)
    requests = tr.classify_timed(feed.stream()).where(F.col("status") == ing.ACCEPTED)
    clients = job.keyed_table(spark, "client_hours", ["server", "hour", "ip_address"])
    traffic = job.keyed_table(spark, "traffic", ["server", "hour"])
    traffic.full.ensure(tr.hourly_traffic(tr.client_hours(requests)).schema)
    label = job.checkpoint("traffic")
    add_clients = KeyedPublisher(clients, label)
    add_hours = KeyedPublisher(traffic, label)

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        add_clients(changed, batch_id)
        first, last = changed.agg(F.min("hour"), F.max("hour")).first()
        hours = clients.read().where(F.col("hour").between(first, last)).join(
            changed.select("server", "hour").distinct(), ["server", "hour"], "left_semi")
        add_hours(tr.hourly_traffic(hours), batch_id)
        changed.unpersist()

    shown = job.watched(publish, lambda: preview("traffic", traffic.read()))
    main = run_foreach_batch(tr.client_hours(requests), label, shown, output_mode="update",
                             processing_time=job.interval, wait=False)
    job.wait(spark, main, rejects)
    return traffic.read()


def failing_clients_job(spark: SparkSession, tables_dir: str, minutes: int = 10, limit: int = 10,
                        job: Job = Job()) -> DataFrame:
    """Clients whose requests fail in bursts, as when someone guesses passwords or probes for
    pages, published to the table ``clients`` after every batch.

    A line counts at its request time, so a late one corrects its client's peak: each batch
    works out anew the clients for which it has failures. Once a peak exceeds ``limit``, the
    client is added to the table ``alerts``. Rejected lines, those without a real time among
    them, are appended to ``rejects``."""
    job = job.located(spark, "failing_clients_job")
    feed = job.feed(spark, tables_dir, "access_log_lines")
    rejects = job.keep_rejects(tr.classify_timed(feed.stream()), ing.ACCESS_LOG)
    failed = tr.failures(tr.classify_timed(feed.stream()).where(F.col("status") == ing.ACCEPTED))
    seen = job.keyed_table(spark, "failures", ["ip_address", "request_time", "endpoint"])
    clients, alerts = job.keyed_table(spark, "clients", ["ip_address"]), job.table(spark, "alerts")
    clients.full.ensure(tr.failing_clients(failed.limit(0), minutes).schema)
    label = job.checkpoint("failures")
    add_failures, add_clients = KeyedPublisher(seen, label), KeyedPublisher(clients, label)

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        add_failures(changed, batch_id)
        touched = seen.read().join(changed.select("ip_address").distinct(), "ip_address", "left_semi")
        add_clients(tr.failing_clients(touched, minutes), batch_id)
        changed.unpersist()
        if batch_id not in alerts.job_batches(label):
            new, known = clients.read().where(F.col("peak") > limit), alerts.read_job(label)
            if known is not None:
                new = new.join(known, "ip_address", "left_anti")
            alerts.publish(new, batch=(label, batch_id))

    shown = job.watched(publish, lambda: preview("clients", clients.read()))
    main = run_foreach_batch(failed, label, shown, output_mode="update",
                             processing_time=job.interval, wait=False)
    job.wait(spark, main, rejects)
    return clients.read()


def resize_stream_state_job(spark: SparkSession, tables_dir: str, partitions: int | None = None,
                            factor: int = 4) -> DataFrame:
    """Requests per client address, counted by a stream that is stopped after half of the log
    and goes on with ``factor`` times as many state partitions. It reads no line twice (see
    :class:`~contrail.streaming.resize.ResizableCounts`, which a live job uses directly)."""
    place = Job().located(spark, "resize_stream_state_job")
    partitions = partitions or int(spark.conf.get(PARTITIONS))
    replay = Replay(spark, tables_dir, "access_log_lines", place.folder)
    counts = ResizableCounts(spark, place.folder, place.keyed_table(spark, "requests_by_ip", ["ip_address"]),
                             ing.ACCESS_LOG, "ip_address", partitions)
    half = replay.slices // 2
    counts.run(replay.land(0, half).stream())
    counts.resize(partitions * factor)
    return counts.run(replay.land(half, None).stream())
