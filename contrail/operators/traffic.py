"""Web traffic over time: requests per hour and server, and each client's visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators import ingest as ing
from contrail.operators.lateness import request_time

NO_TIME = "no real time"
COLUMNS = ("server", "request_time", "ip_address", "endpoint", "response_code", "content_size")


def classify_timed(lines: DataFrame) -> DataFrame:
    """Classified log lines (see :func:`contrail.operators.ingest.classify`) with their
    ``request_time``. A line whose time does not exist is rejected."""
    rows = ing.classify(lines, ing.ACCESS_LOG, keep=("server",)).withColumn(
        "request_time", request_time(F.col("date_time")))
    timeless = (F.col("status") == ing.ACCEPTED) & F.col("request_time").isNull()
    return rows.select("line_id", "value", *COLUMNS,
                       F.when(timeless, ing.REJECTED).otherwise(F.col("status")).alias("status"),
                       F.when(timeless, NO_TIME).otherwise(F.col("reason")).alias("reason"))


def _bytes(size: str = "content_size"):
    return F.sum(F.col(size).cast("decimal(38,0)")).alias("bytes")


def client_hours(requests: DataFrame) -> DataFrame:
    """Requests, server errors and bytes per server, hour and client."""
    hour = F.date_trunc("hour", "request_time").alias("hour")
    return requests.groupBy("server", hour, "ip_address").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("response_code").between(500, 599), 1)).alias("n_errors"), _bytes())


def hourly_traffic(clients: DataFrame) -> DataFrame:
    """Roll :func:`client_hours` up to ``server, hour, n, n_errors, bytes, n_clients``."""
    return clients.groupBy("server", "hour").agg(
        F.sum("n").alias("n"), F.sum("n_errors").alias("n_errors"), _bytes("bytes"),
        F.count(F.lit(1)).alias("n_clients"))


def client_sessions(requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits per client: a request more than ``pause_minutes`` after the client's previous
    one begins a new visit.

    A crawler may send a large part of all requests, so its requests are ordered within
    each hour only. One row per client and hour then tells which visit goes on from the
    hours before.
    """
    pause = pause_minutes * 60
    second = F.unix_seconds("request_time")
    rows = requests.groupBy("ip_address", second.alias("at"), "endpoint").agg(
        F.count(F.lit(1)).alias("n"), _bytes())
    rows = rows.withColumn("hour", F.floor(F.col("at") / 3600))
    inside = Window.partitionBy("ip_address", "hour").orderBy("at")
    # Beginnings of visits that are visible within the hour, and the latest one so far.
    rows = rows.withColumn("begins", F.when(F.col("at") - F.lag("at").over(inside) > pause,
                                            F.col("at")))
    rows = rows.withColumn("latest", F.max("begins").over(inside))

    by_hour = Window.partitionBy("ip_address").orderBy("hour")
    hours = rows.groupBy("ip_address", "hour").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("begins").alias("begins"))
    goes_on = F.coalesce(F.col("first") - F.lag("last").over(by_hour) <= pause, F.lit(False))
    hours = hours.withColumn("opening", F.when(~goes_on, F.col("first")))
    before = F.last(F.coalesce("begins", "opening"), ignorenulls=True).over(
        by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("ip_address", "hour", F.coalesce("opening", before).alias("carried"))

    visits = rows.join(hours, ["ip_address", "hour"]).withColumn(
        "start", F.coalesce("latest", "carried"))
    pages = visits.groupBy("ip_address", "start", "endpoint").agg(
        F.max("at").alias("end"), F.sum("n").alias("n"), _bytes("bytes"))
    return pages.groupBy("ip_address", "start").agg(
        F.max("end").alias("end"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_endpoints"),
        _bytes("bytes")).select(
        "ip_address", F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"), "n", "n_endpoints", "bytes")


def failures(requests: DataFrame) -> DataFrame:
    """Failed requests (status 400 to 499) per client, time and endpoint."""
    return requests.where(F.col("response_code").between(400, 499)).groupBy(
        "ip_address", "request_time", "endpoint").agg(F.count(F.lit(1)).alias("n"))


def failing_clients(failed: DataFrame, minutes: int = 10) -> DataFrame:
    """Per client of :func:`failures`: how many there are, the ``peak`` of them within
    ``minutes``, when it was first reached, and how many endpoints they ask for.

    A crawler may cause a large part of all failures, so time is cut into stretches that are
    counted apart. Failures near the end of a stretch also count for the start of the next."""
    width = minutes * 60
    length = max(3600, width)
    at, own = F.unix_seconds("request_time"), F.floor(F.col("at") / length)
    seconds = failed.groupBy("ip_address", at.alias("at")).agg(F.sum("n").alias("n"))
    reach = F.sequence(own, F.floor((F.col("at") + (width - 1)) / length))
    seconds = seconds.withColumn("own", own).withColumn("stretch", F.explode(reach))
    recent = Window.partitionBy("ip_address", "stretch").orderBy("at").rangeBetween(1 - width, 0)
    bursts = seconds.withColumn("burst", F.sum("n").over(recent)).where("stretch = own")
    clients = bursts.groupBy("ip_address").agg(
        F.sum("n").alias("n"), F.max(F.struct("burst", -F.col("at"))).alias("top"))
    endpoints = failed.groupBy("ip_address", "endpoint").agg(F.lit(1)).groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("n_endpoints"))
    return clients.join(endpoints, "ip_address").select(
        "ip_address", "n", F.col("top.burst").alias("peak"),
        F.timestamp_seconds(-F.col("top.col2")).alias("peak_at"), "n_endpoints")
