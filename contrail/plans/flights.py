"""Flight queries over the feed tables. Each takes ``(spark, tables_dir)``.

The feeds hold raw message records; every query parses the lines it needs with the
ingestion operators, so parsing, filtering and aggregation form one plan that
Catalyst prunes to the ``value`` column of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import run_folder
from contrail.operators import flights as fl
from contrail.operators import ingest as ing
from contrail.operators import lateness as lt
from contrail.plans.landing import ingest_once, ingest_table, rejects
from contrail.sources.feeds import dedupe_feed_records as _dedupe
from contrail.sources.feeds import decode_feed_records as _decode
from contrail.sources.tables import read_table


def flight_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_feed")


def airport_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted route lines of the route feed: ``msg_id, origin, dest``."""
    return ing.ingest_airport_pairs(read_table(spark, tables_dir, "airport_pair_feed")).accepted


def ontime(spark: SparkSession, tables_dir: str, strict_carrier: bool = False) -> DataFrame:
    """Accepted on-time lines of the flight feed, headers dropped."""
    return ing.ingest_ontime(flight_feed(spark, tables_dir), strict_carrier).accepted


# -- ingestion ---------------------------------------------------------------

def ingest_airport_pairs(spark: SparkSession, tables_dir: str, on_error: str = "drop",
                         folder: str | None = None) -> DataFrame:
    """Typed route lines; see :func:`~contrail.plans.landing.ingest_table` for rejects."""
    return ingest_table(spark, tables_dir, "airport_pair_feed", ing.AIRPORT_PAIRS, on_error, folder)


def ingest_ontime(spark: SparkSession, tables_dir: str, on_error: str = "drop",
                  folder: str | None = None) -> DataFrame:
    return ingest_table(spark, tables_dir, "flight_feed", ing.ONTIME, on_error, folder)


def ingest_ontime_strict_carrier(spark: SparkSession, tables_dir: str, on_error: str = "drop",
                                 folder: str | None = None) -> DataFrame:
    return ingest_table(spark, tables_dir, "flight_feed", ing.ONTIME_STRICT_CARRIER, on_error,
                        folder)


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.drop_header_lines(flight_feed(spark, tables_dir))


def quarantine_malformed(spark: SparkSession, tables_dir: str,
                         folder: str | None = None) -> DataFrame:
    """Write the accepted and the rejected on-time lines to ``folder``, each under its own
    status, and return the rejected ones with their raw value and reason."""
    folder = folder or run_folder(spark, "quarantine_malformed")
    ingest_once(spark, flight_feed(spark, tables_dir), ing.ONTIME, folder)
    return rejects(spark, folder)


def dedupe_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dedupe(flight_feed(spark, tables_dir))


def decode_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decode(flight_feed(spark, tables_dir))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers, accepted, rejected and repeated captures per raw feed."""
    parts = [
        ing.validation_counts(read_table(spark, tables_dir, "flight_feed"), ing.ONTIME,
                              "flight_feed"),
        ing.validation_counts(read_table(spark, tables_dir, "schedule_feed"), ing.SCHEDULE,
                              "schedule_feed"),
        ing.validation_counts(read_table(spark, tables_dir, "airport_pair_feed"),
                              ing.AIRPORT_PAIRS, "airport_pair_feed"),
        ing.validation_counts(read_table(spark, tables_dir, "access_log_lines"),
                              ing.ACCESS_LOG, "access_log_lines"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- counts and statistics ---------------------------------------------------

def departures_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.departures_by_airport(airport_pairs(spark, tables_dir))


def arrivals_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.arrivals_by_airport(airport_pairs(spark, tables_dir))


def carrier_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.carrier_arrival_delay(ontime(spark, tables_dir))


def origin_carrier_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.origin_carrier_delay(ontime(spark, tables_dir))


def origin_dest_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.origin_dest_delay(ontime(spark, tables_dir))


def route_carrier_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.route_carrier_delay(ontime(spark, tables_dir))


def delay_percentiles_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier, the median and 90th percentile of arrival delay: the spread
    of delays that a mean hides."""
    return fl.delay_percentiles(ontime(spark, tables_dir), ["carrier"])


def carrier_weekly_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and week of flight date, flights and mean arrival delay: how a
    carrier's punctuality drifts over time."""
    return fl.weekly_delay(ontime(spark, tables_dir))


# -- rankings ----------------------------------------------------------------

def top_origin_airports(spark: SparkSession, tables_dir: str, k: int = fl.DEFAULT_K) -> DataFrame:
    return fl.top_airports(departures_by_airport(spark, tables_dir), "origin", k)


def top_dest_airports(spark: SparkSession, tables_dir: str, k: int = fl.DEFAULT_K) -> DataFrame:
    return fl.top_airports(arrivals_by_airport(spark, tables_dir), "dest", k)


def top_ontime_carriers(spark: SparkSession, tables_dir: str, k: int = fl.DEFAULT_K) -> DataFrame:
    return fl.top_ontime_carriers(carrier_arrival_delay(spark, tables_dir), k)


def top_carriers_by_origin(spark: SparkSession, tables_dir: str,
                           k: int = fl.DEFAULT_K) -> DataFrame:
    return fl.delay_board(origin_carrier_delay(spark, tables_dir), ["origin"], "carrier", k)


def top_destinations_by_origin(spark: SparkSession, tables_dir: str,
                               k: int = fl.DEFAULT_K) -> DataFrame:
    return fl.delay_board(origin_dest_delay(spark, tables_dir), ["origin"], "dest", k)


def top_carriers_by_route(spark: SparkSession, tables_dir: str,
                          k: int = fl.DEFAULT_K) -> DataFrame:
    return fl.delay_board(route_carrier_delay(spark, tables_dir), ["origin", "dest"],
                          "carrier", k)


def busiest_airports(spark: SparkSession, tables_dir: str, k: int = fl.DEFAULT_K) -> DataFrame:
    """Departures and arrivals rankings in one frame:
    ``direction, rank, airport, n``. The route feed is parsed once per direction;
    both rankings read only the ``value`` column."""
    pairs = airport_pairs(spark, tables_dir)
    dep = fl.top_airports(fl.departures_by_airport(pairs), "origin", k).select(
        F.lit("departures").alias("direction"), "rank", F.col("origin").alias("airport"), "n")
    arr = fl.top_airports(fl.arrivals_by_airport(pairs), "dest", k).select(
        F.lit("arrivals").alias("direction"), "rank", F.col("dest").alias("airport"), "n")
    return dep.unionByName(arr)


def ontime_carriers(spark: SparkSession, tables_dir: str, k: int = fl.DEFAULT_K) -> DataFrame:
    """The carrier ranking as read with strict carrier codes."""
    return fl.top_ontime_carriers(fl.carrier_arrival_delay(ontime(spark, tables_dir, True)), k)


def all_flight_boards(spark: SparkSession, tables_dir: str, k: int = fl.DEFAULT_K) -> DataFrame:
    return fl.union_boards(fl.all_boards(ontime(spark, tables_dir), k))


# -- capture times -----------------------------------------------------------

def capture_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and topic (for logs, per server), how long after the event its record was
    captured, in seconds: the basis for choosing a stream's watermark delay."""
    return lt.capture_lateness(_event_times(spark, tables_dir))


def watermark_loss_profile(spark: SparkSession, tables_dir: str,
                           delay_hours: tuple[int, ...] = (1, 24, 168, 720)) -> DataFrame:
    """Per feed and candidate watermark delay, how many records a stream with that delay
    would drop as too late."""
    return lt.watermark_losses(_event_times(spark, tables_dir), delay_hours)


def _event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lt.event_times(*(read_table(spark, tables_dir, t) for t in (
        "flight_feed", "schedule_feed", "access_log_lines")))


def backfill_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of flight date, the share of on-time records that came through the backfill
    topic, and how late they and all others were captured."""
    return lt.backfill_by_week(flight_feed(spark, tables_dir))
