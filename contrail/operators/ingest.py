"""Ingestion: raw lines in, a typed table and its rejects out.

Every input row falls in exactly one class:

* ``header``: the line contains the feed's header token (on-time and schedule feeds);
* ``accepted``: the line matches the feed's format (see :mod:`contrail.functions.patterns`);
* ``rejected``: everything else, with reason ``null`` (tombstone) or ``malformed``.

:func:`classify` computes the class and the typed fields in one projection, so a
job that needs both the accepted rows and the rejects reads the raw feed once (for
example by writing the classified rows partitioned by ``status``).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import parsing
from contrail.functions.patterns import HEADER_TOKEN

HEADER, ACCEPTED, REJECTED = "header", "accepted", "rejected"


@dataclass(frozen=True)
class LineFormat:
    """How one feed's lines are recognised and typed (see
    :data:`contrail.functions.parsing.FORMATS`)."""

    name: str
    id_col: str
    columns: tuple[str, ...]
    header_token: str | None

    @property
    def pattern(self) -> str:
        return parsing.FORMATS[self.name][0]

    def joined(self, value: Column) -> Column:
        pattern, n_groups, _ = parsing.FORMATS[self.name]
        return parsing.joined_groups(value, pattern, n_groups)

    @property
    def build(self) -> Callable[[Column], dict[str, Column]]:
        return parsing.FORMATS[self.name][2]


AIRPORT_PAIRS = LineFormat("airport_pairs", "msg_id", ("origin", "dest"), None)
ONTIME = LineFormat("ontime", "msg_id",
                    ("year", "month", "day_of_month", "flight_date", "carrier", "origin",
                     "dest", "dep_delay", "arr_delay"), HEADER_TOKEN)
ONTIME_STRICT_CARRIER = LineFormat("ontime_strict_carrier", "msg_id", ("carrier", "arr_delay"),
                                   HEADER_TOKEN)
SCHEDULE = LineFormat("schedule", "msg_id",
                      ("flight_date", "carrier", "origin", "dest", "dep_minute",
                       "dep_delay", "arr_minute", "arr_delay"), HEADER_TOKEN)
ACCESS_LOG = LineFormat("access_log", "line_id",
                        ("ip_address", "client_identd", "user_id", "date_time", "method",
                         "endpoint", "protocol", "response_code", "content_size"), None)


@dataclass(frozen=True)
class Ingested:
    """Accepted rows (id plus typed columns) and rejects (id, raw value, reason)."""

    accepted: DataFrame
    rejected: DataFrame


def classify(lines: DataFrame, fmt: LineFormat, header_token: str | None = "default",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: id, raw value, status, reason and the typed fields
    (meaningful only when status is ``accepted``). ``keep`` carries extra input
    columns through (for example a timestamp for streaming).

    The line is rewritten once in its own projection, and the group array comes
    out of a one-row generator over it: filters on the status cannot be pushed
    below the generator, so the regular expression runs once per line and not
    again for every filter and derived column that Catalyst would otherwise inline."""
    token = fmt.header_token if header_token == "default" else header_token
    value = F.col("value")
    rewritten = lines.select(F.col(fmt.id_col), value, *[F.col(c) for c in keep],
                             fmt.joined(value).alias("_joined"))
    groups = parsing.group_array(value, F.col("_joined"))
    with_groups = rewritten.select(F.col(fmt.id_col), value, *[F.col(c) for c in keep],
                                   F.explode(F.array(groups)).alias("_groups"))
    fields = fmt.build(lambda i: F.col("_groups")[i - 1])
    matched = F.col("_groups").isNotNull() & fields.get("valid", F.lit(True))
    is_header = parsing.contains_token(value, token) if token else F.lit(False)
    status = (F.when(is_header, F.lit(HEADER))
              .when(matched, F.lit(ACCEPTED))
              .otherwise(F.lit(REJECTED)))
    reason = F.when(status == REJECTED,
                    F.when(value.isNull(), F.lit("null")).otherwise(F.lit("malformed")))
    return with_groups.select(
        F.col(fmt.id_col), value, *[F.col(c) for c in keep],
        status.alias("status"), reason.alias("reason"),
        *[fields[c].alias(c) for c in fmt.columns])


def accepted_rows(classified: DataFrame, fmt: LineFormat, on_error: str = "drop",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The accepted rows of a classified frame. With ``on_error="fail"`` the first
    rejected line stops the job with an error naming its id."""
    status = F.col("status")
    if on_error == "fail":
        message = F.concat(F.lit(f"malformed {fmt.name} line, {fmt.id_col}="),
                           F.col(fmt.id_col).cast("string"))
        keep_row = F.when(status == REJECTED, F.raise_error(message)).otherwise(status == ACCEPTED)
    elif on_error == "drop":
        keep_row = status == ACCEPTED
    else:
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return classified.where(keep_row).select(fmt.id_col, *keep, *fmt.columns)


def rejected_rows(classified: DataFrame, fmt: LineFormat) -> DataFrame:
    """Rejected rows with their raw line, as captured, and the reason."""
    return (classified.where(F.col("status") == REJECTED)
            .select(fmt.id_col, "value", "reason"))


def ingest(lines: DataFrame, fmt: LineFormat, on_error: str = "drop",
           header_token: str | None = "default") -> Ingested:
    classified = classify(lines, fmt, header_token)
    return Ingested(accepted_rows(classified, fmt, on_error), rejected_rows(classified, fmt))


def ingest_airport_pairs(feed: DataFrame, on_error: str = "drop") -> Ingested:
    """Quoted ``"Origin","Dest"`` pairs; there is no header filter, so a quoted
    header line counts as a route."""
    return ingest(feed, AIRPORT_PAIRS, on_error)


def ingest_ontime(feed: DataFrame, strict_carrier: bool = False,
                  on_error: str = "drop") -> Ingested:
    """Nine-field on-time lines. ``strict_carrier`` rejects carriers holding
    whitespace, as the carrier-ranking job reads them."""
    return ingest(feed, ONTIME_STRICT_CARRIER if strict_carrier else ONTIME, on_error)


def ingest_schedule(feed: DataFrame, on_error: str = "drop") -> Ingested:
    """Thirteen-field schedule lines with date, minutes of day and whole-minute delays."""
    return ingest(feed, SCHEDULE, on_error)


def ingest_access_log(lines: DataFrame, on_error: str = "drop") -> Ingested:
    """Common Log Format lines; size ``-`` and sizes beyond 64 bits are rejected."""
    return ingest(lines, ACCESS_LOG, on_error)


def drop_header_lines(feed: DataFrame, token: str = HEADER_TOKEN,
                      id_col: str = "msg_id") -> DataFrame:
    """Rows whose line is present and does not contain ``token`` anywhere."""
    value = F.col("value")
    return feed.where(value.isNotNull() & ~value.contains(token)).select(id_col, "value")


def write_classified(classified: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write accepted rows and rejects of a feed in one pass, partitioned by status."""
    classified.write.mode(mode).partitionBy("status").parquet(path)


def validation_counts(feed: DataFrame, fmt: LineFormat, feed_name: str) -> DataFrame:
    """Rows, headers, accepted, rejected and repeated captures of one feed.

    ``repeated`` is rows minus distinct capture ids. Law: headers + accepted +
    rejected = rows.
    """
    c = classify(feed, fmt)
    status = F.col("status")
    # Aggregate per capture id first: duplicates collapse map-side, and the
    # distinct count becomes a plain count of the per-id rows (no Expand).
    per_id = c.groupBy(fmt.id_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(status == HEADER, 1)).alias("headers"),
        F.count(F.when(status == ACCEPTED, 1)).alias("accepted"),
        F.count(F.when(status == REJECTED, 1)).alias("rejected"))
    totals = per_id.agg(
        F.sum("rows").alias("rows"), F.sum("headers").alias("headers"),
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"),
        F.count(F.lit(1)).alias("distinct_ids"))
    return totals.select(
        F.lit(feed_name).alias("feed"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "headers", "accepted", "rejected")],
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_ids")).cast("bigint")
        .alias("repeated"))
