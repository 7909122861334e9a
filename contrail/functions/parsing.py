"""Column expressions that turn one raw line into typed fields.

A line is matched once: :func:`joined_groups` rewrites a matching line into its
capture groups joined by a separator and :func:`group_array` splits them into an
array, so a format with 13 groups costs one regular-expression pass instead of one
per group (and per derived column). The separator ``"\\n\\u2028"`` cannot occur inside any group of
these formats: Java's ``.`` and ``\\S`` both exclude ``\\n``, and the only
group that admits whitespace (``\\s`` in the log time) admits ASCII whitespace
only, never U+2028.

The typed fields are built from that array by the ``*_fields`` functions, each
taking an accessor ``g(i)`` for group ``i`` (1-based). Everything is a built-in
Spark expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions import patterns

SEPARATOR = "\n\u2028"

Groups = Callable[[int], Column]


def joined_groups(value: Column, pattern: str, n_groups: int) -> Column:
    """A matching line rewritten as its ``n_groups`` groups, each preceded by the
    separator; any other line unchanged.

    A line with no more quotes than the pattern has only one reading. It is tried first, with
    groups that stop at a quote, because greedy groups run to the end of the line and back. The
    groups of the reading that does not apply are empty."""
    replacement = "".join(f"{SEPARATOR}${i}${i + n_groups}" for i in range(1, n_groups + 1))
    return F.regexp_replace(value, rf'(?:{plain_reading(pattern)}|{pattern}[\s\S]*)', replacement)


def plain_reading(pattern: str) -> str:
    """The pattern for whole lines whose quotes all belong to the format."""
    plain = pattern.replace(".+", r'[^"\n\r\u0085\u2028\u2029]+').replace(r"\S+", r'[^"\s]+')
    return plain + r'[^"]*\z'


def group_array(value: Column, joined: Column) -> Column:
    """The groups of :func:`joined_groups` as an array, or null when the line did
    not match. A rewritten line starts with the separator; an unmatched line that
    already started with it cannot have matched, since every format begins with a
    non-whitespace character."""
    matched = joined.startswith(SEPARATOR) & ~value.startswith(SEPARATOR)
    rest = joined.substr(F.lit(len(SEPARATOR) + 1), F.length(joined))
    return F.when(matched, F.split(rest, SEPARATOR, -1))


def _as_int(text: Column) -> Column:
    return text.try_cast("int")


def _as_double(text: Column) -> Column:
    return text.try_cast("double")


def _truncated_minutes(text: Column) -> Column:
    """A delay such as ``18.90`` truncated to whole minutes (18)."""
    return _as_double(text).try_cast("int")


def hhmm_to_minute(text: Column) -> Column:
    """Minute of day of an ``HHmm`` clock time; null unless exactly four digits
    with hour 00..23 and minute 00..59."""
    hour = _as_int(F.substring(text, 1, 2))
    minute = _as_int(F.substring(text, 3, 2))
    valid = (F.length(text) == 4) & hour.between(0, 23) & minute.between(0, 59)
    return F.when(valid, hour * 60 + minute)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of year, month and day; null when it is not a real calendar date."""
    return F.format_string("%04d-%02d-%02d", year, month, day).try_cast("date")


def contains_token(value: Column, token: str) -> Column:
    """True when the line holds ``token`` anywhere (case-sensitive substring)."""
    return F.coalesce(value.contains(token), F.lit(False))


def airport_pair_fields(g: Groups) -> dict[str, Column]:
    return {"origin": g(1), "dest": g(2)}


def ontime_fields(g: Groups) -> dict[str, Column]:
    return {
        "year": _as_int(g(1)),
        "month": _as_int(g(2)),
        "day_of_month": _as_int(g(3)),
        # dddd-dd-dd by the format; the cast is null for an impossible date.
        "flight_date": g(4).try_cast("date"),
        "carrier": g(5),
        "origin": g(6),
        "dest": g(7),
        "dep_delay": _as_double(g(8)),
        "arr_delay": _as_double(g(9)),
    }


def schedule_fields(g: Groups) -> dict[str, Column]:
    flight_date = calendar_date(_as_int(g(1)), _as_int(g(2)), _as_int(g(3)))
    dep_minute = hhmm_to_minute(g(8))
    arr_minute = hhmm_to_minute(g(10))
    # The date must be real and the departure a clock time; a four-digit arrival
    # time must be a clock time too, any other length is an unknown arrival minute.
    valid = (flight_date.isNotNull() & dep_minute.isNotNull()
             & ((F.length(g(10)) != 4) | arr_minute.isNotNull()))
    return {
        "valid": valid,
        "flight_date": flight_date,
        "carrier": g(5),
        "origin": g(6),
        "dest": g(7),
        "dep_minute": dep_minute,
        "dep_delay": _truncated_minutes(g(9)),
        "arr_minute": arr_minute,
        "arr_delay": _truncated_minutes(g(11)),
    }


def access_log_fields(g: Groups) -> dict[str, Column]:
    content_size = g(9).try_cast("bigint")
    return {
        "valid": content_size.isNotNull(),
        "ip_address": g(1),
        "client_identd": g(2),
        "user_id": g(3),
        "date_time": g(4),
        "method": g(5),
        "endpoint": g(6),
        "protocol": g(7),
        "response_code": _as_int(g(8)),
        "content_size": content_size,
    }


# (pattern, number of groups, field builder) per line format.
FORMATS = {
    "airport_pairs": (patterns.AIRPORT_PAIR, 2, airport_pair_fields),
    "ontime": (patterns.ONTIME, 9, ontime_fields),
    "ontime_strict_carrier": (patterns.ONTIME_STRICT_CARRIER, 9, ontime_fields),
    "schedule": (patterns.SCHEDULE, 13, schedule_fields),
    "access_log": (patterns.ACCESS_LOG, 9, access_log_fields),
}
