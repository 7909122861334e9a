"""Recovering flights from rejected on-time lines.

Early departures are written with a negative delay, which the line format does not accept, so
means over the accepted lines alone are too high. Three faults are repaired, and nothing else
is guessed: white space before the line, names without quotes, and a minus sign before a
delay. A negative delay becomes 0, as the delay columns count early flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.patterns import ONTIME
from contrail.operators import ingest as ing

_DATES = r"\d+,\d+,\d+,\d{4}-\d{2}-\d{2}"
_NAMED = _DATES + r',".+","\S+","\S+"'
_NUMBER = r"\d+\.?\d*"

# What is replaced, in this order, and by what.
REPAIRS = (
    (r"^\s+(?=\d)", ""),
    (rf'^({_DATES}),([^,"\n\r\x85\u2028\u2029]+),([^,"\s]+),([^,"\s]+),(?=-?\d)', '$1,"$2","$3","$4",'),
    (rf"^({_NAMED}),-{_NUMBER}(?=,)", "$1,0"),
    (rf"^({_NAMED},{_NUMBER}),-{_NUMBER}", "$1,0,"),
)


def repaired_line(value: Column) -> Column:
    """The line without the faults above; a line of the right format stays as it is."""
    fixed = value
    for pattern, replacement in REPAIRS:
        fixed = F.regexp_replace(fixed, pattern, replacement)
    return F.when(value.rlike(ONTIME), value).otherwise(fixed)


def classify_repaired(feed: DataFrame) -> DataFrame:
    """The classified on-time feed (see :func:`contrail.operators.ingest.classify`) in which
    repaired lines are accepted and marked as ``repaired``. ``value`` is the raw line."""
    lines = feed.select("msg_id", F.col("value").alias("raw"), repaired_line(F.col("value")).alias("value"))
    rows = ing.classify(lines, ing.ONTIME, keep=("raw",))
    repaired = (F.col("status") == ing.ACCEPTED) & (F.col("value") != F.col("raw"))
    return rows.withColumn("repaired", repaired).withColumn("value", F.col("raw")).drop("raw")
