"""Changing planes at a hub by scheduled times: how long it takes, and how often it fails.

Times are minutes since 1970, so that a transfer may pass midnight. A flight that arrives at
an earlier minute of the day than it left arrives on the next day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.aggregate import LARGEST_INT, count_by

DAY = 1440
ORIGINS_AT_ONCE = 500
TRIPS = ("flight_date date, origin string, dest string, arrival int, legs int, "
         "flights array<bigint>")


def arrival_minute():
    """Minutes from 00:00 of the flight date to the scheduled arrival."""
    return F.col("arr_minute") + F.when(F.col("arr_minute") < F.col("dep_minute"), DAY).otherwise(0)


def _delay(column: str):
    return F.coalesce(F.col(column), F.lit(LARGEST_INT)).cast("bigint")


def missed_connections(legs: DataFrame, shortest: int = 30, below: int = 240,
                       step: int = 15) -> DataFrame:
    """Per hub and planned transfer time, rounded down to a multiple of ``step`` minutes:
    connections, and those that delays leave with less than ``shortest`` minutes.

    Every arrival connects to every departure ``shortest`` to ``below`` minutes later. Flights
    are first counted per hub, minute and delay, and these counts are paired instead of the
    flights. The join has the hub and a stretch of time as its keys, so a hub that handles a
    third of all flights is spread over its days and hours. A delay that no int can hold counts
    as the largest int."""
    midnight = F.datediff("flight_date", F.lit("1970-01-01").cast("date")).cast("bigint") * DAY
    arrivals = count_by(legs.where("arr_minute is not null").select(
        F.col("dest").alias("hub"), (midnight + arrival_minute()).alias("arrives"),
        _delay("arr_delay").alias("arr_delay")), "hub", "arrives", "arr_delay", name="n_arrivals")
    departures = count_by(legs.select(
        F.col("origin").alias("hub"), (midnight + F.col("dep_minute")).alias("departs"),
        _delay("dep_delay").alias("dep_delay")), "hub", "departs", "dep_delay", name="n_departures")
    # The departures that an arrival reaches lie in one or two stretches of this length.
    stretch = lambda minute: F.floor(minute / F.lit(below - shortest))
    arrives, gap = F.col("arrives"), F.col("departs") - F.col("arrives")
    arrivals = arrivals.withColumn("stretch", F.explode(
        F.sequence(stretch(arrives + shortest), stretch(arrives + (below - 1)))))
    departures = departures.withColumn("stretch", stretch(F.col("departs")))
    pairs = arrivals.join(departures, ["hub", "stretch"]).where((gap >= shortest) & (gap < below))
    n = F.col("n_arrivals") * F.col("n_departures")
    missed = gap - F.col("arr_delay") + F.col("dep_delay") < shortest
    counts = pairs.groupBy("hub", (gap - gap % step).cast("int").alias("gap_from")).agg(
        F.sum(n).alias("n"), F.sum(F.when(missed, n).otherwise(0)).alias("n_missed"))
    return counts.withColumn("missed_share", F.col("n_missed") / F.col("n"))


def _trips_of_a_day(day: pa.Table, transfer: int) -> pa.Table:
    """The trips of :func:`earliest_arrivals` from the airports whose flights ``starts`` marks,
    by the flights of one day.

    Pass n finds the trips of n flights that arrive earlier than all shorter ones. Of equal
    trips, the one whose flights have the smallest ids counts."""
    day = day.take(pc.sort_indices(day, sort_keys=[("msg_id", "ascending")], null_placement="at_start"))
    airports = pc.unique(pa.chunked_array([*day["origin"].chunks, *day["dest"].chunks]))
    code = lambda column: pc.index_in(day[column], value_set=airports).to_numpy().astype(np.int64)
    number = lambda column: day[column].to_numpy().astype(np.int64)
    leaves_from = code("origin")
    by_dest = np.argsort(code("dest"), kind="stable")
    dests, first = np.unique(code("dest")[by_dest], return_index=True)
    hub, departs = leaves_from[by_dest], number("dep_minute")[by_dest]
    # One number orders trips: arrival, then the place of the trip to the hub, then the flight.
    flight = (number("arrival")[by_dest] << 48) + by_dest
    never = np.iinfo(np.int64).max
    found = {"origin": [], "dest": [], "arrival": [], "legs": [], "flights": []}
    for origin in np.unique(leaves_from[day["starts"].to_numpy()]):
        best, legs = np.full(len(airports), never), np.zeros(len(airports), np.int64)
        ready, place = np.full(len(airports), never), np.zeros(len(airports), np.int64)
        best[origin], ready[origin], last = -1, 0, []
        while True:
            trips = np.where(ready[hub] <= departs, flight + (place[hub] << 28), never)
            trips = np.minimum.reduceat(trips, first)
            better = (trips != never) & (trips >> 48 < best[dests])
            if not better.any():
                break
            to, trips = dests[better], trips[better]
            last.append(np.zeros(len(airports), np.int64))
            last[-1][to] = trips & ((1 << 28) - 1)
            best[to], legs[to] = trips >> 48, len(last)
            ready[:] = never
            ready[to] = best[to] + transfer
            place[to[np.argsort(trips & ((1 << 48) - 1))]] = np.arange(len(to))
        reached = np.flatnonzero(legs)
        steps, at = np.zeros((len(reached), len(last)), np.int64), reached.copy()
        for n in range(len(last), 0, -1):  # from the last flight back to the first
            on = legs[reached] >= n
            steps[on, n - 1] = last[n - 1][at[on]]
            at[on] = leaves_from[steps[on, n - 1]]
        found["origin"].append(np.full(len(reached), origin))
        found["dest"].append(reached)
        found["arrival"].append(best[reached])
        found["legs"].append(legs[reached])
        found["flights"].append(steps[np.arange(len(last)) < legs[reached][:, None]])
    found = {name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in found.items()}
    ends = np.concatenate([[0], np.cumsum(found["legs"])])
    msg_ids = day["msg_id"].combine_chunks().take(pa.array(found["flights"]))
    return pa.table({
        "flight_date": day["flight_date"].take(pa.array(np.zeros(len(found["dest"]), np.int64))),
        "origin": airports.take(pa.array(found["origin"])), "dest": airports.take(pa.array(found["dest"])),
        "arrival": pa.array(found["arrival"].astype(np.int32)),
        "legs": pa.array(found["legs"].astype(np.int32)),
        "flights": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), msg_ids)})


def earliest_arrivals(legs: DataFrame, transfer: int = 30) -> DataFrame:
    """Per day, origin and other airport that flights of that day connect, however often one
    has to change: the earliest ``arrival`` in minutes since 00:00, the fewest ``legs`` that
    reach it, and the ``flights`` of one such trip. A change takes ``transfer`` minutes.

    Only flights are shuffled and written, never trips: the flights of a day go to one task,
    which follows them from a few hundred airports at a time. The result is partitioned by
    ranges of days."""
    key = ["flight_date", "origin", "dest", "dep_minute"]
    flights = legs.where("arr_minute is not null and origin != dest").groupBy(*key).agg(
        F.min(F.struct(arrival_minute().alias("arrival"), "msg_id")).alias("f"))
    flights = flights.select(*key, "f.*").checkpoint()
    parts = -(-flights.select("origin").distinct().count() // ORIGINS_AT_ONCE) or 1
    part = F.pmod(F.xxhash64("origin"), F.lit(parts))
    days = flights.repartitionByRange("flight_date").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).withColumn(
        "starts", part == F.col("part"))
    return days.groupBy("flight_date", "part").applyInArrow(
        lambda day: _trips_of_a_day(day, transfer), TRIPS)
