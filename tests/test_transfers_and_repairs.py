"""Missed connections, earliest arrivals and repaired lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.operators import ingest as ing
from contrail.operators import repairs, transfers
from contrail.plans import flights

LEG = ("msg_id long, flight_date date, origin string, dest string, dep_minute int, "
       "arr_minute int, dep_delay int, arr_delay int")


def legs_of(spark, *flights):
    """Made-up flights: day, origin, dest, departure, arrival and, if any, delays."""
    rows = [(i, dt.date(2021, 3, f[0]), *f[1:5], *(f[5:] or (0, 0))) for i, f in enumerate(flights)]
    return spark.createDataFrame(rows, LEG)


def test_transfers_pass_midnight_and_repeats_multiply(spark):
    legs = legs_of(
        spark, (1, "A", "H", 1300, 1430, 0, 20), (1, "A", "H", 1300, 1430, 0, 20),
        (1, "B", "H", 1430, 10, 0, None), (2, "H", "A", 40, 100, 0, 0), (2, "H", "C", 45, None, 25, 0))
    got = {tuple(r)[:4] for r in transfers.missed_connections(legs).collect()}
    # 50 minutes less 20 is enough; of the late flight from B, both connections are missed.
    assert got == {("H", 45, 4, 0), ("H", 30, 2, 2)}


def test_trips_with_many_changes(spark):
    stops = "ABCDEF"
    chain = [(1, stops[i], stops[i + 1], 100 * i, 100 * i + 70) for i in range(5)]
    got = transfers.earliest_arrivals(legs_of(spark, *chain, (1, "A", "C", 0, 170), (1, "A", "A", 0, 5)))
    trips = {(r.origin, r.dest): (r.arrival, r.legs) for r in got.collect()}
    assert trips["A", "F"] == (470, 4) and trips["A", "C"] == (170, 1) and trips["B", "F"] == (470, 4)
    assert len(trips) == 15
    assert transfers.earliest_arrivals(legs_of(spark, *chain).where("false")).count() == 0


def test_longer_trips_need_no_more_jobs(spark):
    jobs = {}
    for n in (2, 14):
        chain = [(1, f"A{i:02}", f"A{i + 1:02}", 90 * i, 90 * i + 50) for i in range(n)]
        spark.sparkContext.setJobGroup(f"trips-{n}", "")
        assert len(transfers.earliest_arrivals(legs_of(spark, *chain)).collect()) == n * (n + 1) // 2
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trips-{n}"))
    spark.sparkContext.setJobGroup("other", "")
    assert jobs[14] == jobs[2]


def test_only_known_faults_are_repaired(spark):
    # Made-up lines, and the delays after repair.
    day = "2021,3,14,2021-03-14"
    lines = {
        f'{day},"EC","KIX","OSL",-3.00,-12.5': (0, 0), f'  {day},"EC","KIX","OSL",1.00,2.00': (1, 2),
        f"{day},EC (1),KIX,OSL,4.00,-1": (4, 0), f"\t{day},EC,KIX,OSL,-4,5.5,x": (0, 5.5),
        f'{day},"EC","KIX","OSL",2,-3..5': (2, 0), f'{day},"EC","KIX","OSL",1,2': None,
        f'{day},"EC",KIX,OSL,1,2': None, f'{day},"EC","KIX","OSL",,2': None, f"{day},EC,KIX,OSL,--1,2": None,
        f"{day},EC,K X,OSL,1,2": None, f'{day},"EC","KIX","OSL",-1': None, "": None, None: None}
    feed = spark.createDataFrame(list(enumerate(lines)), "msg_id long, value string")
    rows = {r.value: r for r in repairs.classify_repaired(feed).collect()}
    assert {v: (r.dep_delay, r.arr_delay) if r.repaired else None for v, r in rows.items()} == lines
    assert rows[f"{day},EC (1),KIX,OSL,4.00,-1"].carrier == "EC (1)"
    assert [v for v, r in rows.items() if r.status == ing.ACCEPTED and not r.repaired] == [
        f'{day},"EC","KIX","OSL",1,2']
