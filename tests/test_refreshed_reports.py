"""Trips, visits, hourly traffic, live rankings, board changes and watermark losses."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.operators import traffic
from contrail.plans import flights
from contrail.plans.streams import Job


def test_visits_across_hours(spark):
    # Made-up requests: minutes after midnight and page.
    minutes = [(0, "/a"), (30, "/b"), (59, "/a"), (89, "/a"), (120, "/c"), (120, "/d"), (300, "/a")]
    requests = spark.createDataFrame(
        [("c", dt.datetime(2026, 3, 2) + dt.timedelta(minutes=m), page, 1) for m, page in minutes],
        "ip_address string, request_time timestamp, endpoint string, content_size long")
    got = traffic.client_sessions(requests).orderBy("session_start").collect()
    assert [(r.session_start.hour, r.session_end.hour, r.n, r.n_endpoints, int(r.bytes))
            for r in got] == [(0, 1, 4, 2, 4), (2, 2, 2, 2, 2), (5, 5, 1, 1, 1)]


def test_longer_watermark_delays_lose_less(spark, sf01):
    by_feed: dict[str, list] = {}
    for r in flights.watermark_loss_profile(spark, sf01).orderBy("delay_hours").collect():
        by_feed.setdefault(r.feed, []).append(r.n_late)
    assert len(by_feed) == 3
    assert all(late == sorted(late, reverse=True) for late in by_feed.values())


LINE = '2021,3,14,2021-03-14,"{}","KIX","OSL",{},5.00'  # made-up flights
