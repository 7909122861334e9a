"""Hand-worked cases of the leaderboards, journeys, logs and words."""

from __future__ import annotations

import datetime as dt
from contrail.operators import weblogs as wl
from contrail.operators import words as wd

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
T1 = dt.datetime(2026, 3, 2, 0, 0, 10)


def _legs(spark):
    # Made-up flights through LIT.
    rows = [
        (1, "AA", dt.date(2008, 1, 5), "HOU", "LIT", 9 * 60, 10, 4),
        (2, "BB", dt.date(2008, 1, 7), "LIT", "ORD", 14 * 60, 1, 7),
        (3, "CC", dt.date(2008, 1, 3), "LIT", "ORD", 13 * 60, 2, 5),
        (4, "DD", dt.date(2008, 1, 7), "LIT", "ORD", 12 * 60 + 30, 0, 1),
        (5, "EE", dt.date(2008, 1, 3), "LIT", "ORD", 12 * 60 + 30, 0, 0),
        (6, "FF", dt.date(2008, 1, 3), "LIT", "HOU", 18 * 60, 0, 3),
        (7, "GG", dt.date(2008, 1, 3), "LIT", "ORD", 20 * 60, 9, 5),
        (8, "HH", dt.date(2008, 1, 7), "LIT", "ORD", 12 * 60, 0, 0),
    ]
    return spark.createDataFrame(rows, "msg_id bigint, carrier string, flight_date date, "
                                       "origin string, dest string, dep_minute int, "
                                       "dep_delay int, arr_delay int")


def test_size_stats_and_frequent_clients(spark):
    reqs = spark.createDataFrame([("a", 3), ("a", 4)], "ip_address string, content_size bigint")
    r = wl.content_size_stats(reqs).collect()[0]
    assert (r.n, r.sum_size, r.min_size, r.max_size, r.avg_size) == (2, 7, 3, 4, 3)
    assert wl.content_size_stats(reqs.limit(0)).count() == 0
    ips = spark.createDataFrame([("ten",)] * 10 + [("eleven",)] * 11, "ip_address string")
    assert [r.ip_address for r in wl.frequent_ips(wl.requests_by_ip(ips)).collect()] == ["eleven"]


def test_tokens_and_seeded_counts(spark):
    # Made-up text lines.
    lines = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "   "), (4, "hello spark"),
                                   (5, "x\ty z")], "line_id bigint, value string")
    toks = [(r.line_id, r.pos, r.word) for r in wd.tokenize_lines(lines).collect()]
    assert [t for t in toks if t[0] == 1] == [(1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b")]
    assert [t for t in toks if t[0] == 2] == [(2, 1, "")]
    assert [t for t in toks if t[0] == 3] == []
    assert [t for t in toks if t[0] == 5] == [(5, 1, "x\ty z")]
    seed = spark.createDataFrame([("hello", 1), ("world", 1)], "word string, n bigint")
    counts = {r.word: r.n for r in wd.seeded_word_counts(lines.where("line_id = 4"), seed).collect()}
    assert counts == {"hello": 2, "world": 1, "spark": 1}


def test_endpoints_most_and_least(spark):
    reqs = spark.createDataFrame([("/a",)] * 3 + [("/b",)] * 3 + [("/c",)], "endpoint string")
    counts = wl.endpoint_counts(reqs)
    assert [(r.rank, r.endpoint) for r in wl.top_endpoints(counts, 2).collect()] == \
        [(1, "/a"), (2, "/b")]
    assert [(r.rank, r.endpoint) for r in wl.top_endpoints(counts, 2, most=False).collect()] == \
        [(1, "/c"), (2, "/a")]
