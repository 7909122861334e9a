"""Approximate heavy hitters against exact counts, within the stated error."""

from __future__ import annotations


from contrail.operators import sketches as sk
from contrail.plans import flights as fq
from contrail.plans import sketches as q
from contrail.plans import weblogs as wq


def _exact(df, key):
    return {r[0]: r[1] for r in df.groupBy(key).count().collect()}


def _check_top(result, exact, n_total, k=10, tol=0.001, band=0.002):
    rows = [tuple(r) for r in result.collect()]
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == min(k, len(exact))
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[min(k, len(counts)) - 1]
    returned = {r[1] for r in rows}
    for _, item, est in rows:
        assert abs(est - exact[item]) <= tol * n_total
        assert exact[item] >= c10 - band * n_total
    for item, c in exact.items():
        if c > c10 + band * n_total:
            assert item in returned


def test_approx_top_endpoints(spark, sf01):
    reqs = wq.requests(spark, sf01)
    _check_top(q.approx_top_endpoints(spark, sf01), _exact(reqs, "endpoint"), reqs.count())


def test_approx_busiest_airports(spark, sf01):
    pairs = fq.airport_pairs(spark, sf01)
    _check_top(q.approx_busiest_airports(spark, sf01), _exact(pairs, "origin"), pairs.count())


def test_approx_frequent_ips(spark, sf01):
    reqs = wq.requests(spark, sf01)
    exact, n = _exact(reqs, "ip_address"), reqs.count()
    got = {r[0]: r[1] for r in q.approx_frequent_ips(spark, sf01).collect()}
    for ip, c in exact.items():
        if c >= 0.001 * n:
            assert ip in got
    for ip, est in got.items():
        assert exact[ip] >= (0.001 - 0.0005) * n
        assert abs(est - exact[ip]) <= 0.0005 * n


def test_skewed_key_small_sketch(spark):
    # one key holds a third of all rows; a sketch of 64 items still finds it
    rows = [("hot",)] * 3000 + [(f"k{i % 4000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string").repartition(8)
    top = [tuple(r) for r in sk.approx_top(df, "key", 3, max_items=64).collect()]
    assert top[0][1] == "hot"
    assert abs(top[0][2] - 3000) <= sk.error_share(64) * len(rows)


def test_streaming_state_matches_batch_top(spark, sf01):
    pairs = fq.airport_pairs(spark, sf01)
    state = sk.sketch_state(pairs, "origin")
    from_state = [tuple(r) for r in sk.top_from_state(state, "origin").collect()]
    direct = [tuple(r) for r in sk.approx_top(pairs, "origin").collect()]
    assert [r[1] for r in from_state] == [r[1] for r in direct]
