"""Flight queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from contrail.plans import flights as q
from contrail.plans import flights_sql as sql
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (q.ingest_airport_pairs, sql.INGEST_AIRPORT_PAIRS),
    (q.ingest_ontime, sql.INGEST_ONTIME),
    (q.ingest_ontime_strict_carrier, sql.INGEST_ONTIME_STRICT_CARRIER),
    (q.drop_header_lines, sql.DROP_HEADER_LINES),
    (q.quarantine_malformed, sql.QUARANTINE_MALFORMED),
    (q.dedupe_feed_records, sql.DEDUPE_FEED_RECORDS),
    (q.decode_feed_records, sql.DECODE_FEED_RECORDS),
    (q.departures_by_airport, sql.DEPARTURES_BY_AIRPORT),
    (q.arrivals_by_airport, sql.ARRIVALS_BY_AIRPORT),
    (q.carrier_arrival_delay, sql.CARRIER_ARRIVAL_DELAY),
    (q.origin_carrier_delay, sql.ORIGIN_CARRIER_DELAY),
    (q.origin_dest_delay, sql.ORIGIN_DEST_DELAY),
    (q.route_carrier_delay, sql.ROUTE_CARRIER_DELAY),
    (q.top_origin_airports, sql.TOP_ORIGIN_AIRPORTS),
    (q.top_dest_airports, sql.TOP_DEST_AIRPORTS),
    (q.top_ontime_carriers, sql.TOP_ONTIME_CARRIERS),
    (q.ontime_carriers, sql.ONTIME_CARRIERS_JOB),
    (q.top_carriers_by_origin, sql.TOP_CARRIERS_BY_ORIGIN),
    (q.top_destinations_by_origin, sql.TOP_DESTINATIONS_BY_ORIGIN),
    (q.top_carriers_by_route, sql.TOP_CARRIERS_BY_ROUTE),
    (q.busiest_airports, sql.BUSIEST_AIRPORTS_JOB),
    (q.all_flight_boards, sql.ALL_FLIGHT_BOARDS_JOB),
    (q.carrier_weekly_delay_trend, sql.CARRIER_WEEKLY_DELAY_TREND),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, duck_sf01, query, reference):
    df = query(spark, sf01)
    expected = duck_rows(duck_sf01, reference)
    assert_same_rows(spark_rows(df), expected)
    assert len(df.columns) == len(duck_sf01.execute(reference).description)


def test_validation_summary(spark, sf01, duck_sf01):
    rows = spark_rows(q.validation_summary(spark, sf01))
    assert_same_rows(rows, duck_rows(duck_sf01, sql.VALIDATION_SUMMARY))
    for feed, total, headers, accepted, rejected, repeated in rows:
        assert headers + accepted + rejected == total
        assert repeated >= 0


def test_delay_percentiles_within_rank_error(spark, sf01):
    rows = q.ontime(spark, sf01).select("carrier", "arr_delay").collect()
    by_carrier: dict[str, list[float]] = {}
    for carrier, delay in rows:
        by_carrier.setdefault(carrier, []).append(delay)
    got = q.delay_percentiles_by_carrier(spark, sf01).collect()
    assert {r.carrier for r in got} == set(by_carrier)
    for r in got:
        values = sorted(by_carrier[r.carrier])
        n = len(values)
        assert r.n == n
        slack = n / 10000 + 1
        for p, est in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(v < est for v in values)
            at_most = sum(v <= est for v in values)
            assert below - slack <= p * n <= at_most + slack
