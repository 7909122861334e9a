"""Line formats on single lines, all made up for the tests: one plain line and the edge
cases of each format."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions import parsing, patterns
from contrail.operators import ingest as ing


def feed(spark, *values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id bigint, value string")


def classified(spark, fmt, *values):
    c = ing.classify(feed(spark, *values) if fmt.id_col == "msg_id" else
                     feed(spark, *values).withColumnRenamed("msg_id", "line_id"), fmt)
    return {r[fmt.id_col]: r for r in c.collect()}


# Made-up on-time lines for the tests below.
ONTIME_LINE = '2022,11,28,2022-11-28,"QK","OSL","KIX",31.50,7.25'
ONTIME_SPACE_CARRIER = '2022,11,28,2022-11-28,"QK (7)","OSL","KIX",31.50,7.25'


def test_ontime_vector(spark):
    r = classified(spark, ing.ONTIME, ONTIME_LINE)[0]
    assert r.status == "accepted"
    assert (r.carrier, r.origin, r.dest, r.dep_delay, r.arr_delay) == ("QK", "OSL", "KIX", 31.5, 7.25)
    assert (r.year, r.month, r.day_of_month, r.flight_date) == (2022, 11, 28, dt.date(2022, 11, 28))


def test_carrier_with_space_accepted_except_strict(spark):
    assert classified(spark, ing.ONTIME, ONTIME_SPACE_CARRIER)[0].carrier == "QK (7)"
    assert classified(spark, ing.ONTIME_STRICT_CARRIER, ONTIME_SPACE_CARRIER)[0].status == "rejected"


@pytest.mark.parametrize("line,status", [
    ('2022,11,28,2022-11-28,"QK","OSL","KIX",,7.25', "rejected"),
    ('2022,11,28,2022-11-28,"QK","OSL","KIX",-3.00,7.25', "rejected"),
    ('2022,11,28,2022-11-28,"QK","OSL","KIX",31.50,7.25,extra', "accepted"),
    ('2022,11,28,2022-11-28,"QK","OSL","KIX",31,7', "accepted"),
    ('Year,Month,DayofMonth,FlightDate,"UniqueCarrier","Origin","Dest"', "header"),
    ('2022,11,28,2022-11-28,"QK","O SL","KIX",31.50,7.25', "rejected"),
    ("", "rejected"),
])
def test_ontime_edge_cases(spark, line, status):
    assert classified(spark, ing.ONTIME, line)[0].status == status


def test_ontime_hyphen_carrier_and_impossible_date(spark):
    r = classified(spark, ing.ONTIME, '2021,2,30,2021-02-30,"A-B","X","Y",1.50,2.25')[0]
    assert (r.status, r.carrier, r.flight_date, r.dep_delay) == ("accepted", "A-B", None, 1.5)


def test_null_value_is_rejected_with_reason(spark):
    df = spark.createDataFrame([(1, None)], "msg_id bigint, value string")
    rej = ing.ingest_ontime(df).rejected.collect()
    assert [(r.msg_id, r.value, r.reason) for r in rej] == [(1, None, "null")]


def test_fail_mode_stops_on_first_reject(spark):
    with pytest.raises(Exception, match="malformed"):
        ing.ingest_ontime(feed(spark, ONTIME_LINE, "junk"), on_error="fail").accepted.collect()


def test_airport_pairs(spark):
    got = classified(spark, ing.AIRPORT_PAIRS, '"Origin","Dest"', "OSL,KIX", '"A","B","C"',
                     '"OSL","OSL"', '"A B","C"')
    assert (got[0].status, got[0].origin, got[0].dest) == ("accepted", "Origin", "Dest")
    assert got[1].status == "rejected"
    assert (got[2].origin, got[2].dest) == ('A","B', "C")
    assert (got[3].origin, got[3].dest) == ("OSL", "OSL")
    assert got[4].status == "rejected"


# Made-up schedule line.
SCHEDULE_LINE = '2022,11,28,1,"QK (7)","OSL","KIX","0710",31.50,"2145",7.25,0.00,0.00'


def test_schedule_vector(spark):
    r = classified(spark, ing.SCHEDULE, SCHEDULE_LINE)[0]
    assert r.status == "accepted"
    assert (r.flight_date, r.carrier, r.origin, r.dest) == (dt.date(2022, 11, 28), "QK (7)", "OSL", "KIX")
    assert (r.dep_minute, r.dep_delay, r.arr_minute, r.arr_delay) == (430, 31, 1305, 7)


@pytest.mark.parametrize("dep,arr,status,dep_minute,arr_minute", [
    ("0845", "1235", "accepted", 525, 755),
    ("845", "1235", "rejected", None, None),
    ("2400", "1235", "rejected", None, None),
    ("1260", "1235", "rejected", None, None),
    ("0845", "935", "accepted", 525, None),
    ("0845", "2400", "rejected", None, None),
])
def test_schedule_times(spark, dep, arr, status, dep_minute, arr_minute):
    line = f'2022,11,28,1,"QK","OSL","KIX","{dep}",18.90,"{arr}",16.00,1.00,0.00'
    r = classified(spark, ing.SCHEDULE, line)[0]
    assert r.status == status
    if status == "accepted":
        assert (r.dep_minute, r.arr_minute, r.dep_delay) == (dep_minute, arr_minute, 18)


def test_schedule_impossible_date(spark):
    line = '2022,2,30,3,"QK","OSL","KIX","0845",1.00,"0935",1.00,0.00,0.00'
    assert classified(spark, ing.SCHEDULE, line)[0].status == "rejected"


# Made-up access log lines.
LOG_LINE = '198.51.100.7 - ana [5/Nov/2022:6:04:09 +0130] "PUT /cart/17 HTTP/2" 201 733'


def test_access_log(spark):
    got = classified(spark, ing.ACCESS_LOG, LOG_LINE,
                     '203.0.113.4 - - [05/Nov/2022:16:04:09 -0800] "GET / HTTP/1.1" 304 -',
                     '::1 - - [05/Nov/2022:16:04:09 +0000] "-" 400 0',
                     '1.2.3.4 - u1 [05/Nov/2022:16:04:09 +0000] "GET /a?x=1 HTTP/1.1" 200 '
                     '99999999999999999999')
    r = got[0]
    assert (r.status, r.ip_address, r.date_time, r.method, r.endpoint, r.response_code,
            r.content_size) == ("accepted", "198.51.100.7", "5/Nov/2022:6:04:09 +0130", "PUT",
                                "/cart/17", 201, 733)
    assert [got[i].status for i in (1, 2, 3)] == ["rejected"] * 3


def test_drop_header_lines(spark):
    df = spark.createDataFrame([(1, ONTIME_LINE), (2, "x UniqueCarrier y"), (3, None),
                                (4, "uniquecarrier")], "msg_id bigint, value string")
    assert [r.msg_id for r in ing.drop_header_lines(df).collect()] == [1, 4]


def test_law_headers_accepted_rejected(spark):
    df = feed(spark, ONTIME_LINE, ONTIME_LINE, "junk", 'x,"UniqueCarrier"', "")
    counts = ing.validation_counts(df.union(df.limit(1)), ing.ONTIME, "f").collect()[0]
    assert counts.headers + counts.accepted + counts.rejected == counts.rows == 6
    assert counts.repeated == 1


def test_both_readings_of_a_line_give_the_same_groups(spark):
    # Made-up lines, most with stray quotes, spaces, line breaks or text after the last field.
    start, end = '2021,3,14,7,"Q Q","KIX","OSL",', '"0936",8.00,"1052",0.50,0.00,1.00'
    lines = [start + end, start + end + ' 7,x', start + end + '\nmore', start + end + ',"A","B",' + end,
             start.replace("Q Q", 'Q"Q') + end, start.replace("Q Q", "Q Q") + end,
             start.replace("KIX", 'K","IX') + end, start.replace("KIX", "K IX") + end, start + '"09"', ""]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    n = 13
    greedy = F.regexp_replace("value", patterns.SCHEDULE + r"[\s\S]*",
                              "".join(f"{parsing.SEPARATOR}${i}" for i in range(1, n + 1)))
    both = df.select(parsing.joined_groups(F.col("value"), patterns.SCHEDULE, n), greedy).collect()
    assert [r[0] for r in both] == [r[1] for r in both]
    plain = df.where(F.col("value").rlike(parsing.plain_reading(patterns.SCHEDULE)))
    assert plain.count() == 3
