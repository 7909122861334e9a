"""Reports shown while jobs run. All lines are made up."""

from __future__ import annotations

from decimal import Decimal

from contrail.plans import flights, stream_jobs, streams, weblogs
from tests.test_corrections import write_feed


def test_lines_equal_the_batch_queries(spark, sf01):
    shown = []
    job = streams.Job(show=shown.append)
    got: dict[str, list[str]] = {}
    for r in stream_jobs.console_reports_job(spark, sf01, job).orderBy("label", "line_no").collect():
        got.setdefault(r.label, []).append(r.text)
        assert r.line_no == len(got[r.label])
    top = lambda rows: [f"({r[1]},{r.n})" for r in rows.orderBy("rank").collect()]
    size = weblogs.content_size_stats(spark, sf01).first()
    codes = weblogs.response_code_counts(spark, sf01).orderBy("response_code").collect()
    ips = sorted(r[0] for r in weblogs.frequent_ips(spark, sf01).collect())[:100]
    carriers = got.pop("Top 10 Carriers by arrival Performance")
    assert got == {
        "Top 10 Airport (by Origin)": top(flights.top_origin_airports(spark, sf01)),
        "Top 10 Airport (by Destination)": top(flights.top_dest_airports(spark, sf01)),
        "Content Size": [f"Avg: {size.avg_size}, Min: {size.min_size}, Max: {size.max_size}"],
        "Response code counts": [f"({r.response_code},{r.n})" for r in codes],
        "All IPAddresses > 10 times": ips,
        "Top Endpoints": top(weblogs.top_endpoints(spark, sf01)),
    }
    assert len(carriers) == 10
    assert any("Top 10 Carriers" in text and carriers[0] in text for text in shown)


def test_means_are_rounded_half_up(spark):
    totals = spark.createDataFrame([("EC", 4, Decimal("29")), ("AA", 8, Decimal("1.0"))],
                                   "carrier string, n long, total decimal(38,10)")
    assert [r.text for r in stream_jobs.carrier_report_lines(totals).orderBy("line_no").collect()] == [
        "(AA,Avg: 0.13, Sum: 1.00, Size: 8)", "(EC,Avg: 7.25, Sum: 29.00, Size: 4)"]


def test_any_job_shows_its_rows_and_line_counts(spark, scratch_dir):
    line = '2021,3,14,2021-03-14,"QQ","KIX","OSL",{},5.00'
    write_feed(spark, scratch_dir, "flight_feed", [line.format(4), line.format(2), "junk"])
    shown = []
    job = streams.Job(folder=f"{scratch_dir}/job", show=shown.append)
    stream_jobs.origin_carrier_board_job(spark, scratch_dir, job)
    assert "origin_airline\nKIX, QQ, 3.0" in shown
    assert any(text.endswith("2 accepted, 1 rejected") for text in shown)


def test_batches_of_a_short_query_are_counted_once(spark, scratch_dir, monkeypatch):
    # As if the query had ended before the listener was added.
    monkeypatch.setattr(type(spark.streams), "addListener", lambda *_: None)
    monkeypatch.setattr(type(spark.streams), "removeListener", lambda *_: None)
    line = '2021,3,14,2021-03-14,"QQ","KIX","OSL",4,5.00'
    write_feed(spark, scratch_dir, "flight_feed", [line, "junk"])
    shown = []
    job = streams.Job(folder=f"{scratch_dir}/job", show=shown.append)
    stream_jobs.origin_carrier_board_job(spark, scratch_dir, job)
    assert len([text for text in shown if text.endswith("1 accepted, 1 rejected")]) == 1
