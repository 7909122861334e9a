"""Archives survive the round trip, and damage costs only the records it hits."""

import base64
import glob
import gzip
import hashlib

from contrail.llm import warc

PAGES = "page_id long, url string, html string"


def pages(spark):
    # Made-up pages with repeated, empty and missing content and a broken address.
    rows = [(1, "https://a.example/1", "<p>é</p>"), (2, "https://a.example/2", "<p>é</p>"),
            (3, None, None), (4, "https://b.example/\r\nX: y", ""), (5, "u", "WARC/1.1\r\n\r\n"),
            (6, "u", "x" * 200_000)]
    return spark.createDataFrame(rows, PAGES)


def test_round_trip(spark, scratch_dir):
    got = {int(r.record_id.split(":")[-1]): r for r in warc.archive_round_trip(
        pages(spark), f"{scratch_dir}/a").collect()}
    for page in pages(spark).collect():
        payload = (page.html or "").encode()
        row = got[page.page_id]
        assert row.problem is None and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert (got[2].record_type, got[2].refers_to) == ("revisit", "urn:page:1")
    assert (got[4].record_type, got[4].refers_to) == ("revisit", "urn:page:3")
    texts = warc.read_archives(spark, f"{scratch_dir}/a").filter("record_type = 'response'")
    assert {bytes(r.payload).decode() for r in texts.collect()} == {
        r.html or "" for r in pages(spark).collect()}


def test_empty_table(spark, scratch_dir):
    assert warc.archive_round_trip(pages(spark).limit(0), f"{scratch_dir}/a").count() == 0


def archive(spark, folder):
    warc.write_archives(pages(spark).coalesce(1), folder)
    return b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{folder}/part*")))


def check_salvage(data, places):
    """Damage the end of two records: they become gaps, all others are read."""
    whole = list(warc.salvage(bytes(data)))
    assert all(problem is None for _, _, problem, _ in whole)
    broken = bytearray(data)
    for i in places:
        start, length = whole[i][:2]
        broken[start + length - 10] ^= 0xFF
    found = list(warc.salvage(b"junk" + bytes(broken)))
    assert sum(length for _, length, _, _ in found) == len(data) + 4
    good = [f["record_id"] for _, _, problem, f in found if problem is None]
    assert good == [f["record_id"] for i, (_, _, _, f) in enumerate(whole) if i not in places]


def test_damaged_members(spark, scratch_dir):
    check_salvage(archive(spark, f"{scratch_dir}/a"), {1, 4})


def test_damaged_plain_archive(spark, scratch_dir):
    plain = gzip.decompress(archive(spark, f"{scratch_dir}/a"))
    check_salvage(plain, {1, 4})


def test_truncated_archive(spark, scratch_dir):
    data = archive(spark, f"{scratch_dir}/a")
    found = list(warc.salvage(data[:-3]))
    assert found[-1][2] and all(problem is None for _, _, problem, _ in found[:-1])
    assert list(warc.salvage(b"")) == []
