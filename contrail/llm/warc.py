"""Web archives (WARC): writing pages, and reading archives back even when damaged.

Written archives hold one compressed member per record. A page whose payload another page
already holds is stored as a revisit of it, without the payload. The reader checks every
record; where a check fails it looks for the next member or version line that begins a
valid record, goes on from there and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import run_folder

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
# Digits of Spark's base 32 and of the base 32 used in archives, value by value.
SPARK_BASE32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SMALL_MEMBER = 1 << 24
PIECE = 1 << 14

RECORDS = ("archive string, start long, length long, problem string, record_type string, "
           "record_id string, target_uri string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary")


def digest(payload: Column) -> Column:
    """Bare base32 SHA-1 of a binary column."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), SPARK_BASE32, BASE32)


def _header_value(value: Column) -> Column:
    return F.regexp_replace(value, r"[\r\n]", " ")


def _record(payload: Column, original: Column) -> Column:
    """Bytes of one record; ``original`` is null for a response, else the id it revisits."""
    line = "\r\n"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}"
                          "Content-Length: "), F.octet_length(payload).cast("string"),
                    F.lit(line * 2)).cast("binary")
    block = F.when(original.isNull(), F.concat(http, payload)).otherwise(http)
    revisit = F.when(original.isNotNull(), F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
              f"{line}WARC-Refers-To: <urn:page:"), original.cast("string"),
        F.lit(f">{line}"))).otherwise("")
    head = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "),
        F.when(original.isNull(), "response").otherwise("revisit"),
        F.lit(f"{line}WARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{line}WARC-Target-URI: "), F.coalesce(_header_value(F.col("url")), F.lit("")),
        F.lit(f"{line}WARC-Date: "),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                      "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(line), revisit, F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit(f"{line}WARC-Block-Digest: sha1:"), digest(block),
        F.lit(f"{line}Content-Type: application/http; msgtype=response{line}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(line * 2)).cast("binary")
    return F.concat(head, block, F.lit(line * 2).cast("binary"))


def _member(record: bytes) -> bytes:
    """A gzip member without its last byte, which is zero and which the writer adds."""
    packed = zlib.compress(record, 6, 31)
    if len(record) >= SMALL_MEMBER:  # its size may end in another byte: add an empty member
        packed += zlib.compress(b"", 6, 31)
    return packed[:-1]


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``folder``.

    A null html is an empty payload. Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest id is the response and the others
    revisit it; rows that repeat its id are responses too. Files are written by Spark's own
    writer, so any store it knows will do; each holds about one shuffle partition.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), digest(payload).alias("digest"))
    first = rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"))
    joined = rows.join(first, "digest", "left")
    original = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_member, batch.column(0).to_pylist()), pa.binary())], ["member"])

    members = joined.select(_record(F.col("payload"), original).alias("record")).mapInArrow(
        pack, "member binary")
    # The text writer copies a string's bytes as they are and ends each with the separator.
    members.select(F.col("member").cast("string").alias("value")).write.option(
        "lineSep", "\0").text(folder)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace")
            for k, _, v in lines}


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_record(data: bytes, start: int = 0) -> tuple[int, dict]:
    """The record that begins at ``start``: where it ends, and its fields. Raises
    ValueError if anything about it is not as its header says."""
    if not VERSION.match(data, start):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", start) + 4
    if body < 4:
        raise ValueError("header without an end")
    fields = _fields(data[start:body - 4])
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = body + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("content length does not fit")
    block = data[body:end]
    stated = fields.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != _sha1(block):
        raise ValueError("block digest differs")
    fields["block"] = block
    return end + 4, fields


def _page(fields: dict) -> dict:
    """The archive fields of a record as columns. A revisit states size and digest of the
    payload it stands for."""
    block, payload = fields["block"], fields["block"]
    http = {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(head)
    if fields.get("warc-type") == "revisit":
        size = http.get("content-length", "")
        seen = (int(size) if size.isdigit() else None,
                fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, None)
    else:
        seen = len(payload), _sha1(payload), payload
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_type": fields.get("warc-type"), "record_id": strip("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": strip("warc-refers-to"),
            "payload_bytes": seen[0], "payload_digest": seen[1], "payload": seen[2]}


def _next_record(data: bytes, start: int) -> tuple[int, list[dict]]:
    """End and records of the member or plain record at ``start``."""
    if data.startswith(MEMBER, start):
        unpacker, parts, end = zlib.decompressobj(31), [], start
        try:
            while not unpacker.eof and end < len(data):  # in pieces, or the rest is copied
                parts.append(unpacker.decompress(data[end:end + PIECE]))
                end += PIECE
        except zlib.error as error:
            raise ValueError(f"damaged member: {error}") from error
        if not unpacker.eof:
            raise ValueError("member without an end")
        plain, end = b"".join(parts), min(end, len(data)) - len(unpacker.unused_data)
        at, records = 0, []
        while at < len(plain):
            at, fields = parse_record(plain, at)
            records.append(_page(fields))
        return end, records
    end, fields = parse_record(data, start)
    return end, [_page(fields)]


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict]]:
    """Records and gaps of an archive in order: (start, length, problem, fields). A gap
    has a problem and no fields; gaps and records together cover every byte."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            end, records = _next_record(data, at)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            version = VERSION.search(data, at + 1)
            places = [p for p in (data.find(MEMBER, at + 1),
                                  version.start() if version else -1) if p >= 0]
            at = min(places, default=len(data))
            continue
        if gap is not None:
            yield gap, at - gap, problem, {}
            gap = None
        for fields in records:
            yield at, end - at, None, fields
        at = end
    if gap is not None:
        yield gap, len(data) - gap, problem, {}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records and gaps of the archives at ``path``, gzipped by record or plain.

    A row with a ``problem`` is a gap: bytes ``start`` to ``start + length`` of ``archive``
    hold no valid record. An archive is read by one task and must fit its memory. An empty
    archive gives no rows. ``payload`` is null if not asked for and for revisits.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n in
                         ("start", "length", "payload_bytes") else pa.string()) for n in names])

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for start, length, problem, fields in salvage(content.as_buffer().to_pybytes()):
                    if not with_payload:
                        fields.pop("payload", None)
                    rows.append({"archive": name.as_py(), "start": start, "length": length,
                                 "problem": problem, **fields})
                    held += len(fields.get("payload") or b"") + 500
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages to archives in ``folder`` (by default a new one in the shared
    checkpoint folder) and read every record and gap back, without payloads."""
    spark = pages.sparkSession
    folder = folder or run_folder(spark, "archives")
    write_archives(pages, folder)
    return read_archives(spark, folder, with_payload=False)
