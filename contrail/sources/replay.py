"""Replaying a table as a stream.

Live input arrives from Kafka (:mod:`contrail.sources.feeds`) or as files landing in
a folder. A table that already exists is streamed from its own files
(:func:`table_stream`). Only a query with a watermark needs its rows in time order:
for that, :func:`land_in_order` copies the table into a landing folder as
consecutive slices of an ordering column (capture time), each slice written after
the previous one. Spark's file source reads files oldest first, so
:func:`replay_stream` delivers the slices in time order, in as many micro-batches
as ``files_per_trigger`` asks for (by default about one slice per batch). Progress
(which files were read) lives in the query's checkpoint, so a stopped replay
resumes without repeating or skipping a line.

Slice bounds are approximate quantiles of the ordering column, computed by one
aggregate (``approxQuantile``) whose result is ``slices - 1`` numbers. Each slice is
a filter on the ordering column, which Spark pushes into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def slice_bounds(df: DataFrame, order_col: str, slices: int) -> list[int]:
    """Approximate ``slices``-quantiles of ``order_col`` as epoch microseconds."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    micros = df.select(F.unix_micros(F.col(order_col)).cast("double").alias("_t"))
    return sorted({int(x) for x in micros.approxQuantile("_t", probs, 0.001)})


def time_range(df: DataFrame, order_col: str) -> tuple[int | None, int | None]:
    """Smallest and largest ``order_col`` as epoch microseconds (one aggregate)."""
    row = df.agg(F.min(F.unix_micros(F.col(order_col))).alias("lo"),
                 F.max(F.unix_micros(F.col(order_col))).alias("hi")).first()
    return row["lo"], row["hi"]


def longest_slice_seconds(bounds: list[int], lo: int | None, hi: int | None) -> int:
    """Time span of the widest slice. A watermark delay at least this long means no
    replayed row is ever late, even when a slice is split across micro-batches."""
    if lo is None or hi is None:
        return 0
    edges = [lo, *[b for b in bounds if lo < b < hi], hi]
    return int(max(b - a for a, b in zip(edges, edges[1:])) // 1_000_000) + 1


def land_in_order(df: DataFrame, order_col: str, landing_dir: str, slices: int = 4,
                  first: int = 0, last: int | None = None,
                  bounds: list[int] | None = None) -> list[int]:
    """Append slices ``first .. last - 1`` of ``df`` (in ``order_col`` order) to
    ``landing_dir``, one write per slice, and return the bounds used. Pass them when
    landing further slices, so that no row falls between or into two. Rows with a null
    ordering value go to the first slice."""
    bounds = slice_bounds(df, order_col, slices) if bounds is None else bounds
    edges = [None, *bounds, None]
    last = min(len(edges) - 1, slices if last is None else last)
    t = F.col(order_col)
    for i in range(first, last):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.timestamp_micros(F.lit(lo)))
        if hi is not None:
            cond = cond & (t < F.timestamp_micros(F.lit(hi)))
        if i == 0:
            cond = cond | t.isNull()
        df.where(cond).write.mode("append").parquet(landing_dir)
    return bounds


def replay_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                  files_per_trigger: int | None = 1) -> DataFrame:
    """A streaming DataFrame over the landing folder, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def text_file_stream(spark: SparkSession, folder: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Newline-delimited text files landing in ``folder`` as a stream of lines
    (one ``value`` column), the replayable form of a socket line source: files
    are read oldest first and progress is kept in the query's checkpoint."""
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def table_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A parquet table's own files as a stream, oldest first; nothing is copied."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Written as a pattern, because Spark streams a plain path only if it is a folder, while
    # a small table may be a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
