"""Starting streaming queries and running them until their input is drained.

Every query gets its own checkpoint location. ``availableNow`` processes all input
present at start in rate-limited micro-batches and stops; started again with the
same checkpoint, the query resumes where it stopped. The same writers run with a
processing-time trigger for a long-lived stream.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame


def _trigger(writer, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def _finish(query, wait: bool):
    if wait:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query


def run_foreach_batch(stream: DataFrame, checkpoint: str,
                      handler: Callable[[DataFrame, int], None], output_mode: str = "update",
                      processing_time: str | None = None, wait: bool = True,
                      name: str | None = None):
    """Run ``handler(batch_df, batch_id)`` on every micro-batch."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    if name:
        writer = writer.queryName(name)
    return _finish(_trigger(writer, processing_time).start(), wait)


def run_to_files(stream: DataFrame, checkpoint: str, path: str,
                 partition_by: list[str] | None = None, processing_time: str | None = None,
                 wait: bool = True, name: str | None = None):
    """Append the stream to a parquet folder. The file sink's own log makes the
    output exactly-once: a batch re-run after a crash does not add files twice."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _finish(_trigger(writer, processing_time).start(), wait)


def written_rows(stream: DataFrame, path: str) -> DataFrame:
    """What :func:`run_to_files` wrote for ``stream``; no rows if it never had any."""
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def await_all(*queries) -> None:
    """Wait for queries started with ``wait=False`` and raise the first failure."""
    for query in queries:
        _finish(query, True)
