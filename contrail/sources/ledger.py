"""Which records of a feed each run of a batch job reads.

Records are known by topic, partition and offset, and offsets grow as records are published.
So one number per partition, the next offset, tells new records from those already read,
whenever they were captured and however often a job runs in a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sinks.snapshots import SnapshotTable

PARTITION = ["topic", "kafka_partition"]


class OffsetLedger:
    """The ranges of offsets that the runs of one job read.

    A run's ranges are written before it reads anything, and the run is marked as finished
    when its results are published. A run that was stopped in between is done again over the
    same records, even if more have arrived since."""

    def __init__(self, ranges: SnapshotTable, finished: SnapshotTable):
        self.ranges, self.finished = ranges, finished

    def _plan(self, feed: DataFrame, run: int) -> bool:
        """Write the ranges of new records for ``run``; False if there are none."""
        new = feed
        if run > 1:
            known = self.ranges.read_all().groupBy(*PARTITION).agg(F.max("end").alias("known"))
            new = feed.join(known, PARTITION, "left").where(
                F.col("known").isNull() | (F.col("kafka_offset") >= F.col("known")))
        ranges = new.groupBy(*PARTITION).agg(
            F.min("kafka_offset").alias("start"), (F.max("kafka_offset") + 1).alias("end"))
        if ranges.isEmpty():
            return False
        self.ranges.publish(ranges, version=run)
        return True

    def next_run(self, feed: DataFrame) -> tuple[int, DataFrame] | None:
        """The number of the run, from 1, and its records; None if no record is new."""
        run = (self.finished.latest_version() or 0) + 1
        if not self.ranges.is_complete(run) and not self._plan(feed, run):
            return None
        ranges = self.ranges.read(run)
        lowest = ranges.agg(F.min("start")).first()[0]
        records = feed.where(F.col("kafka_offset") >= lowest).join(ranges, PARTITION)
        return run, records.where("kafka_offset >= start and kafka_offset < end").select(*feed.columns)

    def finish(self, run: int) -> None:
        self.finished.publish(self.ranges.read(run), version=run)
