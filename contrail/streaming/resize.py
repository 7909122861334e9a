"""Running counts whose state can be spread over another number of partitions.

Spark fixes the number of state partitions when a query first starts, and a new checkpoint
would read the input from the beginning. So two queries share the work. The first parses the
lines and appends them to a folder; it has no state and keeps the position in the input. The
second counts what was appended. A resize starts only the second anew, in a new epoch: the
old counts are read from its state and go into the new one as its first rows.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import ingest as ing
from contrail.sinks.keyed import KeyedPublisher, KeyedTable
from contrail.sinks.snapshots import SnapshotTable
from contrail.streaming.runner import run_foreach_batch, run_to_files

PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


class ResizableCounts:
    """Accepted lines per ``key``, published to ``table``. Everything else lies in ``folder``;
    the checkpoints and counts of earlier epochs stay there as they were."""

    def __init__(self, spark: SparkSession, folder: str, table: KeyedTable, fmt: ing.LineFormat,
                 key: str, partitions: int):
        self.spark, self.folder, self.table, self.fmt, self.key = spark, folder, table, fmt, key
        self.lines = f"{folder}/lines"
        self.carried = SnapshotTable(spark, f"{folder}/carried")
        self.sizes = SnapshotTable(spark, f"{folder}/sizes")
        self._set_size(0, partitions)
        self.carried.publish(spark.createDataFrame([], f"{key} string, n bigint"), version=0)
        table.full.ensure(self.carried.read(0).schema)

    def _set_size(self, epoch: int, partitions: int) -> None:
        self.sizes.publish(self.spark.createDataFrame([(partitions,)], "partitions int"), version=epoch)

    @property
    def epoch(self) -> int:
        return self.carried.latest_version()

    def checkpoint(self, epoch: int) -> str:
        return f"{self.folder}/checkpoints/counts_{epoch}"

    def run(self, stream: DataFrame) -> DataFrame:
        """Read what is new in the input and return all counts."""
        rows = ing.classify(stream, self.fmt).where(F.col("status") != ing.HEADER)
        rejected = F.col("status") == ing.REJECTED
        rows = rows.select(self.fmt.id_col, F.when(rejected, F.col("value")).alias("value"), "reason",
                           self.key, "status", F.lit(self.epoch).alias("epoch"))
        self.schema = rows.schema
        run_to_files(rows, f"{self.folder}/checkpoints/lines", self.lines, ["epoch", "status"])
        self._count()
        return self.table.read()

    def _count(self) -> None:
        epoch = self.epoch
        appended = self.spark.readStream.schema(self.schema).parquet(self.lines).where(
            (F.col("epoch") == epoch) & (F.col("status") == ing.ACCEPTED))
        carried = self.carried.read(epoch)
        before = self.spark.readStream.schema(carried.schema).parquet(self.carried.path(epoch) + "/*")
        counts = appended.select(self.key, F.lit(1).cast("bigint").alias("n")).unionByName(before)
        label = self.checkpoint(epoch)
        with shuffle_partitions(self.spark, self.sizes.read(epoch).first()[0]):
            run_foreach_batch(counts.groupBy(self.key).agg(F.sum("n").alias("n")), label,
                              KeyedPublisher(self.table, label))

    def resize(self, partitions: int) -> None:
        """Carry the counts over to a state of ``partitions`` partitions. Lines that were
        appended but not yet counted are counted first. Until the counts are carried over
        completely, the old epoch goes on."""
        self._count()
        epoch = self.epoch
        state = self.spark.read.format("statestore").load(self.checkpoint(epoch))
        self._set_size(epoch + 1, partitions)
        self.carried.publish(state.select(f"key.{self.key}", F.col("value.sum").alias("n")),
                             version=epoch + 1)

    def rejects(self) -> DataFrame:
        """Rejected lines with their id, raw value and reason."""
        return self.spark.read.schema(self.schema).parquet(self.lines).where(
            F.col("status") == ing.REJECTED).select(self.fmt.id_col, "value", "reason")
