"""Tables of many keys of which each batch changes a few.

A batch appends only its own rows. Readers take the newest row of each key, and now and then
a full copy is written, so that they open few files. What a batch writes follows the keys it
changed, however many the table holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sinks.snapshots import SnapshotTable, drain

_VERSION = "version_"


class KeyedTable:
    """``fold`` turns all rows ever appended into the current ones, for example a minimum per
    key; without it the newest row of each ``key`` counts. Folding folded rows together with
    newer ones must give the same."""

    def __init__(self, spark: SparkSession, root: str, key: list[str] | None = None,
                 fold: Callable[[DataFrame], DataFrame] | None = None, full_every: int = 20):
        self.full = SnapshotTable(spark, f"{root}/full")
        self.changes = SnapshotTable(spark, f"{root}/changes")
        self.key, self.fold, self.full_every = key, fold or self._newest, full_every

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*self.key, _VERSION)]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(_VERSION, *values), _VERSION).alias("row_"))
        columns = {c: F.col(c) for c in self.key} | {c: F.col(f"row_.{c}") for c in values}
        return newest.select(*(columns[c].alias(c) for c in rows.columns if c != _VERSION))

    def read(self) -> DataFrame:
        """The current rows."""
        base = self.full.latest_version()
        if base is None:
            raise FileNotFoundError(f"nothing published under {self.full.root}")
        rows = self.full.read(base)
        later = self.changes.read_since(base)
        if later is None:
            return rows
        return self.fold(rows.withColumn(_VERSION, F.lit(base)).unionByName(later)).select(*rows.columns)


class KeyedPublisher:
    """A ``foreachBatch`` function that appends each micro-batch, transformed, to a
    :class:`KeyedTable`. A batch that ``job`` has published before is drained. The first batch
    of a new job starts the table anew, from the rows of ``start`` if given."""

    def __init__(self, table: KeyedTable, job: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 start: DataFrame | None = None):
        self.table, self.job, self.transform, self.start = table, job, transform, start
        self.known: tuple[int, int, int] | None = None  # newest batch, version, full version

    def _look_up(self) -> tuple[int, int, int]:
        full, changes = self.table.full, self.table.changes
        base = full.latest_version() or 0
        batches = (max(t.job_batches(self.job), default=-1) for t in (full, changes))
        return max(batches), max(base, changes.latest_version() or 0), base

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest, version, base = self.known or self._look_up()
        if newest >= batch_id:
            drain(batch)
            return
        rows = self.transform(batch) if self.transform else batch
        version += 1
        if newest < 0:
            if self.start is not None:
                rows = self.table.fold(self.start.withColumn(_VERSION, F.lit(0)).unionByName(
                    rows.withColumn(_VERSION, F.lit(1)))).select(*rows.columns)
            self.table.full.publish(rows, version=version, batch=(self.job, batch_id))
            base = version
        else:
            self.table.changes.publish(rows.withColumn(_VERSION, F.lit(version)), version=version,
                                       batch=(self.job, batch_id))
            if version - base >= self.table.full_every:
                self.table.full.publish(self.table.read(), version=version)
                base = version
        self.known = batch_id, version, base
