"""Tables published as numbered, immutable snapshots.

A table is a folder; each publication writes a new subfolder
``v=<version>/attempt=<id>`` with Spark's distributed parquet writer, and Spark's
committer marks it complete with a ``_SUCCESS`` file only when every task has
committed. Readers open the newest version that has a complete attempt, so a reader
never sees a half-written table, and publishing a version that is already complete
is a no-op. A streaming sink labels its snapshots with its job and the batch id, which
makes it idempotent: a batch delivered twice, after a crash or a restart, leaves the
table unchanged, and a late re-delivery of an older batch cannot replace a newer
snapshot. A job with a new checkpoint has a new label, so its batches replace what an
earlier job published. An attempt that died before committing is left where it is and ignored;
nothing is ever deleted.

Folders are found with one Hadoop ``globStatus`` call, so the same code works on
HDFS, S3 or a local disk.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v="
_ATTEMPT = "attempt="
_WIDTH = 12


def _job_label(job: str) -> str:
    return "job" + hashlib.sha256(job.encode()).hexdigest()[:16]


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- storage helpers -----------------------------------------------------
    def _glob(self, pattern: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(path)
        return [] if found is None else [str(st.getPath().toString()) for st in found]

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:0{_WIDTH}d}"

    def _complete_attempts(self, version_glob: str) -> dict[int, str]:
        """Version -> folder of its first complete attempt."""
        out: dict[int, str] = {}
        for marker in sorted(self._glob(f"{self.root}/{version_glob}/{_ATTEMPT}*/_SUCCESS")):
            attempt = marker.rsplit("/", 1)[0]
            version_name = attempt.rsplit("/", 2)[-2]
            digits = version_name[len(_PREFIX):]
            if version_name.startswith(_PREFIX) and digits.isdigit():
                out.setdefault(int(digits), attempt)
        return out

    def is_complete(self, version: int) -> bool:
        return bool(self._complete_attempts(f"{_PREFIX}{version:0{_WIDTH}d}"))

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return sorted(self._complete_attempts(f"{_PREFIX}*"))

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def job_batches(self, job: str) -> dict[int, int]:
        """Published batch ids of a streaming job and their versions."""
        prefix = f"{_ATTEMPT}{_job_label(job)}-"
        found = ((attempt.rsplit("/", 1)[-1], version)
                 for version, attempt in self._complete_attempts(f"{_PREFIX}*").items())
        return {int(name[len(prefix):].split("-")[0]): version for name, version in found
                if name.startswith(prefix)}

    # -- publishing and reading ----------------------------------------------
    def publish(self, df: DataFrame, version: int | None = None,
                cluster_by: list[str] | None = None,
                batch: tuple[str, int] | None = None) -> int:
        """Write ``df`` as ``version`` (default: one past the newest) and return
        the version. A version that is already complete is left as it is.

        ``cluster_by`` range-partitions and sorts the rows so that each file
        covers a narrow key range: lookups of one key prune files by their
        min/max statistics, as a partition key would in a serving store. ``batch`` names
        the streaming job and batch id that the rows come from."""
        if version is None:
            latest = self.latest_version()
            first = 1 if batch else 0  # version 0 is what a stream finds before its first batch
            version = first if latest is None else latest + 1
        if self.is_complete(version):
            return version
        out = df
        if cluster_by:
            out = df.repartitionByRange(cluster_by[0]).sortWithinPartitions(*cluster_by)
        label = f"{_job_label(batch[0])}-{batch[1]}-" if batch else ""
        attempt = f"{self.path(version)}/{_ATTEMPT}{label}{uuid.uuid4().hex}"
        out.write.mode("errorifexists").parquet(attempt)
        return version

    def ensure(self, schema: StructType) -> None:
        """Create the table, empty, when it has no complete version yet."""
        if self.latest_version() is None:
            self.publish(self.spark.createDataFrame([], schema), version=0)

    def read(self, version: int | None = None) -> DataFrame:
        """The newest complete snapshot, or the given version."""
        pattern = f"{_PREFIX}*" if version is None else f"{_PREFIX}{version:0{_WIDTH}d}"
        attempts = self._complete_attempts(pattern)
        if not attempts:
            raise FileNotFoundError(f"no complete snapshot under {self.root}")
        chosen = max(attempts) if version is None else version
        return self.spark.read.parquet(attempts[chosen])

    def read_all(self) -> DataFrame:
        """All complete versions together, for a table to which each version adds rows."""
        return self.spark.read.parquet(*self._complete_attempts(f"{_PREFIX}*").values())

    def read_between(self, first: int, last: int | None = None) -> DataFrame | None:
        """Complete versions from ``first`` to ``last`` together; None if there are none."""
        found = [path for v, path in self._complete_attempts(f"{_PREFIX}*").items()
                 if v >= first and (last is None or v <= last)]
        return self.spark.read.parquet(*found) if found else None

    def read_since(self, version: int) -> DataFrame | None:
        """All complete versions after ``version`` together; None if there are none."""
        return self.read_between(version + 1)

    def read_job(self, job: str) -> DataFrame | None:
        """All that a streaming job has published, for a table to which each batch adds rows."""
        attempts = self._complete_attempts(f"{_PREFIX}*")
        found = [attempts[v] for v in self.job_batches(job).values()]
        return self.spark.read.parquet(*found) if found else None


def drain(batch: DataFrame) -> None:
    """Process a micro-batch without writing it anywhere. A stateful query commits
    its state only for partitions that were run, so a batch that is not published
    again must still be drained."""
    batch.write.format("noop").mode("overwrite").save()


class BatchPublisher:
    """A ``foreachBatch`` function that publishes each micro-batch, transformed, as the
    table's next snapshot. ``job`` identifies the checkpoint (its path will do): a batch
    that this job has published, or one older than its newest, is drained and not written
    again, while the first batch of a new checkpoint replaces the table's content."""

    def __init__(self, table: SnapshotTable, transform=None, cluster_by=None, job: str = ""):
        self.table = table
        self.transform = transform
        self.cluster_by = cluster_by
        self.job = job
        self.known: tuple[int, int] | None = None  # newest batch and version

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest, version = self.known or (max(self.table.job_batches(self.job), default=-1),
                                         self.table.latest_version() or 0)
        if newest >= batch_id:
            drain(batch)
            return
        out = self.transform(batch) if self.transform else batch
        self.table.publish(out, version + 1, self.cluster_by, batch=(self.job, batch_id))
        self.known = batch_id, version + 1


class MergingPublisher:
    """A ``foreachBatch`` function for small tables of update-mode streams: each
    micro-batch holds only the keys that changed, and the new snapshot is the job's previous
    one with those keys replaced. ``merge(previous, batch)`` may replace the default key
    replacement (for example with the first k of both). The first batch of a job (see
    :class:`BatchPublisher`) is merged into ``start``, if given. Tables of many keys are
    :class:`~contrail.sinks.keyed.KeyedTable`, which are not rewritten."""

    def __init__(self, table: SnapshotTable, key: list[str] | None = None, merge=None,
                 transform=None, job: str = "", start: DataFrame | None = None):
        self.table = table
        self.key = key
        self.merge = merge
        self.transform = transform
        self.job = job
        self.start = start

    def _replace(self, previous: DataFrame, batch: DataFrame) -> DataFrame:
        kept = previous.join(batch.select(*self.key), on=self.key, how="left_anti")
        return kept.select(*batch.columns).unionByName(batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self.table.job_batches(self.job)
        newest = max(done, default=-1)
        if newest >= batch_id:
            drain(batch)
            return
        # The rows are read twice, to drop their keys and to add them.
        batch = batch.persist()
        rows = self.transform(batch) if self.transform else batch
        previous = self.table.read(done[newest]) if done else self.start
        if self.merge:
            merged = self.merge(previous, rows)
        else:
            merged = rows if previous is None else self._replace(previous, rows)
        self.table.publish(merged, batch=(self.job, batch_id))
        batch.unpersist()
