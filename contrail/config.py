"""Session settings and the shared working folder.

Jobs that cut lineage, stage replay files or keep streaming checkpoints write under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage (HDFS, S3, ...). Only in local mode, where one machine is the whole
cluster, does an absent setting fall back to a new temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew-join
# splitting and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "contrail",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a SparkSession with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, total_cores: int,
                   partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for reading about ``input_bytes`` on ``total_cores``.

    Input splits and shuffle partitions are sized to ``partition_bytes`` so a task's
    data fits in executor memory; the initial shuffle width is generous (at least
    three waves of tasks) and adaptive execution coalesces small partitions and
    splits skewed ones at run time.
    """
    shuffle = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (one machine, so a
    local folder is shared by every task), a new temporary folder is created and
    set. On a cluster an absent setting is an error: a job must not guess a
    machine-local folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example hdfs:///checkpoints or s3a://bucket/checkpoints)")
        root = tempfile.mkdtemp(prefix="contrail-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A new folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/contrail/{job_name}/{uuid.uuid4().hex}"
