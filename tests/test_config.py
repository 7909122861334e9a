"""Session settings and the working folder."""

from __future__ import annotations

from contrail.config import checkpoint_root, run_folder, scale_settings


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 2**30, total_cores=8)
    large = scale_settings(100 * 2**40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)


def test_run_folders_live_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
