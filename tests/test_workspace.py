"""The shared folder jobs stage their tables in."""

from __future__ import annotations

from tierlake.workspace import new_run_dir, shared_root


def test_runs_get_fresh_folders_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root + "/tierlake/x-")
