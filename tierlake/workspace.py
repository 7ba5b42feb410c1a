"""Where jobs keep files they write for themselves.

Jobs that stage data (fetched responses, a lake built for one run) write it
under the session's shared checkpoint folder, ``spark.checkpoint.dir``, so
every executor can read it and a lost executor can be replaced.  Each run
gets a new, uniquely named sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
# Spark's setting to delete a query's shuffle files when it ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Local folders chosen for local-mode applications that set no checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}
# Applications the package has been shipped to.
_SHIPPED: set[str] = set()


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # a Spark Connect session has no SparkContext
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the folder given to
    ``SparkContext.setCheckpointDir``).  A session running in local mode is
    one machine, so when neither is set there a fresh local folder is used
    for the application.  On a cluster the setting is required.
    """
    root = spark.conf.get(_CONF_KEY, None) or _context_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    app = spark.conf.get("spark.app.id", "")
    if app not in _LOCAL_ROOTS:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError(
                f"set {_CONF_KEY} to a folder every executor can reach; "
                "tierlake stages intermediate tables there"
            )
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tierlake-")
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_root` for one run."""
    return f"{shared_root(spark)}/tierlake/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings of the session within the context."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def small_folders_spread(spark: SparkSession) -> AbstractContextManager[None]:
    """Let all cores list, read and write the folders of a table that has many small ones.

    Spark otherwise lists each folder by a task of its own, reads only a few
    small files by each, and leaves it to one task to write the few rows of
    very many folders.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    return session_settings(spark, settings)


def shuffle_files_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of every query within the context as it ends."""
    return session_settings(spark, {_SHUFFLE_CLEANUP: "true"})


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    Cuts the lineage: what reads the result twice, or after an executor is
    lost, reads files instead of computing again.  Nothing needs the shuffle
    files after that, so they go: jobs of many rounds would fill the disks.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    with shuffle_files_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors (the HTTP client, the streaming
    call decisions) call this.  The package is zipped on the driver and
    handed to Spark, which copies it to every executor; where the package is
    already installed on the cluster this is harmless.
    """
    app = spark.conf.get("spark.app.id", "")
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tierlake-pkg-"), "tierlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    try:
        spark.sparkContext.addPyFile(archive)
    except Exception:  # a Spark Connect session ships Python files as artifacts
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(app)
