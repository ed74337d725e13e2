"""Where jobs write their tables.

Jobs write snapshots and intermediate tables under the shared folder that
the cluster names in ``spark.checkpoint.dir``. Each write goes to a fresh
sub-folder, so a job never overwrites a path that it or another job reads.
Only folders that this process has named itself are ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"

# Folders named by this process, and those of the innermost ``helper_tables`` block.
_own_folders: set[str] = set()
_helpers: ContextVar[list[str] | None] = ContextVar("helpers", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is read from the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    folder of its own, because on a cluster a machine-local folder is not
    visible to the executors.
    """
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF_KEY} to a shared folder before running jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="wordcast-")
        spark.conf.set(_CONF_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(parent: str) -> str:
    """A new, unused folder path below ``parent``, which :func:`remove_own` may remove."""
    path = f"{parent}/{uuid.uuid4().hex}"
    _own_folders.add(path)
    return path


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder path under the shared root for one output."""
    return new_folder(f"{shared_root(spark)}/wordcast/{kind}")


def remove_own(spark: SparkSession, paths: Iterable[str]) -> None:
    """Remove those of ``paths`` that this process has named itself; all others stay."""
    for path in _own_folders.intersection(paths):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _own_folders.discard(path)


@contextmanager
def helper_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes inside the block when it ends.

    Results must have been written elsewhere by then.
    """
    paths: list[str] = []
    token = _helpers.set(paths)
    try:
        yield
    finally:
        _helpers.reset(token)
        remove_own(spark, paths)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Parquet to a new ``path`` (it must not exist yet)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a fresh shared path and read it back, cutting lineage.

    This is how long chains are made durable: a lost executor then costs
    only the tasks after the written table, not a recomputation from the scan.
    """
    spark = df.sparkSession
    path = fresh_path(spark, kind)
    helpers = _helpers.get()
    if helpers is not None:
        helpers.append(path)
    write_table(df, path)
    return spark.read.parquet(path)
