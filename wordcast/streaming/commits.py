"""Which micro-batches of a stream have been written in full."""

from __future__ import annotations

from pyspark.sql import SparkSession


def committed_batches(spark: SparkSession, state_dir: str, batch: str = "*") -> dict[int, str]:
    """Batch id to its commit folder, for every batch whose commit was fully written.

    Commits lie in ``commits/batch=<id>/<attempt>/`` below ``state_dir``.
    ``batch`` narrows the listing to one batch id (a glob), so a running
    stream never lists the commits of all its past batches.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/commits/batch={batch}/*/_SUCCESS")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    done: dict[int, str] = {}
    for file in files:
        attempt = file.getPath().getParent()
        done.setdefault(int(attempt.getParent().getName().split("=", 1)[1]), attempt.toString())
    return done
