"""How many texts Spark hands to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows of a batch; Spark's own 10,000 suit numbers, but whole texts of that many rows fill the memory of a task.
TEXTS_PER_BATCH = 1000


def bound_text_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to ``TEXTS_PER_BATCH`` if it is larger or unbounded."""
    size = int(spark.conf.get(_SETTING))
    if size <= 0 or size > TEXTS_PER_BATCH:
        spark.conf.set(_SETTING, str(TEXTS_PER_BATCH))
