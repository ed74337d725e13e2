"""Labelled samples that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Rows of a labelled sample at most, so that a model can be fitted in one place.
MOST_EXAMPLES = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, label_col: str, most: int = MOST_EXAMPLES) -> DataFrame:
    """At most ``most`` labelled ids outside the held-out fifth: ``doc_id, label``.

    Where there are more, ids are drawn by hash, so the same ones come each
    time. Null ids and labels are left out; an id with several labels keeps
    the largest.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    usable = usable.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
    usable = usable.groupBy("doc_id").agg(F.max("label").alias("label"))
    return usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
