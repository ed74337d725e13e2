"""Loading and saving next-word models.

A saved model has the columns ``word, frequency, n_gram, prop,
word_to_predict``. The typed model table used everywhere else has one row
per n-gram::

    ngram string, n int, frequency bigint, prop double, context string, next_word string

``n``, ``context`` and ``next_word`` are always derived from the n-gram
itself and ``prop`` is recomputed, because a saved file can hold the same
n-gram several times, with stored orders and last words that disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.text import ngram_context
from wordcast.operators.model import annotate, with_proportions
from wordcast.storage import fresh_path

SAVED_MODEL_SCHEMA = "word string, frequency bigint, n_gram int, prop double, word_to_predict string"

MODEL_COLUMNS = ["ngram", "n", "frequency", "prop", "context", "next_word"]


def load_model(saved: DataFrame) -> DataFrame:
    """Typed model from saved rows, merging rows stored more than once.

    Rows with a null or empty word are dropped. Words are grouped exactly as
    stored, so ``NA``, ``null`` and ``a,"b`` are ordinary n-grams. Stored
    ``n_gram``, ``prop`` and ``word_to_predict`` are not trusted.
    """
    counts = (
        saved.where(F.col("word").isNotNull() & (F.col("word") != ""))
        .groupBy(F.col("word").alias("ngram"))
        .agg(F.sum("frequency").alias("frequency"))
    )
    return with_proportions(annotate(counts)).select(*MODEL_COLUMNS)


def read_saved_model(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a saved model by column name, from Parquet or from CSV with a header."""
    if fmt == "csv":
        return (
            spark.read.schema(SAVED_MODEL_SCHEMA)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("escape", '"')
            .csv(path)
        )
    return spark.read.parquet(path).select(*[c.split()[0] for c in SAVED_MODEL_SCHEMA.split(", ")])


def to_saved_layout(model: DataFrame) -> DataFrame:
    """The model in the saved-file layout."""
    return model.select(
        F.col("ngram").alias("word"),
        F.col("frequency").cast("bigint"),
        F.col("n").cast("int").alias("n_gram"),
        F.col("prop").cast("double"),
        F.col("next_word").alias("word_to_predict"),
    )


def save_model(model: DataFrame, path: str | None = None, fmt: str = "parquet") -> str:
    """Write the model as a new snapshot and return its path.

    The path must be new: a snapshot being read is never overwritten. With
    no path, a fresh folder under the shared root is used.
    """
    spark = model.sparkSession
    target = path or fresh_path(spark, "model-snapshots")
    writer = to_saved_layout(model).write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").option("escape", '"').option("quoteAll", "true").csv(target)
    else:
        writer.parquet(target)
    return target


def load_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a saved snapshot and return the typed model table."""
    return load_model(read_saved_model(spark, path, fmt))


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a snapshot written by :func:`save_model` back into the typed model, row for row.

    Columns are taken by name and nothing is merged or recomputed except the
    context, which the saved layout does not store (it is ``''`` for
    unigrams, never null).
    """
    saved = read_saved_model(spark, path, fmt)
    return saved.select(
        F.col("word").alias("ngram"),
        F.col("n_gram").alias("n"),
        "frequency",
        "prop",
        ngram_context("word").alias("context"),
        F.col("word_to_predict").alias("next_word"),
    )
