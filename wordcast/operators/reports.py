"""Frequency reports over n-gram tables.

Top-k reports rank rows by frequency with ``rank`` semantics (1 + the
number of rows with a strictly higher frequency), so ties at the cut keep
every tied row. Every task first leaves out the rows that enough of its
earlier ones exceed, so only candidates are sorted and shuffled even though
a group (one order of one language) holds millions of n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.text import ngram_last_word


def _candidates(k: int, by: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drops each row that ``k`` rows seen so far exceed in ``frequency`` within its ``by`` group.

    A task holds k frequencies for each group and sorts nothing.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest: dict[tuple, np.ndarray] = {}
        for batch in batches:
            frequency = batch.column("frequency").to_numpy(zero_copy_only=False)
            group = np.zeros(len(frequency), np.int64)
            for name in by:
                coded = batch.column(name).dictionary_encode(null_encoding="encode")
                group = group * len(coded.dictionary) + coded.indices.to_numpy()
            keep = np.zeros(len(frequency), bool)
            for code in np.flatnonzero(np.bincount(group)):
                rows = np.flatnonzero(group == code)
                key = tuple(batch.column(name)[int(rows[0])].as_py() for name in by)
                seen = np.concatenate([highest.get(key, frequency[:0]), frequency[rows]])
                highest[key] = np.partition(seen, -k)[-k:] if len(seen) > k else seen
                keep[rows] = (len(seen) < k) | (frequency[rows] >= highest[key].min())
            if keep.any():
                yield batch.filter(pa.array(keep))

    return kept


def top_ngrams(counts: DataFrame, k: int = 10, by: Sequence[str] = ("n",)) -> DataFrame:
    """Rows with ``rank <= k`` by frequency within each ``by`` group, ties kept."""
    order = Window.partitionBy(*by).orderBy(F.desc("frequency"))
    candidates = counts.mapInArrow(_candidates(k, by), counts.schema)
    return candidates.withColumn("rank", F.rank().over(order).cast("int")).where(F.col("rank") <= k)


def top_ngrams_by_language(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top n-grams per language and order: ``lang, n, ngram, frequency, rank``."""
    return top_ngrams(counts, k, ("lang", "n")).select("lang", "n", "ngram", "frequency", "rank")


def top_ngrams_by_order(model: DataFrame, k: int = 10) -> DataFrame:
    """Top n-grams per order: ``n, ngram, frequency, prop, next_word, rank``."""
    return top_ngrams(model, k, ("n",)).select(
        "n", "ngram", "frequency", "prop", ngram_last_word("ngram").alias("next_word"), "rank"
    )


def top_predicted_words(top: DataFrame) -> DataFrame:
    """Chart table of the last words of top rows, per order.

    Columns: ``n, next_word, mean_prop, max_prop, rows, position``; position
    orders words within their order by mean proportion, then word.
    """
    grouped = top.groupBy("n", "next_word").agg(
        F.avg("prop").alias("mean_prop"), F.max("prop").alias("max_prop"), F.count(F.lit(1)).alias("rows")
    )
    order = Window.partitionBy("n").orderBy(F.desc("mean_prop"), F.asc("next_word"))
    return grouped.withColumn("position", F.row_number().over(order).cast("int"))


def preview_model(model: DataFrame, rows: int = 6) -> DataFrame:
    """The first rows of the model in binary n-gram order (a distributed top-k)."""
    return model.orderBy("ngram").limit(rows)


def empty_input_suggestions(model: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent unigrams, ties kept: ``ngram, frequency, prop, rank``."""
    unigrams = model.where(F.col("n") == 1)
    order = Window.orderBy(F.desc("frequency"))
    return (
        unigrams.withColumn("rank", F.rank().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("ngram", "frequency", "prop", "rank")
    )


def ngram_coverage(counts: DataFrame, percents: Sequence[int] = (50, 90)) -> DataFrame:
    """How many of the most frequent n-grams cover a share of all occurrences.

    ``counts`` holds ``lang, ngram, n, frequency``. N-grams of equal frequency
    are interchangeable, so running totals are taken over the distinct
    frequencies of a language and order, which are few, and the last
    frequency is filled up by whole n-grams in integer arithmetic.
    Columns: ``lang, n, percent, ngrams, distinct_ngrams, total``.
    """
    group = ["lang", "n"]
    steps = counts.groupBy(*group, "frequency").agg(F.count(F.lit(1)).alias("tied"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy(F.desc("frequency")).rowsBetween(Window.unboundedPreceding, -1)
    mass = F.col("frequency") * F.col("tied")
    running = steps.select(
        *group,
        "frequency",
        "tied",
        F.coalesce(F.sum(mass).over(before), F.lit(0)).alias("covered"),
        F.coalesce(F.sum("tied").over(before), F.lit(0)).alias("taken"),
        F.sum("tied").over(whole).alias("distinct_ngrams"),
        F.sum(mass).over(whole).alias("total"),
    )
    missing = F.col("percent") * F.col("total") - 100 * F.col("covered")
    return (
        running.withColumn("percent", F.explode(F.array(*[F.lit(int(p)) for p in percents])))
        .withColumn("missing", missing)
        .where((F.col("missing") > 0) & (F.col("missing") <= 100 * mass))
        .withColumn("ngrams", F.col("taken") + F.expr("(missing + 100 * frequency - 1) div (100 * frequency)"))
        .select(*group, "percent", "ngrams", "distinct_ngrams", "total")
    )
