"""Learning from typed inputs.

Two kinds of change are derived from a batch of inputs judged against one
frozen model, as ``deltas`` (``ngram, n, delta``):

* reinforce: an input that hit directly adds one to the model row equal to
  its raw text (same case, same spacing). Back-off hits and inputs without
  such a row change nothing.
* learn unknown: an input that matched nothing adds each of its word
  prefixes, lower-cased, with count one - a five-word miss adds orders 1 to
  5. Prefixes are not cleaned and have no order cap.

Deltas of one batch add up, and :func:`update_model` applies them all at
once and recomputes every proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import ngram_context, ngram_last_word, ngram_order, word_runs
from wordcast.operators.model import with_proportions
from wordcast.operators.predict import DIRECT, UNKNOWN

DELTA_COLUMNS = ["ngram", "n", "delta"]


def reinforce(model: DataFrame, judged: DataFrame) -> DataFrame:
    """Deltas for direct hits whose raw ``text`` equals a model n-gram of the same order.

    ``judged`` holds ``input_id, text, status`` with one row per input.
    """
    direct = judged.where(F.col("status") == DIRECT).select(
        F.col("text").alias("ngram"), F.size(word_runs("text")).cast("int").alias("n")
    )
    present = direct.join(model.select("ngram", "n"), ["ngram", "n"], "left_semi")
    return present.groupBy("ngram", "n").agg(F.count(F.lit(1)).alias("delta"))


def learn_unknown(judged: DataFrame) -> DataFrame:
    """Deltas adding every lower-cased word prefix of each unmatched input.

    ``judged`` holds ``input_id, squished, status`` with one row per input.
    """
    missed = judged.where(F.col("status") == UNKNOWN).select(F.split(F.lower("squished"), " ").alias("w"))
    prefixes = missed.select(
        F.inline(
            F.transform(
                F.sequence(F.lit(1), F.size("w")),
                lambda i: F.struct(F.array_join(F.slice("w", 1, i), " ").alias("ngram"), i.alias("n")),
            )
        )
    )
    return prefixes.groupBy("ngram", F.col("n").cast("int").alias("n")).agg(F.count(F.lit(1)).alias("delta"))


def batch_deltas(model: DataFrame, judged: DataFrame) -> DataFrame:
    """All deltas of one judged batch, summed per n-gram."""
    both = reinforce(model, judged).unionByName(learn_unknown(judged))
    return both.groupBy("ngram").agg(F.first("n").alias("n"), F.sum("delta").alias("delta"))


def update_model(model: DataFrame, deltas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply deltas and recompute proportions.

    Every n-gram of the model or the deltas gets ``frequency`` = old
    frequency (0 if new) + its total delta; ``n``, ``context`` and
    ``next_word`` come from its tokens and ``prop`` is recomputed over the
    updated totals. Columns: ``ngram, n, frequency, prop, context, next_word``.
    """
    combined = model.select(*by, "ngram", "frequency").unionByName(
        deltas.select(*by, "ngram", F.col("delta").cast("bigint").alias("frequency"))
    )
    summed = combined.groupBy(*by, "ngram").agg(F.sum("frequency").alias("frequency"))
    annotated = summed.withColumns(
        {"n": ngram_order("ngram"), "context": ngram_context("ngram"), "next_word": ngram_last_word("ngram")}
    )
    return with_proportions(annotated, by).select(*by, "ngram", "n", "frequency", "prop", "context", "next_word")
