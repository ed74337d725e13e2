"""Turning "n-grams that start with this phrase" into equi-join keys.

A typed phrase ``c`` of ``w`` words matches a model row of order ``w + 1``
whose n-gram starts with ``c`` literally. Two rules decide where ``c`` may
end inside the n-gram:

* ``boundary``: right after ``c`` there must be a word boundary - exactly one
  of the last character of ``c`` and the next character of the n-gram is a
  word character (Unicode letter, digit or underscore). ``well`` matches
  ``well-known fact``.
* ``prefix``: no condition, so the last word of ``c`` may be partial.
  ``shel`` matches ``shell broke``.

Because ``c`` has exactly ``n - 1`` words, it always ends inside the n-gram's
last context word. So each model row emits one key per allowed cut of that
word, and matching becomes an equi-join on the key instead of a regex scan
of the whole model for every phrase. A phrase is matched literally: ``.``,
``(`` and ``[`` are plain characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.text import UNICODE_WORD, leading_words

BOUNDARY = "boundary"
PREFIX = "prefix"

# Runs of word characters or of non-word characters, in order.
_RUNS = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+"


def match_keys(model: DataFrame, rule: str = BOUNDARY, carry: Sequence[str] = ("frequency", "next_word")) -> DataFrame:
    """One row per model n-gram (order >= 2) and allowed key: ``match_key, ngram, n, *carry``.

    The cuts of a word are exploded by position, which Spark compiles; it
    interprets functions of array elements row by row. An "outer" explode
    keeps Spark from computing the array twice to leave out empty ones.
    """
    keep = ["ngram", "n", *carry]
    context = leading_words("ngram", F.col("n") - 1)
    rows = model.where(F.col("n") >= 2).select(*keep, context.alias("_context"))
    words = rows.select(*keep, "_context", F.substring_index("_context", " ", -1).alias("_word"))
    lead = F.substring(F.col("_context"), F.lit(1), F.length("_context") - F.length("_word"))
    if rule == PREFIX:
        size = F.length("_word")
        cuts = words.select(*keep, "_context", "_word", F.explode_outer(F.sequence(F.lit(1), F.greatest(size, F.lit(1)))).alias("_cut"))
        return cuts.where(F.col("_cut") <= size).select(F.concat(lead, F.substring("_word", F.lit(1), F.col("_cut"))).alias("match_key"), *keep)
    if rule != BOUNDARY:
        raise ValueError(f"unknown match rule {rule!r}")
    # Most words are plain letters and so a single run.
    runs = F.when(F.col("_word").rlike("[^a-z]"), F.regexp_extract_all("_word", F.lit(_RUNS), F.lit(0))).otherwise(F.array("_word"))
    staged = words.select(*keep, "_context", "_word", runs.alias("_runs"))
    cuts = staged.select(*keep, "_context", "_word", "_runs", F.posexplode_outer("_runs").alias("_place", "_run"))
    # The word is followed by a space (a non-word character), so cutting at
    # its end is a boundary only when it ends in a word character. An empty
    # word (stored n-grams can hold double spaces) has no cuts.
    allowed = (F.col("_place") + 1 < F.size("_runs")) | F.col("_run").rlike("^" + UNICODE_WORD)
    return cuts.where(allowed).select(
        F.concat(lead, F.array_join(F.slice("_runs", F.lit(1), F.col("_place") + 1), "")).alias("match_key"), *keep
    )


def completion_keys(model: DataFrame) -> DataFrame:
    """One row per n-gram and beginning of its last word: ``match_key, ngram, next_word, frequency``.

    A phrase whose last word is still being typed equals the key of every
    n-gram of as many words that it can become.
    """
    word = F.col("next_word")
    lead = F.when(F.col("n") > 1, F.concat("context", F.lit(" "))).otherwise(F.lit(""))
    beginnings = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(word, F.lit(1), i))
    return model.where(F.length(word) > 0).select("ngram", "next_word", "frequency", lead.alias("lead"), F.explode(beginnings).alias("typed")).select(
        F.concat("lead", "typed").alias("match_key"), "ngram", "next_word", "frequency"
    )


def best_per_key(keys: DataFrame, key_cols: Sequence[str] = ("match_key",), tie_cols: Sequence[str] = ()) -> DataFrame:
    """The highest-frequency candidate per key; ties go to the smallest ngram (then ``tie_cols``).

    Written as a min over a struct, so every task pre-aggregates its rows
    before the shuffle and a very common key costs one row per task.
    Columns: ``*key_cols, ngram, next_word, frequency, candidates, *tie_cols``.
    """
    best = F.min(
        F.struct(
            F.negative(F.col("frequency")).alias("neg_freq"),
            F.col("ngram"),
            *[F.col(c) for c in tie_cols],
            F.col("next_word"),
        )
    ).alias("_best")
    agg = keys.groupBy(*key_cols).agg(best, F.count(F.lit(1)).alias("candidates"))
    return agg.select(
        *key_cols,
        F.col("_best.ngram").alias("ngram"),
        F.col("_best.next_word").alias("next_word"),
        F.negative(F.col("_best.neg_freq")).alias("frequency"),
        "candidates",
        *[F.col(f"_best.{c}").alias(c) for c in tie_cols],
    )


def top_k_per_key(keys: DataFrame, k: int, key_cols: Sequence[str] = ("match_key",)) -> DataFrame:
    """The first ``k`` candidates per key by frequency desc, ngram asc (ties cut).

    ``rank`` is 1..k. Spark applies the limit in every task before the
    shuffle, so a hot key sends at most k rows per task.
    """
    order = Window.partitionBy(*key_cols).orderBy(F.desc("frequency"), F.asc("ngram"))
    return keys.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def with_context(model: DataFrame) -> DataFrame:
    """Model rows that continue something; a stored word with a leading space has an empty context."""
    return model.where((F.col("n") >= 2) & (F.col("context") != ""))


def changed_predictions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Contexts whose best continuation differs between two models, or that only one has.

    Columns: ``context, old_word, new_word``, null where that model lacks the context.
    """
    words = [
        best_per_key(with_context(model), key_cols=("context",)).select("context", F.col("next_word").alias(name))
        for model, name in ((old, "old_word"), (new, "new_word"))
    ]
    return words[0].join(words[1], "context", "full").where(~F.col("old_word").eqNullSafe(F.col("new_word")))


def contexts_to_deploy(model: DataFrame) -> DataFrame:
    """The contexts that an app needs to answer like the whole model: ``context, words, next_word``.

    An app answers from the longest stored context that a phrase ends with. A
    context of several words is left out if the model gives the same word
    without its first one, since backing off then finds it.
    """
    answers = best_per_key(with_context(model), key_cols=("context",)).select(
        "context", F.size(F.split("context", " ")).cast("int").alias("words"), "next_word"
    )
    shorter = answers.select(F.col("context").alias("rest"), F.col("next_word").alias("found"))
    rest = F.when(F.col("words") > 1, F.regexp_replace("context", "^[^ ]* ", ""))
    return (
        answers.withColumn("rest", rest).join(shorter, "rest", "left")
        .where(~F.col("next_word").eqNullSafe(F.col("found")))
        .select("context", "words", "next_word")
    )
