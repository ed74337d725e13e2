"""Data-quality views of the raw service tables.

These jobs describe what arrived before anything is learned from it:
re-ingested corpus lines, n-grams stored twice in a saved model, typed
events delivered twice, late or orphaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.text import is_blank, locale_language
from wordcast.sources.corpus import is_corpus_path


def corpus_ingest_audit(ingest: DataFrame) -> DataFrame:
    """Per loaded path: ``rows, lines, copies, null_lines, blank_lines, is_corpus``.

    Null and blank counts are over distinct lines (a re-ingested line counts
    once). Blank means empty or whitespace only; null lines are not blank.
    """
    lines = ingest.groupBy("path", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("text", ignorenulls=True).alias("text")
    )
    per_path = lines.groupBy("path").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("text").isNull()).alias("null_lines"),
        F.count_if(F.col("text").isNotNull() & is_blank("text")).alias("blank_lines"),
    )
    return per_path.select(
        "path",
        F.col("rows").cast("bigint"),
        "lines",
        (F.col("rows") - F.col("lines")).cast("bigint").alias("copies"),
        "null_lines",
        "blank_lines",
        is_corpus_path("path").alias("is_corpus"),
    )


def model_duplicate_audit(saved: DataFrame) -> DataFrame:
    """Words stored in two or more rows of a saved model.

    Columns: ``word, rows, frequency, stored_orders, cased_variants``; a null
    ``word_to_predict`` counts as one more variant.
    """
    kept = saved.where(F.col("word").isNotNull() & (F.col("word") != ""))
    grouped = kept.groupBy("word").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("frequency").alias("frequency"),
        F.count_distinct("n_gram").alias("_orders"),
        F.max(F.col("n_gram").isNull().cast("int")).alias("_null_order"),
        F.count_distinct("word_to_predict").alias("_variants"),
        F.max(F.col("word_to_predict").isNull().cast("int")).alias("_null_variant"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "word",
        "rows",
        "frequency",
        F.col("_orders").cast("bigint").alias("stored_orders"),
        (F.col("_variants") + F.col("_null_variant")).cast("bigint").alias("cased_variants"),
    )


def distinct_inputs(typed: DataFrame) -> DataFrame:
    """One row per ``input_id``.

    Repeated deliveries of an input are identical rows, so a distinct over
    all columns keeps one per input_id. It plans as a hash aggregate that
    drops copies inside every task before the shuffle, where keeping "any
    row per input_id" would need a sort-based aggregate over the texts.
    """
    return typed.distinct()


def typed_input_validation(typed: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per input_id with delivery count, emptiness, lag and orphan flag.

    Columns: ``input_id, session_id, seq, typed_at, received_at, text,
    deliveries, is_empty, lag_seconds, orphan``.
    """
    # Deliveries of one input are identical rows, so grouping by all the
    # columns gives one row per input_id with its delivery count, as a hash
    # aggregate that pre-counts copies in every task.
    per_input = typed.groupBy("input_id", "session_id", "seq", "typed_at", "received_at", "text").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    known = sessions.select("session_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_input.join(known, "session_id", "left")
    lag = F.timestamp_diff("MICROSECOND", F.col("typed_at"), F.col("received_at")).cast("double") / F.lit(1e6)
    return flagged.select(
        "input_id",
        "session_id",
        "seq",
        "typed_at",
        "received_at",
        "text",
        "deliveries",
        is_blank("text").alias("is_empty"),
        lag.alias("lag_seconds"),
        F.col("_known").isNull().alias("orphan"),
    )


def input_language_tagging(typed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Language of each input from its own locale, else its session's.

    Columns: ``input_id, session_id, locale, lang``. The text is not inspected.
    """
    inputs = distinct_inputs(typed).select("input_id", "session_id", F.col("locale").alias("_own"))
    session_locale = sessions.select("session_id", F.col("locale").alias("_session"))
    joined = inputs.join(session_locale, "session_id", "left")
    locale = F.coalesce("_own", "_session")
    return joined.select("input_id", "session_id", locale.alias("locale"), locale_language(locale).alias("lang"))


def prediction_status_summary(predictions: DataFrame, tagged: DataFrame) -> DataFrame:
    """Share of each prediction status per input language (null is its own group).

    Columns: ``lang, status, inputs, share``.
    """
    joined = predictions.select("input_id", "status").join(tagged.select("input_id", "lang"), "input_id", "left")
    counts = joined.groupBy("lang", "status").agg(F.count_distinct("input_id").alias("inputs"))
    per_lang = Window.partitionBy("lang")
    return counts.withColumn("share", F.col("inputs") / F.sum("inputs").over(per_lang))


def last_input_per_session(typed: DataFrame) -> DataFrame:
    """Each session's input with the highest seq (ties: highest input_id)."""
    best = F.max(F.struct("seq", "input_id", "text")).alias("_last")
    return (
        distinct_inputs(typed)
        .groupBy("session_id")
        .agg(best)
        .select("session_id", F.col("_last.input_id").alias("input_id"), F.col("_last.text").alias("text"))
    )
