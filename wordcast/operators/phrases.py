"""What users typed in the end, from the successive values of their text boxes.

A *phrase* is a run of a session's inputs, by ``seq`` and ``input_id``, in
which none is empty and every key starts with the one before. Its last input
is what was written; the others are steps on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.text import multilingual_tokens


def with_phrases(normalized: DataFrame) -> DataFrame:
    """Number the phrases of each session in a column ``phrase``.

    ``normalized`` holds normalized inputs with ``session_id`` and ``seq``.
    """
    typed = Window.partitionBy("session_id").orderBy("seq", "input_id")
    before = F.lag("key").over(typed)
    goes_on = ~F.col("is_empty") & (before != "") & F.startswith(F.col("key"), before)
    staged = normalized.withColumn("_new", F.when(goes_on, 0).otherwise(1))
    return staged.withColumn("phrase", F.sum("_new").over(typed)).drop("_new")


def finished_phrases(normalized: DataFrame) -> DataFrame:
    """The last input of each phrase, with all columns; empty inputs are no phrases."""
    typed = Window.partitionBy("session_id").orderBy("seq", "input_id")
    ends = F.coalesce(F.lead("phrase").over(typed) != F.col("phrase"), F.lit(True))
    return with_phrases(normalized).withColumn("_ends", ends).where(F.col("_ends") & ~F.col("is_empty")).drop("_ends", "phrase")


def language_of_sessions(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """The corpus language that the words of each session fit best: ``session_id, text_lang, words``.

    ``lines`` holds corpus lines with ``lang``; ``phrases`` holds ``session_id,
    text``. A language scores the log likelihood of the session's words with
    one added to every count; words that no language has are left out. As
    ``ln(0 + 1)`` is 0, only languages that have a word add anything for it,
    and the rest depends on the number of words alone. Sessions without known
    words are absent. Ties go to the first language.
    """
    counts = lines.select("lang", F.explode(multilingual_tokens("text")).alias("word")).groupBy("word", "lang").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_word = counts.groupBy("word").agg(F.collect_list(F.struct("lang", "n")).alias("langs"))
    sizes = by_word.select("word", F.explode("langs").alias("l")).groupBy("l.lang").agg(F.sum("l.n").alias("n"))
    # One row that lists the languages and the number of distinct words.
    scale = sizes.agg(F.collect_list(F.struct("lang", "n")).alias("all_langs")).withColumn("one", F.lit(1)).join(
        by_word.agg(F.count(F.lit(1)).alias("distinct_words")).withColumn("one", F.lit(1)), "one"
    )
    typed = phrases.select("session_id", F.explode(multilingual_tokens("text")).alias("word")).groupBy("session_id", "word").agg(
        F.count(F.lit(1)).alias("times")
    )
    known = typed.join(by_word, "word")
    words = known.groupBy("session_id").agg(F.sum("times").alias("words")).withColumn("one", F.lit(1))
    gains = known.select("session_id", "times", F.explode("langs").alias("l")).groupBy("session_id", F.col("l.lang").alias("lang")).agg(
        F.sum(F.col("times") * F.log(F.col("l.n") + 1)).alias("gain")
    )
    scores = (
        words.join(F.broadcast(scale), "one")
        .select("session_id", "words", "distinct_words", F.explode("all_langs").alias("l"))
        .select("session_id", "words", "l.lang", (F.col("words") * F.log(F.col("l.n") + F.col("distinct_words"))).alias("cost"))
        .join(gains, ["session_id", "lang"], "left")
    )
    best = F.min(F.struct((F.col("cost") - F.coalesce("gain", F.lit(0.0))).alias("loss"), "lang")).alias("best")
    return scores.groupBy("session_id", "words").agg(best).select("session_id", F.col("best.lang").alias("text_lang"), "words")
