"""Next-word prediction for whole tables of typed phrases.

The predictor looks up the phrase's next-order continuations; if there are
none it backs off to shorter word suffixes of the phrase, and keeps the
longest suffix that has any continuation. There is no smoothing, no
discounting and no unigram fallback.

Plan shape: distinct phrases (so a phrase typed by millions of users is
looked up once) are exploded into their suffixes, joined on the match key to
a per-key table of best continuations, reduced to the longest hit per
phrase, and joined back to the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.bits import bitmap_table, is_set, with_part
from wordcast.functions.text import WHITESPACE, is_blank, space_words, squish
from wordcast.operators.matching import BOUNDARY, PREFIX, best_per_key, completion_keys, match_keys, top_k_per_key
from wordcast.storage import materialize

DIRECT = "direct"
BACKOFF = "backoff"
UNKNOWN = "unknown"
EMPTY = "empty"

# Slices that the inputs of one phrase are dealt into when all candidates are listed.
PHRASE_SLICES = 64

# Bits that tell the keys that inputs look up from others: 2**28 take 32 MB.
ASKED_BITS = 1 << 28

# Messages shown instead of a completion.
NOT_IN_DICTIONARY = "Word not in dictionary"
START_TYPING = "Start typing!"


def normalize_inputs(inputs: DataFrame) -> DataFrame:
    """Add ``squished``, ``key``, ``words`` and ``is_empty`` to ``input_id, text`` rows.

    ``squished`` trims the text and collapses whitespace runs; ``key`` is its
    Unicode lower-case form; ``words`` counts its space-separated words.
    Null, empty and whitespace-only texts are empty: their squished text and
    key are ''. Punctuation and accents are kept as typed.
    """
    empty = is_blank("text")
    squished = F.when(empty, F.lit("")).otherwise(squish("text"))
    return (
        inputs.withColumn("is_empty", empty)
        .withColumn("squished", squished)
        .withColumn("key", F.lower(F.col("squished")))
        .withColumn("words", F.size(space_words(F.col("squished"))).cast("int"))
    )


def backoff_contexts(normalized: DataFrame, max_len: int | None = None) -> DataFrame:
    """Word suffixes of each non-empty key, longest first: ``input_id, len, suffix``.

    ``max_len`` limits the suffix length, for lookups in a model whose
    contexts are never longer.
    """
    live = normalized.where(~F.col("is_empty"))
    top = F.col("words") if max_len is None else F.least(F.col("words"), F.lit(int(max_len)))
    words = F.split(F.col("key"), " ")
    return live.select(
        "input_id", F.explode(F.sequence(top, F.lit(1), F.lit(-1))).alias("len"), "key"
    ).select("input_id", F.col("len").cast("int"), F.array_join(F.slice(words, -F.col("len"), F.col("len")), " ").alias("suffix"))


def model_max_order(model: DataFrame) -> int:
    """Largest n-gram order in the model (one scalar, read on the driver)."""
    value = model.agg(F.max("n")).first()[0]
    return int(value or 0)


def continuation_index(model: DataFrame, rule: str = BOUNDARY) -> DataFrame:
    """Best continuation per match key: ``match_key, ngram, next_word, frequency, candidates``."""
    return best_per_key(match_keys(model, rule))


def longest_hits(keys: DataFrame, index: DataFrame, max_context: int, by: Sequence[str] = ()) -> DataFrame:
    """For distinct ``key, words`` rows, the longest suffix with a continuation.

    With ``by`` columns, an input draws only on index rows that are equal in them.
    Columns: ``key, *by, len, suffix, next_word``. Keys without any hit are absent.
    """
    words = F.split(F.col("key"), " ")
    top = F.least(F.col("words"), F.lit(max(int(max_context), 1)))
    suffixes = keys.select(
        "key", *by, "words", F.explode(F.sequence(F.lit(1), top)).alias("len")
    ).withColumn("suffix", F.array_join(F.slice(words, -F.col("len"), F.col("len")), " "))
    hits = suffixes.join(index.select(*by, F.col("match_key").alias("suffix"), "next_word"), [*by, "suffix"])
    best = hits.groupBy("key", *by).agg(F.max(F.struct("len", "suffix", "next_word")).alias("_hit"))
    return best.select(
        "key",
        *by,
        F.col("_hit.len").cast("int").alias("len"),
        F.col("_hit.suffix").alias("suffix"),
        F.col("_hit.next_word").alias("next_word"),
    )


def predict_normalized(
    normalized: DataFrame, index: DataFrame, max_context: int, by: Sequence[str] = ()
) -> DataFrame:
    """Back-off predictions for normalized inputs (all their columns are kept).

    Adds ``status, matched_context, next_word, completion``. ``by`` is as in
    :func:`longest_hits`; its columns must not be null.
    """
    keys = normalized.where(~F.col("is_empty")).select("key", *by, "words").distinct()
    hits = longest_hits(keys, index, max_context, by) if max_context > 0 else None
    if hits is None:
        joined = normalized.withColumn("len", F.lit(None).cast("int")).withColumn(
            "suffix", F.lit(None).cast("string")
        ).withColumn("next_word", F.lit(None).cast("string"))
    else:
        # Blank inputs share the key ''. Each joins by a key of its own, which
        # matches nothing (keys never start with a space), so they stay spread.
        own_key = F.when(F.col("is_empty"), F.concat(F.lit(" "), F.col("input_id").cast("string"))).otherwise(F.col("key"))
        joined = (
            normalized.withColumn("_join_key", own_key)
            .join(hits.withColumnRenamed("key", "_join_key"), ["_join_key", *by], "left")
            .drop("_join_key")
        )
    status = (
        F.when(F.col("is_empty"), F.lit(EMPTY))
        .when(F.col("len").isNull(), F.lit(UNKNOWN))
        .when(F.col("len") == F.col("words"), F.lit(DIRECT))
        .otherwise(F.lit(BACKOFF))
    )
    hit = F.col("status").isin(DIRECT, BACKOFF)
    return (
        joined.withColumn("status", status)
        .withColumn("matched_context", F.when(hit, F.col("suffix")))
        .withColumn("next_word", F.when(hit, F.col("next_word")))
        .withColumn("completion", F.when(hit, F.concat(F.col("squished"), F.lit(" "), F.col("next_word"))))
        .drop("len", "suffix")
    )


def predict_backoff(model: DataFrame, inputs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Predict the next word of every ``input_id, text`` row (one row per input row).

    Columns: ``input_id, status, matched_context, next_word, completion``.
    """
    index = index if index is not None else continuation_index(model, BOUNDARY)
    max_context = model_max_order(model) - 1
    predicted = predict_normalized(normalize_inputs(inputs), index, max_context)
    return predicted.select("input_id", "status", "matched_context", "next_word", "completion")


def complete_phrase(predictions: DataFrame) -> DataFrame:
    """Text to show for each prediction: the phrase plus its word, or a message.

    Columns: ``input_id, status, display``.
    """
    display = (
        F.when(F.col("status").isin(DIRECT, BACKOFF), F.col("completion"))
        .when(F.col("status") == UNKNOWN, F.lit(NOT_IN_DICTIONARY))
        .otherwise(F.lit(START_TYPING))
    )
    return predictions.select("input_id", "status", display.alias("display"))


def complete_words(model: DataFrame, normalized: DataFrame) -> DataFrame:
    """Complete the word being typed in each input, using the words before it.

    The longest run of last words that some n-gram of as many words begins with
    decides; of those n-grams the most frequent one gives the word. An input
    that is empty or ends in whitespace has no word being typed.
    Columns: ``input_id, typed, word, context_words``.
    """
    at_word = ~F.col("is_empty") & ~F.col("text").rlike(f"{WHITESPACE}\\z")
    inputs = normalized.select("input_id", F.when(at_word, F.col("key")).alias("key"), "words")
    keys = inputs.where(F.col("key").isNotNull()).select("key", "words").distinct()
    hits = longest_hits(keys, best_per_key(completion_keys(model)), model_max_order(model))
    # Inputs without a word join by keys of their own, which match nothing, so they stay spread.
    own_key = F.coalesce("key", F.concat(F.lit(" "), F.col("input_id").cast("string")))
    joined = inputs.withColumn("own_key", own_key).join(hits.withColumnRenamed("key", "own_key"), "own_key", "left")
    return joined.select(
        "input_id", F.substring_index("key", " ", -1).alias("typed"), F.col("next_word").alias("word"), (F.col("len") - 1).alias("context_words")
    )


def candidate_matches(model: DataFrame, normalized: DataFrame, rule: str = BOUNDARY) -> DataFrame:
    """Every next-order model row that each non-empty input starts: ``input_id, ngram, frequency, next_word``.

    A popular phrase meets all its candidates for each of its inputs. Its
    inputs are dealt into slices, and the candidates are copied once to each
    slice in use, so the rows of one phrase are made by many tasks.
    """
    deal = F.pmod(F.xxhash64("input_id"), F.lit(PHRASE_SLICES))
    live = normalized.where(~F.col("is_empty")).select("input_id", "key", deal.alias("slice"))
    keys = match_keys(model, rule).withColumnRenamed("match_key", "key")
    dealt = live.select("key", "slice").distinct().join(keys, "key")
    return live.join(dealt, ["key", "slice"]).select("input_id", "ngram", "frequency", "next_word")


def suggestion_index(model: DataFrame, k: int = 5, rule: str = BOUNDARY) -> DataFrame:
    """The ``k`` best continuations per match key, written to the shared folder.

    Rows of rank 1 are the :func:`continuation_index`, so predictions and
    suggestions read one stored table and the model is expanded into keys once.
    Columns: ``match_key, ngram, n, frequency, next_word, prop, rank``.
    """
    return materialize(top_k_per_key(match_keys(model, rule, carry=("frequency", "next_word", "prop")), k), "suggestion-index")


def suggest_top_k(
    model: DataFrame, predictions: DataFrame, k: int = 5, rule: str = BOUNDARY, index: DataFrame | None = None
) -> DataFrame:
    """Up to ``k`` ranked continuations of each hit's matched context (ties cut).

    ``index`` is a :func:`suggestion_index` of the model, built here if absent.
    Columns: ``input_id, rank, ngram, next_word, frequency, prop``.
    """
    top = index if index is not None else suggestion_index(model, k, rule)
    hits = predictions.where(F.col("status").isin(DIRECT, BACKOFF)).select("input_id", "matched_context")
    joined = hits.join(top.where(F.col("rank") <= k), hits["matched_context"] == top["match_key"])
    return joined.select(
        "input_id", F.col("rank").cast("int"), "ngram", "next_word", "frequency", "prop"
    )


def unmatched_inputs(normalized_predictions: DataFrame) -> DataFrame:
    """Non-empty inputs without any continuation: ``input_id, squished, words``."""
    return normalized_predictions.where(F.col("status") == UNKNOWN).select("input_id", "squished", "words")


def _asked_for(keys: DataFrame, normalized: DataFrame, max_context: int) -> DataFrame:
    """The ``match_key`` rows that back-off predictions of these inputs can look up, and a few others.

    The keys of a corpus are many and those that inputs ask for are few. A
    bitmap of the latter, of at most 32 MB, drops the others before a shuffle.
    """
    asked = backoff_contexts(normalized.select("input_id", "key", "words", "is_empty"), max_context)
    table = bitmap_table(asked, F.pmod(F.xxhash64("suffix"), F.lit(ASKED_BITS)))
    bit = F.pmod(F.xxhash64("match_key"), F.lit(ASKED_BITS))
    return with_part(keys, bit, table, "inner").where(is_set(bit)).select(keys.columns)


def language_index(lang_model: DataFrame, normalized: DataFrame | None = None, max_context: int = 3) -> DataFrame:
    """Best continuation per language and match key, and over all languages.

    With ``normalized`` inputs, keys that none of them can look up are left out.

    ``lang_model`` holds ``lang, ngram, n, frequency, next_word``. Rows for
    all languages together have the scope ''; there each language's row is a
    candidate of its own, so frequencies are not added up.
    Columns: ``scope, match_key, next_word``.
    """
    keys = match_keys(lang_model, BOUNDARY, carry=("frequency", "next_word", "lang"))
    if normalized is not None:
        keys = _asked_for(keys, normalized, max_context)
    columns = ["match_key", "ngram", "next_word", "frequency"]
    by_lang = materialize(best_per_key(keys, key_cols=("lang", "match_key")).select("lang", *columns), "language-index")
    overall = best_per_key(by_lang.select(*columns)).withColumn("lang", F.lit(""))
    return by_lang.unionByName(overall, allowMissingColumns=True).select(F.col("lang").alias("scope"), "match_key", "next_word")


def predict_in_language(index: DataFrame, normalized: DataFrame, max_context: int) -> DataFrame:
    """Back-off predictions of inputs from their own language's n-grams.

    ``index`` is a :func:`language_index`; ``normalized`` holds normalized
    inputs with ``lang``. Inputs without a language draw on all of them.
    Columns: ``input_id, lang, status, matched_context, next_word, completion``.
    """
    scoped = normalized.withColumn("scope", F.coalesce("lang", F.lit("")))
    return predict_normalized(scoped, index, max_context, by=("scope",)).select(
        "input_id", "lang", "status", "matched_context", "next_word", "completion"
    )


def predict_simple(lang_model: DataFrame, normalized: DataFrame) -> DataFrame:
    """Prefix-match prediction without back-off over per-language counts.

    ``lang_model`` holds ``lang, ngram, n, frequency, next_word``;
    ``normalized`` holds normalized inputs with a ``lang`` column (null when
    unknown). An input with a language uses that language's rows; one
    without uses all languages, each row on its own. Best: frequency desc,
    then ngram, then lang. Columns: ``input_id, lang, status, next_word``.

    The keys of a model are many times larger than the table they come from,
    which Spark's size estimates miss, so they are joined by a shuffle and
    never broadcast through the driver.
    """
    keys = match_keys(lang_model, PREFIX, carry=("frequency", "next_word", "lang"))
    by_lang = best_per_key(keys, key_cols=("lang", "match_key"))
    overall = best_per_key(
        by_lang.select("match_key", "ngram", "next_word", "frequency", "lang"),
        key_cols=("match_key",),
        tie_cols=("lang",),
    )
    live = normalized.where(~F.col("is_empty"))
    known = live.where(F.col("lang").isNotNull())
    unknown_lang = live.where(F.col("lang").isNull())
    hit_known = known.join(
        by_lang.select("lang", F.col("match_key").alias("key"), F.col("next_word").alias("_word")).hint("merge"),
        ["lang", "key"],
        "left",
    )
    hit_any = unknown_lang.join(
        overall.select(F.col("match_key").alias("key"), F.col("next_word").alias("_word")).hint("merge"), ["key"], "left"
    )
    answered = hit_known.select("input_id", "lang", "_word").unionByName(
        hit_any.select("input_id", "lang", "_word")
    ).withColumn("is_empty", F.lit(False))
    empty = normalized.where(F.col("is_empty")).select(
        "input_id", "lang", F.lit(None).cast("string").alias("_word"), "is_empty"
    )
    every = answered.unionByName(empty)
    status = (
        F.when(F.col("is_empty"), F.lit(EMPTY))
        .when(F.col("_word").isNull(), F.lit(UNKNOWN))
        .otherwise(F.lit(DIRECT))
    )
    return every.select("input_id", "lang", status.alias("status"), F.col("_word").alias("next_word"))
