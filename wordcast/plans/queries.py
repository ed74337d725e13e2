"""Batch queries over a folder of the service's tables.

Each function takes a ``SparkSession`` and the folder holding the tables and
returns a lazy ``DataFrame``; nothing is collected. They are thin: the work
is in :mod:`wordcast.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.text import english_tokens, multilingual_tokens, word_runs
from wordcast.operators import audit, learn, matching, model as models, ngrams, predict, replay, reports, sampling
from wordcast.plans import tables
from wordcast.sources import corpus as corpus_source
from wordcast.storage import materialize

MODEL_COLUMNS = ["ngram", "n", "frequency", "prop", "context", "next_word"]
PREDICTION_COLUMNS = ["input_id", "status", "matched_context", "next_word", "completion"]

# Sample sizes per source: the English study samples 500 lines per file,
# the multilingual study 1,000; both use seed 133.
ENGLISH_SAMPLE = 500
MULTILINGUAL_SAMPLE = 1000
SEED = 133
SPARSE = 0.99
TRAIN_FRAC = 0.75
TOP_K = 10
TRAINING_PERCENTS = (10, 25, 50, 100)
SUGGESTIONS = 5


# ---------------------------------------------------------------- corpus


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines: ``path, line_no, text``, one row per distinct file line."""
    return tables.corpus(spark, tables_dir)


def tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines with language, country and source from the file name."""
    return tables.tagged_corpus(spark, tables_dir).select("path", "line_no", "lang", "country", "source", "text")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All corpus lines keyed by source: ``doc_id, line_no, lang, text``."""
    return tables.corpus_line_table(spark, tables_dir)


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct corpus languages: ``lang``."""
    files = tables.ingest(spark, tables_dir).select("path").distinct()
    return corpus_source.corpus_languages(corpus_source.tag_source(files))


def filter_language(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Corpus lines of one language: ``doc_id, line_no, lang, text``."""
    return corpus_source.filter_language(tables.tagged_corpus(spark, tables_dir), lang)


def corpus_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded path: line counts, re-ingested copies, null and blank lines."""
    return audit.corpus_ingest_audit(tables.ingest(spark, tables_dir))


def sample_lines(spark: SparkSession, tables_dir: str, k: int = ENGLISH_SAMPLE, seed: int = SEED) -> DataFrame:
    """Seeded sample of at most k lines per source: ``doc_id, line_no, lang, text``."""
    return sampling.sample_lines(tables.tagged_corpus(spark, tables_dir), k, seed)


def concat_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's sample joined into one document: ``doc_id, lang, text``."""
    return sampling.concat_by_source(
        sampling.sample_lines(tables.tagged_corpus(spark, tables_dir), MULTILINGUAL_SAMPLE, SEED)
    )


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English lines labelled train or test: ``doc_id, line_no, split, text``."""
    return sampling.train_test_split(tables.english_lines(spark, tables_dir), TRAIN_FRAC, SEED)


def overlapping_train_test_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent train and test draws of English lines: ``doc_id, line_no, in_train, in_test``."""
    return sampling.overlapping_draws(tables.english_lines(spark, tables_dir), TRAIN_FRAC, 1 - TRAIN_FRAC, SEED)


# ------------------------------------------------------- text and n-grams


def clean_english(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English tokens per line: ``doc_id, line_no, tokens``."""
    return tables.english_lines(spark, tables_dir).select("doc_id", "line_no", english_tokens("text").alias("tokens"))


def clean_multilingual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multilingual tokens per line: ``doc_id, line_no, lang, tokens``."""
    return tables.corpus_line_table(spark, tables_dir).select(
        "doc_id", "line_no", "lang", multilingual_tokens("text").alias("tokens")
    )


def extract_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of 1 to 4 English tokens per line: ``doc_id, line_no, pos, n, ngram``."""
    return ngrams.extract_ngrams(clean_english(spark, tables_dir))


def filter_term_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English n-gram occurrences of at least three characters."""
    return ngrams.filter_term_length(extract_ngrams(spark, tables_dir))


def doc_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each English n-gram within each line: ``doc_id, line_no, ngram, n, frequency``."""
    return ngrams.line_term_counts(clean_english(spark, tables_dir))


def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus frequency of every English n-gram: ``ngram, n, frequency``."""
    return models.english_ngram_counts(tables.english_lines(spark, tables_dir))


def ngram_counts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every n-gram per language: ``lang, ngram, n, frequency``."""
    return models.multilingual_ngram_counts(tables.corpus_line_table(spark, tables_dir)).select(
        "lang", "ngram", "n", "frequency"
    )


def merge_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language n-gram tables combined into one table with ``lang``.

    All languages are counted in one pass (one scan, one shuffle by
    language and n-gram), which gives the combined table at once: languages
    are disjoint, so nothing is summed or dropped across them.
    """
    return ngram_counts_by_language(spark, tables_dir)


def ngram_counts_across_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English counts with each source's lines joined into one document."""
    return models.english_document_counts(tables.english_lines(spark, tables_dir))


def ngram_proportions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English n-grams with their share of their order's total: ``ngram, n, frequency, prop``."""
    return models.with_proportions(ngram_counts(spark, tables_dir)).select("ngram", "n", "frequency", "prop")


def ngram_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct n-grams and total occurrences per order, English and per language."""
    english = models.order_totals(ngram_counts(spark, tables_dir)).withColumn("scope", F.lit("en"))
    by_lang = models.order_totals(ngram_counts_by_language(spark, tables_dir), by=("lang",)).withColumnRenamed(
        "lang", "scope"
    )
    return english.unionByName(by_lang).select("scope", "n", "distinct", F.col("total").cast("bigint"))


def build_english_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-word model of all English lines."""
    return models.build_english_model(tables.english_lines(spark, tables_dir))


def source_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source multilingual counts of the sampled documents: ``doc_id, ngram, lang, n, frequency``."""
    sampled = sampling.sample_lines(tables.tagged_corpus(spark, tables_dir), MULTILINGUAL_SAMPLE, SEED)
    return models.source_term_counts(sampled)


def build_multilingual_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language counts of sampled source documents, pruned of sparse terms."""
    sampled = sampling.sample_lines(tables.tagged_corpus(spark, tables_dir), MULTILINGUAL_SAMPLE, SEED)
    return models.build_multilingual_model(sampled, SPARSE)


def prune_sparse_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multilingual terms found in more than 1% of their language's lines."""
    return models.prune_sparse_lines(tables.corpus_line_table(spark, tables_dir), SPARSE)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language n-gram rows labelled train or test within each language and order."""
    return sampling.stratified_split(ngram_counts_by_language(spark, tables_dir), TRAIN_FRAC, SEED)


# ---------------------------------------------------------------- reports


def top_ngrams_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent n-grams per language and order, ties kept."""
    return reports.top_ngrams_by_language(ngram_counts_by_language(spark, tables_dir), TOP_K)


def top_ngrams_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent English n-grams per order, ties kept."""
    return reports.top_ngrams_by_order(ngram_proportions(spark, tables_dir), TOP_K)


def ngram_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many n-grams cover half and nine tenths of all occurrences, per language and order."""
    return reports.ngram_coverage(ngram_counts_by_language(spark, tables_dir))


def top_predicted_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table of the last words of the English top n-grams."""
    return reports.top_predicted_words(top_ngrams_by_order(spark, tables_dir))


# ------------------------------------------------------------------ model


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model as a typed table, duplicates merged."""
    return tables.model(spark, tables_dir)


def annotate_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order, context and last word of every distinct stored n-gram, uncleaned."""
    words = (
        tables.saved_model(spark, tables_dir)
        .where(F.col("word").isNotNull() & (F.col("word") != ""))
        .select(F.col("word").alias("ngram"))
        .distinct()
    )
    runs = word_runs("ngram")
    return words.select(
        "ngram",
        F.size(runs).cast("int").alias("n"),
        F.array_join(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), " ").alias("context"),
        F.try_element_at(runs, F.lit(-1)).alias("next_word"),
    )


def preview_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six smallest n-grams of the model."""
    return reports.preview_model(load_model(spark, tables_dir))


def filter_order(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Model rows of one order, proportions unchanged."""
    return load_model(spark, tables_dir).where(F.col("n") == k)


def model_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words stored more than once in the saved model."""
    return audit.model_duplicate_audit(tables.saved_model(spark, tables_dir))


def best_continuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent continuation of every context: ``context, ngram, next_word, frequency, candidates``."""
    rows = matching.with_context(load_model(spark, tables_dir))
    return matching.best_per_key(rows, key_cols=("context",)).select(
        "context", "ngram", "next_word", "frequency", "candidates"
    )


def empty_input_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten unigrams offered for an empty text box, ties kept."""
    return reports.empty_input_suggestions(load_model(spark, tables_dir), TOP_K)


# ----------------------------------------------------------------- inputs


def normalize_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squished and lower-cased inputs with word counts: ``input_id, squished, key, words, is_empty``."""
    return predict.normalize_inputs(tables.inputs(spark, tables_dir).select("input_id", "text")).select(
        "input_id", "squished", "key", "words", "is_empty"
    )


def backoff_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word suffixes of each input, longest first: ``input_id, len, suffix``."""
    return predict.backoff_contexts(predict.normalize_inputs(tables.inputs(spark, tables_dir).select("input_id", "text")))


def typed_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per input_id with deliveries, emptiness, lag and orphan flag.

    The validated table is written once; its orphan inputs (no session row)
    are also written to a quarantine table of their own, and no row is
    removed from the returned table.
    """
    from wordcast.storage import fresh_path, write_table

    validated = materialize(
        audit.typed_input_validation(tables.typed(spark, tables_dir), tables.sessions(spark, tables_dir)),
        "validated-inputs",
    )
    write_table(validated.where(F.col("orphan")), fresh_path(spark, "orphan-inputs"))
    return validated


def input_language_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each input from its locale or its session's."""
    return audit.input_language_tagging(tables.typed(spark, tables_dir), tables.sessions(spark, tables_dir))


# ------------------------------------------------------------- prediction


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict.normalize_inputs(tables.inputs(spark, tables_dir).select("input_id", "text"))


def _judged(spark: SparkSession, tables_dir: str, model: DataFrame | None = None) -> DataFrame:
    """Normalized inputs with their back-off prediction against the model."""
    model = model if model is not None else load_model(spark, tables_dir)
    return predict.predict_normalized(
        _normalized(spark, tables_dir), predict.continuation_index(model), predict.model_max_order(model) - 1
    )


def match_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-order model rows each input starts at a word boundary."""
    return predict.candidate_matches(load_model(spark, tables_dir), _normalized(spark, tables_dir), matching.BOUNDARY)


def match_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-order model rows each input starts, its last word possibly partial."""
    return predict.candidate_matches(load_model(spark, tables_dir), _normalized(spark, tables_dir), matching.PREFIX)


def predict_backoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-off prediction for every typed input."""
    return _judged(spark, tables_dir).select(*PREDICTION_COLUMNS)


def complete_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of every prediction: ``input_id, status, display``."""
    return predict.complete_phrase(predict_backoff(spark, tables_dir))


def suggest_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five ranked continuations per input from the level that matched."""
    model = load_model(spark, tables_dir)
    index = predict.suggestion_index(model, SUGGESTIONS)
    judged = predict.predict_normalized(
        _normalized(spark, tables_dir), index.where(F.col("rank") == 1), predict.model_max_order(model) - 1
    )
    return predict.suggest_top_k(model, judged, SUGGESTIONS, index=index)


def unmatched_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty inputs matching nothing at any back-off level."""
    return predict.unmatched_inputs(_judged(spark, tables_dir))


def session_final_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction for the last text-box value of every session."""
    last = audit.last_input_per_session(tables.typed(spark, tables_dir))
    model = load_model(spark, tables_dir)
    judged = predict.predict_normalized(
        predict.normalize_inputs(last), predict.continuation_index(model), predict.model_max_order(model) - 1
    )
    return judged.select("session_id", "input_id", "text", "status", "next_word", "completion")


def prediction_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each prediction status per input language."""
    return audit.prediction_status_summary(predict_backoff(spark, tables_dir), input_language_tagging(spark, tables_dir))


def predict_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix prediction without back-off over the per-language sampled model."""
    lang_model = build_multilingual_model(spark, tables_dir)
    tagged = input_language_tagging(spark, tables_dir).select("input_id", "lang")
    normalized = _normalized(spark, tables_dir).join(tagged, "input_id", "left")
    return predict.predict_simple(lang_model, normalized)


# --------------------------------------------------------------- learning


def reinforce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """+1 deltas for the model rows equal to directly matched raw inputs."""
    model = load_model(spark, tables_dir)
    return learn.reinforce(model, _judged(spark, tables_dir, model)).select("ngram", "n", "delta")


def learn_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deltas adding every word prefix of each unmatched input."""
    return learn.learn_unknown(_judged(spark, tables_dir)).select("ngram", "n", "delta")


def update_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model after one batch of all typed inputs, proportions recomputed."""
    model = load_model(spark, tables_dir)
    judged = materialize(_judged(spark, tables_dir, model), "judged-inputs")
    return learn.update_model(model, learn.batch_deltas(model, judged))


def session_keystroke_learning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed input answered in session order, each seeing its session's earlier learning."""
    return replay.session_replay(load_model(spark, tables_dir), tables.typed(spark, tables_dir))


# ------------------------------------------------------------- evaluation


def _split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.train_test_split(tables.english_lines(spark, tables_dir), TRAIN_FRAC, SEED)
