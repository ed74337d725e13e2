"""End-to-end jobs: read the tables, run the operators, write durable tables.

Each job writes its outputs to fresh folders under the shared root (see
:mod:`wordcast.storage`) and returns the final table read back from
storage. Writing the intermediate tables a later step reads twice (a model,
a split) also cuts the lineage there, so a lost executor only costs the
work after the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.text import locale_language, ngram_last_word
from wordcast.operators import audit, evaluate, learn, model as models, phrases, predict, reports, sampling
from wordcast.operators.matching import changed_predictions, contexts_to_deploy
from wordcast.plans import tables
from wordcast.plans.queries import MODEL_COLUMNS, MULTILINGUAL_SAMPLE, PREDICTION_COLUMNS, SEED, SPARSE, SUGGESTIONS, TOP_K, TRAIN_FRAC
from wordcast.sources import corpus as corpus_source
from wordcast.sources.models import load_model, read_snapshot, save_model
from wordcast.storage import fresh_path, materialize, write_table


def _written(df: DataFrame, kind: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder and return it read back, columns in the same order."""
    spark = df.sparkSession
    path = write_table(df, fresh_path(spark, kind), partition_by)
    return spark.read.parquet(path).select(*df.columns)


def save_and_reload(model: DataFrame) -> DataFrame:
    """Write the model as a new snapshot and read it back by column name."""
    return read_snapshot(model.sparkSession, save_model(model))


# ------------------------------------------------------------ corpus jobs


def english_model_from_lines(lines: DataFrame) -> DataFrame:
    """Build the English model of ``doc_id, line_no, lang, text`` lines and save it as a snapshot."""
    english = lines.where(F.col("lang") == "en")
    return save_and_reload(models.build_english_model(english))


def english_model_from_files(spark: SparkSession, root: str, glob: str = corpus_source.CORPUS_FILE_GLOB) -> DataFrame:
    """The English model job over a folder tree of corpus text files."""
    tagged = corpus_source.tag_source(corpus_source.read_corpus_files(spark, root, glob))
    return english_model_from_lines(corpus_source.union_sources(tagged))


def english_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the corpus, keep English lines, build the next-word model and save it.

    Returns the saved snapshot read back.
    """
    return english_model_from_lines(tables.corpus_line_table(spark, tables_dir)).select(*MODEL_COLUMNS)


def multilingual_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample every corpus file, count n-grams per language, report the top ten per language and order.

    Writes the per-language count table (partitioned by language) and the
    report table; returns the report.
    """
    sampled = sampling.sample_lines(tables.tagged_corpus(spark, tables_dir), MULTILINGUAL_SAMPLE, SEED)
    counts = _written(models.build_multilingual_model(sampled, SPARSE), "multilingual-counts", ("lang",))
    return _written(reports.top_ngrams_by_language(counts, TOP_K), "multilingual-report")


def english_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English top ten per order and the chart table of their last words.

    Writes the top n-gram table and the chart table; returns the chart table.
    """
    model = models.build_english_model(tables.english_lines(spark, tables_dir))
    top = _written(reports.top_ngrams_by_order(model, TOP_K), "english-top-ngrams")
    return _written(reports.top_predicted_words(top), "english-chart")


def holdout_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split English lines, train on one part, score the held-out n-grams, report accuracy.

    Writes the split labels, the training model snapshot and the scored
    test table. Returns accuracy per order plus a total row with ``n = 0``.
    """
    split = _written(
        sampling.train_test_split(tables.english_lines(spark, tables_dir), TRAIN_FRAC, SEED), "split-labels"
    )
    model = save_and_reload(models.build_english_model(split.where(F.col("split") == "train")))
    cases = evaluate.evaluation_cases(split.where(F.col("split") == "test"))
    scored = _written(evaluate.score_cases(model, cases, max_order=4), "scored-test-set")
    return evaluate.accuracy_report(scored)


def retraining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the English model and list the contexts whose predicted word changes.

    The new model is saved as a snapshot; the saved model is only read.
    Columns: ``context, old_word, new_word``, null where a model lacks the context.
    """
    new = save_and_reload(models.build_english_model(tables.english_lines(spark, tables_dir)))
    return changed_predictions(tables.model(spark, tables_dir), new)


def original_protocol_accuracy(spark: SparkSession, tables_dir: str, rounds: int = 4) -> DataFrame:
    """Accuracy under the original study's protocol.

    Training and test lines are drawn independently (so they overlap), the
    model is built from the training draw, and it keeps learning from the
    test contexts while they are scored, in ``rounds`` rounds. Returns
    accuracy per order plus a total row with ``n = 0``; the gap to
    :func:`holdout_evaluation_job` shows how much the overlap and the
    learning flatter the score.
    """
    draws = _written(
        sampling.overlapping_draws(tables.english_lines(spark, tables_dir), TRAIN_FRAC, 1 - TRAIN_FRAC, SEED),
        "protocol-draws",
    )
    lines = tables.english_lines(spark, tables_dir).select("doc_id", "line_no", "text")
    train = lines.join(draws.where(F.col("in_train")).select("doc_id", "line_no"), ["doc_id", "line_no"], "left_semi")
    test = lines.join(draws.where(F.col("in_test")).select("doc_id", "line_no"), ["doc_id", "line_no"], "left_semi")
    model = save_and_reload(models.build_english_model(train))
    scored, _ = evaluate.score_with_learning(model, evaluate.evaluation_cases(test), rounds, SEED)
    return evaluate.accuracy_report(_written(scored, "protocol-scored"))


# ------------------------------------------------------------- input jobs


def judge_inputs(model: DataFrame, typed: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Back-off predictions for one row per input_id, all normalized columns kept.

    Unless it is given, the continuation index is written once and read back,
    because both the predictions and the later learning steps read it.
    """
    if index is None:
        index = materialize(predict.continuation_index(model), "continuation-index")
    normalized = predict.normalize_inputs(audit.distinct_inputs(typed).select("input_id", "text"))
    return predict.predict_normalized(normalized, index, predict.model_max_order(model) - 1)


def batch_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every typed input with the saved model; the model is not changed.

    Writes the predictions table and the top-5 suggestions table; returns
    the predictions.
    """
    model = materialize(tables.model(spark, tables_dir), "loaded-model")
    index = predict.suggestion_index(model, SUGGESTIONS)
    judged = judge_inputs(model, tables.typed(spark, tables_dir), index.where(F.col("rank") == 1))
    predictions = _written(judged.select(*PREDICTION_COLUMNS), "predictions")
    _written(predict.suggest_top_k(model, predictions, SUGGESTIONS, index=index), "suggestions")
    return predictions


def multilingual_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a model for each language and answer every typed input in its own language.

    Writes the models (partitioned by language) and the predictions; returns
    the predictions. Inputs without a language draw on all models.
    """
    counts = models.multilingual_ngram_counts(tables.corpus_line_table(spark, tables_dir))
    by_lang = _written(counts, "language-models", ("lang",))
    typed = tables.typed(spark, tables_dir)
    languages = audit.input_language_tagging(typed, tables.sessions(spark, tables_dir)).select("input_id", "lang")
    inputs = predict.normalize_inputs(audit.distinct_inputs(typed).select("input_id", "text")).join(languages, "input_id", "left")
    index = predict.language_index(by_lang.withColumn("next_word", ngram_last_word("ngram")), inputs, evaluate.MAX_ORDER - 1)
    return _written(predict.predict_in_language(index, inputs, evaluate.MAX_ORDER - 1), "language-predictions")


def learn_from_batch(model: DataFrame, typed: DataFrame) -> DataFrame:
    """Judge a batch of typed inputs against ``model`` and return the updated model.

    Every input sees the same frozen model; all deltas are applied at once.
    The batch's predictions are written as a table.
    """
    judged = materialize(judge_inputs(model, typed), "batch-predictions")
    return learn.update_model(model, learn.batch_deltas(model, judged))


def batch_learning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved model, learn from all typed inputs as one batch, write the next snapshot.

    The loaded snapshot is only read; the new model goes to a new path.
    Returns the new snapshot read back.
    """
    model = load_model(tables.saved_model(spark, tables_dir))
    return save_and_reload(learn_from_batch(model, tables.typed(spark, tables_dir)))


def session_end_model_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the learning of every ended session to the saved model, changes added together.

    Inputs of sessions that never ended, or of unknown sessions, are left
    out. Every input is judged against the loaded model, so no session
    overwrites another. Returns the new snapshot read back.
    """
    ended = tables.sessions(spark, tables_dir).where(F.col("ended_at").isNotNull()).select("session_id")
    typed = tables.typed(spark, tables_dir).join(ended, "session_id", "left_semi")
    model = load_model(tables.saved_model(spark, tables_dir))
    return save_and_reload(learn_from_batch(model, typed))


def save_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved model, write it as a new snapshot and read that snapshot back."""
    return save_and_reload(tables.model(spark, tables_dir))


def deployment_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the English model and keep only the contexts an app needs to give the same predictions.

    Writes the full model and the kept contexts; returns the latter.
    """
    model = _written(models.build_english_model(tables.english_lines(spark, tables_dir)), "full-model")
    return _written(contexts_to_deploy(model), "deployed-contexts")


def word_completion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete the word being typed in every text-box value; writes and returns the completions."""
    model = materialize(tables.model(spark, tables_dir), "loaded-model")
    inputs = predict.normalize_inputs(tables.inputs(spark, tables_dir).select("input_id", "text"))
    return _written(predict.complete_words(model, inputs), "word-completions")


def _typed_in_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["input_id", "session_id", "seq", "text"]
    return phrases.finished_phrases(predict.normalize_inputs(tables.inputs(spark, tables_dir).select(*columns)))


def phrase_learning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teach the saved model the English phrases that users finished typing.

    Phrases are counted like corpus lines, so half-typed words teach nothing.
    Returns the new snapshot read back; the loaded model is only read.
    """
    languages = audit.input_language_tagging(tables.typed(spark, tables_dir), tables.sessions(spark, tables_dir))
    english = languages.where("lang = 'en'").select("input_id")
    counts = models.english_ngram_counts(_typed_in_sessions(spark, tables_dir).join(english, "input_id", "left_semi"))
    return save_and_reload(learn.update_model(tables.model(spark, tables_dir), counts.withColumnRenamed("frequency", "delta")))


def session_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell from the typed words which corpus language each session was written in.

    Returns ``session_id, locale_lang, text_lang, words`` for every session
    with inputs, so missing and wrong locales can be found.
    """
    lines = tables.corpus_line_table(spark, tables_dir)
    found = phrases.language_of_sessions(lines, _typed_in_sessions(spark, tables_dir))
    locales = tables.sessions(spark, tables_dir).select("session_id", locale_language("locale").alias("locale_lang"))
    known = tables.typed(spark, tables_dir).select("session_id").distinct()
    joined = known.join(locales, "session_id", "left").join(found, "session_id", "left")
    return _written(
        joined.select("session_id", "locale_lang", "text_lang", F.coalesce("words", F.lit(0)).alias("words")), "session-languages"
    )
