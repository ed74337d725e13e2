"""Reports and audits on small inputs, with expected rows worked out by hand."""

from datetime import datetime

import pyarrow as pa

from wordcast.operators import audit, matching, predict, reports, sampling


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ngram_coverage_fills_up_tied_frequencies(spark):
    counts = [("en", "a", 1, 5), ("en", "b", 1, 3), ("en", "c", 1, 1), ("en", "d", 1, 1)]
    counts += [("de", w, 2, 2) for w in "abcde"]
    counts = spark.createDataFrame(counts, "lang string, ngram string, n int, frequency long")
    assert _rows(reports.ngram_coverage(counts)) == [
        ("de", 2, 50, 3, 5, 10),
        ("de", 2, 90, 5, 5, 10),
        ("en", 1, 50, 1, 4, 10),
        ("en", 1, 90, 3, 4, 10),
    ]


def test_top_ngrams_sort_only_candidates():
    # Made-up counts: two batches of one task, with ties at the second rank and a group without a language.
    rows = [[("en", 5), ("en", 3), ("en", 1), (None, 1)], [("en", 3), ("en", 2), ("en", 9), ("en", 3), (None, 1)], [("en", 4), ("en", 5)]]
    batches = [pa.RecordBatch.from_pylist([{"lang": a, "frequency": f} for a, f in batch]) for batch in rows]
    kept = [[(r["lang"], r["frequency"]) for r in b.to_pylist()] for b in reports._candidates(2, ["lang"])(iter(batches))]
    assert kept == [[("en", 5), ("en", 3), (None, 1)], [("en", 9), (None, 1)], [("en", 5)]]


def test_changed_predictions_are_symmetric(spark):
    schema = "ngram string, n int, frequency long, context string, next_word string"
    old = spark.createDataFrame([("a b", 2, 3, "a", "b"), ("c d", 2, 1, "c", "d"), ("e f", 2, 1, "e", "f")], schema)
    new = spark.createDataFrame([("a x", 2, 1, "a", "x"), ("c d", 2, 9, "c", "d"), ("g h", 2, 1, "g", "h")], schema)
    assert _rows(matching.changed_predictions(old, new)) == [("a", "b", "x"), ("e", "f", None), ("g", None, "h")]
    assert _rows(matching.changed_predictions(new, old)) == [("a", "x", "b"), ("e", None, "f"), ("g", "h", None)]


def test_inputs_draw_on_their_own_language(spark):
    rows = [("en", "a b", 2, 3, "b"), ("de", "a c", 2, 2, "c"), ("fr", "a c", 2, 2, "c")]
    index = predict.language_index(spark.createDataFrame(rows, "lang string, ngram string, n int, frequency long, next_word string"))
    typed = [(1, "a", "de"), (2, "A", None), (3, "a", "xx"), (4, " ", "en"), (5, "z a", "en")]
    inputs = predict.normalize_inputs(spark.createDataFrame(typed, "input_id long, text string, lang string"))
    assert _rows(predict.predict_in_language(index, inputs, 3)) == [
        (1, "de", "direct", "a", "c", "a c"),
        (2, None, "direct", "a", "b", "A b"),
        (3, "xx", "unknown", None, None, None),
        (4, "en", "empty", None, None, None),
        (5, "en", "backoff", "a", "b", "z a b"),
    ]


def test_language_index_holds_only_keys_that_inputs_look_up(spark):
    rows = [("en", f"a{i} b", 2, 1, "b") for i in range(500)] + [("de", "x a7 c", 3, 2, "c"), ("de", "a7 a7 c", 3, 2, "c")]
    model = spark.createDataFrame(rows, "lang string, ngram string, n int, frequency long, next_word string")
    typed = [(1, "X a7", "de"), (2, "q a9", None), (3, "", "en")]
    inputs = predict.normalize_inputs(spark.createDataFrame(typed, "input_id long, text string, lang string"))
    index = predict.language_index(model, inputs)
    assert _rows(index) == [("", "a7", "b"), ("", "a9", "b"), ("", "x a7", "c"), ("de", "x a7", "c"), ("en", "a7", "b"), ("en", "a9", "b")]
    assert _rows(predict.predict_in_language(index, inputs, 3)) == _rows(predict.predict_in_language(predict.language_index(model), inputs, 3))


def test_growing_training_sets_are_nested(spark):
    lines = spark.createDataFrame([("s", i, f"line {i}") for i in range(40)], "doc_id string, line_no long, text string")
    sets = sampling.growing_training_sets(lines, (10, 50, 100)).groupBy("split", "percent").count()
    # 30 training lines: the first 3, the first 15 and all of them.
    assert _rows(sets) == [("test", None, 10), ("train", 10, 3), ("train", 100, 15), ("train", 50, 12)]


def test_one_phrase_that_makes_up_most_inputs(spark, tiny_model):
    rows = [(i, "she was") for i in range(500)] + [(1000 + i, "") for i in range(500)] + [(5000, "he")]
    inputs = predict.normalize_inputs(spark.createDataFrame(rows, "input_id long, text string"))
    found = predict.candidate_matches(tiny_model, inputs).groupBy("ngram").count()
    assert _rows(found) == [("he was", 1), ("she was happy", 500), ("she was sad", 500)]
    answers = predict.predict_normalized(inputs, predict.continuation_index(tiny_model), 3).groupBy("status").count()
    assert _rows(answers) == [("direct", 501), ("empty", 500)]


def test_corpus_ingest_audit(spark):
    path, other = "final/en_US/en_US.blogs.txt", "final/readme.txt"
    rows = [(path, 0, "a"), (path, 0, "a"), (path, 1, None), (path, 2, " "), (other, 0, "x")]
    got = audit.corpus_ingest_audit(spark.createDataFrame(rows, "path string, line_no long, text string"))
    assert _rows(got) == [(path, 4, 3, 1, 1, 1, True), (other, 1, 1, 0, 0, 0, False)]


def test_typed_input_audits(spark):
    at, late = datetime(2024, 5, 1, 12, 0, 0), datetime(2024, 5, 1, 12, 0, 30)
    typed = [(1, 7, 0, at, late, "hi", None), (1, 7, 0, at, late, "hi", None), (2, 7, 1, at, at, " ", "de-DE"), (3, 9, 0, at, at, "x", None)]
    typed = spark.createDataFrame(
        typed, "input_id long, session_id long, seq int, typed_at timestamp, received_at timestamp, text string, locale string"
    )
    sessions = spark.createDataFrame([(7, "EN_us")], "session_id long, locale string")
    valid = audit.typed_input_validation(typed, sessions).select("input_id", "deliveries", "is_empty", "lag_seconds", "orphan")
    assert _rows(valid) == [(1, 2, False, 30.0, False), (2, 1, True, 0.0, False), (3, 1, False, 0.0, True)]
    tagged = audit.input_language_tagging(typed, sessions)
    assert _rows(tagged) == [(1, 7, "EN_us", "en"), (2, 7, "de-DE", "de"), (3, 9, None, None)]
    answers = spark.createDataFrame([(1, "direct"), (2, "empty"), (3, "unknown")], "input_id long, status string")
    assert _rows(audit.prediction_status_summary(answers, tagged)) == [
        ("de", "empty", 1, 1.0),
        ("en", "direct", 1, 1.0),
        (None, "unknown", 1, 1.0),
    ]
    assert _rows(audit.last_input_per_session(typed)) == [(7, 2, " "), (9, 3, "x")]


def test_model_duplicate_audit(spark):
    rows = [("a b", 3, 2, "b"), ("a b", 1, 2, "B"), ("a b", 1, 3, None), ("c", 1, 1, "c"), (None, 1, 1, None), (None, 1, 1, None)]
    saved = spark.createDataFrame(rows, "word string, frequency long, n_gram int, word_to_predict string")
    assert _rows(audit.model_duplicate_audit(saved)) == [("a b", 3, 5, 2, 3)]


def test_simple_prediction_does_not_broadcast_the_model(spark, capsys):
    rows = [("en", "he was", 2, 3, "was"), ("en", "he is", 2, 1, "is"), ("de", "he ho", 2, 9, "ho")]
    model = spark.createDataFrame(rows, "lang string, ngram string, n int, frequency long, next_word string")
    texts = spark.createDataFrame([(1, "en", "h"), (2, None, "he"), (3, "fr", "he")], "input_id long, lang string, text string")
    found = predict.predict_simple(model, predict.normalize_inputs(texts))
    assert _rows(found) == [(1, "en", "direct", "was"), (2, None, "direct", "ho"), (3, "fr", "unknown", None)]
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
