import pytest
from pyspark.sql import functions as F

from wordcast.operators import learn, predict
from wordcast.operators.matching import PREFIX, match_keys
from wordcast.operators.model import build_english_model

# Made-up typed inputs for the tests, including odd spacing, case and regex characters.
INPUTS = [
    (1, "she was"),
    (2, "She   WAS"),
    (3, "was"),
    (4, "he"),
    (5, "she was happy"),
    (6, "they was"),
    (7, "i know she was happy"),
    (8, "well"),
    (9, "shel"),
    (10, "was,"),
    (11, "w.s"),
    (12, "zebra runs"),
    (13, ""),
    (14, "   "),
    (15, None),
]

EXPECTED = {
    1: ("direct", "she was", "happy"),
    2: ("direct", "she was", "happy"),
    3: ("direct", "was", "sad"),
    4: ("direct", "he", "was"),
    5: ("direct", "she was happy", "today"),
    6: ("backoff", "was", "sad"),
    7: ("backoff", "she was happy", "today"),
    8: ("direct", "well", "fact"),
    9: ("unknown", None, None),
    10: ("unknown", None, None),
    11: ("unknown", None, None),
    12: ("unknown", None, None),
    13: ("empty", None, None),
    14: ("empty", None, None),
    15: ("empty", None, None),
}


@pytest.fixture(scope="module")
def inputs(spark):
    return spark.createDataFrame(INPUTS, "input_id bigint, text string")


@pytest.fixture(scope="module")
def predictions(tiny_model, inputs):
    return {r["input_id"]: r for r in predict.predict_backoff(tiny_model, inputs).collect()}


@pytest.mark.parametrize("input_id", sorted(EXPECTED))
def test_backoff_prediction(predictions, input_id):
    r = predictions[input_id]
    assert (r["status"], r["matched_context"], r["next_word"]) == EXPECTED[input_id]


def test_completion_keeps_typed_case(predictions):
    assert predictions[2]["completion"] == "She WAS happy"
    assert predictions[6]["completion"] == "they was sad"
    assert predictions[12]["completion"] is None


def test_prefix_rule_matches_partial_word(spark, tiny_model, inputs):
    norm = predict.normalize_inputs(inputs)
    got = predict.candidate_matches(tiny_model, norm, PREFIX).where("input_id = 9").collect()
    assert [r["ngram"] for r in got] == ["shell broke"]


def test_boundary_keys_for_hyphen_and_apostrophe(spark):
    model = spark.createDataFrame(
        [("well-known fact", 2, 1, "fact"), ("don't go", 2, 1, "go"), ("was,x y", 2, 1, "y")],
        "ngram string, n int, frequency bigint, next_word string",
    )
    keys = sorted(r["match_key"] for r in match_keys(model).collect())
    assert keys == ["don", "don'", "don't", "was", "was,", "was,x", "well", "well-", "well-known"]


def test_keys_are_cut_by_compiled_steps(spark):
    # Made-up n-grams: an ordinary one, one with inner marks, and one with an empty second word.
    rows = spark.createDataFrame([("she was sad", 3, 1, "sad"), ("so x-1' it", 3, 1, "it"), ("a  b", 3, 1, "b")], "ngram string, n int, frequency long, next_word string")
    keys = match_keys(rows)
    assert sorted(r["match_key"] for r in keys.collect()) == ["she was", "so x", "so x-", "so x-1"]
    assert sorted(r["match_key"] for r in match_keys(rows, PREFIX).collect()) == ["she w", "she wa", "she was", "so x", "so x-", "so x-1", "so x-1'"]
    assert "lambda" not in keys._jdf.queryExecution().toString()


def test_ties_go_to_smallest_ngram(spark):
    lines = spark.createDataFrame([(0, "go west"), (1, "go east")], "line_no bigint, text string")
    model = build_english_model(lines)
    inputs = spark.createDataFrame([(1, "go")], "input_id bigint, text string")
    assert predict.predict_backoff(model, inputs).first()["next_word"] == "east"


def test_suggestions_cut_ties_and_stay_on_level(spark, tiny_model, inputs):
    preds = predict.predict_backoff(tiny_model, inputs)
    sug = predict.suggest_top_k(tiny_model, preds, 5).where("input_id = 1").orderBy("rank").collect()
    assert [(r["rank"], r["next_word"], r["frequency"]) for r in sug] == [(1, "happy", 2), (2, "sad", 1)]


def _deltas(spark, model, texts):
    inputs = spark.createDataFrame(list(enumerate(texts)), "input_id bigint, text string")
    judged = predict.predict_normalized(
        predict.normalize_inputs(inputs), predict.continuation_index(model), predict.model_max_order(model) - 1
    )
    return {r["ngram"]: (r["n"], r["delta"]) for r in learn.batch_deltas(model, judged).collect()}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("she was", {"she was": (2, 1)}),
        ("She was", {}),
        ("he", {}),
        ("they was", {}),
        ("zebra runs", {"zebra": (1, 1), "zebra runs": (2, 1)}),
        ("she flies", {"she": (1, 1), "she flies": (2, 1)}),
        ("v w x y z", {"v": (1, 1), "v w": (2, 1), "v w x": (3, 1), "v w x y": (4, 1), "v w x y z": (5, 1)}),
    ],
)
def test_learning_deltas(spark, tiny_model, text, expected):
    assert _deltas(spark, tiny_model, [text]) == expected


def test_update_model_recomputes_proportions(spark, tiny_model):
    deltas = spark.createDataFrame([("she was", 2, 1), ("zebra", 1, 1)], "ngram string, n int, delta bigint")
    updated = {r["ngram"]: r for r in learn.update_model(tiny_model, deltas).collect()}
    assert updated["she was"]["frequency"] == 4
    assert abs(updated["she was"]["prop"] - 4 / 18) < 1e-15
    assert updated["zebra"]["frequency"] == 1 and updated["zebra"]["context"] == ""
    assert abs(updated["was"]["prop"] - 5 / 23) < 1e-15


def test_one_batch_learns_repeated_misses_together(spark, tiny_model):
    assert _deltas(spark, tiny_model, ["zebra runs", "zebra"])["zebra"] == (1, 2)


def test_literal_input_with_regex_characters(spark):
    model = spark.createDataFrame(
        [("wxs (a", 2, 5, 0.5, "wxs", "(a"), ("w.s b", 2, 1, 0.5, "w.s", "b")],
        "ngram string, n int, frequency bigint, prop double, context string, next_word string",
    )
    inputs = spark.createDataFrame([(1, "w.s"), (2, "(a")], "input_id bigint, text string")
    got = {r["input_id"]: r["next_word"] for r in predict.predict_backoff(model, inputs).collect()}
    assert got == {1: "b", 2: None}


def test_empty_statuses_render_messages(spark, tiny_model, inputs):
    shown = {r["input_id"]: r["display"] for r in predict.complete_phrase(predict.predict_backoff(tiny_model, inputs)).collect()}
    assert shown[13] == "Start typing!" and shown[12] == "Word not in dictionary" and shown[1] == "she was happy"
    assert F is not None


def test_words_with_odd_spaces_do_not_stop_predictions(spark):
    # Made-up stored words: a leading space, a double space, only spaces.
    rows = [(" was", 2, 5, "was"), ("he  was", 3, 4, "was"), ("  ", 2, 3, ""), ("he was", 2, 9, "was")]
    model = spark.createDataFrame(rows, "ngram string, n int, frequency long, next_word string")
    model = model.selectExpr("*", "0.5D as prop", "'' as context")
    inputs = spark.createDataFrame([(1, "he"), (2, "zz")], "input_id long, text string")
    from wordcast.operators.predict import predict_backoff

    found = {r.input_id: (r.status, r.next_word) for r in predict_backoff(model, inputs).collect()}
    assert found == {1: ("direct", "was"), 2: ("unknown", None)}
