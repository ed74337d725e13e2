"""A model that learns in small steps against one that is rewritten for every batch."""

import uuid

import pytest

from wordcast.operators.predict import normalize_inputs
from wordcast.storage import shared_root
from wordcast.streaming import learned
from wordcast.streaming.learn import learn_batch

COLUMNS = ["ngram", "n", "frequency", "context", "next_word"]
# Made-up typed inputs: hits, misses, repeated deliveries, a blank and a long one.
BATCHES = [
    [(1, "she was"), (2, "zebra runs"), (3, "She was"), (3, "She was")],
    [(4, "zebra"), (5, ""), (6, "the zebra"), (2, "zebra runs")],
    [(7, "one two three four five six"), (8, "it was"), (9, None)],
    [(10, "one two three four five"), (1, "she was")],
]


def rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


@pytest.mark.parametrize("merge_share", [0.0, 100.0])
def test_small_steps_equal_whole_rewrites(spark, tiny_model, monkeypatch, merge_share):
    monkeypatch.setattr(learned, "MERGE_SHARE", merge_share)
    folder = f"{shared_root(spark)}/learned-test/{uuid.uuid4().hex}"
    state, whole, seen = learned.start_state(tiny_model, folder), tiny_model, set()
    for batch_id, batch in enumerate(BATCHES):
        inputs = spark.createDataFrame(batch, "input_id bigint, text string")
        new = learned.unanswered(inputs.distinct(), state, batch_id)
        assert {r.input_id for r in new.collect()} == {i for i, _ in batch} - seen
        judged = learned.judge(normalize_inputs(new), state)
        answers, whole = learn_batch(whole, inputs.where(~inputs.input_id.isin([-1, *seen])))
        assert rows(judged, *answers.columns) == rows(answers, *answers.columns)
        learned.learn_from(judged, state, folder, batch_id)  # an attempt that was lost before its commit
        state = learned.learn_from(judged, state, folder, batch_id)
        seen |= {i for i, _ in batch}
    assert rows(learned.read_model(spark, state), *COLUMNS) == rows(whole, *COLUMNS)
