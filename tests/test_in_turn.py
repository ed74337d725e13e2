"""Learning from each input at once, against a plain loop over the inputs."""

import datetime
import random

import pytest

from wordcast.operators.predict import normalize_inputs
from wordcast.operators.replay import boundary_keys
from wordcast.storage import helper_tables, materialize, new_folder, remove_own, shared_root
from wordcast.streaming import learned
from wordcast.streaming.in_turn import learn_in_turn

SCHEMA = "input_id bigint, text string, received_at timestamp_ntz"


def answer_one_by_one(model, inputs):
    """Answers and final frequencies from a serial loop; texts are split at plain spaces."""
    model, answers = dict(model), {}
    for input_id, text, _ in sorted(inputs, key=lambda row: (row[2] or datetime.datetime.min, row[0])):
        words = (text or "").split()
        if not words:
            answers[input_id] = ("empty", None, None, None)
            continue
        for start in range(len(words)):
            context = " ".join(words[start:]).lower()
            found = [
                (-count, ngram) for ngram, count in model.items()
                if ngram.count(" ") == len(words) - start and context in boundary_keys(ngram)
            ]
            if found:
                word = min(found)[1].split(" ")[-1]
                answers[input_id] = ("backoff" if start else "direct", context, word, f"{' '.join(words)} {word}")
                if not start and text in model:
                    model[text] += 1
                break
        else:
            answers[input_id] = ("unknown", None, None, None)
            for end in range(1, len(words) + 1):
                prefix = " ".join(words[:end]).lower()
                model[prefix] = model.get(prefix, 0) + 1
    return answers, model


def made_up_inputs(seed, count=150):
    """Invented inputs over few words, so that they teach each other in long chains; some share a time or have none."""
    draw = random.Random(seed)
    words = ["zebra", "runs", "Zebra", "well-known", "well", "fox", "she", "was", "x", "y"]
    texts = [draw.choice(["", " ", "  "]) + " ".join(draw.choices(words, k=draw.choice([1, 2, 2, 3, 4]))) for _ in range(count)]
    texts[3:6] = [None, "", "   "]
    start = datetime.datetime(2024, 3, 1)
    times = [start + datetime.timedelta(minutes=draw.randrange(600)) if draw.random() > 0.03 else None for _ in texts]
    return list(zip(draw.sample(range(1000), count), texts, times))


def test_batches_equal_a_serial_loop(spark, tiny_model):
    inputs = made_up_inputs(1)
    before = {row.ngram: row.frequency for row in tiny_model.collect()}
    expected, final = answer_one_by_one(before, inputs)
    ordered = sorted(inputs, key=lambda row: (row[2] or datetime.datetime.min, row[0]))
    folder = new_folder(shared_root(spark))
    state = learned.start_state(tiny_model, folder)
    answers = {}
    for batch_id, batch in enumerate((ordered[:90], ordered[90:], [])):
        judged, raised = learn_in_turn(normalize_inputs(spark.createDataFrame(batch, SCHEMA)), state)
        answers |= {r.input_id: (r.status, r.matched_context, r.next_word, r.completion) for r in judged.collect()}
        state = learned.store(raised, judged, state, folder, batch_id)
    assert answers == expected
    assert {r.ngram: r.frequency for r in learned.read_model(spark, state).collect()} == final


def test_only_own_tables_are_removed(spark):
    rows = spark.range(3)
    kept = materialize(rows, "kept")
    foreign = f"{shared_root(spark)}/not-named-here"
    rows.write.parquet(foreign)
    with helper_tables(spark):
        helper = materialize(rows, "helper")
        path = helper.inputFiles()[0]
    remove_own(spark, [foreign])
    assert kept.count() == spark.read.parquet(foreign).count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)
