"""Session replay against a plain serial replay that scans the whole model for every input."""

import os
import unicodedata

import pytest

from wordcast.operators.audit import distinct_inputs
from wordcast.operators.replay import boundary_keys, session_replay
from wordcast.plans import tables


def _word(ch):
    return ch == "_" or unicodedata.category(ch)[0] in ("L", "N")


def _matches(suffix, ngram):
    if not ngram.startswith(suffix) or len(ngram.split(" ")) != len(suffix.split(" ")) + 1:
        return False
    after = ngram[len(suffix)] if len(ngram) > len(suffix) else ""
    return _word(suffix[-1]) != (bool(after) and _word(after))


def serial_replay(model_rows, inputs):
    """model_rows: {ngram: freq}; inputs: (session_id, seq, input_id, text) rows."""
    out = {}
    sessions = {}
    for r in inputs:
        sessions.setdefault(r[0], []).append(r)
    for sid, rows in sessions.items():
        freq = dict(model_rows)
        for _, seq, iid, text in sorted(rows, key=lambda r: (r[1], r[2])):
            squished = " ".join(text.split()) if text else ""
            if not squished:
                out[iid] = ("empty", None, None, None)
                continue
            key = squished.lower()
            words = key.split(" ")
            hit = None
            for length in range(len(words), 0, -1):
                suffix = " ".join(words[-length:])
                cands = [(-f, g) for g, f in freq.items() if _matches(suffix, g)]
                if cands:
                    hit = (length, suffix, min(cands)[1].split(" ")[-1])
                    break
            if hit is None:
                for i in range(1, len(words) + 1):
                    p = " ".join(words[:i])
                    freq[p] = freq.get(p, 0) + 1
                out[iid] = ("unknown", None, None, None)
                continue
            status = "direct" if hit[0] == len(words) else "backoff"
            if status == "direct" and text in freq and len(text.split()) == len(text.split(" ")):
                freq[text] += 1
            out[iid] = (status, hit[1], hit[2], f"{squished} {hit[2]}")
    return out


def test_boundary_keys():
    assert boundary_keys("well-known fact") == ["well", "well-", "well-known"]
    assert boundary_keys("was, the") == ["was"]
    assert boundary_keys("she was happy") == ["she was"]
    assert boundary_keys("word") == []


def test_replay_sees_earlier_learning(spark):
    model = spark.createDataFrame(
        [("she was", 3), ("she is", 3), ("was happy", 2), ("she was happy", 1), ("he", 5)], "ngram string, frequency bigint"
    )
    from wordcast.operators.model import annotate, with_proportions

    model = with_proportions(annotate(model))
    # Made-up typing sessions for the test.
    typed = spark.createDataFrame(
        [
            (1, 1, 1, "xq zz"),
            (1, 2, 2, "xq"),
            (1, 3, 3, "she was"),
            (1, 4, 4, "she"),
            (2, 1, 5, "xq"),
            (2, 2, 6, "she"),
            (2, 3, 7, "  "),
            (2, 3, 7, "  "),
        ],
        "session_id bigint, seq int, input_id bigint, text string",
    )
    got = {r["input_id"]: (r["status"], r["matched_context"], r["next_word"], r["completion"])
           for r in session_replay(model, typed).collect()}
    # "xq" was learned from "xq zz" earlier in session 1, so it hits "xq zz";
    # session 2 never learned it.
    assert got[2] == ("direct", "xq", "zz", "xq zz")
    assert got[5] == ("unknown", None, None, None)
    # "she was" is reinforced by input 3, so "she" prefers "she was" over "she is" afterwards.
    assert got[4] == ("direct", "she", "was", "she was")
    assert got[6] == ("direct", "she", "is", "she is")
    assert got[7][0] == "empty"
    rows = [(r[0], r[1], r[2], r[3]) for r in typed.dropDuplicates(["input_id"]).collect()]
    assert got == serial_replay({r["ngram"]: r["frequency"] for r in model.collect()}, rows)


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_replay_matches_serial_scan(spark, data_dir, tables_name):
    folder = os.path.join(data_dir, tables_name)
    model = tables.model(spark, folder).cache()
    typed = tables.typed(spark, folder)
    got = {r["input_id"]: (r["status"], r["matched_context"], r["next_word"], r["completion"])
           for r in session_replay(model, typed).collect()}
    rows = [(r["session_id"], r["seq"], r["input_id"], r["text"])
            for r in distinct_inputs(typed).collect()]
    expected = serial_replay({r["ngram"]: r["frequency"] for r in model.collect()}, rows)
    assert got == expected
