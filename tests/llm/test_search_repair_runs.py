"""Vector search, conversation repair and periodic runs against brute force."""

import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordcast.llm import vector_search
from wordcast.llm.conversation_repair import conversation_digests, repair_conversations
from wordcast.llm.queries import repair_digests, run_digests
from wordcast.llm.vector_search import exact_top_k
from wordcast.llm.word_runs import find_word_runs

VECTORS = "vec_id long, embedding array<double>, rank int, score long"


def ranked(found):
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect())


@pytest.mark.parametrize("group", [7, 8192])
def test_search_equals_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(vector_search, "CANDIDATES", group)
    monkeypatch.setattr(vector_search, "QUERIES", group)
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(size=21).round(1) for i in range(120)}
    vectors |= {200 + i: vectors[3] for i in range(15)}  # ties
    vectors |= {300: vectors[5] * 1e9, 301: np.zeros(21)}
    odd = [(400, None), (410, [float("nan")] * 21), (420, [None] * 21), (430, []), (440, [float("inf")] * 21), (None, [1.0] * 21)]
    rows = [(i, v.tolist(), 0, 0) for i, v in vectors.items()] + [(i, v, 0, 0) for i, v in odd]
    expected = []
    whole = {i: [int(x) for x in np.floor(1024 * v)] for i, v in vectors.items()}
    for i in vectors:
        if i % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[i], whole[j])), j) for j in whole if j != i]
            expected += [(i, n + 1, j, -score) for n, (score, j) in enumerate(sorted(scores)[:6])]
    assert ranked(exact_top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, 6)) == sorted(expected)


def test_search_over_few_and_odd_rows(spark):
    asked = F.col("vec_id") == 0
    assert ranked(exact_top_k(spark.createDataFrame([], VECTORS), asked)) == []
    few = [(0, [1.0, 0.0], 0, 0), (1, [2.0, 0.0], 0, 0), (2, [1.0], 0, 0), (0, [1.0, 0.0], 0, 0)]
    found = ranked(exact_top_k(spark.createDataFrame(few, VECTORS), asked))
    # Rows that repeat an id are vectors of their own; vectors of another length are left out.
    assert found == sorted([(0, 1, 1, 2 << 20), (0, 2, 0, 1 << 20)] * 2)
    large = [(0, [1e60], 0, 0), (1, [1e60], 0, 0), (2, [-1e60], 0, 0)]
    assert [r[3] for r in ranked(exact_top_k(spark.createDataFrame(large, VECTORS), asked))] == [2**63 - 1, 1 - 2**63]


def cheapest_repair(turns):
    """Faults, cost, audit and turns of the best repair, by a search over all edits in order of cost and letters."""
    seen, faults = set(), []
    for role, text in turns:
        visible = re.findall(r"[^ \t-\r]", text)
        fault = "duplicate" if (role, text) in seen else "truncated" if visible and visible[-1] not in ".!?" else ""
        faults.append(fault if visible else "blank")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, audit, list(out)
        edits = [("I", 2, at, "user", ""), ("I", 2, at, "assistant", "")]
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, out))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                edits += [("K", more, at + 1, role, text)]
                edits += [("R", 2 + more, at + 1, other, text) for other in ("user", "assistant")]
        for letter, price, after, role, text in edits:
            if role and re.fullmatch("s?(ua)*u?", roles + role[0]):
                heapq.heappush(heap, (cost + price, audit + letter, after, roles + role[0], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("tile_bits", [1, 10])
def test_repairs_equal_an_exhaustive_search(spark, tile_bits):
    pick = random.Random(4)
    # Made-up chat turns, many of them damaged.
    texts = ["Yes.", "No!", "Why?", "Cut of", "", " \n", "Fine. "]
    roles = ["user", "assistant", "system", "tool", ""]
    talks = {i: [(pick.choices(roles, [9, 9, 3, 1, 1])[0], pick.choice(texts) + str(pick.randrange(9)) * pick.randrange(2))
                 for _ in range(pick.randrange(1, 12))] for i in range(150)}
    talks[500] = [("user", f"{i}.") for i in range(40)]
    rows = [(i, n, role, text, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    report, repaired = repair_conversations(table, tile_bits)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.row, r.part)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    found = {r.conv_id: r for r in report.collect()}
    assert set(found) == set(talks)
    for i, talk in talks.items():
        faults, cost, audit, out = cheapest_repair(talk)
        row = found[i]
        assert (row.cost, row.audit, lines.get(i, [])) == (cost, audit, out), talk
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]


def test_repair_of_odd_rows(spark):
    kind = "conv_id long, turn long, role string, text string"
    assert repair_conversations(spark.createDataFrame([], kind))[0].count() == 0
    rows = [
        (1, 5, "assistant", "B."), (1, None, "user", "A."), (1, 9, None, None),
        (None, None, "user", "Hm."), (None, None, "user", "Hm."),
    ]
    report, repaired = repair_conversations(spark.createDataFrame(rows, kind))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found == {1: (3, 1, 0, 1, 3, "KKD"), None: (0, 0, 1, 1, 5, "KDI")}
    assert conversation_digests(repaired).count() == 2
    both = spark.createDataFrame(rows[:2], kind)
    known = spark.createDataFrame([(1,), (2,)], "conv_id long")
    empty = {r.conv_id: r for r in repair_digests(both, known).collect()}[2]
    assert (empty.cost, empty.audit, empty.repaired_sha256[:8]) == (0, "", "e3b0c442")


def word_runs(words):
    """All runs as (start, length, period), by comparing every word with those one period later."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = (all(words[k] == words[k + p] for k in range(start, end + period - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not any(shorter):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("long_text", [1 << 15, 40])
def test_runs_equal_brute_force(documents, long_text):
    pick = random.Random(8)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "é é é é é é é\t日本"]
    for _ in range(150):
        words = []
        while len(words) < pick.randrange(400):
            words += [pick.choice("abc") for _ in range(pick.randrange(1, 40))] * pick.choice([1, 1, 2, 5, 9])
        texts.append(" ".join(words))
    texts += [texts[-1], " ".join(["x"] * 900)]
    found = {r.doc_id: r for r in find_word_runs(documents(list(enumerate(texts))), long_text=long_text, tile=16).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = word_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in found[i].runs] == runs, text
        assert (found[i].n_words, found[i].collapsed) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))


def test_strongest_run_and_odd_ids(documents):
    text = "a b a b a b a b x y x y x y x y z z z z z z"
    rows = run_digests(documents([(None, text), (4, text), (4, None)])).collect()
    assert sorted((r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows if r.n_runs) == [(3, 16, 6, 1, 6000)] * 2
    assert [(r.doc_id, r.start, r.runs_sha256 == r.collapsed_sha256) for r in rows if not r.n_runs] == [(4, None, True)]
    assert run_digests(documents([])).count() == 0
