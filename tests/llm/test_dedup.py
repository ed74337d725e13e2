"""Duplicate passages, documents and vectors against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from wordcast.llm import vector_dedup
from wordcast.llm.id_filter import without_ids
from wordcast.llm.links import components
from wordcast.llm.minhash_dedup import near_duplicate_groups
from wordcast.llm.substring_dedup import remove_repeated_passages
from wordcast.llm.vector_dedup import near_duplicate_vectors
from wordcast.storage import materialize

BLANK = re.compile(r"[^ \t-\r]+")


def roots(nodes, links):
    """Smallest node that each node reaches."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def made_up_texts():
    """Random texts with copies, near copies, shared passages and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "日本", "A"]
    bases = [[pick.choice(words) for _ in range(pick.randint(1, 150))] for _ in range(25)]
    texts = []
    for base in bases:
        for _ in range(pick.randint(1, 6)):
            text = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 9])):
                text[pick.randrange(len(text))] = pick.choice(words)
            texts.append(pick.choice([" ", "\n", " \t"]).join(text))
    shared = " ".join(pick.choice(words) for _ in range(60))
    texts += [f"{texts[i][:200]} {shared} {i}" for i in range(6)]
    texts += [None, "", " \t\n ", "one", "ONE", "a b c d", "x " * 90, "x " * 90, "w1 w2 " * 5000]
    order = list(range(len(texts)))
    pick.shuffle(order)
    return [(i * 3 - 20, texts[i]) for i in order]


def test_components_of_paths_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 103: 100}


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_near_duplicates_equal_brute_force(documents, similarity):
    rows = made_up_texts()
    found = {r.doc_id: r for r in near_duplicate_groups(documents(rows), similarity).collect()}
    sets = {}
    for i, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in BLANK.findall(text or "")]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 100 * similarity * len(sets[a] | sets[b]) - 1e-6
    ]
    expected = roots(sets, links)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets
    }


def test_repeated_passages_equal_brute_force(documents):
    rows = made_up_texts()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents(rows)).collect()}
    seen, expected = set(), {}
    for i, text in sorted(rows):
        words = BLANK.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert found == expected


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PER_PIVOT", 40)
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + draw.normal(size=8) * 0.25).tolist(), i % 3 if i % 17 else None) for i in range(240)]
    rows += [(500 + i, rows[1][1], 1) for i in range(20)]
    rows += [(600, None, 1), (601, [0.0] * 8, 1), (602, [float("nan")] * 8, 1), (603, [None] * 8, 1), (604, [1.0, 2.0], 1), (605, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as weight")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    sound = [(i, np.array(v), k) for i, v, k in rows if i < 600 and k is not None]
    links = [
        (i, j) for (i, v, k), (j, w, m) in combinations(sound, 2)
        if k == m and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93
    ]
    expected = roots([i for i, _, _ in rows], links)
    count = {i: 0 for i in expected}
    for pair in links:
        for i in pair:
            count[i] += 1
    assert found == {i: (count[i], expected[i]) for i in expected}


def test_vectors_are_stored_once_for_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PER_PIVOT", 100)
    monkeypatch.setattr(vector_dedup, "BLOCK", 10)
    written = {}

    def keep(table, kind):
        written[kind] = materialize(table, kind)
        return written[kind]

    monkeypatch.setattr(vector_dedup, "materialize", keep)
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=16).tolist(), 1) for i in range(300)]
    near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    # Eight bytes for each id, and four for each part of a vector.
    assert written["vector-blocks"].selectExpr("sum(length(ids))", "sum(length(vectors))").first() == (300 * 8, 300 * 16 * 4)


def test_empty_tables_and_missing_ids(spark, documents):
    assert near_duplicate_groups(documents([])).count() == 0
    assert remove_repeated_passages(documents([])).count() == 0
    assert [r.kept_text for r in remove_repeated_passages(documents([(1, None), (2, " ")])).collect()] == ["", ""]
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    text = " ".join(map(str, range(30)))
    rows = documents([(None, text), (4, text), (4, text), (2, text)])
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicate_groups(rows).collect()) == [(-1, -1), (2, 2), (4, 2), (4, 2)]
    assert sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_passages(rows).collect()) == [(-1, 0), (2, 0), (4, 30), (4, 30)]


def test_without_ids_keeps_other_rows(spark, documents):
    rows = documents([(i, str(i)) for i in range(50)] + [(None, "n")])
    left = without_ids(rows, spark.createDataFrame([(3,), (3,), (7,), (99,)], "doc_id long"))
    assert left.columns == rows.columns
    assert sorted(r.text for r in left.collect()) == sorted([str(i) for i in range(50) if i not in (3, 7)] + ["n"])
