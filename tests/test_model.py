from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from wordcast.operators import model as models
from wordcast.operators import ngrams
from wordcast.operators.reports import top_ngrams_by_order

EXPECTED = {
    1: {"was": 5, "sad": 3, "she": 3, "broke": 2, "happy": 2, "shell": 2, "the": 2, "fact": 1, "today": 1, "well-known": 1},
    2: {
        "she was": 3, "was sad": 3, "shell broke": 2, "the shell": 2, "was happy": 2, "a well-known": 1,
        "happy today": 1, "he was": 1, "it was": 1, "well-known fact": 1,
    },
    3: {
        "she was happy": 2, "the shell broke": 2, "a well-known fact": 1, "he was sad": 1, "it was sad": 1,
        "she was sad": 1, "was happy today": 1,
    },
    4: {"she was happy today": 1},
}


def test_tiny_model_counts(tiny_model):
    rows = tiny_model.collect()
    got = {}
    for r in rows:
        got.setdefault(r["n"], {})[r["ngram"]] = r["frequency"]
    assert got == EXPECTED


def test_tiny_model_props_and_context(tiny_model):
    rows = tiny_model.collect()
    totals = {n: sum(v.values()) for n, v in EXPECTED.items()}
    assert totals == {1: 22, 2: 17, 3: 9, 4: 1}
    for r in rows:
        assert abs(r["prop"] - r["frequency"] / totals[r["n"]]) < 1e-15
        words = r["ngram"].split(" ")
        assert r["next_word"] == words[-1]
        assert r["context"] == " ".join(words[:-1])
    sums = {}
    for r in rows:
        sums[r["n"]] = sums.get(r["n"], 0.0) + r["prop"]
    assert all(abs(s - 1.0) < 1e-12 for s in sums.values())


def test_contexts_need_no_regular_expression(tiny_lines):
    model = models.build_english_model(tiny_lines)
    assert {(r["ngram"], r["context"]) for r in model.where("ngram in ('she', 'she was', 'she was happy today')").collect()} == {
        ("she", ""), ("she was", "she"), ("she was happy today", "she was happy")
    }
    assert "regexp_extract(" not in model._jdf.queryExecution().toString()


def test_ngram_run_count_law(spark):
    # A line of t tokens gives max(t - n + 1, 0) runs of order n.
    df = spark.createDataFrame([(1, ["a", "b", "c"]), (2, []), (3, ["x"])], "line_no int, tokens array<string>")
    grams = ngrams.extract_ngrams(df, keys=("line_no",))
    counts = {(r["line_no"], r["n"]): r["c"] for r in grams.groupBy("line_no", "n").agg(F.count("*").alias("c")).collect()}
    assert counts == {(1, 1): 3, (1, 2): 2, (1, 3): 1, (3, 1): 1}


def test_counting_shuffles_one_run_for_each_word(spark):
    # Made-up lines with repeats, blanks, a missing language and words of spaces only.
    rows = [("en", "a b c d e"), ("en", "a b c d a b"), ("de", " a  b "), (None, "a b"), ("en", ""), ("en", " ")] * 3
    lines = spark.createDataFrame(rows, "lang string, text string")
    expected = Counter()
    for lang, text in rows:
        words = text.split()
        expected.update((lang, " ".join(words[i : i + n]), n) for n in range(1, 5) for i in range(len(words) - n + 1))
    counts = ngrams.count_line_ngrams(lines, F.col("text"), ("lang",), min_chars=1)
    assert {(r.lang, r.ngram, r.n): r.frequency for r in counts.collect()} == expected
    for longest in (1, 2, 3):
        some = ngrams.count_line_ngrams(lines, F.col("text"), ("lang",), 1, longest, 1)
        assert {(r.lang, r.ngram, r.n): r.frequency for r in some.collect()} == {k: v for k, v in expected.items() if k[2] <= longest}
    # Each task sends one run for each distinct start, and each distinct word, not every shorter run as well.
    runs = lines.coalesce(1).selectExpr("lang", "text as words").where("lang = 'en'")
    sent = runs.mapInArrow(ngrams._runs_of_batches(["lang"], 4), "lang string, n int, head string, w2 string, w3 string, frequency long")
    assert sent.groupBy("n").count().orderBy("n").collect() == [(1, 5), (2, 8)]


def test_top_by_order_keeps_ties(tiny_model):
    top = top_ngrams_by_order(tiny_model, k=2).where("n = 1").collect()
    assert sorted(r["ngram"] for r in top) == ["sad", "she", "was"]


def test_dense_terms_with_lines_as_documents(spark, tiny_lines):
    lines = tiny_lines.withColumn("path", F.lit("p"))
    dense = models.keep_dense_terms(
        ngrams.line_distinct_ngrams(lines, models.english_tokens("text"), ("lang",)), lines.select("lang"), 0.75
    )
    assert sorted(r["ngram"] for r in dense.collect()) == ["sad", "she", "she was", "was", "was sad"]


def test_result_does_not_depend_on_partitioning(spark, tiny_lines, tiny_model):
    again = models.build_english_model(tiny_lines.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, tiny_model.collect()))


def _brute_force_document_counts(docs, max_n=4, min_chars=3):
    """Expected counts by joining each document's token lists in order."""
    out = {}
    for tokens_by_line in docs.values():
        seq = [t for _, toks in sorted(tokens_by_line) for t in toks]
        for i in range(len(seq)):
            for n in range(1, max_n + 1):
                if i + n <= len(seq):
                    g = " ".join(seq[i:i + n])
                    if len(g) >= min_chars:
                        out[g] = out.get(g, 0) + 1
    return out


def test_document_ngrams_cross_lines_like_a_joined_document(spark):
    # Lines of varied lengths, empty lines and gaps in numbering.
    lines = [
        ("d1", 0, ["aa", "bb", "cc", "dd", "ee", "ff", "gg"]),
        ("d1", 1, ["hh"]),
        ("d1", 2, []),
        ("d1", 5, ["ii", "jj"]),
        ("d1", 7, ["kk"]),
        ("d1", 9000, ["ll", "mm", "nn"]),
        ("d2", 3, ["aa", "bb"]),
        ("d2", 1, ["zz"]),
    ]
    df = spark.createDataFrame(lines, "doc_id string, line_no bigint, tokens array<string>")
    occ = ngrams.document_ngram_occurrences(df, ["doc_id"], "line_no", max_n=4, min_chars=3)
    got = {r["ngram"]: r["c"] for r in occ.groupBy("ngram").agg(F.count("*").alias("c")).collect()}
    docs = {}
    for d, ln, toks in lines:
        docs.setdefault(d, []).append((ln, toks))
    assert got == _brute_force_document_counts(docs)


def test_runs_travel_packed_and_are_counted_in_parts(spark, monkeypatch):
    # Made-up lines. With no room for more than one bucket at a time, all parts together still give every n-gram once.
    monkeypatch.setattr(ngrams, "RUN_BYTES", 0)
    lines = [f"w{i % 7} w{i % 5} w{i % 3} x" for i in range(200)]
    expected = Counter(" ".join(w[i : i + n]) for w in map(str.split, lines) for n in range(1, 5) for i in range(5 - n))
    words = spark.createDataFrame([(t,) for t in lines], "words string").coalesce(1)
    packed = words.mapInArrow(ngrams._runs_of_batches([], 4, 2), "n int, bucket int, words string, counts binary")
    assert packed.count() <= 4
    rows = [pa.RecordBatch.from_pylist([r.asDict()], schema=pa.schema([("n", pa.int32()), ("bucket", pa.int32()), ("words", pa.string()), ("counts", pa.binary())])) for r in packed.orderBy("n", "bucket").collect()]
    found = [(r["ngram"], r["frequency"]) for batch in ngrams._ngrams_of_runs([], 4)(iter(rows)) for r in batch.to_pylist()]
    assert len(found) == len(expected) and dict(found) == expected


def test_dense_line_terms_are_counted_from_dense_words_and_pairs_only(spark, monkeypatch):
    # Made-up lines: repeated terms in a line, blank and missing texts, a language with one line.
    texts = ["a b c d", "a b c x a b c", "b c d a b", "", None, "q a b c d", "c b a", "a  b"]
    lines = spark.createDataFrame([("en", t) for t in texts] + [("de", "a b")], "lang string, text string")
    held, docs = Counter(), {"en": len(texts), "de": 1}
    for lang, text in [("en", t) for t in texts] + [("de", "a b")]:
        w = (text or "").split()
        held.update({(lang, " ".join(w[i : i + n]), n) for n in range(1, 5) for i in range(len(w) - n + 1)})
    expected = {k: v for k, v in held.items() if len(k[1]) >= 3 and v > docs[k[0]] * (1 - 0.75)}
    # With few buckets most terms share one, which may only add work.
    for buckets in (1 << 20, 2):
        monkeypatch.setattr(models, "TERM_BUCKETS", buckets)
        rows = models.prune_sparse_lines(lines, 0.75).collect()
        assert {(r.lang, r.ngram, r.n): r.doc_freq for r in rows} == expected and len(rows) == len(expected)
    # Terms outside the given buckets never leave a task.
    words = lines.selectExpr("lang", "coalesce(text, '') AS words")
    assert ngrams.lines_per_ngram(words, "lang", {}, 1 << 20).count() == 0


def test_extraction_cleans_each_line_once(spark, tiny_lines):
    tokens = tiny_lines.select("doc_id", "line_no", models.english_tokens("text").alias("tokens"))
    plan = ngrams.extract_ngrams(tokens)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
