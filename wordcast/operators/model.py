"""Building next-word models from corpus lines.

A model row is one n-gram with its order, corpus frequency, share of its
order's total (``prop``), its context (the n-gram without its last word) and
the word it predicts. ``prop`` is frequency over the total frequency of all
n-grams of the same order; it is not a conditional probability.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import (
    english_tokens, english_words, leading_words, multilingual_tokens, multilingual_words, ngram_context, ngram_last_word, ngram_order
)
from wordcast.operators.ngrams import (
    count_line_ngrams, count_ngrams, document_ngram_occurrences, filter_term_length, lines_per_ngram, lines_per_term_bucket
)
from wordcast.storage import materialize

# Hash buckets in which words and pairs of words are counted before n-grams are counted one by one.
TERM_BUCKETS = 1 << 20


def annotate(counts: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Add ``n``, ``context`` and ``next_word`` derived from the n-gram text."""
    return counts.withColumns(
        {
            "n": ngram_order(ngram),
            "context": ngram_context(ngram),
            "next_word": ngram_last_word(ngram),
        }
    )


def order_totals(model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct n-grams and total frequency per order (and ``by`` group)."""
    return model.groupBy(*by, "n").agg(
        F.count(F.lit(1)).alias("distinct"), F.sum("frequency").alias("total")
    )


def with_proportions(model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``prop`` = frequency / total frequency of the row's order.

    The totals table has one row per order (and group), a few rows whatever
    the corpus size, so it is broadcast instead of shuffling the model into
    one window partition per order.
    """
    totals = model.groupBy(*by, "n").agg(F.sum("frequency").alias("_total"))
    return (
        model.join(F.broadcast(totals), [*by, "n"])
        .withColumn("prop", F.col("frequency") / F.col("_total"))
        .drop("_total")
    )


def english_line_tokens(lines: DataFrame, keys: Sequence[str] = ("doc_id", "line_no")) -> DataFrame:
    """``*keys, tokens`` by the English rules."""
    return lines.select(*keys, english_tokens("text").alias("tokens"))


def multilingual_line_tokens(lines: DataFrame, keys: Sequence[str] = ("doc_id", "line_no", "lang")) -> DataFrame:
    """``*keys, tokens`` by the multilingual rules."""
    return lines.select(*keys, multilingual_tokens("text").alias("tokens"))


def english_ngram_counts(lines: DataFrame, min_n: int = 1, max_n: int = 4, min_chars: int = 3) -> DataFrame:
    """Corpus frequency of every English n-gram within lines: ``ngram, n, frequency``."""
    return count_line_ngrams(lines, english_words("text"), (), min_n, max_n, min_chars)


def multilingual_ngram_counts(lines: DataFrame, min_n: int = 1, max_n: int = 4, min_chars: int = 3) -> DataFrame:
    """Frequency of every n-gram per language within lines: ``lang, ngram, n, frequency``."""
    return count_line_ngrams(lines, multilingual_words("text"), ("lang",), min_n, max_n, min_chars)


def build_english_model(lines: DataFrame, min_n: int = 1, max_n: int = 4, min_chars: int = 3) -> DataFrame:
    """English lines (``text``) to the model table.

    Columns: ``ngram, n, frequency, prop, context, next_word``.
    """
    counts = english_ngram_counts(lines, min_n, max_n, min_chars)
    model = with_proportions(counts).withColumns(
        {"context": leading_words("ngram", F.col("n") - 1), "next_word": ngram_last_word("ngram")}
    )
    return model.select("ngram", "n", "frequency", "prop", "context", "next_word")


def english_document_counts(lines: DataFrame, max_n: int = 4, min_chars: int = 3) -> DataFrame:
    """English counts when each source's lines form one document (runs cross lines).

    The tokens are written once, since several steps read them.
    """
    tokens = materialize(english_line_tokens(lines, ("doc_id", "line_no")), "line-tokens")
    grams = document_ngram_occurrences(tokens, ["doc_id"], "line_no", max_n=max_n, min_chars=min_chars)
    return count_ngrams(grams)


def source_term_counts(sampled: DataFrame, max_n: int = 4, min_chars: int = 3) -> DataFrame:
    """Per-document multilingual counts, one document per source.

    ``sampled`` holds ``doc_id, line_no, lang, text``; a document's lines are
    read in line order and its runs cross lines. The tokens are written once,
    since several steps read them. Columns:
    ``doc_id, ngram, lang, n, frequency``.
    """
    return document_term_counts(materialize(multilingual_line_tokens(sampled), "line-tokens"), max_n, min_chars)


def document_term_counts(tokens: DataFrame, max_n: int = 4, min_chars: int = 3) -> DataFrame:
    """Counts of :func:`source_term_counts` from tokens: ``doc_id, line_no, lang, tokens``."""
    grams = document_ngram_occurrences(
        tokens, ["doc_id"], "line_no", max_n=max_n, min_chars=min_chars, keep=["lang"]
    )
    return count_ngrams(grams, by=("doc_id", "lang")).select("doc_id", "ngram", "lang", "n", "frequency")


def dense_enough(sparse: float) -> Column:
    """Whether ``doc_freq`` is above a share of ``1 - sparse`` of ``_docs``, in double precision."""
    return F.col("doc_freq").cast("double") > F.col("_docs").cast("double") * (F.lit(1.0) - F.lit(float(sparse)))


def keep_dense_terms(doc_counts: DataFrame, documents: DataFrame, sparse: float, by: str = "lang") -> DataFrame:
    """Keep ``(by, ngram)`` pairs found in more than ``D * (1 - sparse)`` documents.

    ``doc_counts`` has one row per document and n-gram (``by, ngram, n``);
    ``documents`` one row per document with its ``by`` value, including
    documents without terms. The per-group document count table has one row
    per language, so it is broadcast. Result: ``by, ngram, n, doc_freq``.
    """
    doc_freq = doc_counts.groupBy(by, "ngram", "n").agg(F.count(F.lit(1)).alias("doc_freq"))
    return keep_dense(doc_freq, documents, sparse, by).select(by, "ngram", "n", "doc_freq")


def keep_dense(counts: DataFrame, documents: DataFrame, sparse: float, by: str = "lang") -> DataFrame:
    """Rows of ``counts`` whose ``doc_freq`` is above ``D * (1 - sparse)``, D being the documents of their ``by`` group."""
    n_docs = documents.groupBy(by).agg(F.count(F.lit(1)).alias("_docs"))
    return counts.join(F.broadcast(n_docs), by).where(dense_enough(sparse)).drop("_docs")


def build_multilingual_model(sampled: DataFrame, sparse: float = 0.99, max_n: int = 4, min_chars: int = 3) -> DataFrame:
    """Per-language counts from per-source documents, pruned of sparse terms.

    ``sampled`` holds ``doc_id, line_no, lang, text`` (usually a seeded sample
    of each source). Each source is one document whose runs cross lines.
    Terms are kept when their document frequency within the language is above
    ``D * (1 - sparse)``, D being the language's number of documents.
    Its tokens are written once, since several steps read them.
    Columns: ``lang, ngram, n, frequency, context, next_word``.
    """
    tokens = materialize(multilingual_line_tokens(sampled), "line-tokens")
    per_doc = document_term_counts(tokens, max_n, min_chars)
    documents = tokens.select("doc_id", "lang").distinct().groupBy("lang").agg(F.count("*").alias("_docs"))
    summed = per_doc.groupBy("lang", "ngram", "n").agg(
        F.sum("frequency").alias("frequency"), F.count("*").alias("_in_docs")
    )
    dense = F.col("_in_docs").cast("double") > F.col("_docs").cast("double") * (F.lit(1.0) - F.lit(float(sparse)))
    kept = summed.join(F.broadcast(documents), "lang").where(dense)
    return kept.withColumns(
        {"context": ngram_context("ngram"), "next_word": ngram_last_word("ngram")}
    ).select("lang", "ngram", "n", "frequency", "context", "next_word")


def prune_sparse_lines(lines: DataFrame, sparse: float = 0.99, max_n: int = 4, min_chars: int = 3) -> DataFrame:
    """Dense multilingual terms when every corpus line is a document.

    ``lines`` holds ``lang, text``. D counts every line of the language,
    including lines without terms. No n-gram is in more lines than any of its
    words or pairs of words, so only n-grams made of dense ones are counted.
    These are told by hash bucket: a bucket counts at least as often as each
    of its terms. Of T words per line, at most ``2 * T / (1 - sparse)`` buckets are
    dense, and never more than ``TERM_BUCKETS`` per language, so they go to
    every task. The words are written once for both passes.
    Columns: ``lang, ngram, n, doc_freq``.
    """
    words = materialize(lines.select("lang", multilingual_words("text").alias("words")), "line-words")
    buckets = keep_dense(lines_per_term_bucket(words, "lang", TERM_BUCKETS), words, sparse)
    frequent = {row["lang"]: np.array(row["buckets"]) for row in buckets.groupBy("lang").agg(F.collect_list("bucket").alias("buckets")).collect()}
    counts = filter_term_length(lines_per_ngram(words, "lang", frequent, TERM_BUCKETS, max_n), min_chars)
    return keep_dense(counts, words, sparse).select("lang", "ngram", "n", "doc_freq")
