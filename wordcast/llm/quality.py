"""Text quality by positive-unlabelled learning.

Only good documents are trusted as labelled; everything else is an unlabelled
mixture of good and bad text. A logistic model minimises the unbiased risk
that follows from the share of good text in the mixture, with the risk of the
bad class kept from going below zero. That share, the class prior, is itself
estimated from the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.llm.labelled import MOST_EXAMPLES, held_out, training_labels
from wordcast.llm.words import Texts, split_words, text_chunks, word_hashes
from wordcast.storage import materialize

#: Steps of a measure's scale; each step gets a weight of its own.
STEPS = 12
ROUNDS, RATE = 400, 0.05

_LETTER, _UPPER, _DIGIT, _MARK, _SYMBOL = (np.zeros(256, bool) for _ in range(5))
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER[65:91] = True
_DIGIT[48:58] = True
_MARK[[ord(c) for c in ".,;:?'\"()-"]] = True
_SYMBOL[33:127] = ~(_LETTER | _DIGIT | _MARK)[33:127]

#: What is measured of a text, in the order of the arrays.
MEASURES = (
    "words", "word_length", "letters", "upper_case", "digits", "marks", "symbols", "symbol_words", "symbol_ends",
    "capital_starts", "distinct_words", "repeated_neighbours", "largest_word_share", "lines_per_word",
)


class QualityModel(NamedTuple):
    """Weights of the steps of all measures."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float


def measure(texts: Texts) -> np.ndarray:
    """Measures of some texts, one row each; all zero for a text without words."""
    size, words = len(texts.offsets) - 1, split_words(texts)
    count = np.diff(words.bounds)
    result = np.zeros((size, len(MEASURES)))
    if not len(words.starts):
        return result

    def share(flags: np.ndarray, bounds: np.ndarray, total: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(total, 1)

    length = words.ends - words.starts
    letters = share(length, words.bounds, 1)
    first, last = texts.data[words.starts], texts.data[words.ends - 1]
    hashes = word_hashes(texts.data, words)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    columns = [np.log1p(count), letters / np.maximum(count, 1)]
    columns += [share(kind[texts.data], texts.offsets, letters) for kind in (_LETTER, _UPPER, _DIGIT, _MARK, _SYMBOL)]
    columns += [share(_SYMBOL[first] & (length == 1), words.bounds, count), share(_SYMBOL[last] & (length > 1), words.bounds, count)]
    columns += [share(_UPPER[first], words.bounds, count)]
    distinct, largest = np.zeros(size), np.zeros(size)
    for i in np.flatnonzero(count).tolist():
        own = np.sort(hashes[words.bounds[i] : words.bounds[i + 1]])
        cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
        distinct[i], largest[i] = (len(cuts) - 1) / np.sqrt(count[i]), np.diff(cuts).max() / count[i]
    columns += [distinct, share(again, words.bounds, count), largest, share(texts.data == 10, texts.offsets, count)]
    result[:] = np.column_stack(columns)
    result[count == 0] = 0
    return result


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            size = len(texts.offsets) - 1
            values = measure(texts).ravel()
            ends = np.arange(size + 1, dtype=np.int32) * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, size), pa.ListArray.from_arrays(ends, values)], ["doc_id", "measures"]
            )


def _steps(edges: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """Place of each value on the scale of its measure, counted over all scales."""
    places = np.column_stack([np.searchsorted(edges[i], measures[:, i], "right") for i in range(len(edges))])
    return places + np.arange(len(edges)) * (edges.shape[1] + 1)


def _likelihood(steps: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[steps].sum(axis=1) + bias, -30, 30)))


def _descend(good: np.ndarray, mixed: np.ndarray, prior: float, size: int) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk by full gradients with momentum and step sizes for each weight."""
    weights = np.zeros(size + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def gradient(steps: np.ndarray, slope: np.ndarray) -> np.ndarray:
        sums = np.bincount(steps.ravel(), np.repeat(slope, steps.shape[1]), minlength=size)
        return np.append(sums, slope.sum()) / len(steps)

    for n in range(1, ROUNDS + 1):
        p_good, p_mixed = (_likelihood(steps, weights[:-1], weights[-1]) for steps in (good, mixed))
        bad_risk = -np.log1p(-np.minimum(p_mixed, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        bad = gradient(mixed, p_mixed) - prior * gradient(good, p_good)
        # A negative risk of the bad class is overfitting: its gradient is then undone.
        slope = prior * gradient(good, p_good - 1) + bad if bad_risk >= 0 else -bad
        slope += weights / len(good)  # a weak pull to zero that fades with more examples
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - RATE * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return weights[:-1], float(weights[-1])


def estimate_prior(good: np.ndarray, shares: Callable[[list[float]], list[float]]) -> float:
    """Share of good text in a mixture, from scores of good text.

    ``shares`` tells which share of the mixture scores at least as high as each
    of some levels. No region of scores can hold a smaller share of the
    mixture than the prior times its share of good text, so the least ratio
    over the upper regions that hold at least half of the good ones bounds the
    prior from above. Two standard errors are taken off, since a prior that is
    too high hides bad text.
    """
    levels = np.quantile(good, np.linspace(0.02, 0.5, 17))
    ratios = [share / (good >= level).mean() for level, share in zip(levels, shares(levels.tolist()))]
    return float(np.clip(min(ratios) * (1 - 2 / np.sqrt(len(good))), 0.05, 0.99))


def fit(
    good: np.ndarray, mixed: np.ndarray, edges: np.ndarray, shares: Callable[[QualityModel, list[float]], list[float]]
) -> QualityModel:
    """Fit a model to measures of good texts and of unlabelled ones.

    ``edges`` are the scales of the measures; ``shares`` tells which share of
    all text a model scores at least as high as some levels.
    """
    good_steps, mixed_steps = _steps(edges, good), _steps(edges, mixed)
    size = edges.shape[0] * (edges.shape[1] + 1)
    # First tell good from mixed text on one half; scores of the other half and of all text then give the prior.
    first = QualityModel(edges, *_descend(good_steps[::2], mixed_steps[::2], 0.5, size), 0.5)
    scores = _likelihood(good_steps[1::2] if len(good) > 1 else good_steps, first.weights, first.bias)
    prior = estimate_prior(scores, lambda levels: shares(first, levels))
    weights, bias = _descend(good_steps, mixed_steps, prior, size)
    return QualityModel(edges, weights, bias, prior)


def _likelihoods(model: QualityModel, measures: np.ndarray) -> np.ndarray:
    if not len(model.weights):
        return np.full(len(measures), model.prior)
    return _likelihood(_steps(model.edges, measures), model.weights, model.bias)


def _score(model: Broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = batch.column(1).flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_likelihoods(model.value, measures))], ["doc_id", "score"]
            )

    return score


def _sample(rows: DataFrame) -> np.ndarray:
    return np.array([row.measures for row in rows.select("measures").collect()]).reshape(-1, len(MEASURES))


def _scales(measured: DataFrame) -> np.ndarray:
    """Quantiles of each measure over all documents."""
    places = np.linspace(0, 1, STEPS + 1)[1:-1].tolist()
    columns = [F.percentile_approx(F.col("measures")[i], places, 10_000) for i in range(len(MEASURES))]
    return np.array(list(measured.agg(*columns).first()))


def _shares_of(measured: DataFrame):
    """Shares of all documents that a model scores at least as high as some levels."""

    def shares(model: QualityModel, levels: list[float]) -> list[float]:
        scored = measured.mapInArrow(_score(measured.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")
        return list(scored.agg(*(F.avg((F.col("score") >= level).cast("double")) for level in levels)).first())

    return shares


def _fit_on(measured: DataFrame, labels: DataFrame, label_col: str, most: int) -> QualityModel:
    trusted = training_labels(labels.where(F.col(label_col) == 1), label_col, most)
    good = _sample(measured.join(F.broadcast(trusted), "doc_id"))
    mixed = _sample(measured.where(~held_out()).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(most))
    none = np.zeros(0)
    if not len(good) or not len(mixed):
        return QualityModel(none, none, 0.0, 0.5)
    return fit(good, mixed, _scales(measured), _shares_of(measured))


def _measured(docs: DataFrame) -> DataFrame:
    bound_text_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialize(rows.mapInArrow(_measure_batches, "doc_id long, measures array<double>"), "measures")


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = MOST_EXAMPLES) -> DataFrame:
    """Likelihood of every document to be good text: ``doc_id, score`` for each row.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id`` and a column that
    is 1 for good text. Its other rows serve as unlabelled text like all the
    rest. Weights are fitted on at most ``most`` good and ``most`` unlabelled
    documents, drawn by hash outside the held-out fifth; the scales of the
    measures and the share of good text come from all documents, and every
    document is scored. A null, empty or blank text has measures of zero.
    Without good examples every score is 0.5. Other columns are ignored.
    """
    measured = _measured(docs)
    model = docs.sparkSession.sparkContext.broadcast(_fit_on(measured, labels, label_col, most))
    return measured.mapInArrow(_score(model), "doc_id long, score double")


def keep_good_text(
    docs: DataFrame, labels: DataFrame, least: float = 0.3, label_col: str = "quality", most: int = MOST_EXAMPLES
) -> DataFrame:
    """The rows of ``docs`` that score at least ``least`` (see ``score_quality``), with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(_fit_on(_measured(docs), labels, label_col, most))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(batch.schema.get_field_index("text"))):
                scores = _likelihoods(model.value, measure(texts))
                yield batch.slice(texts.first, len(scores)).filter(pa.array(scores >= least))

    return docs.mapInArrow(keep, docs.schema)
