"""Toxicity of documents from their nearest labelled examples.

Each document is compared with all labelled examples by exact cosine of TF-IDF
vectors over all terms. Terms weigh the more, the more surely they belong to
toxic text, but none weighs nothing, so rare slurs of small languages count as
far as the examples support them and harmless text finds harmless examples.
An inverted index holds the weights. Examples with the same strongest term stand
side by side in it, and the long postings of common terms carry the largest
weight of each block of examples. The short postings of rarer terms are added up
first; common terms are then looked up only in blocks whose maxima could still
lift an example among the nearest.

The nearest examples vote, and a logistic curve fitted on labelled examples, each
judged by the others alone, turns the votes into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.llm.labelled import MOST_EXAMPLES, training_labels
from wordcast.llm.words import BETWEEN_LETTERS, Texts, split_words, text_chunks, word_hashes

NEIGHBOURS = 15
#: Weight of a term that says nothing about toxicity, as a share of the weight of a surely toxic one.
NEUTRAL_WEIGHT = 0.02
#: Evidence (log likelihood ratio) at which a term has half of the full weight.
HALF_EVIDENCE = 8.0
#: Examples of a block, and how many of the most promising blocks set the least similarity to beat.
BLOCK, PROMISING = 16, 16
#: Labelled examples, drawn by hash, that the curve from votes to probability is fitted on.
CALIBRATED = 4000
#: Terms in more than this share of the examples have block maxima, the most common ones first.
COMMON_SHARE, MOST_COMMON = 0.01, 1024
#: Documents compared at a time.
GROUP = 64
#: Texts multiplied with a block at a time; numpy spreads larger products over threads, which only wait for each other.
TOGETHER = 15
#: The share of toxic examples counts as so many votes besides the neighbours'.
PRIOR_VOTES = 0.5

SCORED = "doc_id long, score double, evidence array<struct<doc_id:long,similarity:double,label:int>>"


class Terms(NamedTuple):
    """How often each text holds each of its distinct words, sorted by text."""

    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


class Weights(NamedTuple):
    """Examples as unit vectors, by term."""

    postings: np.ndarray
    common: np.ndarray  # row of each common term, -1 for others
    blocks: np.ndarray  # blocks x common terms x examples of a block
    maxima: np.ndarray  # common terms x blocks


@dataclass
class ExampleIndex:
    """Labelled examples by term, small enough to send to every executor."""

    terms: np.ndarray  # sorted hashes
    scale: np.ndarray  # weight of each term
    new_scale: float  # weight of terms that no example holds
    bounds: np.ndarray  # postings of each term
    owners: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    prior: float

    @cached_property
    def weights(self) -> Weights:
        """Worked out where it is used, once for each process."""
        lengths = np.diff(self.bounds)
        postings = (1 + np.log(self.counts, dtype=np.float64)) * np.repeat(self.scale, lengths)
        postings /= np.sqrt(np.bincount(self.owners, postings**2, minlength=len(self.ids)))[self.owners]
        places = np.argsort(-lengths, kind="stable")[:MOST_COMMON]
        places = np.sort(places[lengths[places] > COMMON_SHARE * len(self.ids)])
        common = np.full(len(self.terms), -1)
        common[places] = np.arange(len(places))
        rows = np.zeros((len(places), -(-len(self.ids) // BLOCK) * BLOCK))
        for row, place in zip(rows, places.tolist()):
            own = slice(self.bounds[place], self.bounds[place + 1])
            row[self.owners[own]] = postings[own]
        blocks = rows.reshape(len(places), rows.shape[1] // BLOCK, BLOCK)
        return Weights(postings, common, blocks.transpose(1, 0, 2).copy(), blocks.max(axis=2))


def text_terms(texts: Texts) -> Terms:
    """Distinct words of each text."""
    words = split_words(texts, BETWEEN_LETTERS)
    hashes = word_hashes(texts.data, words)
    rows = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.bounds))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    cuts = np.flatnonzero(new)
    return Terms(rows[cuts], hashes[cuts], np.diff(np.append(cuts, len(rows))))


def term_scale(found: np.ndarray, toxic: np.ndarray, size: int, toxic_size: int) -> np.ndarray:
    """Weight of terms by how many of ``size`` examples hold them, and how many of the toxic ones."""
    share = min(max(toxic_size / max(size, 1), 1e-9), 1 - 1e-9)
    rate = toxic / np.maximum(found, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(toxic > 0, toxic * np.log(rate / share), 0)
        gain += np.where(toxic < found, (found - toxic) * np.log((1 - rate) / (1 - share)), 0)
    gain = np.where(rate > share, np.maximum(gain, 0), 0) ** 2
    idf = np.log((size + 1) / (found + 1)) + 1
    return idf * (NEUTRAL_WEIGHT + (1 - NEUTRAL_WEIGHT) * gain / (gain + HALF_EVIDENCE**2))


def index_examples(ids: np.ndarray, labels: np.ndarray, held: Terms) -> ExampleIndex:
    """Index of examples from their labels and terms."""
    size = len(ids)
    terms, places = np.unique(held.hashes, return_inverse=True)
    found = np.bincount(places, minlength=len(terms))
    toxic = np.bincount(places[labels[held.rows] > 0], minlength=len(terms))
    toxic_size = int(labels.sum())
    scale = term_scale(found, toxic, size, toxic_size)
    strongest = np.full(size, -1)
    rising = np.argsort((1 + np.log(held.counts)) * scale[places], kind="stable")
    strongest[held.rows[rising]] = places[rising]  # the last one written is the largest
    order = np.argsort(strongest, kind="stable")
    ids, labels, rank = ids[order], labels[order], np.argsort(order)
    order = np.argsort(places, kind="stable")
    return ExampleIndex(
        terms, scale, float(term_scale(np.zeros(1), np.zeros(1), size, toxic_size)[0]),
        np.concatenate([[0], np.cumsum(found)]), rank[held.rows[order]].astype(np.min_scalar_type(size)),
        held.counts[order].astype(np.min_scalar_type(held.counts.max(initial=0))),
        ids, labels, float((toxic_size + 0.5) / (size + 1)),
    )


def _rare_sums(index: ExampleIndex, at: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Add up the postings of some terms by example."""
    starts = index.bounds[at]
    lengths = index.bounds[at + 1] - starts
    total = np.cumsum(lengths)
    if not len(total) or not total[-1]:
        return np.zeros(size)
    posting = np.arange(total[-1]) + np.repeat(starts - total + lengths, lengths)
    parts = index.weights.postings[posting] * np.repeat(weights, lengths)
    return np.bincount(index.owners[posting], parts, minlength=size)


def nearest_examples(index: ExampleIndex, held: Terms, own_ids: np.ndarray, count: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and cosines of the examples nearest to each text, the nearest first; ties go to the smaller id.

    ``own_ids`` holds the id of each text (-1 for none); an example is never its own neighbour.
    """
    size = len(own_ids)
    if not len(index.ids):
        yield from [(np.zeros(0, np.int64), np.zeros(0))] * size
        return
    place = np.minimum(np.searchsorted(index.terms, held.hashes), max(len(index.terms) - 1, 0))
    known = index.terms[place] == held.hashes if len(index.terms) else np.zeros(len(place), bool)
    weights = np.full(len(place), index.new_scale)
    weights[known] = index.scale[place[known]]
    weights *= 1 + np.log(held.counts)
    norms = np.sqrt(np.bincount(held.rows, weights**2, minlength=size))
    rows, place, weights = held.rows[known], place[known], (weights / norms[held.rows])[known]
    _, common, blocks, maxima = index.weights
    ids = np.full(maxima.shape[1] * BLOCK, -1)
    ids[: len(index.ids)] = index.ids
    row_of = common[place]
    ends = np.searchsorted(rows, np.arange(size + 1))
    for first in range(0, size, GROUP):
        last = min(first + GROUP, size)
        own = slice(ends[first], ends[last])
        full = np.flatnonzero(row_of[own] >= 0) + ends[first]
        vectors = np.zeros((last - first, len(maxima)))
        vectors[rows[full] - first, row_of[full]] = weights[full]
        # Exact sums over rarer terms; common ones are added below, where they can matter.
        sums = np.empty((last - first, len(ids)))
        for row in range(first, last):
            rare = np.flatnonzero(row_of[ends[row] : ends[row + 1]] < 0) + ends[row]
            sums[row - first] = _rare_sums(index, place[rare], weights[rare], len(ids))
        sums[ids == own_ids[first:last, None]] = -np.inf
        sums = sums.reshape(last - first, -1, BLOCK)
        bounds = sums.max(axis=2)
        for vector, bound in zip(vectors, bounds):
            terms = np.flatnonzero(vector)
            bound += np.einsum("t,tb->b", vector[terms], maxima[terms])
        least = np.full(last - first, 1e-12)
        if len(blocks) > PROMISING:
            for row, promising in enumerate(np.argpartition(bounds, -PROMISING, axis=1)[:, -PROMISING:]):
                terms = np.flatnonzero(vectors[row])
                exact = sums[row, promising] + vectors[row, terms] @ blocks[promising[:, None], terms]
                least[row] = max(np.partition(exact, -count, axis=None)[-count] - 1e-9, 1e-12)
        wanted = bounds >= least[:, None]
        sums[~wanted] = -np.inf
        for block in np.flatnonzero(wanted.any(axis=0)):
            wanting = np.flatnonzero(wanted[:, block])
            for start in range(0, len(wanting), TOGETHER):
                texts = wanting[start : start + TOGETHER]
                sums[texts, block] += vectors[texts] @ blocks[block]
        for similarity, enough in zip(sums.reshape(last - first, -1), least):
            near = np.flatnonzero(similarity >= enough)
            best = near[np.lexsort((ids[near], -similarity[near].round(12)))][:count]
            yield best, similarity[best]


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(pc.utf8_lower(pc.fill_null(batch.column(2), ""))):
            held, size = text_terms(texts), len(texts.offsets) - 1
            ends = np.searchsorted(held.rows, np.arange(size + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, size), batch.column(1).slice(texts.first, size),
                    pa.ListArray.from_arrays(ends, held.hashes.view(np.int64)),
                    pa.ListArray.from_arrays(ends, held.counts.astype(np.int32)),
                ],
                ["doc_id", "label", "terms", "counts"],
            )


def _examples(docs: DataFrame, labels: DataFrame, label_col: str, most: int) -> DataFrame:
    """Texts of at most ``most`` labelled ids (see ``training_labels``): ``doc_id, label, text``."""
    chosen = F.broadcast(training_labels(labels, label_col, most))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "label", "text")


def build_index(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most: int = MOST_EXAMPLES) -> ExampleIndex:
    """Index of at most ``most`` labelled examples; all else follows from them."""
    found = _examples(docs, labels, label_col, most).mapInArrow(_example_terms, "doc_id long, label int, terms array<long>, counts array<int>").toArrow()
    found = found.combine_chunks().sort_by("doc_id")
    sizes = pc.list_value_length(found["terms"]).to_numpy().astype(np.int64)
    held = Terms(
        np.repeat(np.arange(len(sizes)), sizes), pc.list_flatten(found["terms"]).to_numpy().view(np.uint64),
        pc.list_flatten(found["counts"]).to_numpy(),
    )
    return index_examples(found["doc_id"].to_numpy(), found["label"].to_numpy().astype(np.int64), held)


class Curve(NamedTuple):
    """Probability of a label from votes: a logistic curve over their log odds."""

    slope: float = 1.0
    shift: float = 0.0

    def __call__(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log(votes / (1 - votes)) + self.shift)))


def fit_curve(votes: np.ndarray, labels: np.ndarray, steps: int = 50) -> Curve:
    """Most likely curve for these votes and 0/1 labels, held near the plain votes where they say little."""
    odds = np.column_stack([np.log(votes / (1 - votes)), np.ones(len(votes))])
    plain = np.array(Curve())
    now = plain
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-odds @ now))
        slope = odds.T @ (chance - labels) + (now - plain)
        bend = (odds * (chance * (1 - chance))[:, None]).T @ odds + np.eye(2)
        now = now - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return Curve(max(float(now[0]), 0.1), float(now[1]))


def _score(index: Broadcast, curve: Curve):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())]))
        for batch in batches:
            for texts in text_chunks(pc.utf8_lower(pc.fill_null(batch.column(1), ""))):
                size = len(texts.offsets) - 1
                ids = batch.column(0).slice(texts.first, size)
                shares, evidence = np.zeros(size), []
                found = nearest_examples(known, text_terms(texts), pc.fill_null(ids, -1).to_numpy())
                for row, (places, similarity) in enumerate(found):
                    votes, toxic = similarity**2, known.labels[places]
                    shares[row] = (votes @ toxic + PRIOR_VOTES * known.prior) / (votes.sum() + PRIOR_VOTES)
                    evidence.append([
                        {"doc_id": a, "similarity": b, "label": c}
                        for a, b, c in zip(known.ids[places].tolist(), similarity.tolist(), toxic.tolist())
                    ])
                yield pa.RecordBatch.from_arrays([ids, pa.array(curve(shares)), pa.array(evidence, kind)], ["doc_id", "score", "evidence"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic") -> DataFrame:
    """Score every document by the labels of its nearest examples.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id`` and a 0/1 column.
    Returns ``doc_id, score, evidence`` for each row: the score estimates how
    likely the label is 1, and ``evidence`` lists the examples that voted, never
    the document itself. A text that shares no word with any example, an empty
    or null one included, is scored by the share of toxic examples alone. Other
    columns are ignored.
    """
    bound_text_batches(docs.sparkSession)
    known = build_index(docs, labels, label_col)
    index = docs.sparkSession.sparkContext.broadcast(known)
    judged = _examples(docs, labels, label_col, CALIBRATED).select("doc_id", "text")
    votes = judged.mapInArrow(_score(index, Curve()), SCORED).select("doc_id", "score").toArrow()
    order = np.argsort(known.ids)
    places = order[np.searchsorted(known.ids, votes["doc_id"].to_numpy(), sorter=order)] if len(votes) else order[:0]
    curve = fit_curve(votes["score"].to_numpy(), known.labels[places])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_score(index, curve), SCORED)
