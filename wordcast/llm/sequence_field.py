"""A linear-chain conditional random field over sparse token features, in numpy.

Sequences are padded and handled together, so training and decoding take one
numpy step for each position instead of one for each token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SequenceField(NamedTuple):
    """Weights by feature and label (feature 0 weighs nothing), and by pair of neighbouring labels."""

    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray


def _pad(sequences: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers as sequence x position x feature, and the lengths."""
    length = np.array([len(s) for s in sequences])
    width = max(len(token) for s in sequences for token in s)
    padded = np.zeros((len(sequences), length.max(), width), np.int64)
    for i, sequence in enumerate(sequences):
        for j, token in enumerate(sequence):
            padded[i, j, : len(token)] = token
    return padded, length


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def train(sequences: list[list[list[str]]], labels: list[list[int]], count: int, rounds: int = 200, pull: float = 0.02) -> SequenceField:
    """Maximise the likelihood of labelled sequences by gradient steps with a pull to zero."""
    names = sorted({name for s in sequences for token in s for name in token})
    features = {name: i for i, name in enumerate(names, 1)}
    padded, length = _pad([[[features[name] for name in token] for token in s] for s in sequences])
    size, steps = padded.shape[:2]
    inside = np.arange(steps) < length[:, None]
    gold = np.zeros((size, steps), np.int64)
    for i, row in enumerate(labels):
        gold[i, : len(row)] = row
    emit, move = np.zeros((len(names) + 1, count)), np.zeros((count, count))
    wanted = np.eye(count)[gold] * inside[:, :, None]
    pairs = np.einsum("stk,stl->kl", wanted[:, :-1], wanted[:, 1:])
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (emit, move)]
    for n in range(1, rounds + 1):
        scores = emit[padded].sum(axis=2)
        ahead, back = np.zeros((size, steps, count)), np.zeros((size, steps, count))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            step = _log_sum(ahead[:, t - 1, :, None] + move, 1) + scores[:, t]
            ahead[:, t] = np.where(inside[:, t, None], step, ahead[:, t - 1])
        total = _log_sum(ahead[:, -1], 1)
        for t in range(steps - 2, -1, -1):
            step = _log_sum(move + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(inside[:, t + 1, None], step, 0)
        chance = np.exp(ahead + back - total[:, None, None]) * inside[:, :, None]
        joint = ahead[:, :-1, :, None] + move + (scores[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = (np.exp(joint) * inside[:, 1:, None, None]).sum(axis=(0, 1))
        slope = np.zeros_like(emit)
        np.add.at(slope, padded, (chance - wanted)[:, :, None, :])
        slope[0] = 0
        for weights, gradient, (mean, square) in zip((emit, move), (slope, expected - pairs), state):
            gradient = gradient + pull * weights
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weights -= 0.1 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return SequenceField(features, emit, move)


def decode(field: SequenceField, sequences: list[list[list[str]]]) -> list[list[int]]:
    """Most likely labels of each sequence, by Viterbi steps over all sequences at once."""
    if not sequences:
        return []
    known = field.features
    padded, length = _pad([[[known.get(name, 0) for name in token] for token in s] for s in sequences])
    scores = field.emit[padded].sum(axis=2)
    size, steps, _ = scores.shape
    best, came = scores[:, 0], np.zeros(scores.shape, np.int64)
    for t in range(1, steps):
        options = best[:, :, None] + field.move
        came[:, t] = options.argmax(axis=1)
        best = np.where((t < length)[:, None], options.max(axis=1) + scores[:, t], best)
    found = np.zeros((size, steps), np.int64)
    last = best.argmax(axis=1)
    rows = np.arange(size)
    for t in range(steps - 1, -1, -1):
        found[:, t] = last
        last = np.where((0 < t) & (t < length), came[rows, t, last], last)
    return [row[:n].tolist() for row, n in zip(found, length)]
