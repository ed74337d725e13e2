"""Periodic runs of words: stretches that repeat the same few words at least four times.

Periods are handled by octaves, ``P`` to ``2 * P - 1``. A run of such a period
contains one of the boundaries ``0, 2 * P, 4 * P, ...`` with enough words after
it, so that the ``P`` words at the boundary come again one period later. For
every boundary, the repeats within its tile (a few times ``P`` words around
it) are the large values of the tile's Z-function there; how far they reach to
both sides gives a piece of a run, and pieces that overlap by a period belong
together.

Names of all blocks of 1, 2, 4, ... words, built from each other, answer these
questions for whole arrays of boundaries. Long texts are exploded into tiles
that many tasks solve, and their pieces are shuffled by text and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.llm.words import Texts, Words, join_words, mix, split_words, text_chunks, word_hashes

#: Repeats and words that a run has at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Texts of more characters are shared by many tasks.
LONG_TEXT = 1 << 15
#: Words between the tiles of a long text, for periods below an eighth of them; longer periods have larger tiles.
TILE = 1 << 13

_JOIN = np.uint64(0x9FB21C651E98DF25)
_OWN = np.uint64(0x5851F42D4C957F2D)

_RUNS = "array<struct<start:long,length:long,period:long>>"
_DONE = f"doc_id long, n_words long, runs {_RUNS}, collapsed string"
_RUN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_TILE = "text_key string, first long, low int, high int, words binary"
_PIECE = "text_key string, period long, start long, end long"


def _own_names(size: int) -> np.ndarray:
    """Names that differ from each other and from those of any words."""
    return mix((np.arange(size, dtype=np.uint64) + np.uint64(1)) * _OWN)


class _Blocks:
    """Names of the blocks of ``2 ** level`` words; equal blocks have equal names.

    Words are followed by names of their own, so no block that passes the end
    equals another one.
    """

    def __init__(self, words: np.ndarray, highest: int) -> None:
        size = -(-(len(words) + 1) // (2 << highest)) * (2 << highest)
        own = _own_names(size)
        self.names = [np.concatenate([words, own[len(words) :]])]
        for level in range(highest + 1):
            half, last = 1 << level, self.names[-1]
            joined = own.copy()
            joined[: size - half] = mix(last[: size - half] * _JOIN + last[half:])
            self.names.append(joined)

    def forward(self, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, up to ``2 ** (level + 1) - 1``."""
        a, b, last = a.copy(), b.copy(), len(self.names[0]) - 1
        start = a.copy()
        for size in range(level, -1, -1):
            same = self.names[size][np.minimum(a, last)] == self.names[size][np.minimum(b, last)]
            same &= b <= last
            a += same << size
            b += same << size
        return a - start

    def backward(self, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
        """How many words before ``a`` equal those before ``b`` (``a < b``), up to ``2 ** (level + 1) - 1``."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for size in range(level, -1, -1):
            step = 1 << size
            same = (a >= step) & (self.names[size][np.maximum(a - step, 0)] == self.names[size][np.maximum(b - step, 0)])
            a -= same << size
            b -= same << size
        return start - a

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray, level: int) -> np.ndarray:
        """Whether ``length`` words from ``a`` on equal those from ``b`` on; lengths lie in the octave of ``level``."""
        names, more = self.names[level], length - (1 << level)
        return (names[a] == names[b]) & (names[a + more] == names[b + more])


@lru_cache(maxsize=None)
def _smallest_factors(size: int) -> np.ndarray:
    """Smallest prime factor of every number below ``size``, a power of two."""
    factors = np.arange(size, dtype=np.int32)
    for prime in range(2, int(size**0.5) + 1):
        if factors[prime] == prime:
            multiples = factors[prime * prime :: prime]
            multiples[multiples == np.arange(prime * prime, size, prime)] = prime
    return factors


def _has_shorter_period(blocks: _Blocks, start: np.ndarray, period: np.ndarray, level: int) -> np.ndarray:
    """Whether two or more periods of words from ``start`` on also have a shorter period.

    That one divides the longer one, and some prime of it leads to one.
    """
    shorter = np.zeros(len(period), bool)
    left, factors = period.copy(), _smallest_factors(2 << level)
    while len(left) and left.max() > 1:
        open_ = np.flatnonzero(left > 1)
        prime = factors[left[open_]]
        shift = period[open_] // prime
        shorter[open_] |= blocks.same(start[open_], start[open_] + shift, period[open_], level)
        left[open_] //= prime
    return shorter


def join_pieces(period: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join pieces of equal period that overlap by at least that period."""
    order = np.lexsort((end, start, period))
    period, start, end = period[order], start[order], end[order]
    new = np.ones(len(order), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > end[:-1] - period[1:])
    heads = np.flatnonzero(new)
    return period[heads], start[heads], end[np.append(heads[1:], len(order)) - 1] if len(order) else end


def periodic_pieces(words: np.ndarray, low: int, high: int, repeats: int) -> np.ndarray:
    """Stretches of at least ``repeats`` (two or more) periods, for the octaves ``low`` to ``high``.

    ``words`` holds a number for each word. Returns rows of period, start and
    end; the period of each is its smallest one.
    """
    found = [np.zeros((0, 3), np.int64)]
    blocks = _Blocks(words, high + 1)
    for level in range(low, high + 1):
        size, names = 1 << level, blocks.names[level]
        tiles = names.reshape(-1, 2 * size)
        tile, again = np.nonzero(tiles[:, :1] == tiles[:, size:])
        boundary, period = tile * 2 * size, again + size
        left = blocks.backward(boundary, boundary + period, level + 1)
        right = blocks.forward(boundary, boundary + period, level + 1)
        pieces = join_pieces(period, boundary - left, boundary + period + right)
        long_enough = pieces[2] - pieces[1] >= repeats * pieces[0]
        period, start, end = (x[long_enough] for x in pieces)
        smallest = ~_has_shorter_period(blocks, start, period, level)
        found.append(np.stack([period[smallest], start[smallest], end[smallest]], axis=1))
    return np.concatenate(found)


def _highest_octave(words: int) -> int:
    """Octave of the longest period that a text of so many words can repeat often enough, or -1."""
    return (words // LEAST_REPEATS).bit_length() - 1


def _collapsed(ids: pa.Array, texts: Texts, words: Words, runs: np.ndarray) -> pa.RecordBatch:
    """Rows of the result. ``runs`` has rows of text, start, length and period, sorted by text, start and period."""
    rows, total = len(texts.offsets) - 1, len(words.starts)
    owner, start, length, period = runs.T
    first = words.bounds[owner] + start
    edges = np.bincount(first + period, minlength=total + 1) - np.bincount(first + length, minlength=total + 1)
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    items = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [
            ids.slice(texts.first, rows), pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(offsets, items).cast(_RUN_LIST),
            join_words(texts, words, np.cumsum(edges)[:total] == 0),
        ],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def _solve_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of whole texts, many at a time."""
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            words = split_words(texts)
            counts = np.diff(words.bounds)
            rows = len(counts)
            # One name of its own after each text keeps runs within their text.
            line = np.empty(len(words.starts) + rows, np.uint64)
            between = words.bounds[1:] + np.arange(rows)
            is_word = np.ones(len(line), bool)
            is_word[between] = False
            line[is_word] = word_hashes(texts.data, words)
            line[between] = mix(_own_names(rows))
            found = periodic_pieces(line, 0, _highest_octave(int(counts.max(initial=0))), LEAST_REPEATS)
            period, start, end = found[found[:, 2] - found[:, 1] >= LEAST_WORDS].T
            owner = np.searchsorted(between, start)
            runs = np.stack([owner, start - owner - words.bounds[owner], end - start, period], axis=1)
            yield _collapsed(batch.column(0), texts, words, runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))])


def _explode_tiles(tile: int):
    """Tiles of long texts: one set for all short periods, and one for each further octave."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1), 1):
                words = split_words(texts)
                _, codes = np.unique(word_hashes(texts.data, words), return_inverse=True)
                codes, key = codes.astype(np.int32), batch.column(0)[texts.first].as_py()
                highest = _highest_octave(len(codes))
                shared = min(highest, tile.bit_length() - 4)
                octaves = [(0, shared)] * (highest >= 0) + [(level, level) for level in range(shared + 1, highest + 1)]
                for low, high in octaves:
                    size = 1 << high
                    step = max(tile, 16 * size)
                    for first in range(0, len(codes), step):
                        before = min(first, 4 * size)
                        part = codes[first - before : first + step + 6 * size]
                        yield pa.RecordBatch.from_pydict(
                            {
                                "text_key": [key], "first": [first - before], "low": pa.array([low], pa.int32()),
                                "high": pa.array([high], pa.int32()), "words": [part.tobytes()],
                            }
                        )

    return explode


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words = mix(np.frombuffer(row["words"], np.int32).astype(np.uint64) + np.uint64(1))
            pieces = periodic_pieces(words, row["low"], row["high"], 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["text_key"]] * len(pieces), pa.string()), pa.array(pieces[:, 0]),
                    pa.array(pieces[:, 1] + row["first"]), pa.array(pieces[:, 2] + row["first"]),
                ],
                ["text_key", "period", "start", "end"],
            )


def _collapse_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        for texts in text_chunks(batch.column(1)):
            runs = lists.slice(texts.first, len(texts.offsets) - 1)
            owner = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            items = runs.flatten()
            columns = [items.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("start", "length", "period")]
            yield _collapsed(batch.column(0), texts, split_words(texts), np.stack([owner, *columns], axis=1))


def _runs_of_long_texts(texts: DataFrame, tile: int) -> DataFrame:
    """Runs of ``text_key, text`` rows, as ``text_key, runs``."""
    tiles = texts.mapInArrow(_explode_tiles(tile), _TILE).repartition("text_key", "low", "first")
    pieces = tiles.mapInArrow(_solve_tiles, _PIECE).distinct()
    along = Window.partitionBy("text_key", "period").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.lag("end").over(along) - F.col("period"), F.lit(True))
    runs = (
        pieces.withColumn("apart", apart.cast("int"))
        .withColumn("run", F.sum("apart").over(along))
        .groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("length", F.col("end") - F.col("start"))
        .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_REPEATS * F.col("period")))
    )
    by_start = F.struct("start", "period", "length")
    return runs.groupBy("text_key").agg(F.sort_array(F.collect_list(by_start)).alias("runs")).select(
        "text_key", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(_RUNS).alias("runs")
    )


def find_word_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", long_text: int = LONG_TEXT, tile: int = TILE
) -> DataFrame:
    """Find the periodic runs of each text, and the text without their repeats.

    A run is a stretch of consecutive words that repeat after ``period`` words
    (its smallest period), for at least four periods and six words, and that
    no neighbouring word extends. Returns ``doc_id, n_words, runs, collapsed``
    for each row: runs by start (a word number from 0), then period, and the
    words left when each run keeps only its first period, joined by one space.

    A null, empty or blank text has no words. Rows without an id and rows that
    repeat one are texts of their own. Other columns are ignored. Texts of
    over ``long_text`` characters are exploded into tiles (``tile``, a power
    of two and at least 16, is the number of words between them); equal long
    texts are stitched once.
    """
    bound_text_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    is_long: Column = F.coalesce(F.length("text") > long_text, F.lit(False))
    short = docs.where(~is_long).mapInArrow(_solve_texts, _DONE)
    long_texts = docs.where(is_long).withColumn("text_key", F.sha2(F.col("text").cast("binary"), 256))
    runs = _runs_of_long_texts(long_texts.select("text_key", "text"), tile)
    solved = long_texts.join(runs, "text_key", "left").select("doc_id", "text", "runs")
    return short.union(solved.mapInArrow(_collapse_long, _DONE))
