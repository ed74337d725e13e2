"""Words of text columns as numpy hashes.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Texts are cut into words byte by
byte in whole Arrow batches, so no Python object exists per word: a batch of
texts becomes flat arrays of word starts, ends and 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled together until they hold this many bytes; a longer text is handled alone.
CHUNK_BYTES = 1 << 19

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Bytes between the letter runs of a text: ASCII other than letters. All other characters count as letters.
BETWEEN_LETTERS = np.ones(256, dtype=bool)
BETWEEN_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_SPACED = np.where(_BLANK, 32, np.arange(256)).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Odd multipliers of the polynomial hashes: two for bytes, two for words.
_BYTE_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_WORD_BASES = (0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Texts(NamedTuple):
    """Some rows of a text column: ``first`` is the row number of the first one."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of some texts; those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column (null counts as empty) into runs of rows of bounded size."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def blanks_as_spaces(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with every white-space byte as a space."""
    return _SPACED[data]


def split_words(texts: Texts, between: np.ndarray = _BLANK) -> Words:
    """Find the words of some texts: runs of bytes that ``between`` does not mark."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(offsets), np.int64), none, none)
    blank = between[data]
    before = np.empty_like(blank)
    before[0], before[1:] = True, blank[:-1]
    before[offsets[offsets < len(data)]] = True
    after = np.empty_like(blank)
    after[-1], after[:-1] = True, blank[1:]
    after[offsets[offsets > 0] - 1] = True
    word = ~blank
    starts = np.flatnonzero(word & before)
    return Words(np.searchsorted(starts, offsets), starts, np.flatnonzero(word & after) + 1)


def join_words(texts: Texts, words: Words, keep: np.ndarray) -> pa.StringArray:
    """The words of each text where ``keep`` holds, joined by one space."""
    rows = len(texts.offsets) - 1
    owner = np.repeat(np.arange(rows), np.diff(words.bounds))[keep]
    starts, ends = words.starts[keep], words.ends[keep].copy()
    ends[:-1] += owner[1:] == owner[:-1]  # a blank follows all but the last
    data = blanks_as_spaces(texts.data)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    kept = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(owner, ends - starts, minlength=rows).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(kept))


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, from 0 to ``size``."""
    have = _powers.get(base)
    if have is None or len(have[0]) <= size:
        tables = []
        for value in (base, pow(base, -1, 1 << 64)):
            table = np.full(size + 1, value, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        have = _powers[base] = (tables[0], tables[1])
    return have


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a bijection)."""
    keys = keys ^ (keys >> np.uint64(33))
    keys = keys * np.uint64(0xFF51AFD7ED558CCD)
    keys = keys ^ (keys >> np.uint64(33))
    keys = keys * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each range, by prefix sums of a polynomial."""
    power, inverse = _power_tables(base, len(values))
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, words: Words, which: int = 0) -> np.ndarray:
    """64-bit hash of each word; ``which`` (0 or 1) picks one of two independent hashes."""
    values = data.astype(np.uint64) + np.uint64(1)
    return _range_hashes(values, words.starts, words.ends, _BYTE_BASES[which])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """64-bit hash of each run ``hashes[start:end]`` of word hashes."""
    return _range_hashes(hashes, starts, ends, _WORD_BASES[which])


def run_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``length`` words start within their text, and how many each text has."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    first = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - first, counts), counts
