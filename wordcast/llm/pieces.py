"""Encoding texts into subword pieces and back, exactly as merging would.

A merge-type vocabulary defines the pieces of a text by repeated merging of
the best adjacent pair. This encoder gets the same pieces without merging
whole texts: an Aho-Corasick automaton finds all pieces in a word, the longest
match is tried first, a neighbour is accepted if re-merging the two would not
cross their boundary, and a bitfield remembers positions from which no
acceptable piece follows.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches

MARK = "▁"
#: Words whose pieces a task remembers; at this size its memory starts anew.
REMEMBERED = 150_000
#: A word this long is encoded each time it occurs instead of being remembered.
LONGEST_REMEMBERED = 64

codecs.register_error("piecebytes", lambda error: ("�", error.start + 1))


class PieceTable(NamedTuple):
    """A vocabulary: scores by piece, how merging forms each piece, and the bytes of each id."""

    ids: dict[str, int]
    scores: dict[str, float]
    halves: dict[str, tuple[str, str]]
    byte_ids: list[int]
    surfaces: list[bytes]


def merged(text: str, scores: dict[str, float]) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """Pieces of a text by plain merging, and the halves of each merge that was made."""
    parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
    halves: dict[str, tuple[str, str]] = {}
    heap: list[tuple[float, int, str, str]] = []

    def offer(left: int) -> None:
        right = after[left]
        if left >= 0 and right < len(parts) and (score := scores.get(parts[left] + parts[right])) is not None:
            heapq.heappush(heap, (-score, left, parts[left], parts[right]))

    for i in range(len(parts) - 1):
        offer(i)
    while heap:
        _, left, first, second = heapq.heappop(heap)
        right = after[left]
        if parts[left] != first or right >= len(parts) or parts[right] != second:
            continue
        parts[left], parts[right], after[left] = first + second, "", after[right]
        halves[first + second] = (first, second)
        if after[left] < len(parts):
            before[after[left]] = left
        offer(left)
        if before[left] >= 0:
            offer(before[left])
    return [part for part in parts if part], halves


def load_pieces(path: str) -> PieceTable:
    """Read a merge-type model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, scores, surfaces, byte_ids = {}, {}, [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        surface = piece.replace(MARK, " ").encode()
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            surface = bytes([int(piece[3:5], 16)])
        elif model.is_control(i):
            surface = b""
        elif model.is_unknown(i):
            surface = " ⁇ ".encode()
        elif not model.is_unused(i):
            ids[piece], scores[piece] = i, model.get_score(i)
        surfaces.append(surface)
    halves = {}
    for piece in ids:
        if len(piece) > 1:
            parts, made = merged(piece, scores)
            if len(parts) == 1:
                halves[piece] = made[piece]
    return PieceTable(ids, scores, halves, byte_ids, surfaces)


class PieceEncoder:
    """Encodes words with one vocabulary."""

    def __init__(self, table: PieceTable) -> None:
        self.table = table
        self.automaton = ahocorasick.Automaton()
        # Boundaries can't be judged by scores alone if a half was merged later than its whole.
        self.irregular = set()
        for piece in table.ids:
            if len(piece) == 1 or piece in table.halves:
                self.automaton.add_word(piece, piece)
            if any(len(half) > 1 and table.scores[half] <= table.scores[piece] for half in table.halves.get(piece, ())):
                self.irregular.add(piece)
        self.automaton.make_automaton()
        # The next shorter piece that each piece begins with.
        self.shorter: dict[str, str | None] = {}
        for piece in self.automaton.values():
            starts = (piece[:end] for end in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((start for start in starts if start in self.automaton), None)
        self.characters = {piece for piece in table.ids if len(piece) == 1}
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        inner = {a for piece in table.ids for a, b in zip(piece, piece[1:]) if b == MARK and a != MARK}
        self.words_apart = not inner and "\n" not in table.ids

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging the two texts side by side leaves both as they are."""
        scores, halves = self.table.scores, self.table.halves
        left_until = right_until = -np.inf  # the scores of the merges that use up the two pieces
        while True:
            joint = scores.get(left + right)
            if joint is not None and joint > left_until and joint >= right_until:
                return False
            if len(left) == 1 and len(right) == 1:
                return True
            if len(right) == 1 or (len(left) > 1 and scores[left] < scores[right]):
                left_until, left = scores[left], halves[left][1]
            else:
                right_until, right = scores[right], halves[right][0]

    def _fits(self, left: str, right: str) -> bool:
        """Remembered answers of ``_fit``."""
        fit = self.fits.get((left, right))
        if fit is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            fit = self.fits[left, right] = self._fit(left, right)
        return fit

    def _backtrack(self, word: str) -> list[str]:
        """Pieces of a text made of known characters.

        Takes the longest match at each place as long as neighbours fit. Where
        they don't, shorter matches are tried, then shorter ones of the piece
        before; ``failed`` holds a bit for each place from which none is left.
        """
        pieces: list[str] = []
        failed, at = 0, 0
        known, shorter, irregular = self.fits, self.shorter, self.irregular
        while True:
            last = pieces[-1] if pieces else None
            for _, piece in self.automaton.iter_long(word, at):
                if piece in irregular:
                    return merged(word, self.table.scores)[0]
                if last is not None:
                    fit = known.get((last, piece))
                    if not (self._fits(last, piece) if fit is None else fit):
                        break
                if failed and failed >> at + len(piece) & 1:
                    break
                pieces.append(piece)
                at += len(piece)
                last = piece
            else:
                return pieces
            while True:
                piece = shorter[piece]
                if piece is None:
                    failed |= 1 << at
                    piece = pieces.pop()
                    at -= len(piece)
                elif piece in irregular:
                    return merged(word, self.table.scores)[0]
                elif not failed >> at + len(piece) & 1 and (not pieces or self._fits(pieces[-1], piece)):
                    break
            pieces.append(piece)
            at += len(piece)

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a text; characters outside the vocabulary become their bytes."""
        ids, found, start = self.table.ids, [], 0
        if self.characters.issuperset(word):
            return tuple([ids[piece] for piece in self._backtrack(word)])
        for i, char in enumerate(word):
            if char not in ids:
                if i > start:
                    found += [ids[piece] for piece in self._backtrack(word[start:i])]
                found += [self.table.byte_ids[byte] for byte in char.encode()]
                start = i + 1
        if start < len(word):
            found += [ids[piece] for piece in self._backtrack(word[start:])]
        return tuple(found)

    def _recall(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            found = self.encode_word(word)
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        if not text:
            return []
        text = MARK + text.replace(" ", MARK)
        if not self.words_apart:
            return list(self.encode_word(text))
        found: list[int] = []
        newline = self.table.byte_ids[10]
        recall = self._recall
        for n, line in enumerate(text.split("\n")):
            if n:
                found.append(newline)
            first, *words = line.split(MARK)
            if first:
                found += recall(first)
            if "" in words:  # marks in a row merge with one another
                words = (MARK + line[len(first) :]).replace(MARK, "\n" + MARK).split("\n")[2:]
                joined, marks = [], ""
                for word in words:
                    marks += word
                    if len(word) > 1:
                        joined.append(marks)
                        marks = ""
                found += chain.from_iterable(map(recall, [*joined, marks] if marks else joined))
            else:
                found += chain.from_iterable([recall(MARK + word) for word in words])
        return found


_encoders: dict[int, PieceEncoder] = {}


def _encoder(table: Broadcast) -> PieceEncoder:
    """The encoder of a task's process, built once for each vocabulary."""
    if id(table.value) not in _encoders:
        _encoders.clear()
        _encoders[id(table.value)] = PieceEncoder(table.value)
    return _encoders[id(table.value)]


def surface_text(ids: list[int], surfaces: list[bytes]) -> str:
    """The text of some piece ids, without the space that encoding puts first."""
    data = b"".join([surfaces[i] for i in ids])
    return data[data[:1] == b" " :].decode("utf-8", "piecebytes")


def _encode_batches(table: Broadcast):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(table)
        for batch in batches:
            ends, parts, decoded = [0], [np.zeros(0, np.int32)], []
            for text in pc.fill_null(batch.column(1), ""):
                ids = encoder.encode(text.as_py())
                parts.append(np.array(ids, np.int32))
                ends.append(ends[-1] + len(ids))
                decoded.append(surface_text(ids, encoder.table.surfaces))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"]
            )

    return encode


def _decode_batches(surfaces: Broadcast):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [surface_text(ids.as_py() or [], surfaces.value) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "decoded"])

    return decode


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode texts into piece ids, without begin and end ids, and decode these again.

    Returns ``doc_id, ids, decoded`` for each row. A null or empty text has no
    ids. Ids of rows may be null or repeat; other columns are ignored.
    ``model_path`` is a file that the driver can open; the vocabulary, whose
    size does not depend on the data, is broadcast.
    """
    bound_text_batches(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_encode_batches(table), "doc_id long, ids array<int>, decoded string")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn stored ``ids`` into text: ``doc_id, decoded`` for each row.

    Bytes that do not form a character become the replacement character. No
    ids, or null, give an empty text.
    """
    surfaces = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_path).surfaces)
    return encoded.select("doc_id", "ids").mapInArrow(_decode_batches(surfaces), "doc_id long, decoded string")


def default_model_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
