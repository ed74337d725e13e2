"""Removal of passages that repeat across or within documents.

A passage is a window of consecutive words. Counting every window exactly
would shuffle many times the text, so the first pass only fills count-min
sketches: each partition counts the anchors of its windows, the partition
sketches are added up, and the sum never underestimates. The second pass groups exactly
those windows whose anchor may occur twice, so no repeated window is lost.

The anchor of a window is the smallest hash among the shorter runs of words in
it. Equal windows have equal anchors at equal places, and neighbouring windows
mostly share theirs, so there are far fewer anchors to count than windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.llm.id_filter import is_set
from wordcast.llm.words import (
    Texts,
    Words,
    join_words,
    mix,
    run_hashes,
    run_starts,
    split_words,
    text_chunks,
    word_hashes,
)

#: Words of the runs from which anchors are chosen.
ANCHOR_WORDS = 8
#: Cells of a sketch row that are merged and kept together.
SEGMENT = 1 << 16
#: Largest number of cells of a row; 2**29 need 64 MB for each of the two rows. Beyond that many anchors
#: the sketches let more windows pass to the exact grouping, which stays right.
MOST_CELLS = 1 << 29
#: Windows or anchors that a task holds before it hands them on.
HELD = 1 << 21

_ROWS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _windows(texts: Texts, length: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, word hashes, window starts, and place and hash of each window's anchor."""
    words = split_words(texts)
    hashes = word_hashes(texts.data, words)
    starts, _ = run_starts(words.bounds, length)
    short = min(ANCHOR_WORDS, length)
    first = np.arange(max(len(hashes) - short + 1, 0))
    runs = run_hashes(hashes, first, first + short)
    width, reach, at = length - short + 1, 1, first
    while reach < width:  # the first smallest run among `reach` ones, then among up to twice as many
        step = min(reach, width - reach)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(runs[right] < runs[left], right, left)
        reach += step
    at = at[starts]
    return words, hashes, starts, at, runs[at]


def _cells(anchors: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (mix(anchors * _ROWS[row]) & np.uint64(cells - 1)).astype(np.int64)


def _count(length: int, cells: int):
    def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchors = np.concatenate(held)
        rows, segments, once, more = [], [], [], []
        for row in range(2):
            found, counts = np.unique(_cells(anchors, row, cells), return_counts=True)
            place, owner = (found % SEGMENT).astype(np.uint16), found // SEGMENT
            cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(owner)]
            for low, high in zip(cuts, cuts[1:]):
                rows.append(row)
                segments.append(int(owner[low]))
                once.append(place[low:high][counts[low:high] == 1].tobytes())
                more.append(place[low:high][counts[low:high] > 1].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(segments, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())],
            ["row", "segment", "once", "more"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                _, _, _, places, anchors = _windows(texts, length)
                if len(places):
                    held.append(anchors[np.concatenate([[True], places[1:] != places[:-1]])])
                    size += len(held[-1])
                if size >= HELD:
                    yield from flush(held)
                    held, size = [], 0
        if size:
            yield from flush(held)

    return count


def _merge(table: pa.Table) -> pa.Table:
    counts = np.zeros(SEGMENT, np.uint8)
    for name, weight in (("once", 1), ("more", 2)):
        for places in table[name].to_pylist():
            places = np.frombuffer(places, np.uint16)
            counts[places] = np.minimum(counts[places] + weight, 2)
    bits = np.packbits(counts > 1, bitorder="little").tobytes()
    return pa.table({"row": table["row"][:1], "segment": table["segment"][:1], "bits": pa.array([bits], pa.binary())})


def repeated_anchor_bits(docs: DataFrame, length: int) -> np.ndarray:
    """Merged sketches as bits: two rows, set where a cell counted two or more anchors.

    ``docs`` has the columns id and text. The size follows the amount of
    text and is bounded by ``MOST_CELLS``, so the driver can hold and
    broadcast it whatever the corpus.
    """
    size = docs.agg(F.sum(F.octet_length(docs.columns[1]))).first()[0] or 0
    cells = min(MOST_CELLS, max(1 << 20, 1 << int(size // 8).bit_length()))
    merged = (
        docs.mapInArrow(_count(length, cells), "row int, segment int, once binary, more binary")
        .groupBy("row", "segment")
        .applyInArrow(_merge, "row int, segment int, bits binary")
    )
    bits = np.zeros((2, cells // SEGMENT, SEGMENT // 8), np.uint8)
    for row, segment, part in merged.toLocalIterator():
        bits[row, segment] = np.frombuffer(part, np.uint8)
    return bits.reshape(2, -1)


_CANDIDATES = "key_a long, key_b int, doc_id long, start int, words int"


def _suspects(length: int, sketch):
    """Windows that may repeat, as rows keyed by their hash.

    Of equal windows in one task only the first is sent under its hash. The
    others certainly repeat an earlier one, so they are sent as runs of words
    under keys of their own (``words`` is over 0), which keeps a passage that
    many documents share from meeting in one task.
    """

    def flush(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        key_a, key_b, doc, start = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((start, doc, key_b, key_a))
        key_a, key_b, doc, start = key_a[order], key_b[order], doc[order], start[order]
        again = np.zeros(len(order), bool)
        again[1:] = (key_a[1:] == key_a[:-1]) & (key_b[1:] == key_b[:-1])
        order = np.lexsort((start[again], doc[again]))
        known, at = doc[again][order], start[again][order]
        head = np.ones(len(at), bool)
        head[1:] = (known[1:] != known[:-1]) | (at[1:] != at[:-1] + 1)
        heads = np.flatnonzero(head)
        words = np.diff(np.append(heads, len(at))) + length - 1
        own = mix(known[heads].view(np.uint64) * np.uint64(31) + at[heads].astype(np.uint64))
        both = {
            "key_a": (key_a[~again].view(np.int64), own.view(np.int64)),
            "key_b": (key_b[~again], np.zeros(len(heads), np.int32)),
            "doc_id": (doc[~again], known[heads]),
            "start": (start[~again], at[heads]),
            "words": (np.zeros(np.count_nonzero(~again), np.int32), words.astype(np.int32)),
        }
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(pair)) for pair in both.values()], list(both))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        cells, held, size = bits.shape[1] * 8, [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_chunks(batch.column(1)):
                words, hashes, starts, _, anchors = _windows(texts, length)
                may = is_set(bits[0], _cells(anchors, 0, cells)) & is_set(bits[1], _cells(anchors, 1, cells))
                at = starts[may]
                if not len(at):
                    continue
                row = np.searchsorted(words.bounds, at, "right") - 1
                key_b = (run_hashes(hashes, at, at + length, 1) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                place = (at - words.bounds[row]).astype(np.int32)
                held.append([run_hashes(hashes, at, at + length), key_b, ids[texts.first + row], place])
                size += len(at)
                if size >= HELD:
                    yield flush(held)
                    held, size = [], 0
        if size:
            yield flush(held)

    return suspects


def repeated_runs(docs: DataFrame, length: int = 20) -> DataFrame:
    """Runs of words covered by windows that also start earlier.

    ``docs`` has the columns ``doc_id`` (never null) and ``text``. Returns
    ``doc_id, start, words``; runs may overlap. The order is by id, then by
    place in the document.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchor_bits(docs, length))
    suspects = docs.mapInArrow(_suspects(length, sketch), _CANDIDATES)
    same = Window.partitionBy("key_a", "key_b", "words").orderBy("doc_id", "start")
    return (
        suspects.withColumn("nth", F.row_number().over(same))
        .where("words > 0 or nth > 1")
        .select("doc_id", "start", F.when(F.col("words") > 0, F.col("words")).otherwise(length).alias("words"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        for texts in text_chunks(batch.column(1)):
            rows = len(texts.offsets) - 1
            words = split_words(texts)
            total = len(words.starts)
            counts = np.diff(words.bounds)
            runs = lists.slice(texts.first, rows)
            packed = runs.flatten().to_numpy()
            owner = np.repeat(np.arange(rows), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            first = words.bounds[owner] + (packed >> 32)
            edges = np.bincount(first, minlength=total + 1) - np.bincount(first + (packed & 0xFFFFFFFF), minlength=total + 1)
            keep = np.cumsum(edges)[:total] == 0
            left = np.bincount(np.repeat(np.arange(rows), counts)[keep], minlength=rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, rows), pa.array(counts), pa.array(counts - left),
                    join_words(texts, words, keep),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )


def remove_repeated_passages(
    docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word of a passage that already occurred.

    A word goes when it lies in a window of ``length`` words whose word
    sequence also starts earlier: in a document with a smaller id, or further
    up in the same one. Windows are judged on the given texts, not on what is
    left of them. Returns ``doc_id, n_words, n_removed, kept_text`` for each
    row; kept words are joined by one space. A null, empty or blank text has
    no words. A row without an id is returned whole and compared with
    nothing. Ids should be unique: rows that repeat an id lose the words that
    either of them loses. Other columns are ignored.
    """
    bound_text_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    packed = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("words").cast("long"))
    runs = (
        repeated_runs(docs.where("doc_id is not null"), length)
        .groupBy("doc_id").agg(F.collect_list(packed).alias("runs"))
    )
    return docs.join(runs, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
