"""Benchmark questions in documents, also with other numbers, names or units.

Two kinds of windows are joined by hash. Plain windows hold lower-case words
and find literal copies whatever their case, numbers or length. For changed
copies, texts become templates: numbers, names and units turn into typed
placeholders, and the values behind them are compared along each match. A copy
is a leak if every value of the question is replaced by one and the same value
throughout, as in a re-parameterised question; a chance match mixes them up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.llm.id_filter import filter_bits, is_set
from wordcast.llm.words import Texts, run_hashes, run_starts, split_words, text_chunks, word_hashes
from wordcast.storage import materialize

#: Template words of a window, and how many of them may be placeholders.
WINDOW, MOST_SLOTS = 8, 3
#: Words of a plain window; a shorter question is one window.
PLAIN_WINDOW = 6
#: Share of a question's words that a document must hold in place.
LEAST_SHARE = 0.5
#: So many matching words in a row are a leak, whatever their share of the question.
LEAST_RUN = 13
#: Words that may be put in or left out between two parts of one match.
MOST_DRIFT = 10
#: Bits of the filter that drops most other windows before the join.
FILTER_BITS = 1 << 24

#: Units of measure that become placeholders after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l ms s sec min h hr hrs day days week weeks month months year years"
    " hour hours minute minutes second seconds meter meters metre metres mile miles foot feet inch inches gram grams"
    " kilogram kilograms pound pounds ounce ounces liter liters litre litres dollar dollars euro euros cent cents percent"
    " usd eur gbp mph kmh hz khz mhz ghz kb mb gb tb w kw v a c f k"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0x6E756D62, 0x6E616D65, 0x756E6974))
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_WINDOWS = "window long, id long, place int, size int, total int, slots array<long>"
_LEAKS = "doc_id long, item_id long, share double, changed boolean"


def _unit_hashes() -> np.ndarray:
    texts = next(text_chunks(pa.array([" ".join(UNITS)])))
    return np.unique(word_hashes(texts.data, split_words(texts)))


_UNIT_HASHES = _unit_hashes()


def templates(texts: Texts, lowered: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of each text's words, lower-case words, template words, and the values behind placeholders (0 elsewhere)."""
    data = texts.data
    words = split_words(texts, _BETWEEN)
    values = word_hashes(lowered.data, split_words(lowered, _BETWEEN))
    if not len(values):
        return words.bounds, values, values, values
    first = data[words.starts]
    follows = np.zeros(len(values), bool)  # the word before is only a space away
    follows[1:] = (words.starts[1:] == words.ends[:-1] + 1) & (data[words.ends[:-1].clip(max=len(data) - 1)] == 32)
    follows[words.bounds[:-1][words.bounds[:-1] < len(values)]] = False
    number = (first >= 48) & (first <= 57)
    second = data[np.minimum(words.starts + 1, len(data) - 1)]
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second <= 0x9E)
    unit = np.isin(values, _UNIT_HASHES) & follows & np.concatenate([[False], number[:-1]])
    name = capital & follows & ~unit
    shapes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
    return words.bounds, values, shapes, np.where(number | unit | name, values, np.uint64(0))


def _window_batches(kept: Broadcast | None, sizes: Iterable[int] = range(1, PLAIN_WINDOW + 1)):
    """Windows of questions, or those of documents that ``kept`` lets pass, with plain ones of these sizes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = kept.value if kept else None
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_chunks(batch.column(1)):
                own = batch.column(1).slice(texts.first, len(texts.offsets) - 1)
                lowered = next(text_chunks(pc.utf8_lower(own), 1 << 62))
                bounds, words, shapes, values = templates(texts, lowered)
                lengths = np.diff(bounds)
                slots = np.concatenate([[0], np.cumsum(values != 0)])
                starts, _ = run_starts(bounds, WINDOW)
                starts = starts[slots[starts + WINDOW] - slots[starts] <= MOST_SLOTS]
                found = [(WINDOW, starts, run_hashes(shapes, starts, starts + WINDOW), True)]
                for size in sizes:
                    starts, counts = run_starts(bounds, size)
                    if bits is None and size < PLAIN_WINDOW:  # only a question that is no longer
                        starts = starts[np.repeat(lengths == size, counts)]
                    found.append((size, starts, run_hashes(words, starts, starts + size, 1), bits is None))
                for size, starts, keys, with_slots in found:
                    if bits is not None:
                        passed = is_set(bits, (keys & np.uint64(FILTER_BITS - 1)).astype(np.int64))
                        starts, keys = starts[passed], keys[passed]
                    if not len(starts):
                        continue
                    row = np.searchsorted(bounds, starts, "right") - 1
                    around = values[starts[:, None] + np.arange(size)] if with_slots else np.zeros((len(starts), 0), np.uint64)
                    ends = np.concatenate([[0], np.cumsum((around != 0).sum(axis=1))]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys.view(np.int64)), pa.array(ids[texts.first + row]),
                            pa.array((starts - bounds[row]).astype(np.int32)), pa.array(np.full(len(starts), size, np.int32)),
                            pa.array(lengths[row].astype(np.int32)),
                            pa.ListArray.from_arrays(ends, around[around != 0].view(np.int64)),
                        ],
                        ["window", "id", "place", "size", "total", "slots"],
                    )

    return find


class Match(NamedTuple):
    """Words of a question that a document holds, and what stands there for its values."""

    places: set[int]
    values: dict[int, int]


def matches_by_shift(hits: list[dict]) -> dict[int, Match]:
    """Matches at each offset between document and question, without those that mix up values."""
    matches: dict[int, Match] = {}
    mixed = set()
    for hit in hits:
        match = matches.setdefault(hit["shift"], Match(set(), {}))
        match.places.update(range(hit["place"], hit["place"] + hit["size"]))
        for asked, given in zip(hit["asked"], hit["given"] or hit["asked"]):  # plain windows hold equal values
            if match.values.setdefault(asked, given) != given:
                mixed.add(hit["shift"])
    return {shift: match for shift, match in matches.items() if shift not in mixed}


def longest_run(places: set[int]) -> int:
    """Length of the longest run of consecutive numbers."""
    longest = 0
    for place in places:
        if place - 1 not in places:
            end = place
            while end in places:
                end += 1
            longest = max(longest, end - place)
    return longest


def joined_matches(matches: dict[int, Match]) -> Iterator[Match]:
    """Add up matches at neighbouring offsets, the longest first, as long as they agree on values."""
    near: list[list[Match]] = []
    last = None
    for shift in sorted(matches):
        if last is None or shift - last > MOST_DRIFT:
            near.append([])
        near[-1].append(matches[shift])
        last = shift
    for group in near:
        group.sort(key=lambda match: -len(match.places))
        joined = Match(set(), {})
        for match in group:
            if all(joined.values.get(asked, given) == given for asked, given in match.values.items()):
                if not match.places <= joined.places:  # what is held already needs no other values
                    joined.places.update(match.places)
                    joined.values.update(match.values)
        yield joined


def _leaks(least_share: float):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                found = [
                    (len(match.places) / row["total"], all(asked == given for asked, given in match.values.items()))
                    for match in joined_matches(matches_by_shift(row["hits"]))
                    if len(match.places) >= least_share * row["total"] or longest_run(match.places) >= LEAST_RUN
                ]
                if found:
                    share, same = max(found)
                    rows.append((row["doc_id"], row["item_id"], share, not same))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], ["doc_id", "item_id", "share", "changed"]
            )

    return choose


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents that hold a benchmark question or a long passage of one, word for word or re-parameterised.

    Words may be put in, left out or replaced between the matching parts.
    ``benchmark`` has ``item_id, text``. Returns ``doc_id, item_id, share,
    changed`` for each such pair: the share of the question's words found in
    place, and whether numbers, names or units differ. Questions of fewer than
    eight words are found word for word only, in any case of letters.
    Null or empty texts and rows without an id match nothing; repeated rows
    give one pair. Other columns are ignored.
    """

    bound_text_batches(docs.sparkSession)

    def rows(table: DataFrame, key: str, text: str) -> DataFrame:
        return table.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")

    items = rows(benchmark, "item_id", "text").distinct().mapInArrow(_window_batches(None), _WINDOWS)
    items = materialize(items, "benchmark-windows")
    sizes = [row[0] for row in items.where(F.col("size") <= PLAIN_WINDOW).select(F.col("size")).distinct().collect()]
    cells = items.select(F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)))
    passed = docs.sparkSession.sparkContext.broadcast(filter_bits(cells, FILTER_BITS))
    found = rows(docs, id_col, text_col).mapInArrow(_window_batches(passed, sizes), _WINDOWS).alias("d")
    hit = F.struct(
        (F.col("d.place") - F.col("i.place")).alias("shift"), F.col("i.place").alias("place"), "size",
        F.col("i.slots").alias("asked"), F.col("d.slots").alias("given"),
    )
    matched = (
        found.join(items.alias("i"), ["window", "size"])
        .groupBy(F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), F.col("i.total").alias("total"))
        .agg(F.collect_set(hit).alias("hits"))
    )
    return matched.mapInArrow(_leaks(least_share), _LEAKS).groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.min("changed").alias("changed")
    )
