"""Near-duplicate documents by MinHash bands, odd sketches and exact sets.

A document is the set of its distinct word shingles. Documents with equal sets
form a class and are compared once, through their smallest id. Each class gets
MinHash samples; their bands find candidate clusters, and the samples are also
folded into a parity bitmap, the odd sketch. The population count of the XOR
of two sketches estimates high similarities closely, so most candidates that
are not similar enough fall away before their full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.llm.id_filter import id_filter, may_match
from wordcast.llm.links import components
from wordcast.llm.words import Texts, lower_ascii, mix, run_hashes, run_starts, split_words, text_chunks, word_hashes
from wordcast.storage import materialize

#: MinHash samples: 30 bands of 5. Two sets of similarity 0.8 miss every band once in 150,000 pairs.
BANDS, BAND_ROWS = 30, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
#: Candidates stay when their estimate is within so many standard errors of the threshold.
SLACK = 5.0
#: Documents of one comparison block; larger clusters are compared block by block.
BLOCK = 512

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, SAMPLES, np.uint64)
_SAMPLE_KEYS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"
LINKS = "a long, b long"


def shingle_sets(texts: Texts, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case."""
    data = lower_ascii(texts.data)
    words = split_words(texts)
    hashes = word_hashes(data, words)
    starts, counts = run_starts(words.bounds, length)
    shingles = run_hashes(hashes, starts, starts + length)
    whole = run_hashes(hashes, words.bounds[:-1], words.bounds[1:])
    ends = np.cumsum(counts)
    for i, (count, end) in enumerate(zip(counts.tolist(), ends.tolist())):
        if count:
            yield np.unique(shingles[end - count : end])
        else:
            yield whole[i : i + (words.bounds[i + 1] > words.bounds[i])]


def min_samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of one non-empty set."""
    best = None
    for start in range(0, len(shingles), 2048):
        part = (shingles[start : start + 2048, None] * _FACTORS + _SHIFTS).min(axis=0)
        best = part if best is None else np.minimum(best, part)
    return best


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of how many samples fall on each bit."""
    places = mix(samples ^ _SAMPLE_KEYS) % np.uint64(SKETCH_BITS)
    parity = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8))


def most_different_bits(similarity: float) -> int:
    """Differing sketch bits up to which a pair may still have this similarity."""
    error = np.sqrt(similarity * (1 - similarity) / SAMPLES)
    differing = 2 * SAMPLES * min(1.0, 1 - similarity + SLACK * error)
    share = (1 - np.exp(-2 * differing / SKETCH_BITS)) / 2
    return int(np.ceil(SKETCH_BITS * share + SLACK * np.sqrt(SKETCH_BITS * share * (1 - share) * differing / SKETCH_BITS)))


def _profiles(length: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                size = len(texts.offsets) - 1
                count, keys = np.zeros(size, np.int64), np.zeros((2, size), np.uint64)
                bands, sketches = np.zeros((size, BANDS), np.uint64), np.zeros((size, SKETCH_BITS // 8), np.uint8)
                for i, shingles in enumerate(shingle_sets(texts, length)):
                    count[i] = len(shingles)
                    if len(shingles):
                        keys[0, i] = shingles.sum()
                        keys[1, i] = mix(shingles * np.uint64(0x9E3779B97F4A7C15)).sum()
                        samples = min_samples(shingles)
                        sketches[i] = odd_sketch(samples)
                        bands[i] = mix(samples ^ _SAMPLE_KEYS).reshape(BANDS, BAND_ROWS).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, size),
                        pa.array(count),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                        pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )

    return profile


def _sets(length: int, wanted: Broadcast):
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_match(wanted, batch.column(0))))
            for texts in text_chunks(batch.column(1)):
                sets = list(shingle_sets(texts, length))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(sets)),
                        pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
                    ],
                    ["doc_id", "shingles"],
                )

    return with_sets


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of some sets, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(counts > 1) - 1
    shared = (counts > 1)[column]
    owner, column = owner[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total.astype(np.int64)


def block_links(ids: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the documents of a block, one for each document that is not the first of its group."""
    words = sketches.view(np.uint64)
    near = np.zeros((len(ids), len(ids)), np.uint16)
    for k in range(words.shape[1]):
        near += np.bitwise_count(words[:, None, k] ^ words[None, :, k])
    close = near <= most_different_bits(percent / 100)
    np.fill_diagonal(close, False)
    chosen = np.flatnonzero(close.any(axis=1))
    if not len(chosen):
        return []
    sizes = np.array([len(sets[i]) for i in chosen])
    both = shared_counts([sets[i] for i in chosen])
    linked = close[np.ix_(chosen, chosen)] & (100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))
    group = np.arange(len(chosen))
    while True:
        lowest = np.minimum(group, np.where(linked, group[None, :], len(chosen)).min(axis=1))
        if (lowest == group).all():
            break
        group = lowest
    return [(int(ids[chosen[i]]), int(ids[chosen[g]])) for i, g in enumerate(group.tolist()) if g != i]


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        ids, clusters = table["doc_id"].to_numpy(), table["cluster"].to_numpy()
        lists = table["shingles"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        values, ends = lists.values.to_numpy(zero_copy_only=False).view(np.uint64), lists.offsets.to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        found: list[tuple[int, int]] = []
        cuts = [0, *(np.flatnonzero(np.diff(clusters)) + 1).tolist(), len(ids)]
        for low, high in zip(cuts, cuts[1:]):
            sets = [values[ends[i] : ends[i + 1]] for i in range(low, high)]
            found += block_links(ids[low:high], sketches[low:high], sets, percent)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return compare


def _candidate_clusters(classes: DataFrame) -> DataFrame:
    """Clusters of classes that share a band with one another, directly or not."""
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return components(banded.join(first, "band").where("doc_id > first").select("doc_id", "first"))


def near_duplicate_groups(
    docs: DataFrame, similarity: float = 0.8, length: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets are similar.

    Two documents are linked when the Jaccard similarity of their sets of
    ``length``-word shingles (A-Z in lower case) is at least ``similarity``,
    taken in whole percent; a group is everything reachable by links. A text
    with fewer words is one shingle. A null, empty or blank text has an empty
    set and is linked with nothing, as is a row without an id. Rows that repeat
    an id are one document. Other columns of ``docs`` are ignored.
    Returns ``doc_id, n_shingles, component_id, kept``, one row for each row
    of ``docs``: ``component_id`` is the smallest id of the group and ``kept``
    marks its document.

    All pairs of a cluster are compared inside blocks of at most about 512
    classes, and only one link for each document leaves a block.
    """
    bound_text_batches(docs.sparkSession)
    percent = round(100 * similarity)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    profiles = materialize(docs.mapInArrow(_profiles(length), PROFILE), "profiles")
    same_set = ["set_a", "set_b", "n_shingles"]
    filled = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    member = filled.select("doc_id", *same_set).join(classes, same_set)
    member = materialize(member.groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "members")
    heads = profiles.join(member.where("doc_id = class_id").select("doc_id"), "doc_id").select("doc_id", "bands", "sketch")
    clusters = materialize(_candidate_clusters(heads).withColumnRenamed("component", "cluster"), "clusters")

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    bins = max(1, clusters.count() // BLOCK)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (
        clusters.join(sizes, "cluster")
        .withColumnRenamed("node", "doc_id")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .select("doc_id", "cluster", "blocks", "block")
    )
    compared = (
        docs.mapInArrow(_sets(length, id_filter(clusters.select("node"))), "doc_id long, shingles array<long>")
        .join(placed, "doc_id")
        .join(profiles.select("doc_id", "sketch"), "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("home", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")))
        .groupBy("blocks", "home", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInArrow(_compare(percent), LINKS)
    )
    groups = components(compared).select(F.col("node").alias("class_id"), F.col("component"))
    found = member.join(groups, "class_id", "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        profiles.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
