"""N-gram extraction and counting.

Lines are tokenized by a column expression (see
:mod:`wordcast.functions.text`), then every run of ``min_n`` to ``max_n``
consecutive tokens becomes one row.

Counting within lines (:func:`count_line_ngrams`) shuffles one run per word
instead: the longest one that starts there, which holds all shorter ones.
Runs are dealt out by their first two words, so every n-gram that begins
with these words is counted where the runs arrive. Equal runs of a batch of
lines are summed before the shuffle, and runs travel packed, many to a row.
A task counts a few buckets of first words at a time, so its memory does not
grow with its share of the corpus.

N-grams that run across lines (a whole file taken as one document) are built
without ever putting a file in one row: every line keeps its own tokens, the
lines get global token positions from two small prefix-sum tables, and only
the few tokens next to each line end are shuffled to stitch the runs that
cross it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per block for the two-level running token offsets within a document.
OFFSET_BLOCK_LINES = 4096

# Buckets of first words in which runs are packed, and the size of text from which buckets are counted apart.
RUN_BUCKETS = 4096
RUN_BYTES = 16 << 20
_HASH_PRIME = (1 << 31) - 1


def ngram_structs(tokens: Column, min_n: int = 1, max_n: int = 4, with_pos: bool = False) -> Column:
    """Array of ``struct(pos, n, ngram)`` for every run of min_n..max_n tokens.

    ``pos`` is 1-based. A line of t tokens gives ``max(t - n + 1, 0)`` runs
    of order n; no padding is added.
    """
    size = F.size(tokens)
    orders = F.sequence(F.lit(min_n), F.lit(max_n))

    def runs_from(p: Column) -> Column:
        fitting = F.filter(orders, lambda n: p + n - 1 <= size)
        return F.transform(
            fitting,
            lambda n: F.struct(
                p.alias("pos"), n.alias("n"), F.array_join(F.slice(tokens, p, n), " ").alias("ngram")
            ),
        )

    starts = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(starts, runs_from))


def extract_ngrams(
    lines: DataFrame,
    keys: Sequence[str] = ("doc_id", "line_no"),
    tokens: str = "tokens",
    min_n: int = 1,
    max_n: int = 4,
) -> DataFrame:
    """One row per line, start position and order: ``*keys, pos, n, ngram``.

    Repeated n-grams within a line are separate rows and runs never cross
    lines.
    """
    return _exploded_ngrams(lines.select(*keys, F.col(tokens).alias("_tokens")), keys, min_n, max_n)


def _exploded_ngrams(tokenized: DataFrame, keep: Sequence[str], min_n: int, max_n: int) -> DataFrame:
    """``*keep, pos, n, ngram`` for every run of ``_tokens``.

    Starts and orders are exploded one after the other. Spark compiles these
    steps, while it interprets functions of array elements row by row. Lines
    without tokens go once through the first step (an "outer" explode): Spark
    would otherwise clean every line twice to leave them out earlier.
    """
    starts = tokenized.select(*keep, "_tokens", F.posexplode_outer("_tokens").alias("_start", "_token"))
    orders = starts.select(*keep, "_tokens", "_start", F.explode(F.array(*map(F.lit, range(min_n, max_n + 1)))).alias("n"))
    return orders.where(F.col("_start") + F.col("n") <= F.size("_tokens")).select(
        *keep, (F.col("_start") + 1).alias("pos"), "n", F.array_join(F.slice("_tokens", F.col("_start") + 1, F.col("n")), " ").alias("ngram")
    )


def filter_term_length(grams: DataFrame, min_chars: int = 3) -> DataFrame:
    """Keep n-grams whose whole text, spaces included, has at least min_chars code points."""
    return grams.where(F.length("ngram") >= min_chars)


def count_ngrams(grams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Frequency of each n-gram within each ``by`` group: ``*by, ngram, n, frequency``."""
    return grams.groupBy(*by, "ngram", "n").agg(F.count(F.lit(1)).alias("frequency"))


def _words_of_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different words of a batch of ``words`` rows, and for each word in turn its place among them and its row."""
    lists = pc.split_pattern(batch.column("words"), " ")
    coded = lists.flatten().dictionary_encode()
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    codes, line = coded.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
    kept = filled[codes] if len(codes) else np.zeros(0, bool)
    return coded.dictionary, codes[kept], line[kept]


def _term_buckets(words: pa.Array, codes: np.ndarray, line: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of each word in turn, and of its pair with the next word of the line, or else -1."""
    hashes = np.fromiter((crc32(word) for word in words.cast(pa.binary()).to_pylist()), np.int64, len(words))[codes]
    pairs = np.full(len(codes), -1)
    pairs[:-1] = np.where(line[1:] == line[:-1], (hashes[:-1] * 31 + hashes[1:]) % _HASH_PRIME % buckets, -1)
    return hashes % buckets, pairs


def lines_per_term_bucket(lines: DataFrame, by: str, buckets: int) -> DataFrame:
    """How many lines hold a word or pair of words of each hash bucket: ``by, bucket, doc_freq``.

    ``lines`` holds ``by, words``. A task adds up ``buckets`` numbers for each value of ``by``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            words, codes, line = _words_of_batch(batch)
            single, pairs = _term_buckets(words, codes, line, buckets)
            held = np.sort(np.concatenate([line * buckets + single, (line * buckets + pairs)[pairs >= 0]]))
            held = held[np.diff(held, prepend=-1) != 0]
            groups = batch.column(by).dictionary_encode(null_encoding="encode")
            group = groups.indices.to_numpy()[held // buckets]
            for i, name in enumerate(groups.dictionary.to_pylist()):
                sums[name] = sums.get(name, 0) + np.bincount(held[group == i] % buckets, minlength=buckets)
        for name, found in sums.items():
            places = np.flatnonzero(found)
            columns = [pa.array([name] * len(places), pa.string()), pa.array(places.astype(np.int32)), pa.array(found[places])]
            yield pa.RecordBatch.from_arrays(columns, [by, "bucket", "doc_freq"])

    parts = lines.select(by, "words").mapInArrow(counted, f"`{by}` string, bucket int, doc_freq long")
    return parts.groupBy(by, "bucket").agg(F.sum("doc_freq").alias("doc_freq"))


def lines_per_ngram(lines: DataFrame, by: str, frequent: dict[str, np.ndarray], buckets: int, max_n: int = 4) -> DataFrame:
    """How many lines hold each n-gram whose words and pairs all lie in ``frequent`` buckets: ``by, ngram, n, doc_freq``.

    ``lines`` holds ``by, words``, and ``frequent`` the buckets for each value of ``by``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, codes, line = _words_of_batch(batch)
            groups = batch.column(by).dictionary_encode(null_encoding="encode")
            single, pairs = _term_buckets(words, codes, line, buckets)
            group = groups.indices.to_numpy()[line]
            wanted, joined = np.zeros(len(codes), bool), np.zeros(len(codes) + max_n, bool)
            for i, name in enumerate(groups.dictionary.to_pylist()):
                own = np.flatnonzero(group == i)
                wanted[own] = np.isin(single[own], frequent.get(name, []))
                joined[own] = np.isin(pairs[own], frequent.get(name, []))
            # N-grams that begin at ``start``, as places in ``texts``; each order extends the one before by a word.
            start, texts = np.flatnonzero(wanted), words
            gram = codes[start].astype(np.int64)
            for n in range(1, max_n + 1):
                if n > 1:
                    longer = joined[start + n - 2]
                    start, gram = start[longer], gram[longer]
                    longest, gram = np.unique(gram * len(words) + codes[start + n - 1], return_inverse=True)
                    parts = [texts.take(pa.array(longest // max(len(words), 1))), words.take(pa.array(longest % max(len(words), 1)))]
                    texts = pc.binary_join_element_wise(*parts, " ")
                size = max(len(texts), 1)
                held = np.unique(line[start] * np.int64(size) + gram)
                places, found = np.unique(groups.indices.to_numpy()[held // size] * np.int64(size) + held % size, return_counts=True)
                columns = [groups.dictionary.take(pa.array(places // size)), texts.take(pa.array(places % size))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.full(len(places), n, np.int32)), pa.array(found)], [by, "ngram", "n", "doc_freq"]
                )

    parts = lines.select(by, "words").mapInArrow(counted, f"`{by}` string, ngram string, n int, doc_freq long")
    return parts.groupBy(by, "ngram", "n").agg(F.sum("doc_freq").alias("doc_freq"))


def _runs_of_batches(
    by: Sequence[str], reach: int, buckets: int = 0
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of up to ``reach`` words at every word of ``*by, words`` rows, and the single words, with their counts.

    With ``buckets``, runs are packed into one row for each bucket of first
    words: ``*by, n, bucket, words, counts``. There ``words`` holds the words
    of all its runs, separated by spaces, with nothing for a word past the
    end of the line, and ``counts`` their frequencies as 64-bit integers.
    """

    def counted(columns: dict[str, np.ndarray], dictionaries: dict[str, pa.Array], n: int) -> pa.RecordBatch:
        sums = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
        if buckets:
            return packed({name: sums[name].to_numpy() for name in sums.column_names}, dictionaries, n)
        taken = {name: dictionaries[name].take(sums[name].combine_chunks()) for name in columns}
        words = [taken.get(f"w{i}", pa.nulls(len(sums), pa.string())) for i in range(max(reach, 2))]
        head = words[0] if n == 1 else pc.binary_join_element_wise(*words[:2], " ")
        return pa.RecordBatch.from_arrays(
            [*(taken[name] for name in by), pa.array(np.full(len(sums), n, np.int32)), head, *words[2:], sums["count_all"].combine_chunks()],
            [*by, "n", "head", *(f"w{i}" for i in range(2, reach)), "frequency"],
        )

    def packed(sums: dict[str, np.ndarray], dictionaries: dict[str, pa.Array], n: int) -> pa.RecordBatch:
        words = dictionaries["w0"].fill_null("")
        hashes = np.fromiter((crc32(word) for word in words.cast(pa.binary()).to_pylist()), np.int64, len(words))
        bucket = hashes[sums["w0"]] if n == 1 else (hashes[sums["w0"]] * 31 + hashes[sums["w1"]]) % _HASH_PRIME
        bucket %= buckets
        group = np.zeros(len(bucket), np.int64)
        for name in by:
            group = group * len(dictionaries[name]) + sums[name]
        place = group * buckets + bucket
        order = np.argsort(place, kind="stable")
        first = np.flatnonzero(np.diff(place[order], prepend=-1))
        ends = np.append(first, len(order))
        codes = np.stack([sums[f"w{i}"][order] for i in range(1 if n == 1 else reach)], axis=1)
        runs = pa.ListArray.from_arrays(pa.array((ends * codes.shape[1]).astype(np.int32)), words.take(pa.array(codes.ravel())))
        counts = sums["count_all"][order].astype(np.int64)
        offsets = pa.py_buffer((ends * counts.itemsize).astype(np.int32))
        chosen = order[first]
        return pa.RecordBatch.from_arrays(
            [
                *(dictionaries[name].take(pa.array(sums[name][chosen])) for name in by),
                pa.array(np.full(len(first), n, np.int32)),
                pa.array(bucket[chosen].astype(np.int32)),
                pc.binary_join(runs, " "),
                pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(counts)]),
            ],
            [*by, "n", "bucket", "words", "counts"],
        )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, codes, line = _words_of_batch(batch)
            groups = {name: batch.column(name).dictionary_encode(null_encoding="encode") for name in by}
            dictionaries = {name: group.dictionary for name, group in groups.items()}
            columns = {name: group.indices.to_numpy()[line] for name, group in groups.items()}
            # The word i places on, or a null code past the end of the line.
            dictionaries |= {f"w{i}": pa.concat_arrays([words, pa.nulls(1, pa.string())]) for i in range(reach)}
            none = len(words)
            yield counted(columns | {"w0": codes}, dictionaries, 1)
            if reach == 1:
                continue
            for i in range(reach):
                later = np.full(len(codes), none, np.int32)
                same = line[i:] == line[: len(line) - i]
                later[: len(same)][same] = codes[i:][same]
                columns[f"w{i}"] = later
            pair = columns["w1"] != none
            yield counted({name: column[pair] for name, column in columns.items()}, dictionaries, 2)

    return runs


def _ngrams_of_runs(by: Sequence[str], reach: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Frequencies of all n-grams that packed runs begin with: ``*by, ngram, n, frequency``.

    The rows must come sorted by ``*by, n, bucket``, with all rows of a bucket
    in one task. Whole buckets are counted together up to ``RUN_BYTES``.
    """

    def counted(blocks: list[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
        texts = pa.concat_arrays([block.column("words") for block in blocks]).cast(pa.large_string())
        coded = pc.split_pattern(texts, " ").flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.string())
        codes = coded.indices.to_numpy().reshape(-1, 1 if n == 1 else reach).T.astype(np.int64)
        counts = np.frombuffer(b"".join(c for block in blocks for c in block.column("counts").to_pylist()), np.int64)
        none = pc.index(words, "").as_py()
        # Sorted runs that begin with the same words stand side by side. Two words make one sort key.
        pairs = [codes[i] * len(words) + codes[i + 1] if i + 1 < len(codes) else codes[i] for i in range(0, len(codes), 2)]
        order = np.lexsort(pairs[::-1])
        codes, counts = codes[:, order], counts[order]
        differs = np.zeros(len(order), bool)
        differs[0] = True
        for size, word in enumerate(codes, 1):
            differs[1:] |= word[1:] != word[:-1]
            if size < n:
                continue
            first = np.flatnonzero(differs)
            sums = np.add.reduceat(counts, first)
            whole = word[first] != none
            first, sums = first[whole], sums[whole]
            parts = [words.take(pa.array(codes[i][first])) for i in range(size)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(blocks[0].column(name).take(pa.array(np.zeros(len(first), np.int32))) for name in by),
                    pc.binary_join_element_wise(*parts, " "),
                    pa.array(np.full(len(first), size, np.int32)),
                    pa.array(sums),
                ],
                [*by, "ngram", "n", "frequency"],
            )

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, group, bucket, held = [], None, None, 0
        for batch in batches:
            start = 0
            sizes = pc.binary_length(batch.column("words")).to_pylist()
            keys = zip(*(batch.column(name).to_pylist() for name in [*by, "n"]))
            for row, (key, place, size) in enumerate(zip(keys, batch.column("bucket").to_pylist(), sizes)):
                if key != group or (place != bucket and held > RUN_BYTES):
                    if row > start:
                        blocks.append(batch.slice(start, row - start))
                    if blocks:
                        yield from counted(blocks, group[-1])
                    blocks, start, held = [], row, 0
                group, bucket, held = key, place, held + size
            blocks.append(batch.slice(start))
        if blocks:
            yield from counted(blocks, group[-1])

    return grams


def count_line_ngrams(
    lines: DataFrame, words: Column, by: Sequence[str] = (), min_n: int = 1, max_n: int = 4, min_chars: int = 3
) -> DataFrame:
    """Frequency of each n-gram within lines, per ``by`` group: ``*by, ngram, n, frequency``.

    ``words`` gives the tokens of a line in one string, separated by spaces.
    N-grams of fewer than ``min_chars`` code points are left out.
    """
    by = list(by)
    texts = lines.select(*by, words.alias("words"))
    types = "".join(f"`{name}` {texts.schema[name].dataType.simpleString()}, " for name in by)
    runs = texts.mapInArrow(_runs_of_batches(by, max_n, RUN_BUCKETS), types + "n int, bucket int, words string, counts binary")
    dealt = runs.repartition(*by, "bucket").sortWithinPartitions(*by, "n", "bucket")
    counts = dealt.mapInArrow(_ngrams_of_runs(by, max_n), types + "ngram string, n int, frequency long")
    return filter_term_length(counts.where(F.col("n") >= min_n), min_chars)


def doc_term_counts(grams: DataFrame, doc_keys: Sequence[str] = ("doc_id", "line_no")) -> DataFrame:
    """Occurrences of each n-gram within each document, in long form.

    Zero counts are never produced because only present pairs are grouped.
    """
    return grams.groupBy(*doc_keys, "ngram", "n").agg(F.count(F.lit(1)).alias("frequency"))


def line_term_counts(
    lines: DataFrame, keys: Sequence[str] = ("doc_id", "line_no"), min_n: int = 1, max_n: int = 4, min_chars: int = 3
) -> DataFrame:
    """:func:`doc_term_counts` when each row of ``*keys, tokens`` is a document of its own.

    Equal n-grams of a line stand side by side once they are sorted, so they
    are counted within the line and nothing is shuffled. Each step passes
    through a one-element explode, so Spark computes its array once and not
    again for every element that the next step reads.
    """

    def once(array: Column, name: str) -> Column:
        return F.explode(F.array(array)).alias(name)

    grams = F.filter(
        F.transform(ngram_structs(F.col("tokens"), min_n, max_n), lambda s: s["ngram"]), lambda g: F.length(g) >= min_chars
    )
    in_order = lines.select(*keys, once(F.array_sort(grams), "grams")).where(F.size("grams") > 0)
    places = F.sequence(F.lit(0), F.size("grams") - 1)
    first = F.filter(places, lambda i: (i == 0) | (F.get("grams", i) != F.get("grams", i - 1)))
    runs = in_order.select(*keys, "grams", once(first, "firsts"))
    counted = F.transform(
        "firsts",
        lambda i, nth: F.struct(
            F.get("grams", i).alias("ngram"), (F.coalesce(F.get("firsts", nth + 1), F.size("grams")) - i).cast("bigint").alias("frequency")
        ),
    )
    return runs.select(*keys, F.inline(counted)).select(
        *keys, "ngram", F.size(F.split("ngram", " ")).cast("int").alias("n"), "frequency"
    )


def line_ngram_occurrences(
    lines: DataFrame,
    tokens: Column,
    keep: Sequence[str] = (),
    min_n: int = 1,
    max_n: int = 4,
    min_chars: int = 3,
) -> DataFrame:
    """All kept n-gram occurrences of every line: ``*keep, ngram, n``."""
    grams = _exploded_ngrams(lines.select(*keep, tokens.alias("_tokens")), keep, min_n, max_n)
    return filter_term_length(grams.select(*keep, "ngram", "n"), min_chars)


def line_distinct_ngrams(
    lines: DataFrame,
    tokens: Column,
    keep: Sequence[str] = (),
    min_n: int = 1,
    max_n: int = 4,
    min_chars: int = 3,
) -> DataFrame:
    """Each n-gram once per line that contains it: ``*keep, ngram, n``.

    The de-duplication happens inside the line's array, so no shuffle is
    needed to count documents per term afterwards.
    """
    tokenized = lines.select(*keep, tokens.alias("_tokens"))
    # De-duplicate the n-gram strings, not (n, ngram) structs: Spark removes
    # duplicate strings with a hash set but compares structs pairwise, which
    # is quadratic on a line of thousands of tokens. Tokens hold no spaces,
    # so the order is the n-gram's space count plus one.
    distinct = F.array_distinct(F.transform(ngram_structs(F.col("_tokens"), min_n, max_n), lambda s: s["ngram"]))
    grams = tokenized.select(*keep, F.explode(distinct).alias("ngram")).select(
        *keep, "ngram", (F.size(F.split("ngram", " "))).cast("int").alias("n")
    )
    return filter_term_length(grams, min_chars)


def document_ngram_occurrences(
    lines: DataFrame,
    doc: Sequence[str],
    order: str,
    tokens: str = "tokens",
    max_n: int = 4,
    min_chars: int = 3,
    keep: Sequence[str] = (),
) -> DataFrame:
    """N-gram occurrences of documents made of ordered lines: ``*doc, *keep, ngram, n``.

    A document is all lines sharing ``doc``, read in ``order``; its token
    sequence is the concatenation of the lines' tokens, so runs of up to
    ``max_n`` tokens cross line ends. ``keep`` columns must be constant
    within a document. The result equals cleaning and tokenizing the joined
    document whenever the cleaning never merges characters across the space
    that separates two lines, which holds for both rule sets here.
    """
    doc = list(doc)
    group_cols = doc + list(keep)
    reach = max_n - 1
    # The tokenized lines feed three branches (runs within lines, token
    # offsets, line ends). One hash exchange by (document, line block) sits
    # under all three; Spark reuses it, so the cleaning runs once, and the
    # block sums and the window within blocks need no further shuffle. Blocks
    # also keep one very large document from landing in a single task.
    base = (
        lines.select(*group_cols, order, F.col(tokens).alias("tokens"))
        .where(F.size("tokens") > 0)
        .withColumn("block", F.floor(F.col(order) / OFFSET_BLOCK_LINES))
        .repartition(*group_cols, "block")
    )

    within = line_ngram_occurrences(base, F.col("tokens"), group_cols, 1, max_n, min_chars)
    if reach == 0:
        return within

    # Global position of each line's first token: offsets of line blocks
    # within the document plus offsets of lines within their block.
    sized = base.withColumn("t", F.size("tokens"))
    block_sizes = sized.groupBy(*group_cols, "block").agg(F.sum("t").alias("block_tokens"))
    block_offsets = block_sizes.select(
        *group_cols,
        "block",
        F.coalesce(
            F.sum("block_tokens").over(
                Window.partitionBy(*group_cols).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("block_offset"),
    )
    in_block = sized.select(
        *group_cols,
        "block",
        "t",
        F.slice("tokens", 1, reach).alias("head"),
        F.slice("tokens", F.greatest(F.lit(1), F.col("t") - reach + 1), reach).alias("tail"),
        F.coalesce(
            F.sum("t").over(
                Window.partitionBy(*group_cols, "block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("line_offset"),
    )
    placed = in_block.join(block_offsets, group_cols + ["block"]).select(
        *group_cols,
        (F.col("block_offset") + F.col("line_offset")).alias("start"),
        "t",
        "head",
        "tail",
    )

    # Each of a line's first tokens is sent to the line ends 1..reach
    # positions before it; any token that close after a line end is among
    # the first ``reach`` tokens of its own line, so heads are enough.
    next_tokens = (
        placed.select(*group_cols, "start", "head")
        .select(
            *group_cols,
            F.inline(
                F.transform("head", lambda tok, i: F.struct((F.col("start") + i).alias("pos"), tok.alias("tok")))
            ),
        )
        .select(
            *group_cols,
            "tok",
            "pos",
            F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("k"),
        )
        .withColumn("end_pos", F.col("pos") - F.col("k"))
        .where(F.col("end_pos") >= 0)
        .groupBy(*group_cols, "end_pos")
        .agg(F.array_sort(F.collect_list(F.struct("k", "tok"))).alias("after"))
    )

    ends = placed.select(*group_cols, (F.col("start") + F.col("t") - 1).alias("end_pos"), "tail")
    stitched = ends.join(next_tokens, group_cols + ["end_pos"]).select(
        *group_cols,
        "tail",
        F.transform("after", lambda s: s["tok"]).alias("after_tokens"),
        F.transform("after", lambda s: s["k"]).alias("after_k"),
    )
    # Keep only the contiguous run of following tokens (k = 1, 2, ...).
    contiguous = F.aggregate(
        "after_k",
        F.struct(F.lit(0).alias("len"), F.lit(True).alias("ok")),
        lambda acc, k: F.struct(
            F.when(acc["ok"] & (k == acc["len"] + 1), acc["len"] + 1).otherwise(acc["len"]).alias("len"),
            (acc["ok"] & (k == acc["len"] + 1)).alias("ok"),
        ),
    )["len"]
    seq = F.concat(F.col("tail"), F.slice("after_tokens", 1, contiguous))
    a = F.size("tail")
    total = F.size(seq)

    def crossing_from(i: Column) -> Column:
        # Runs start inside the tail (1-based i) and end after it.
        lengths = F.filter(F.sequence(F.lit(1), F.lit(max_n)), lambda n: (i + n - 1 > a) & (i + n - 1 <= total))
        return F.transform(lengths, lambda n: F.struct(n.alias("n"), F.array_join(F.slice(seq, i, n), " ").alias("ngram")))

    crossing = stitched.select(
        *group_cols,
        F.inline(F.flatten(F.transform(F.sequence(F.lit(1), a), crossing_from))),
    ).select(*group_cols, "ngram", F.col("n").cast("int"))
    crossing = filter_term_length(crossing, min_chars)
    return within.unionByName(crossing)
