"""Seeded sampling and exact-size splits.

Every draw is a deterministic order on a salted MD5 of the row's key, so it
does not depend on partitioning, task order or retries.

An exact split ("the first T rows by hash") needs only the row at rank T, not
the rank of every row. It is selected in two steps: rows are counted by the
first hex digits of their hash, the running sum of these counts tells which
bucket holds rank T, and only that bucket is sorted. Every row is then
labelled by comparing its key with the selected one. So no row is shuffled or
sorted for its label, and texts never are. MD5 spreads rows evenly over the
buckets, so the sorted one is small even when one group holds most rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.text import seeded_md5, seeded_md5_tagged
from wordcast.storage import materialize

# Hex digits of the hash used as the bucket: 16**4 = 65,536 buckets per group.
BUCKET_HEX_DIGITS = 4


def select_cuts(
    df: DataFrame, hash_col: str, tie_cols: Sequence[str], ranks: Callable[[Column], Sequence[Column]], groups: Sequence[str] = ()
) -> DataFrame:
    """The rows that stand at some ranks by hash, then ties, within ``groups``.

    ``ranks`` gives the wanted ranks (from 1) for the size of a group. Returns
    one row per group: ``*groups, cuts``, where ``cuts`` maps the position of
    a rank to ``struct(hash, *ties)``. A rank of 0 has no entry. There should
    be few groups, and rows should differ in hash or ties.
    """
    groups = list(groups)
    row = F.struct(F.col(hash_col), *tie_cols)
    keyed = df.select(*groups, F.substring(hash_col, 1, BUCKET_HEX_DIGITS).alias("bucket"), row.alias("row"))
    sizes = keyed.groupBy(*groups, "bucket").agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*groups)
    running = sizes.select(
        *groups,
        "bucket",
        "rows",
        F.sum("rows").over(whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"),
        F.sum("rows").over(whole).alias("size"),
    )
    wanted = (
        running.select(*groups, "bucket", "rows", "up_to", F.posexplode(F.array(*ranks(F.col("size")))).alias("cut", "rank"))
        .withColumn("nth", F.col("rank") - F.col("up_to") + F.col("rows"))
        .where((F.col("nth") >= 1) & (F.col("nth") <= F.col("rows")))
        .select(*groups, "bucket", "cut", "nth")
    )
    place = F.row_number().over(Window.partitionBy(*groups, "bucket", "cut").orderBy("row"))
    found = keyed.join(F.broadcast(wanted), [*groups, "bucket"]).withColumn("place", place).where("place = nth")
    return found.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("cut", "row"))).alias("cuts"))


def with_cuts(
    df: DataFrame, hash_col: str, tie_cols: Sequence[str], ranks: Callable[[Column], Sequence[Column]], groups: Sequence[str] = ()
) -> tuple[DataFrame, Callable[[int], Column]]:
    """``df`` with the cuts of its group, and a function that tells whether a row is within the i-th rank."""
    cuts = select_cuts(df, hash_col, tie_cols, ranks, groups).withColumn("_all", F.lit(1))
    joined = df.withColumn("_all", F.lit(1)).join(F.broadcast(cuts), ["_all", *groups], "left")

    def within(i: int) -> Column:
        return F.coalesce(F.struct(F.col(hash_col), *tie_cols) <= F.try_element_at("cuts", F.lit(i)), F.lit(False))

    return joined, within


def rounded_share(frac: float, size: Column) -> Column:
    """``frac * size`` rounded half to even, as a long."""
    return F.bround(F.lit(float(frac)) * size.cast("double"), 0).cast("long")


def sample_lines(tagged: DataFrame, k: int = 500, seed: int = 133) -> DataFrame:
    """At most ``k`` lines per source: the smallest salted hashes, ties by line number.

    ``tagged`` holds ``source, line_no, lang, text``. The per-source limit is
    applied partially in every task before the shuffle, so a file holding a
    large share of the corpus sends at most k rows per task.
    Columns: ``doc_id, line_no, lang, text``.
    """
    h = seeded_md5(seed, "source", "line_no")
    order = Window.partitionBy("source").orderBy("_h", "line_no")
    return (
        tagged.withColumn("_h", h)
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= k)
        .select(F.col("source").alias("doc_id"), "line_no", "lang", "text")
    )


def concat_by_source(sampled: DataFrame) -> DataFrame:
    """Join each source's sampled lines in line order with single spaces.

    Null texts are skipped; empty texts still add their separator. The
    input must be bounded per source (a sample), because each source becomes
    one row. Columns: ``doc_id, lang, text``.
    """
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    return sampled.groupBy("doc_id", "lang").agg(
        F.array_join(F.transform(ordered, lambda s: s["text"]), " ").alias("text")
    )


def train_test_split(lines: DataFrame, frac: float = 0.75, seed: int = 133) -> DataFrame:
    """Disjoint, complete split of ``doc_id, line_no, text`` lines.

    Lines are ordered by the salted hash, then source and line number; the
    first ``round_half_even(frac * N)`` are ``train``, the rest ``test``.
    Columns: ``doc_id, line_no, split, text``.
    """
    hashed = lines.withColumn("_h", seeded_md5(seed, "doc_id", "line_no"))
    cut, within = with_cuts(hashed, "_h", ["doc_id", "line_no"], lambda size: [rounded_share(frac, size)])
    label = F.when(within(0), "train").otherwise("test")
    return cut.select("doc_id", "line_no", label.alias("split"), "text")


def growing_training_sets(
    lines: DataFrame, percents: Sequence[int], frac: float = 0.75, seed: int = 133
) -> DataFrame:
    """The split of :func:`train_test_split` with nested training sets.

    ``percent`` is the smallest of ``percents`` whose set holds the line: with
    T training lines, the set of p percent is the first
    ``round_half_even(p * T / 100)`` of them in the order of the split. It is
    null for test lines and for training lines beyond the largest set.
    Columns: ``split, percent, text``.
    """
    hashed = lines.withColumn("_h", seeded_md5(seed, "doc_id", "line_no"))
    percents = sorted(percents)

    def ranks(size: Column) -> list[Column]:
        train = rounded_share(frac, size)
        return [train, *(F.bround(train * F.lit(p) / F.lit(100.0)).cast("long") for p in percents)]

    cut, within = with_cuts(hashed, "_h", ["doc_id", "line_no"], ranks)
    sets = [F.when(within(i), F.lit(p)) for i, p in enumerate(percents, 1)]
    split = F.when(within(0), "train").otherwise("test")
    return cut.select(split.alias("split"), F.coalesce(*sets).cast("int").alias("percent"), "text")


def overlapping_draws(lines: DataFrame, train_frac: float = 0.75, test_frac: float = 0.25, seed: int = 133) -> DataFrame:
    """Two independent exact-size draws from the same lines, so they overlap.

    Each draw orders lines by its own salted hash (``seed:train:...`` and
    ``seed:test:...``). Columns: ``doc_id, line_no, in_train, in_test`` for
    every line chosen by either draw.
    """
    drawn = lines.select("doc_id", "line_no")
    chosen = []
    for tag, frac in (("train", train_frac), ("test", test_frac)):
        hashed = drawn.withColumn("_h", seeded_md5_tagged(seed, tag, "doc_id", "line_no"))
        cut, within = with_cuts(hashed, "_h", ["doc_id", "line_no"], lambda size, frac=frac: [rounded_share(frac, size)])
        chosen.append(f"in_{tag}")
        drawn = cut.withColumn(chosen[-1], within(0)).select("doc_id", "line_no", *chosen)
    return drawn.where(F.col("in_train") | F.col("in_test"))


def stratified_split(counts: DataFrame, frac: float = 0.75, seed: int = 133) -> DataFrame:
    """Label n-gram rows ``train``/``test`` within each ``(lang, n)`` group.

    Within a group of C rows ordered by the salted hash of ``lang:ngram``,
    then ngram, the first ``round_half_even(frac * C)`` rows are ``train``.
    The counts are written once, since selecting the cuts reads them too.
    Columns: ``lang, ngram, n, frequency, split``.
    """
    hashed = materialize(counts, "split-counts").withColumn("_h", seeded_md5(seed, "lang", "ngram"))
    cut, within = with_cuts(hashed, "_h", ["ngram"], lambda size: [rounded_share(frac, size)], ["lang", "n"])
    label = F.when(within(0), "train").otherwise("test")
    return cut.select("lang", "ngram", "n", "frequency", label.alias("split"))
