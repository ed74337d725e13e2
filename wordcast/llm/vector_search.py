"""Exact top-k search by inner product, branch and bound over dimension blocks.

A task holds some candidates in vertical layout: one row for each dimension,
those that weigh most first. Scores of a query grow block by block. What the
remaining dimensions can add is at most the product of the lengths of both
remainders (Cauchy-Schwarz), so candidates that can't reach the best ``k``
scores known so far are dropped, and the others are moved together before the
next block. Nothing that belongs to an answer is ever dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wordcast.storage import materialize

#: Candidates and queries that meet in one task.
CANDIDATES, QUERIES = 8192, 1024
#: Dimensions that are added at a time.
STEP = 8
#: Parts of this size or more count as not finite, which keeps all sums finite.
TOO_LARGE = 1e100
#: Relative room for rounding in bounds, and the size below which sums of whole numbers are exact.
ROUNDING, EXACT = 1e-9, 2.0**52

_FOUND = "query_row long, query_id long, vec_id long, score long"


def _whole_numbers(column: pa.ChunkedArray, size: int, scale: float) -> np.ndarray:
    """Vectors as rows of scaled whole numbers."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * flat.astype(np.float64)).reshape(-1, size)


def _remainders(values: np.ndarray) -> np.ndarray:
    """Length of every column of ``values``, and of what is left of it after each block of dimensions."""
    blocks = np.add.reduceat(np.square(values), np.arange(0, len(values), STEP), axis=0)
    left = np.cumsum(blocks[::-1], axis=0)[::-1]
    return np.sqrt(np.vstack([left, np.zeros((1, values.shape[1]))]))


def _exact_scores(query: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scores of few candidates in unbounded whole numbers, cut to the range of a long."""
    query = [int(x) for x in query]
    sums = [sum(x * int(y) for x, y in zip(query, column)) for column in values.T]
    return np.array([max(min(x, 2**63 - 1), 1 - 2**63) for x in sums], np.int64)


def best_candidates(
    query: np.ndarray, values: np.ndarray, left: np.ndarray, live: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``values`` that may be among the ``k`` best for ``query``, and their scores.

    ``left`` holds the remainders of ``values``, ``live`` the columns to look at.
    Ties with the k-th score are all returned.
    """
    rest = _remainders(query[:, None])[:, 0]
    largest = rest[0] * left[0, live].max(initial=0)
    sums = np.zeros(len(live))
    least = -np.inf
    for block, start in enumerate(range(0, len(values), STEP)):
        sums = sums + query[start : start + STEP] @ values[start : start + STEP, live]
        if len(live) <= k:
            continue
        leaders = live[np.argpartition(sums, -k)[-k:]]
        least = max(least, (query @ values[:, leaders]).min())
        reachable = sums + rest[block + 1] * left[block + 1, live] >= least - ROUNDING * largest
        live, sums = live[reachable], sums[reachable]
    if largest < EXACT:
        return live, sums.astype(np.int64)
    return live, _exact_scores(query, values[:, live])


def _search(k: int, scale: float):
    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        size = asked["size"][0].as_py() if len(asked) and len(given) else 0
        if size:
            queries = _whole_numbers(asked["vector"], size, scale)
            values = _whole_numbers(given["vector"], size, scale).T
            heavy_first = np.argsort(-np.square(values).sum(axis=1), kind="stable")
            values, queries = np.ascontiguousarray(values[heavy_first]), queries[:, heavy_first]
            left = _remainders(values)
            rows, ids = given["row"].to_numpy(), given["vec_id"].to_numpy()
            for row, query_id, query in zip(asked["row"].to_numpy(), asked["vec_id"].to_numpy(), queries):
                live, scores = best_candidates(query, values, left, np.flatnonzero(rows != row), k)
                first = np.lexsort((ids[live], -scores))[:k]
                found.append((np.full(len(first), row), np.full(len(first), query_id), ids[live][first], scores[first]))
        names = ["query_row", "query_id", "vec_id", "score"]
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table({name: column.astype(np.int64) for name, column in zip(names, columns)})

    return search


def _sound(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def exact_top_k(
    vectors: DataFrame, asked: Column, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``asked`` holds.

    Each part ``x`` of a vector counts as ``floor(scale * x)``, so scores are
    whole numbers and exact. Every row but the query's own is a candidate.
    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the
    smaller id, and all candidates if there are fewer than ``k``.

    Rows without an id and vectors that are null, empty, or hold null or
    non-finite parts take no part; vectors of different length are not
    compared. Rows that repeat an id are vectors of their own, as queries and
    as candidates. Scores beyond the range of a long are cut to it. Other
    columns are ignored.

    Queries and candidates are dealt into groups of bounded size, and each
    pair of groups meets in one task, so neither side is ever held whole.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(asked, F.lit(False)).alias("asked"),
    )
    rows = rows.where(F.col("vec_id").isNotNull() & _sound(F.col("vector")))
    rows = materialize(rows.select("*", F.size("vector").alias("size"), F.monotonically_increasing_id().alias("row")), "vectors")
    total, queries = rows.agg(F.count("*"), F.count_if("asked")).first()
    parts, query_parts = -(-total // CANDIDATES) or 1, -(-queries // QUERIES) or 1

    def part(of: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    cell = ["size", "part", "query_part"]
    given = rows.select("size", "row", "vec_id", "vector", part(parts).alias("part"), every(query_parts).alias("query_part"))
    asking = rows.where("asked").select("size", "row", "vec_id", "vector", part(query_parts).alias("query_part"), every(parts).alias("part"))
    found = asking.groupBy(*cell).cogroup(given.groupBy(*cell)).applyInArrow(_search(k, scale), _FOUND)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
