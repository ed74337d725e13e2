"""Near-duplicate vectors by an exact range join over pivots.

Unit vectors are at most some distance apart when their cosine reaches the
threshold. A few vectors serve as pivots; each vector is at home with its
nearest one, and the vectors of a pivot are packed into blocks. By the
triangle inequality two blocks can only hold partners when their pivots are
not further apart than both blocks reach, so only such blocks are compared.
Blocks are stored once and read by each task that compares them: what is
written grows with the vectors, not with the pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from wordcast.llm.links import components
from wordcast.storage import materialize

#: Vectors for each pivot, and the largest number of pivots.
PER_PIVOT, MOST_PIVOTS = 8192, 256
#: Vectors of a block, about; larger cells are packed into several.
BLOCK = 2048
#: Guards the triangle inequality against rounding.
ROUNDING = 1e-9

_FOUND = "id long, other long, n long"


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    # Scaling by the largest part first keeps very large and very small vectors finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _place(pivots: Broadcast):
    """Add the cell of each vector, that of its nearest pivot of the same length, and the distance to the pivot."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes, cells, away = pc.list_value_length(vectors).to_numpy(), np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for size in np.unique(sizes):
                around = np.flatnonzero([len(row) == size for row in pivots.value])
                if len(around):
                    rows = np.flatnonzero(sizes == size)
                    units = _unit(vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size))
                    distance = np.sqrt(np.maximum(2 - 2 * (units @ np.array([pivots.value[i] for i in around]).T), 0))
                    cells[rows], away[rows] = around[distance.argmin(axis=1)], distance.min(axis=1)
            columns = [*batch.columns, pa.array(cells), pa.array(away)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "away"])

    return place


def _pack(pivots: Broadcast):
    """One row for the vectors of a block: its reach around the pivot, how far the pivot is from all others, and the data."""

    def pack(table: pa.Table) -> pa.Table:
        cell, size = table["cell"][0].as_py(), table["size"][0].as_py()
        near = pivots.value[cell]
        gaps = [float(np.sqrt(max(2 - 2 * (near @ row), 0))) if len(row) == size == len(near) else 0.0 for row in pivots.value]
        return pa.table(
            {
                "label": table["label"][:1], "size": table["size"][:1], "cell": table["cell"][:1], "part": table["part"][:1],
                "radius": pa.array([pc.max(table["away"]).as_py()]), "gaps": pa.array([gaps]),
                "ids": pa.array([table["id"].to_numpy().tobytes()]), "weights": pa.array([table["weight"].to_numpy().tobytes()]),
                "vectors": pa.array([table["vector"].combine_chunks().flatten().to_numpy().tobytes()]),
            }
        )

    return pack


def _links(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], least: float) -> pa.RecordBatch:
    """Links between two blocks of ``ids, weights, vectors``: their number for each vector, and some that connect the same vectors."""
    linked = _unit(left[2]) @ _unit(right[2]).T >= least
    itself = left[0][0] == right[0][0]
    linked &= left[0][:, None] != right[0][None, :]
    ids, counts = left[0], linked @ right[1]
    if not itself:
        ids, counts = np.concatenate([ids, right[0]]), np.concatenate([counts, left[1] @ linked])
    nodes = np.unique(ids)
    rows, columns = np.searchsorted(nodes, left[0]), np.searchsorted(nodes, right[0])
    # One link to the lowest of its group for each vector.
    group, far = np.arange(len(nodes)), len(nodes)
    while linked.any():
        lower = group.copy()
        nearest = np.where(linked, group[columns][None, :], far).min(axis=1)
        np.minimum.at(lower, rows, nearest)
        np.minimum.at(lower, columns, np.where(linked, np.minimum(nearest, group[rows])[:, None], far).min(axis=0))
        if (lower == group).all():
            break
        group = lower
    tied, counted = np.flatnonzero(group != np.arange(len(nodes))), np.flatnonzero(counts)
    columns = [
        np.concatenate([ids[counted], nodes[tied]]), np.concatenate([ids[counted], nodes[group[tied]]]),
        np.concatenate([counts[counted], np.zeros(len(tied), np.int64)]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["id", "other", "n"])


def _join(least: float, kind: type):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size = batch.column("size")[row].as_py()
                ids, weights, vectors, *other = (
                    np.frombuffer(batch.column(name)[row].as_buffer(), dtype)
                    for side in ("", "other_")
                    for name, dtype in ((side + "ids", np.int64), (side + "weights", np.int64), (side + "vectors", kind))
                )
                yield _links((ids, weights, vectors.reshape(-1, size)), (*other[:2], other[2].reshape(-1, size)), least)

    return join


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, without null or non-finite parts."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``least``.

    Returns ``vec_id, n_links, component_id, kept`` for each row: how many
    other vectors it is linked with, the smallest id reachable over links, and
    whether that is its own. Vectors that are null, zero, or hold null or
    non-finite parts, and those without a label or an id, are linked with
    nothing, as are vectors of different length. Equal vectors are joined
    once, with their number as weight. Ids should be unique: rows that repeat
    an id count as copies. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = "float" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast(f"array<{kind}>").alias("vector"),
    )
    sound = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    same = sound.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    classes = materialize(same.select("label", "id", "weight", "vector"), "vectors")
    wanted = min(MOST_PIVOTS, 1 + classes.count() // PER_PIVOT)
    pivots = classes.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()
    pivots = spark.sparkContext.broadcast([_unit(np.array([row.vector]))[0] for row in pivots])

    sized = classes.select("label", "id", "weight", "vector", F.size("vector").alias("size"))
    placed = sized.mapInArrow(_place(pivots), f"label string, id long, weight long, vector array<{kind}>, size int, cell int, away double")
    cell = ["label", "size", "cell"]
    parts = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    placed = placed.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")
    packed = "label string, size int, cell int, part int, radius double, gaps array<double>, ids binary, weights binary, vectors binary"
    blocks = materialize(placed.groupBy(*cell, "part").applyInArrow(_pack(pivots), packed), "vector-blocks")

    # Each task reads two sets of blocks from storage, so no vector is copied into a shuffle for the blocks it meets.
    others = blocks.select(*(F.col(name).alias(f"other_{name}") for name in blocks.columns if name != "gaps"))
    reach = F.col("radius") + F.col("other_radius") + float(np.sqrt(2 - 2 * least)) + ROUNDING
    meet = (
        (F.col("label") == F.col("other_label")) & (F.col("size") == F.col("other_size"))
        & (F.struct("cell", "part") <= F.struct("other_cell", "other_part"))
        & (F.get("gaps", F.col("other_cell")) <= reach)
    )
    pairs = blocks.join(others.hint("shuffle_replicate_nl"), meet)
    data = ["ids", "weights", "vectors"]
    found = pairs.select("size", *data, *(f"other_{name}" for name in data)).mapInArrow(_join(least, np.float32 if kind == "float" else np.float64), _FOUND)
    found = materialize(found, "vector-links")

    groups = components(found.where("n = 0").select("id", "other")).withColumnRenamed("node", "id")
    links = found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    members = (
        sound.join(classes, ["label", "vector"])
        .select("vec_id", "id", "weight")
        .join(links, "id", "left")
        .join(groups, "id", "left")
        .groupBy("vec_id")
        .agg(
            F.max(F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.min(F.coalesce("component", "id")).alias("component_id"),
        )
    )
    return rows.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )
