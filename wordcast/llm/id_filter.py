"""A filter of fixed size for ids, so that large rows need not be shuffled to learn that no id matches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.llm.words import mix
from wordcast.storage import materialize

#: Bits of a filter (8 MB). With many more ids than this it lets most rows pass, and the joins behind it do all the work.
FILTER_BITS = 1 << 26
#: Bits that Spark's bitmap functions keep in one row.
_BUCKET_BITS = 4096 * 8


def filter_bits(cells: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """Bitmap of ``size`` bits from one column of numbers from 0 to ``size - 1``, merged on the executors."""
    cell = F.col(cells.columns[0]) + 1
    rows = (
        cells.groupBy(F.bitmap_bucket_number(cell).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    )
    bits = np.zeros((max(size // _BUCKET_BITS, 1), _BUCKET_BITS // 8), np.uint8)
    for bucket, part in rows.collect():
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def is_set(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether the bits of these numbers are set."""
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0


def _cells(ids: pa.Array) -> np.ndarray:
    known = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return (mix(known + np.uint64(0x9E3779B97F4A7C15)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_cells(batch.column(0)))], ["cell"])


def id_filter(ids: DataFrame) -> Broadcast:
    """Broadcast filter of a table with one column of long ids."""
    return ids.sparkSession.sparkContext.broadcast(filter_bits(ids.mapInArrow(_cell_batches, "cell long")))


def may_match(known: Broadcast, ids: pa.Array) -> np.ndarray:
    """False where an id is certainly not in the filter."""
    return is_set(known.value, _cells(ids))


def without_ids(rows: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``rows`` whose id is not in the one-column table ``dropped``; rows without an id stay.

    Only rows that the filter of ids does not clear are joined; all others
    pass by without a shuffle.
    """
    bound_text_batches(rows.sparkSession)
    dropped = materialize(dropped.select(F.col(dropped.columns[0]).cast("long").alias(id_col)).distinct(), "dropped")
    known = id_filter(dropped)

    def part(matching: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                may = may_match(known, batch.column(batch.schema.get_field_index(id_col)))
                yield batch.filter(pa.array(may == matching))

        return rows.mapInArrow(choose, rows.schema)

    return part(False).union(part(True).join(dropped, id_col, "left_anti").select(rows.columns))
