"""Bitmaps of hashed keys: small tables that tell which rows of a large one may matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap_table(rows: DataFrame, bit: Column) -> DataFrame:
    """The bits of all rows as a table of 4 KB parts: ``bucket, bits``."""
    return rows.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )


def with_part(rows: DataFrame, bit: Column, table: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` with the part of the broadcast bitmap that holds their bit, as ``bits``."""
    return rows.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(table), "bucket", how)


def is_set(bit: Column) -> Column:
    """Whether the bit is set in ``bits``; false without a part."""
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
