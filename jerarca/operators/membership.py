"""A Bloom filter of keys, to leave out most rows of a large table before they are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spark's bitmaps hold 32,768 bits each. So many of them are 16 MB at most, whatever the number of keys.
BITMAPS = 4_096
_BITS = BITMAPS * 32_768


def _bit(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_BITS)) + 1


def key_filter(keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One bit for each distinct key of ``columns``, in at most ``BITMAPS`` rows."""
    bit = _bit(columns)
    return keys.groupBy(F.bitmap_bucket_number(bit).alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))


def may_have_key(rows: DataFrame, columns: Sequence[str], bits: DataFrame) -> DataFrame:
    """The ``rows`` whose key may be in the filter: all that are, and few others.

    ``columns`` must have the types they had in :func:`key_filter`. With 10 million
    keys, about 1 in 13 of the other rows stays.
    """
    bit = _bit(columns)
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, _position) & 1") == 1
    return (rows.withColumn("_bitmap", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "_bitmap")
            .withColumn("_byte", byte).withColumn("_position", (position % 8).cast("int"))
            .where(is_set).select(*rows.columns))
