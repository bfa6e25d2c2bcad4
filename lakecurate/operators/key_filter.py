"""Thinning a large table to the rows whose key may be in a small one, before the two are joined.

The small side's keys set bits of a bitmap, each at the place of its hash. Every task of the large side's scan has the
bitmap and lets only rows pass whose bit is set, so that few rows are left to shuffle. A row passes by
chance now and then, and an exact join behind the filter sorts that out; no row that belongs is ever lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key (so that one in 16 other rows passes), and bits at most: 64 MB, whatever the number of keys.
BITS_PER_KEY, MOST_BITS = 16, 2**29


def _bit(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def key_bitmap(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """The set bits for the keys of a table, in parts of 4 KB: ``_part``, ``_bits``."""
    bit = _bit(F.col(key), bits)
    return keys.groupBy(F.bitmap_bucket_number(bit).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))


def possible_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``; all that are in it stay, null keys go.

    ``keys`` is read twice. Beyond 33 million keys the bitmap stays as it is, and more rows pass by chance.
    """
    parted, is_set = _beside_bits(rows.where(F.col(key).isNotNull()), keys, key, "inner")
    return parted.where(is_set).select(*rows.columns)


def matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``keys``, where each occurs once; few others are shuffled.

    This is no semi join: Spark would move that below the filter, and shuffle all rows for it.
    """
    return possible_matches(rows, keys, key).join(keys.select(key), key).select(*rows.columns)


def mark_matches(rows: DataFrame, keys: DataFrame, key: str, mark: str) -> DataFrame:
    """All ``rows`` with a boolean ``mark``: false where ``key`` is surely not in ``keys``, true for all that are in it.

    ``keys`` is read twice. Rows that are marked false need no join with ``keys``.
    """
    parted, is_set = _beside_bits(rows, keys, key, "left")
    return parted.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(mark))


def _beside_bits(rows: DataFrame, keys: DataFrame, key: str, how: str) -> tuple[DataFrame, Column]:
    """Each row beside its part of the keys' bitmap, and whether its own bit is set there."""
    bits = min(max(keys.count(), 1) * BITS_PER_KEY, MOST_BITS)
    bit = _bit(F.col(key), bits)
    place = F.bitmap_bit_position(bit)
    parted = rows.join(F.broadcast(key_bitmap(keys, key, bits)), F.bitmap_bucket_number(bit) == F.col("_part"), how)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return parted, F.getbit(byte, (place % 8).cast("int")) == 1
