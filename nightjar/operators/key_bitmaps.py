"""Exact sets of object keys as bitmaps: one bit for each key of a range of 32768.

Keys are given out roughly in order, so a range holds many of them and a bitmap needs about a tenth
of the space of the keys themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PLACES = 2**26

def key_bitmaps(keys: DataFrame) -> DataFrame:
    """``bucket`` and ``bitmap`` of every range that holds one of the ObjectKeys."""
    return keys.groupBy(F.bitmap_bucket_number("ObjectKey").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("ObjectKey")).alias("bitmap"))


def _is_set(bitmap: str, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


def keys_not_in(keys: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose ObjectKey is in none of the ``bitmaps``; a range may have several."""
    merged = bitmaps.where(F.col("bucket").isNotNull()).groupBy(F.col("bucket").alias("_bucket")).agg(
        F.bitmap_or_agg("bitmap").alias("_bitmap"))
    is_set = _is_set("_bitmap", F.bitmap_bit_position("ObjectKey"))
    found = keys.join(merged, F.bitmap_bucket_number("ObjectKey") == F.col("_bucket"), "left")
    return found.where(~F.coalesce(is_set, F.lit(False))).select(keys.columns)


def likely_matches(rows: DataFrame, key: Column, others: DataFrame, other_key: Column) -> DataFrame:
    """``rows`` without most of those whose ``key`` equals no ``other_key``, to shuffle fewer of them for a join.

    No row that has a match is lost; both keys must have the same type.  The hashes of the other keys are broadcast as bitmaps of 8 MB at most,
    however many keys there are; the more there are, the more rows without a match stay.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(HASH_PLACES))
    places = others.where(other_key.isNotNull()).select(place(other_key).alias("_place")).distinct()
    bitmaps = places.groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bitmap"))
    mine = place(key)
    same = (F.bitmap_bucket_number(mine) == F.col("_bucket")) & _is_set("_bitmap", F.bitmap_bit_position(mine))
    return rows.join(F.broadcast(bitmaps), same, "left_semi")
