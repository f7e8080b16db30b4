"""Telling apart, before a shuffle, the rows whose key surely is not among others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK_BITS = 20  # at most a million masks of 64 bits


def with_membership(df: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """Adds the flag ``name``: false only for rows whose ``key``, a 64-bit hash, is not in the column ``_hash`` of ``keys``.

    Each of ``keys`` sets one bit in masks that are broadcast. Their size is bounded however
    many keys there are; a shared bit makes a key look present, never the reverse.
    """
    mask, bit = F.shiftrightunsigned("_hash", 64 - _MASK_BITS), F.expr("shiftleft(1L, cast(_hash & 63 as int))")
    masks = keys.groupBy(mask.alias("_mask")).agg(F.bit_or(bit).alias("_bits"))
    joined = df.withColumn("_hash", key).join(F.broadcast(masks), mask == F.col("_mask"), "left")
    present = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return joined.select(*[df[c] for c in df.columns], present.alias(name))
