"""Surrogate keys for dimension members.

A key is derived from the member's own value: the low 56 bits of its 64-bit
xxhash, times 128, plus the member's rank among the (rare) members that share
those 56 bits. Keys are therefore unique, positive, independent of partitioning
and of recomputation after a lost executor, and stable across refreshes while
the member set changes. Computing them needs one shuffle of the distinct
members by hash, with no global ordering and no single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASH_MASK = (1 << 56) - 1
_SLOTS = 128


def with_surrogate_key(members: DataFrame, natural: str, key_name: str) -> DataFrame:
    """Add ``key_name`` to a frame of distinct ``natural`` values (NULL is a member)."""
    base = F.xxhash64(F.col(natural)).bitwiseAND(F.lit(_HASH_MASK))
    slot = F.dense_rank().over(Window.partitionBy("_base").orderBy(F.col(natural).asc_nulls_first()))
    keyed = members.withColumn("_base", base).withColumn("_slot", slot)
    key = F.when(
        F.col("_slot") < _SLOTS, F.col("_base") * F.lit(_SLOTS) + F.col("_slot")
    ).otherwise(F.raise_error(F.lit("surrogate key slots exhausted for one hash value")))
    return keyed.withColumn(key_name, key.cast("bigint")).drop("_base", "_slot")


def keyed_members(df: DataFrame, natural: str, key_name: str, member_name: str) -> DataFrame:
    """Distinct values of ``natural`` (NULL included) with a surrogate key."""
    members = df.select(natural).distinct()
    return with_surrogate_key(members, natural, key_name).select(
        key_name, F.col(natural).alias(member_name)
    )
