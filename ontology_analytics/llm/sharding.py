"""Stable sharding by jump consistent hashing.

The shard of a key follows from the key and the number of shards alone: no ring
table is kept or shipped. When a shard is appended, a key either stays where it
is or moves to the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontology_analytics.llm.numbering import with_running_total
from ontology_analytics.llm.wordhash import mix


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each unsigned 64-bit key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = mix(keys)
    shard = np.zeros(len(keys), dtype=np.int64)
    jump = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        share = 2.0**31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = np.minimum((shard[moving] + 1) * share, float(shards)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: str, shards: int) -> Column:
    """The shard of a bigint column; a null key counts as 0."""

    @F.arrow_udf("int")
    def shard(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32())

    return shard(F.coalesce(F.col(key), F.lit(0)).cast("bigint"))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the place in the shard, gapless from 0.

    All input columns stay, so the result can be written with ``partitionBy("shard")``;
    input columns named ``shard`` or ``slot`` are replaced. Repeated rows get a slot
    each, in any order among equals. An empty table gives an empty result.
    """
    return with_running_total(rows.withColumn("shard", shard_of(key, shards)), "shard", [key], F.lit(1), "slot")
