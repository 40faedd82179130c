"""Stable shards for a corpus by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone; there
is no ring table to store. Appending a shard moves about one row in
``shards + 1``, and only into the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import add_ranks, read_table


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key.

    Each key jumps ahead through growing shard counts, its next jump drawn
    from a linear congruential sequence seeded by the key; the last jump
    within ``shards`` is its shard.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jumping = np.arange(len(state))
    while len(jumping):
        state[jumping] = state[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[jumping] >> np.uint64(33)).astype(np.float64) + 1
        ahead = ((shard[jumping] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        inside = ahead < shards
        jumping = jumping[inside]
        shard[jumping] = ahead[inside]
    return shard.astype(np.int32)


def jump_shard(shards: int):
    """Column function: 64-bit key to shard."""
    if shards < 1:
        raise ValueError("a corpus needs at least one shard")

    @F.pandas_udf("int")
    def shard_of(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in keys:
            yield pd.Series(jump_hash(batch.to_numpy(np.int64), shards))

    return shard_of


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in its shard) and ``grown_shard``
    (the shard if there were one more).

    Rows with equal keys share a shard; null keys count as one key. Input
    columns with these three names are replaced. An empty table stays empty.
    """
    hashed = F.xxhash64(F.col(key))
    placed = (rows.withColumn("_key", hashed).drop("shard", "slot", "grown_shard")
              .withColumns({"shard": jump_shard(shards)("_key"), "grown_shard": jump_shard(shards + 1)("_key")})
              .drop("_key"))
    return add_ranks(placed, "shard", "slot", "shards")


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its stored size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(docs, "doc_id", shards)
