"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint holds one bit for each bit of a 64-bit hash: 1 if most shingles
of the text have it. Texts whose fingerprints differ in few bits are linked,
and linked texts form a group.

Two fingerprints within the distance agree on at least two of a few more
blocks of bits, so fingerprints are grouped by every pair of blocks. Each such
shard gets a BK-tree, whose children are keyed by their distance to the
parent; a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.components import connected_components
from strata.llm.frames import read_table, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Nodes of a tree with at most so many fingerprints hold them as a list.
LEAF = 32
HASHES_AT_ONCE = 200_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: A-Z lower-cased, split at blanks, shingles of words joined by a space.

    A shorter text is one shingle; a text without words gets 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.frombuffer(b"".join([digest(line[a:b], SEED) for a, b in spans[at:at + HASHES_AT_ONCE]]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes())


def add_fingerprints(docs: DataFrame, text: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a signed long) and ``row_id`` (different for every row).

    All columns stay; columns of the two names are replaced. The ids are fixed
    once the result is stored.
    """
    rows = docs.drop("fingerprint", "row_id")
    names = rows.columns
    rows = rows.withColumn("_text", F.coalesce(F.col(text).cast("string"), F.lit("")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            bits = np.array([fingerprint(value.as_py(), shingle) for value in batch.column("_text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(bits.view(np.int64)), pa.array(np.arange(row, row + len(batch)))],
                [*names, "fingerprint", "row_id"])
            row += len(batch)

    added = [T.StructField("fingerprint", T.LongType()), T.StructField("row_id", T.LongType())]
    return rows.mapInArrow(add, T.StructType([*(rows.schema[n] for n in names), *added]))


class BKTree:
    """Fingerprints below a pivot, as subtrees keyed by their distance to it."""

    def __init__(self, values: np.ndarray, members: np.ndarray):
        self.pivot, self.children = None, {}
        self.members = members
        self.count = len(members)
        if len(members) > LEAF:
            self.pivot, rest = members[0], members[1:]
            distance = np.bitwise_count(values[rest] ^ values[self.pivot])
            order = np.argsort(distance, kind="stable")
            edges, first = np.unique(distance[order], return_index=True)
            self.children = {int(e): BKTree(values, group) for e, group in zip(edges, np.split(rest[order], first[1:]))}

    def within(self, values: np.ndarray, queries: np.ndarray, radius: int, wanted: np.ndarray) -> list[np.ndarray]:
        """Members still ``wanted`` that lie within the radius of any query."""
        if self.pivot is None:
            left = self.members[wanted[self.members]]
            near = np.bitwise_count(values[left][:, None] ^ values[queries][None, :]) <= radius
            return [left[near.any(axis=1)]]
        distance = np.bitwise_count(values[queries] ^ values[self.pivot]).astype(np.int64)
        found = [np.array([self.pivot])] if wanted[self.pivot] and (distance <= radius).any() else []
        for edge, child in self.children.items():
            close = queries[np.abs(distance - edge) <= radius]
            if len(close):
                found += child.within(values, close, radius, wanted)
        return found


def linked_groups(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of some distinct fingerprints the position of the first one of its group."""
    if len(values) == 2:
        return np.array([0, 0 if np.bitwise_count(values[0] ^ values[1]) <= radius else 1])
    tree = BKTree(values, np.arange(len(values)))
    group, wanted = np.arange(len(values)), np.ones(len(values), bool)
    for first in range(len(values)):
        reached = np.array([first]) if wanted[first] else np.zeros(0, np.int64)
        wanted[reached] = False
        while len(reached):
            step = [tree.within(values, reached[at:at + 4096], radius, wanted) for at in range(0, len(reached), 4096)]
            reached = np.unique(np.concatenate([x for found in step for x in found] or [np.zeros(0, np.int64)])).astype(np.int64)
            wanted[reached] = False
            group[reached] = first
    return group


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the groups of every shard; the rows of a shard come one after the other."""
    rest = np.zeros((0, 3), np.int64)

    def of_shards(rows: np.ndarray) -> pa.RecordBatch:
        changes = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1), True]) if len(rows) else np.zeros(1, int)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in np.flatnonzero(np.diff(changes) > 1):
            own = rows[changes[k]:changes[k + 1], 2]
            first = own[linked_groups(own.view(np.uint64), radius)]
            a.append(own[first != own])
            b.append(first[first != own])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)])
        cut = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
        whole = cut[-1] + 1 if len(cut) else 0
        rest = rows[whole:]
        yield of_shards(rows[:whole])
    yield of_shards(np.ascontiguousarray(rest))


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within the distance, directly or through others."""
    blocks = np.array_split(np.arange(64), max_distance + 2)
    bits = [sum(1 << int(b) for b in block) for block in blocks]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(bits, 2)]
    shards = fingerprints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("part", "shared"))
    return (shards.select("part", "shared", "fingerprint").repartition("part", "shared")
            .sortWithinPartitions("part", "shared", "fingerprint")
            .mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long").distinct())


def group_near_duplicates(prints: DataFrame, id_column: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id``, the smallest id among all rows reachable over near fingerprints.

    ``prints`` has a ``fingerprint``, as stored by the caller. Null ids never
    name a group unless it has no other. A column of that name is replaced.
    """
    prints = prints.drop("component_id")
    smallest = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("_least")), "fingerprints")
    roots = connected_components(near_links(smallest, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = smallest.join(roots, "fingerprint", "left").withColumn("_root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    return prints.join(rooted.join(named, "_root").select("fingerprint", "component_id"), "fingerprint").select(*prints.columns, "component_id")


def drop_near_duplicates(docs: DataFrame, text: str, order: str, shingle: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest ``order``, nulls last."""
    prints = stored(add_fingerprints(docs.withColumn("_order", F.col(order)), text, shingle), "simhash")
    chosen = F.struct(F.col("_order").isNull().alias("n"), F.col("_order").alias("o"), F.col("row_id").alias("row_id"))
    marked = prints.select("fingerprint", chosen.alias("_choice"))
    best = group_near_duplicates(marked, "_choice", max_distance).select(F.col("component_id.row_id").alias("row_id")).distinct()
    return prints.join(best, "row_id", "left_semi").select(*docs.columns)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    prints = stored(add_fingerprints(docs, "text").select("doc_id", "fingerprint"), "simhash")
    return group_near_duplicates(prints, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
