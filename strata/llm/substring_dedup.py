"""Removing long passages that occur more than once, byte by byte.

Every text of ``PASSAGE`` bytes holds an anchor: the substring of ``CORE``
bytes with the smallest hash, which is the same wherever the text occurs. So
two equal passages meet at equal anchors, and only the surroundings of
repeated anchors need a closer look. Equal surroundings are settled by
counting. The others are cut into a few blocks of passages that begin close to
each other, which drops most of them; what remains is sorted as suffixes, in
which passages that occur twice stand next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.frames import read_table, stored
from strata.llm.suffix_order import suffix_array

PASSAGE = 200
CORE = 99
#: Bytes that a passage can reach beyond its core on either side.
REACH = PASSAGE - CORE
#: Passages around an anchor that form a block; they begin at neighbouring bytes and share all but this many.
BLOCK = 17
#: Symbols that are sorted together, and different blocks with the same middle beyond which passages are counted by hash instead.
SYMBOLS_AT_ONCE = 400_000
LARGEST_GROUP = 8_000
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
KEY = ["_text_hash", "_text_check"]


class _Powers:
    """Powers of a factor modulo 2**64, as many as were asked for."""

    def __init__(self, factor: np.uint64):
        self.factor, self.known = factor, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            more = np.full(2 * n, self.factor)
            more[0] = 1
            self.known = np.cumprod(more)
        return self.known[:n]


UP, DOWN = _Powers(BASE), _Powers(UNBASE)


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * UP.upto(len(data)), out=sums[1:])
    return sums


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _over_windows(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest (``pick``) of every ``width`` values in a row, by doubling the width."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the anchors of a text, the hash of each core, and that of its surroundings."""
    size = len(data)
    if size < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = _prefix_sums(np.frombuffer(data, np.uint8).astype(np.uint64))
    down = DOWN.upto(size)
    cores = _mixed((sums[CORE:] - sums[:-CORE]) * down[:size - CORE + 1])
    least = _over_windows(cores, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_over_windows(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == cores)
    first, end = np.maximum(at - REACH, 0), np.minimum(at + PASSAGE, size)
    around = (sums[end] - sums[first]) * down[first] + (at - first).astype(np.uint64) * BASE + (end - at).astype(np.uint64)
    return at, cores[at], _mixed(around)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchors(t.encode()) for t in batch.column("_text").to_pylist()]
        row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        at, core, around = (np.concatenate([f[k] for f in found]) for k in range(3))
        keys = batch.select(KEY).take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [*keys.columns, pa.array(at.astype(np.int32)), pa.array(core.view(np.int64)), pa.array(around.view(np.int64))],
            [*KEY, "_at", "_core", "_around"])


def _hash(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(data), "big", signed=True)


def _rows(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], list(columns))


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the anchors asked for: the middle that all its passages share, and the bytes to either side.

    ``_nearest`` is how many bytes before the anchor the last passage of a block begins.
    """
    columns = {"_core": pa.int64(), "_around": pa.int64(), "_nearest": pa.int32(), "_middle": pa.int64(),
               "_block": pa.int64(), "_left": pa.binary(), "_right": pa.binary()}
    for batch in batches:
        out = []
        for text, wanted in zip(batch.column("_text").to_pylist(), batch.column("_wanted").to_pylist()):
            data = text.encode()
            for anchor in wanted:
                at = anchor["_at"]
                for nearest in range(0, REACH + 1, BLOCK):
                    first, end = at - nearest, at + PASSAGE - nearest - BLOCK + 1
                    if first < 0 or end > len(data):
                        continue
                    left, right = data[max(first - BLOCK + 1, 0):first], data[end:end + BLOCK - 1]
                    if len(left) + len(right) >= BLOCK - 1:
                        # With the core, as two anchors near each other can have blocks of the same bytes.
                        middle = _hash(b"%d %d " % (anchor["_core"], nearest) + data[first:end])
                        out.append((anchor["_core"], anchor["_around"], nearest, middle,
                                    _hash(b"%d %d " % (middle, len(left)) + left + right), left, right))
        yield _rows(columns, out)


def _starts(left: bytes, right: bytes) -> range:
    """How many bytes before the middle the passages of a block begin."""
    return range(max(BLOCK - 1 - len(right), 0), len(left) + 1)


def _repeated_starts(groups: list[int], lefts: list[bytes], rights: list[bytes]) -> list[np.ndarray]:
    """For each block, how many bytes before its middle the passages begin that another block of its group has too.

    All blocks become one text, in which a middle is a single symbol,
    different for each group. In the order of its suffixes equal passages are
    neighbours.
    """
    pieces, at, item, start, middles = [], 0, [], [], []
    for k, (group, left, right) in enumerate(zip(groups, lefts, rights)):
        pieces += [np.frombuffer(left, np.uint8) + np.int64(1), [257 + group], np.frombuffer(right, np.uint8) + np.int64(1), [0]]
        middles.append(at + len(left))
        before = _starts(left, right)
        item += [k] * len(before)
        start += [middles[-1] - b for b in before]
        at += len(left) + len(right) + 2
    text, item, start = np.concatenate(pieces).astype(np.int64), np.array(item), np.array(start)
    owner = np.full(len(text), -1)
    owner[start] = item
    order = suffix_array(text)
    order = order[owner[order] >= 0]
    same = np.arange(len(order) - 1)
    for k in range(BLOCK):
        same = same[text[order[same] + k] == text[order[same + 1] + k]]
    again = np.zeros(len(text), bool)
    again[order[same]] = again[order[same + 1]] = True
    hit = start[again[start]]
    return np.split(np.array(middles)[owner[hit]] - hit, np.searchsorted(owner[hit], np.arange(1, len(groups))))


def _longest_shared(groups: np.ndarray, sides: list[bytes]) -> np.ndarray:
    """How many leading bytes of each side another one of its group has too; in sorted order that one is a neighbour."""
    width = -(-(BLOCK - 1) // 8) * 8
    padded = np.frombuffer(b"".join(s.ljust(width, b"\xff") for s in sides), np.uint8).reshape(-1, width)  # no text has this byte
    order = np.lexsort([*padded.view(">u8").T[::-1], groups])
    ranked, length = padded[order], np.array([len(s) for s in sides])[order]
    differ = np.c_[ranked[1:] != ranked[:-1], np.ones(len(ranked) - 1, bool)]
    common = np.where(groups[order][1:] == groups[order][:-1], np.minimum(differ.argmax(axis=1), np.minimum(length[1:], length[:-1])), 0)
    out = np.empty(len(sides), np.int64)
    out[order] = np.maximum(np.r_[0, common], np.r_[common, 0])
    return out


def _sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the nearest and the farthest repeated passage of each block begin; the blocks with one middle come one after the other."""
    held: list[tuple[int, int, bytes, bytes]] = []
    symbols = 0

    def settle(rows: list) -> pa.RecordBatch:
        # Bytes that no other block of the group shares cannot belong to a repeated passage.
        groups = np.unique([r[0] for r in rows], return_inverse=True)[1]
        before = _longest_shared(groups, [r[2][::-1] for r in rows]) if rows else []
        after = _longest_shared(groups, [r[3] for r in rows]) if rows else []
        open_rows = [(g, r[0], r[1], r[2][len(r[2]) - b:], r[3][:a])
                     for g, r, b, a in zip(groups.tolist(), rows, before, after) if a + b >= BLOCK - 1]
        found = _repeated_starts([r[0] for r in open_rows], [r[3] for r in open_rows], [r[4] for r in open_rows]) if open_rows else []
        return _rows({"_middle": pa.int64(), "_block": pa.int64(), "_near": pa.int32(), "_far": pa.int32()},
                     [(r[1], r[2], starts.min(), starts.max()) for r, starts in zip(open_rows, found) if len(starts)])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if symbols >= SYMBOLS_AT_ONCE and held[-1][0] != row[0]:
                yield settle(held)
                held, symbols = [], 0
            held.append(row)
            symbols += len(row[2]) + len(row[3]) + 2
    yield settle(held)


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every passage of a block."""
    columns = {"_middle": pa.int64(), "_block": pa.int64(), "_before": pa.int32(), "_passage": pa.int64()}
    for batch in batches:
        yield _rows(columns, [
            (middle, block, b, _hash(left[len(left) - b:] + right[:BLOCK - 1 - b]))
            for middle, block, left, right in zip(*(c.to_pylist() for c in batch.columns)) for b in _starts(left, right)])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``_spans`` (sorted, may overlap) of repeated bytes for each text that has any, by the ``KEY`` of its content.

    ``texts`` has the key and ``_text``; equal texts stand in it as often as they occur.
    """
    long_texts = texts.where(F.octet_length("_text") >= PASSAGE)
    found = stored(long_texts.mapInArrow(_anchor_rows, "_text_hash long, _text_check int, _at int, _core long, _around long"), "anchors")
    cores = (found.groupBy("_core").agg(F.count("*").alias("_n"), (F.min("_around") != F.max("_around")).alias("_mixed"))
             .where("_n > 1").drop("_n"))
    place = F.struct(*KEY, "_at")
    repeated = stored(found.join(cores, "_core"), "repeated-anchors")
    surroundings = repeated.groupBy("_core", "_around", "_mixed").agg(F.count("*").alias("_n"), F.min(place).alias("_place"))
    surroundings = stored(surroundings.select("_core", "_around", "_mixed", "_n", "_place.*"), "surroundings")

    wanted = (surroundings.where("_mixed").groupBy(*KEY)
              .agg(F.collect_list(F.struct("_core", "_around", "_at")).alias("_wanted")))
    blocks = stored(long_texts.join(wanted, KEY).dropDuplicates(KEY).select("_text", "_wanted").mapInArrow(
        _block_rows, "_core long, _around long, _nearest int, _middle long, _block long, _left binary, _right binary"), "blocks")
    middles = blocks.groupBy("_middle").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    different = stored(blocks.join(middles, "_middle").groupBy("_middle", "_block").agg(
        F.count("*").alias("_n"), F.any_value("_left").alias("_left"), F.any_value("_right").alias("_right")), "different-blocks")
    sizes = different.groupBy("_middle").count().where("count > 1")
    contents = different.select("_middle", "_block", "_left", "_right")
    in_order = (contents.join(sizes.where(F.col("count") <= LARGEST_GROUP).select("_middle"), "_middle")
                .repartition("_middle").sortWithinPartitions("_middle")
                .mapInArrow(_sorted_rows, "_middle long, _block long, _near int, _far int"))
    passages = (contents.join(sizes.where(F.col("count") > LARGEST_GROUP).select("_middle"), "_middle")
                .mapInArrow(_passage_rows, "_middle long, _block long, _before int, _passage long"))
    again = passages.groupBy("_middle", "_before", "_passage").count().where("count > 1").drop("count")
    counted = passages.join(again, ["_middle", "_before", "_passage"]).groupBy("_middle", "_block").agg(F.min("_before").alias("_near"), F.max("_before").alias("_far"))
    found_twice = different.where("_n > 1").select(
        "_middle", "_block", F.greatest(BLOCK - 1 - F.octet_length("_right"), F.lit(0)).alias("_near"), F.octet_length("_left").alias("_far"))
    begins = found_twice.union(in_order).union(counted)

    # All passages around an anchor overlap, so together they are one stretch from the first start to the last end.
    partly = (blocks.select("_core", "_around", "_nearest", "_middle", "_block").join(begins, ["_middle", "_block"])
              .groupBy("_core", "_around").agg((-F.max(F.col("_nearest") + F.col("_far"))).alias("_first"),
                                               (PASSAGE - F.min(F.col("_nearest") + F.col("_near"))).alias("_end")))
    whole = surroundings.where("_n > 1").select("_core", "_around", F.lit(-REACH).alias("_first"), F.lit(PASSAGE).alias("_end"))
    settled = stored(whole.union(partly).groupBy("_core", "_around").agg(F.min("_first").alias("_first"), F.max("_end").alias("_end")), "stretches")
    spans = (repeated.select("_core", "_around", "_at", *KEY).join(settled, ["_core", "_around"])
             .select(*KEY, F.greatest(F.col("_at") + F.col("_first"), F.lit(0)).alias("first"), (F.col("_at") + F.col("_end")).alias("end")))
    # Of the many stretches of a text only those that reach beyond the ones before them matter.
    so_far = Window.partitionBy(*KEY).orderBy("first", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    return stored(spans.distinct().withColumn("_reached", F.max("end").over(so_far))
                  .where(F.col("_reached").isNull() | (F.col("end") > F.col("_reached")))
                  .groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("_spans")), "spans")


def drop_repeated_passages(docs: DataFrame, text: str) -> DataFrame:
    """Cut every byte out of a text that lies in a passage of ``PASSAGE`` bytes which starts anywhere else too.

    All occurrences go, within one text as well as between texts; passages do
    not run across texts. All rows and columns stay. Added or replaced are
    ``kept`` (the remaining UTF-8 bytes), ``n_bytes`` of the whole text and
    ``removed``, the cut stretches as start and end in bytes. A null text
    counts as empty.
    """
    added = "kept binary, n_bytes long, removed array<struct<start: long, end: long>>"
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.drop("kept", "n_bytes", "removed").withColumns({
        "_text": whole, KEY[0]: F.xxhash64(whole), KEY[1]: F.hash(whole)})
    spans = repeated_spans(rows.select("_text", *KEY))
    joined = rows.join(spans, KEY, "left")
    names = [c for c in rows.columns if c not in ("_text", *KEY)]
    stretch = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone = [], [], []
            for value, spans in zip(batch.column("_text").to_pylist(), batch.column("_spans").to_pylist()):
                data, merged = value.encode(), []
                for span in spans or ():
                    first, end = span["first"], min(span["end"], len(data))
                    if merged and first <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": first, "end": end})
                edges = [0, *(x for m in merged for x in (m["start"], m["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(data))
                gone.append(merged)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(gone, stretch)],
                [*names, "kept", "n_bytes", "removed"])

    return joined.mapInArrow(cut, ", ".join([*(f"`{n}` {joined.schema[n].dataType.simpleString()}" for n in names), added]))


@F.arrow_udf(T.StringType())
def whole_characters(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """The texts without the removed stretches of bytes and without the characters these cut in half."""
    left = []
    for text, stretches in zip(texts.to_pylist(), removed.to_pylist()):
        if stretches:
            data = text.encode()
            edges = [0, *(x for s in stretches for x in (s["start"], s["end"])), len(data)]
            text = "".join(data[a:b].decode(errors="ignore") for a, b in zip(edges[::2], edges[1::2]))
        left.append(text)
    return pa.array(left, pa.string())


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is cut from every document, and a digest of what remains."""
    cut = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"), "text")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
