"""Packing tokenized documents into training sequences of fixed length.

Documents are cut into pieces no longer than a sequence. The lengths of all
pieces are counted, and shortest-pack-first packing runs over that histogram
alone: lengths are placed longest first, each into the packs with most room
left, as updates of how often each pattern of lengths occurs. The patterns
are then joined back to the pieces: the n-th piece of a length takes the n-th
place that the patterns hold for that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.frames import add_ranks, read_table, slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Words whose ids a task remembers before it starts over.
REMEMBERED_WORDS = 500_000


class WordEncoder:
    """Token ids of whole texts for a tokenizer that never joins across white space.

    Distinct words are encoded once and remembered, as most words of a text
    were seen before. The ids equal those of encoding each text in one go.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, int] = {}
        self.ids: list[np.ndarray] = []

    def _learn(self, words: list[str]) -> None:
        plain = self.tokenizer.model.tokenize
        other = [w for w in words if not (w.isascii() and w.isalpha() and w.islower())]
        found = dict(zip(other, (e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False))))
        for word in words:
            self.known[word] = len(self.ids)
            self.ids.append(np.array(found[word] if word in found else [t.id for t in plain(word)], np.int32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids start (one entry more than texts)."""
        # Lower case and a space before "." or "," change no id but leave fewer distinct words;
        # a text that may spell out a special token is left as it is.
        special = pc.match_substring(texts, "<|")
        simple = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
        spaced = pc.replace_substring_regex(pc.if_else(special, texts, simple), "[\t-\r]", " ")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.ids = {}, []
        self._learn([w for w in distinct if w not in self.known])
        ids = [self.ids[self.known[w]] for w in distinct]
        sizes = np.array([len(x) for x in ids], np.int64)
        flat, starts = np.concatenate([*ids, np.zeros(0, np.int32)]), np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy(zero_copy_only=False)
        many = sizes[which]
        ends = np.cumsum(many)
        out = flat[np.repeat(starts[which] - (ends - many), many) + np.arange(ends[-1] if len(ends) else 0)]
        word_starts = np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))].astype(np.int64)
        return out, np.r_[0, ends][word_starts]


def token_pieces(docs: DataFrame, text: str, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    Adds ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian 32-bit integers) and ``doc_tokens``, which replace columns
    of these names; the text column goes. Each document ends with
    ``END_OF_DOCUMENT``, so a null or empty text still gives one piece.
    """
    added = {"start": T.LongType(), "length": T.LongType(), "ids": T.BinaryType(), "doc_tokens": T.LongType()}
    rows = docs.withColumn("_text", F.coalesce(F.col(text).cast("string"), F.lit(""))).drop(text, *added)
    kept = [f for f in rows.schema.fields if f.name != "_text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for whole in batches:
            for batch in slices(whole, "_text", 1000, 4 << 20):
                ids, starts = encoder.encode(batch.column("_text"))
                tokens = np.diff(starts) + 1
                ids = np.insert(ids, starts[1:], END_OF_DOCUMENT).astype("<u4")
                pieces = -(-tokens // capacity)
                row = np.repeat(np.arange(len(batch)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, tokens[row] - start)
                ends = np.cumsum(length)
                data = pa.Array.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(np.r_[0, ends * 4].astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())
                picked = batch.select([f.name for f in kept]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*picked.columns, pa.array(start), pa.array(length), data, pa.array(tokens[row])],
                    [*(f.name for f in kept), *added])

    return rows.mapInArrow(cut, T.StructType([*kept, *(T.StructField(n, t) for n, t in added.items())]))


def shortest_pack_first(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns that hold ``counts[n]`` pieces of each length n, where ``len(counts) - 1`` is the capacity.

    A pattern is how many packs follow it and its lengths as (length, how many
    in a row). Each length changes one group of equal packs after another and
    splits at most one, so the patterns are about as few as the lengths.
    """
    capacity = len(counts) - 1
    with_room: dict[int, list[tuple[int, list]]] = {}
    for length in range(capacity, 0, -1):
        left, room = int(counts[length]), capacity
        while left and room >= length:
            if not with_room.get(room):
                room -= 1
                continue
            packs, pattern = with_room[room].pop()
            filled = min(packs, left)
            if filled < packs:
                with_room[room].append((packs - filled, pattern))
            again = pattern[-1][1] if pattern[-1][0] == length else 0
            longer = [*(pattern[:-1] if again else pattern), (length, again + 1)]
            with_room.setdefault(room - length, []).append((filled, longer))
            left -= filled
        each = capacity // length
        for packs, many in ((left // each, each), (1, left % each)):
            if packs and many:
                with_room.setdefault(capacity - many * length, []).append((packs, [(length, many)]))
    return [group for groups in with_room.values() for group in groups]


def _places(counts: np.ndarray) -> np.ndarray:
    """One row for each run of equal lengths in a pattern: length, first rank, how many in a row, first sequence, offset."""
    taken, sequence, out = np.zeros(len(counts), np.int64), 0, []
    for packs, pattern in shortest_pack_first(counts):
        offset = 0
        for length, each in pattern:
            out.append((length, taken[length], each, sequence, offset))
            taken[length] += packs * each
            offset += length * each
        sequence += packs
    return np.array(sorted(out), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    The offsets of a sequence are gapless from 0. All other columns stay;
    columns of the two names are replaced. Only the histogram (``capacity``
    numbers) reaches the driver, and at most some ten places for each length
    are sent back.
    """
    ranked = add_ranks(pieces.drop("sequence_id", "offset"), "length", "_rank", "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in ranked.groupBy("length").count().collect():
        counts[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(_places(counts))
    names = [c for c in ranked.columns if c != "_rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = places.value.T
        starts = length << 48 | first
        for batch in batches:
            own, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            at = np.searchsorted(starts, own << 48 | rank, side="right") - 1
            nth = rank - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(sequence[at] + nth // each[at]),
                 pa.array(offset[at] + nth % each[at] * own)], [*names, "sequence_id", "offset"])

    schema = T.StructType([*(ranked.schema[n] for n in names), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema)


def packed_sequences(docs: DataFrame, document: str, text: str, tokenizer_file: str,
                     capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves.

    Returns ``sequence_id``, ``n_tokens``, the unpadded ``ids`` (little-endian
    32-bit integers) and ``doc_ids``, the ``document`` of each piece in order.
    """
    rows = docs.select(F.col(document).alias("_document"), F.col(text).alias("_content"))
    pieces = token_pieces(rows, "_content", tokenizer_file, capacity).select("_document", "length", "ids")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "_document")))
    return (pack(pieces, capacity).groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), parts.alias("_parts"))
            .select("sequence_id", "n_tokens", F.aggregate(
                "_parts", F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"),
                F.col("_parts._document").alias("doc_ids")))


def pack_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), "text", tokenizer_file)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
