"""Encoding texts into SentencePiece ids and back.

The best segmentation of a word is the one whose pieces have the largest sum
of scores. It is found by dynamic programming over many words at once: words
of equal length advance together, hashes of their substrings are looked up in
sorted arrays of piece hashes, and one maximum over all pieces that end at a
character stores how each best path came there.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.frames import read_table, slices

SPACE_MARK = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN_PENALTY = 10.0
NOTHING = np.iinfo(np.int64).min
#: Characters of equally long words that are worked on at once.
CHARACTERS_AT_ONCE = 1 << 18
REMEMBERED_WORDS = 600_000
BYTES_AT_ONCE = 1 << 20
ARRAYS_AT_ONCE = 250


class PieceCodec:
    """Encoder and decoder for one SentencePiece model without character normalisation.

    Models that store merge ranks instead of log-probabilities get scores by
    Zipf's law: minus the logarithm of the rank. Characters without a piece
    become byte pieces where the model has them, else the unknown id.
    """

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        with open(model_file, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep the text as it is can be used")
        self.prefix = model.normalizer_spec.add_dummy_prefix
        ranked = model.trainer_spec.model_type == model.trainer_spec.BPE
        kind = type(model.pieces[0])
        usable = [(i, p.piece, -np.log1p(-min(p.score, 0)) if ranked else p.score)
                  for i, p in enumerate(model.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)]
        self.unknown = next((i for i, p in enumerate(model.pieces) if p.type == kind.UNKNOWN), 0)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
        self.lowest = min((s for _, _, s in usable), default=0.0) - UNKNOWN_PENALTY
        self.text_of = [bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else b"" if p.type == kind.CONTROL
                        else " ⁇ ".encode() if p.type == kind.UNKNOWN
                        else p.piece.replace(SPACE_MARK, " ").encode() for p in model.pieces]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in sorted({len(p) for _, p, _ in usable}):
            ids, same, scores = zip(*((i, p, s) for i, p, s in usable if len(p) == length))
            hashes = self._prefix_hashes(self._characters(same, length))[:, -1]
            order = np.argsort(hashes)
            self.sorted[length] = hashes[order], np.array(ids, np.int32)[order], np.array(scores, np.float32)[order]
        # Texts can be cut wherever no piece runs on: before spaces, around line breaks, between a letter and a stop.
        if any(re.search(rf"[^{SPACE_MARK}]{SPACE_MARK}|.\n|\n.", p) for _, p, _ in usable):
            self.unit = re.compile(r"(?s).+")
        elif any(re.search(r"[^\W\d_][.,]", p) for _, p, _ in usable):
            self.unit = re.compile(r" *[^ \n]+|\n| +")
        else:
            self.unit = re.compile(r" *[^\W\d_]+(?=[.,])|[.,][^ \n]*| *[^ \n]+|\n| +")
        self.forget()

    def forget(self) -> None:
        """Give up the memory that holds the words met so far."""
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    @staticmethod
    def _characters(words, length: int) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.uint64)

    @staticmethod
    def _prefix_hashes(characters: np.ndarray) -> np.ndarray:
        hashes = np.zeros((len(characters), characters.shape[1] + 1), np.uint64)
        for i in range(characters.shape[1]):
            hashes[:, i + 1] = hashes[:, i] * BASE + characters[:, i] + np.uint64(1)
        return hashes

    def _best_paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best segmentations of some equally long words in a row, and how many each word has."""
        size = len(words[0])
        characters = self._characters(words, size)
        prefix = self._prefix_hashes(characters)
        # Longest first, so that of equal sums the one with the longest last piece wins.
        lengths = sorted({1, *(n for n in self.sorted if n <= size)}, reverse=True)
        score = np.full((len(lengths), len(words), size + 1), -np.inf, np.float32)
        piece = np.full((len(lengths), len(words), size + 1), -1, np.int32)
        powers = np.cumprod(np.full(max(lengths), BASE))
        for k, n in enumerate(lengths):
            if n in self.sorted:
                hashes, ids, scores = self.sorted[n]
                wanted = prefix[:, n:] - prefix[:, :-n] * powers[n - 1]
                at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
                hit = hashes[at] == wanted
                score[k][:, n:] = np.where(hit, scores[at], -np.inf)
                piece[k][:, n:] = np.where(hit, ids[at], -1)
            if n == 1:  # a character without a piece still has a way on
                score[k][:, 1:] = np.maximum(score[k][:, 1:], self.lowest)
        best = np.full((len(words), size + 1), -np.inf, np.float32)
        best[:, 0] = 0
        came = np.zeros((len(words), size + 1), np.int64)
        rows = np.arange(len(words))
        for end in range(1, size + 1):
            usable = [k for k, n in enumerate(lengths) if n <= end]
            sums = np.stack([best[:, end - lengths[k]] + score[k][:, end] for k in usable])
            choice = sums.argmax(axis=0)
            best[:, end], came[:, end] = sums[choice, rows], np.array(usable)[choice]
        # Walk back from the ends of all words at once.
        end, steps = np.full(len(words), size), []
        while end.any():
            k = came[rows, end]
            steps.append(np.where(end > 0, np.where(piece[k, rows, end] < 0, -1 - end, piece[k, rows, end]), NOTHING))
            end = np.maximum(end - np.array(lengths)[k], 0)
        paths = np.stack(steps[::-1], axis=1)
        if ((paths < 0) & (paths != NOTHING)).any():
            full = [self._with_bytes(word, path[path != NOTHING].tolist()) for word, path in zip(words, paths)]
            return np.array([i for ids in full for i in ids], np.int32), np.array([len(ids) for ids in full], np.int64)
        return paths[paths != NOTHING].astype(np.int32), (paths != NOTHING).sum(axis=1)

    def _with_bytes(self, word: str, path: list[int]) -> list[int]:
        """The path with each character that has no piece (its place counted down from -2) spelled out."""
        out = []
        for i in path:
            raw = word[-2 - i].encode("utf-8", "surrogatepass") if i < 0 else b""
            out += [i] if i >= 0 else [self.bytes[b] for b in raw] if self.bytes else [self.unknown]
        return out

    def _learn(self, words: list[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        ids, sizes = [self.ids], [self.sizes]
        for length, group in by_length.items():
            step = max(1, CHARACTERS_AT_ONCE // length // len(self.sorted))
            for at in range(0, len(group), step):
                part = group[at:at + step]
                self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
                found, many = self._best_paths([w.replace(" ", SPACE_MARK) for w in part])
                ids.append(found)
                sizes.append(many)
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one entry more than texts)."""
        units = [self.unit.findall(" " + t if self.prefix else t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        words = list(chain.from_iterable(units))
        self._learn(list(set(words).difference(self.known)))
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        starts, many = np.cumsum(self.sizes) - self.sizes, self.sizes[which]
        ends = np.cumsum(many)
        at = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
        at += np.repeat((starts[which] - (ends - many)).astype(np.int32), many)
        return self.ids[at], np.r_[0, ends][np.r_[0, np.cumsum([len(text) for text in units])].astype(np.int64)]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of some ids; bytes that form no character become the replacement character."""
        text = b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@lru_cache(maxsize=2)
def _loaded(model_file: str) -> PieceCodec:
    """The codec of a model, read once by each Python worker and not by each of its tasks."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, text: str, model_file: str, ids: str = "ids") -> DataFrame:
    """Add the piece ids of every text as an array; null and empty texts get an empty one.

    A column named like ``ids`` is replaced, all others stay.
    """
    rows = docs.drop(ids)
    names = rows.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _loaded(model_file)
        try:
            for batch in chain.from_iterable(slices(whole, text, size=BYTES_AT_ONCE) for whole in batches):
                flat, starts = codec.encode(batch.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(flat))], [*names, ids])
        finally:
            codec.forget()  # the worker stays, and its next task may be one that only decodes

    return rows.mapInArrow(encode, T.StructType([*rows.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_texts(rows: DataFrame, ids: str, model_file: str, text: str = "text") -> DataFrame:
    """Add the text of every array of ids; a null array gives an empty text. A column named like ``text`` is replaced."""
    kept = rows.drop(text)
    names = kept.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _loaded(model_file)
        for batch in (whole.slice(at, ARRAYS_AT_ONCE) for whole in batches for at in range(0, len(whole), ARRAYS_AT_ONCE)):
            arrays = batch.column(ids)
            flat, ends = arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_pylist()
            # One array at a time becomes a list, as numbers take much more memory there.
            texts = [codec.decode(flat[start:end].tolist()) for start, end in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, text])

    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())]))


def encode_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("original"))
    decoded = decode_texts(encode_texts(docs, "original", model_file), "ids", model_file)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), (F.col("text") == F.col("original")).alias("restored"))
