"""Toxic passages found by maximum-scoring segment search.

Every word has a score: the log-odds of toxic texts among the texts with that
word, under Dirichlet priors that fall back on the beginning of the word. One
linear scan adds the scores up and restarts whenever the sum falls to zero, so
each stretch above zero is a passage. How high such sums climb by chance in
clean texts follows an extreme-value law; a passage counts by how far it
exceeds that, and the evidence of all passages of a text gives its score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.frames import read_table, slices

#: Words and word beginnings are counted in this many hashed buckets, which bounds the model at any corpus size.
BUCKETS = 1 << 20
#: Lengths of the word beginnings that a rare word's prior comes from, shortest first.
BEGINNINGS = (4, 5, 6)
#: How many texts the prior weighs as much as.
PRIOR_TEXTS = 12.0
#: Taken off every word's score, so that sums fall in clean text.
WORD_COST = 0.8
#: The labelled documents that the model is learned from are at most this many, which bounds what is broadcast.
LEARNED_TEXTS = 200_000
#: The extreme-value law and the final curve are fitted on about this many labelled texts at most.
CALIBRATION_TEXTS = 20_000
#: Scores are summed as whole numbers, which keeps long sums exact.
STEPS = 10_000
COUNTS = ("clean", "toxic", "clean_apart", "toxic_apart")
PASSAGES = "passages array<struct<first_word: int, last_word: int, evidence: double>>"


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, which of them stands at each place, and the number of places of each text."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL]+", " ")
    words = pc.split_pattern(spaced, " ")
    coded = words.flatten().dictionary_encode()
    return (coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False),
            pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64))


def _buckets(words: list[str]) -> np.ndarray:
    """For each word the buckets of its beginnings and of the word itself; 0 for an empty word."""
    out = np.zeros((len(words), len(BEGINNINGS) + 1), np.int64)
    for i, word in enumerate(words):
        if word:
            out[i] = [1 + zlib.crc32(f"{n}{word[:n]}".encode()) % (BUCKETS - 1) for n in (*BEGINNINGS, 99)]
    return out


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, how many texts have it: clean and toxic ones, then the same among those set apart."""
    totals = np.zeros((4, BUCKETS), np.int64)
    for whole in batches:
        for batch in slices(whole, "_text"):
            words, which, sizes = _words(batch.column("_text"))
            label, apart = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("_label", "_apart"))
            kind = label + 2 * apart
            pairs = np.unique(np.repeat(np.arange(len(batch)), sizes) * len(words) + which)
            found = np.unique((pairs // max(len(words), 1))[:, None] * BUCKETS + _buckets(words)[pairs % max(len(words), 1)])
            found = found[found % BUCKETS > 0]
            for k in range(4):
                totals[k] += np.bincount(found[kind[found // BUCKETS] == k] % BUCKETS, minlength=BUCKETS)
            totals[:, 0] += np.bincount(kind, minlength=4)  # bucket 0 counts the texts themselves
    seen = np.flatnonzero(totals.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(t[seen]) for t in totals)], ["bucket", *COUNTS])


@dataclass
class ToxicityModel:
    """Share of toxic texts per bucket, and the fitted curves."""

    clean: np.ndarray
    toxic: np.ndarray
    base: float
    slope: float = 1.0      # how fast high sums grow rare in clean text
    rate: float = 0.01      # how often, per word
    weight: float = 1.0     # of the evidence in the final curve
    offset: float = -3.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        # Both shares are carried along, as one taken from 1 would lose the smallest ones.
        toxic_share, clean_share = np.full(len(words), self.base, np.float64), np.full(len(words), 1 - self.base, np.float64)
        for bucket in _buckets(words).T:
            clean, toxic = self.clean[bucket], self.toxic[bucket]
            texts = clean + toxic + PRIOR_TEXTS
            toxic_share, clean_share = (toxic + PRIOR_TEXTS * toxic_share) / texts, (clean + PRIOR_TEXTS * clean_share) / texts
        odds = np.log(toxic_share) - np.log(clean_share) - np.log(self.base / (1 - self.base))
        return np.where(np.array(words, object) == "", 0, np.rint((odds - WORD_COST) * STEPS)).astype(np.int64)

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text; text, first word, last word and sum of every maximal scoring segment."""
        words, which, sizes = _words(texts)
        starts = np.cumsum(sizes + 1) - sizes - 1
        steps = np.insert(self.word_scores(words)[which], np.cumsum(sizes) - sizes, -(1 << 42))
        places, found = np.arange(len(steps)), [np.zeros((3, 0), np.int64)]
        while len(steps):
            total = np.cumsum(steps)
            height = total - np.minimum.accumulate(total)
            above = np.flatnonzero((height > 0) & (np.r_[0, height[:-1]] == 0))
            if not len(above):
                break
            ends = np.flatnonzero((height == 0) & (np.r_[0, height[:-1]] > 0))
            ends = np.r_[ends, len(height)][:len(above)]
            inside = np.repeat(np.arange(len(above)), ends - above)
            own = np.arange(len(inside)) - np.repeat(np.cumsum(ends - above) - (ends - above), ends - above) + above[inside]
            peak = np.maximum.reduceat(height[own], np.cumsum(ends - above) - (ends - above))
            at_peak = np.flatnonzero(height[own] == peak[inside])
            last = own[at_peak[np.unique(inside[at_peak], return_index=True)[1]]]
            found.append(np.stack([places[above], places[last], peak]))
            # What follows a peak is scanned anew; the peak's place keeps it apart from what stands before.
            rest = own[own >= last[inside]]
            steps[last] = -peak.max() - 1
            steps, places = steps[rest], places[rest]
        first, last, sums = np.concatenate(found, axis=1)
        order = np.argsort(first)
        first, last, sums = first[order], last[order], sums[order]
        text = np.searchsorted(starts, first, side="right") - 1
        return sizes, text, first - starts[text] - 1, last - starts[text] - 1, sums / STEPS

    def evidence(self, sums: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How much rarer than once per clean text of this length such a sum is, as a logarithm; 0 if it is no rarer."""
        return np.maximum(0, self.slope * sums - np.log(self.rate * np.maximum(words, 1)))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weight * evidence + self.offset, -30, 30)))

    def calibrate(self, sizes: np.ndarray, text: np.ndarray, sums: np.ndarray, labels: np.ndarray) -> None:
        """Fit the extreme-value law on the highest sums of clean texts and the final curve on all.

        Takes the words and label of each text, and the text and sum of each segment.
        """
        highest = np.zeros(len(sizes))
        np.maximum.at(highest, text, sums)
        chance = (labels == 0) & (highest > 0)
        if chance.sum() >= 20:
            top, words = highest[chance], np.maximum(sizes[chance], 1)
            low, high = 1e-3, 1e3
            for _ in range(80):  # the likelihood's derivative in the slope falls monotonically
                slope = (low * high) ** 0.5
                tail = words * np.exp(-slope * (top - top.min()))
                low, high = (slope, high) if 1 / slope - top.mean() + (tail * top).sum() / tail.sum() > 0 else (low, slope)
            self.slope = slope
            self.rate = chance.sum() / (words * np.exp(-slope * top)).sum()
        gathered = np.bincount(text, self.evidence(sums, sizes[text]), len(sizes)) if len(text) else np.zeros(len(sizes))
        if 0 < labels.sum() < len(labels):
            x, fit = np.c_[gathered, np.ones(len(gathered))], np.array([0.0, 0.0])
            for _ in range(50):
                p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
                curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2])
                fit = fit + np.linalg.solve(curve, x.T @ (labels - p) - 1e-2 * fit)
            self.weight, self.offset = max(fit[0], 0.0), fit[1]


def _segment_sums(rows: DataFrame, model: ToxicityModel) -> pa.Table:
    """The words, label and segment sums of every text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "_text"):
                sizes, owner, _, _, sums = shared.value.segments(batch.column("_text"))
                offsets = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(sizes), batch.column("_label").cast(pa.float64()), pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(sums))], ["words", "label", "sums"])

    return rows.mapInArrow(sums_of, "words long, label double, sums array<double>").toArrow()


def learn(labelled: DataFrame, text: str, label: str, calibration: Column) -> ToxicityModel:
    """Fit the model on texts labelled 0 or 1.

    The curves are fitted on some ``CALIBRATION_TEXTS`` of the rows where
    ``calibration`` is true, while the word counts hold only the others; then
    the counts of all rows are used. Rows without a label are ignored.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.coalesce(F.col(text), F.lit("")).alias("_text"), F.col(label).cast("int").alias("_label"), F.coalesce(calibration, F.lit(False)).alias("_apart"))
    counts = (rows.mapInArrow(_count_texts, T.StructType([T.StructField(c, T.LongType()) for c in ("bucket", *COUNTS)]))
              .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in COUNTS)).toArrow())
    totals = np.zeros((4, BUCKETS))
    totals[:, counts["bucket"].to_numpy()] = [counts[c].to_numpy() for c in COUNTS]

    texts = totals[:, 0].copy()
    totals[:, 0] = 0
    model = ToxicityModel(totals[0], totals[1], float((texts[1] + 1) / (texts[0] + texts[1] + 10)))
    # A text's hash decides whether it is taken, whatever the order of the files. Only sums leave the executors.
    share = min(1.0, CALIBRATION_TEXTS / max(texts[2] + texts[3], 1))
    held = _segment_sums(rows.where(F.col("_apart") & (F.pmod(F.xxhash64("_text"), F.lit(1 << 20)) < share * (1 << 20))), model)
    if len(held):
        sums = held["sums"].combine_chunks()
        model.calibrate(held["words"].to_numpy(), pc.list_parent_indices(sums).to_numpy(), sums.flatten().to_numpy(), held["label"].to_numpy())
    model.clean, model.toxic = totals[0] + totals[2], totals[1] + totals[3]
    return model


def score_texts(docs: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and the toxic ``passages`` of every text.

    A passage has its first and last word, counted from 0, and its evidence.
    Null and empty texts have none and get the lowest score. The text column
    goes; columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).drop(text, "score", "passages")
    kept = [f for f in rows.schema.fields if f.name != "_text"]
    passage = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("evidence", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for whole in batches:
            for batch in slices(whole, "_text"):
                sizes, owner, first, last, sums = fitted.segments(batch.column("_text"))
                evidence = fitted.evidence(sums, sizes[owner])
                real = evidence > 0
                owner, first, last, evidence = owner[real], first[real], last[real], evidence[real]
                found = pa.StructArray.from_arrays(
                    [pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(evidence)], fields=list(passage))
                offsets = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
                gathered = np.bincount(owner, evidence, len(batch)) if len(owner) else np.zeros(len(batch))
                yield pa.RecordBatch.from_arrays(
                    [*batch.select([f.name for f in kept]).columns, pa.array(fitted.probability(gathered)),
                     pa.ListArray.from_arrays(pa.array(offsets), found)], [*(f.name for f in kept), "score", "passages"])

    added = T.StructType.fromDDL(f"score double, {PASSAGES}")
    return rows.mapInArrow(score, T.StructType([*kept, *added.fields]))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out third."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    held_out = F.coalesce(part % 3 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = (read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_TEXTS))
    # The labels go to the texts, so that no text is shuffled.
    model = learn(docs.join(F.broadcast(labels), "doc_id"), "text", "toxic", F.floor(part / 3) % 5 == 0)
    return (score_texts(docs.withColumn("held_out", held_out), "text", model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages"))
