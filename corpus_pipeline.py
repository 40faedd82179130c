"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, as stored, and
returns documents with the same columns; the last returns the sequences. Write
a stage's result before you call the next one, which removes its working
tables. Null texts count as empty. Empty tables stay empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import line_dedup, packing, quality_rules, simhash, substring_dedup
from strata.llm.frames import noting_tables, read_table, remove_tables, stored

#: Working tables of the stage called last, which its result reads until it is written.
_in_use: list[str] = []


def _after_the_last(stage: Callable[[SparkSession, DataFrame, str], DataFrame]):
    """Free the disk of the previous stage first: its result has been written, as ``docs`` is read from it."""
    @wraps(stage)
    def start(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        remove_tables(spark, _in_use)
        with noting_tables() as made:
            try:
                return stage(spark, docs, folder)
            finally:
                _in_use.extend(made)

    return start


def _with_text(docs: DataFrame, edited: DataFrame) -> DataFrame:
    """The columns of ``docs`` with their length counted anew."""
    return edited.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@_after_the_last
def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality_rules.judge(quality_rules.measure(docs)).where("kept").select(*docs.columns)


@_after_the_last
def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that an earlier document has."""
    return _with_text(docs, line_dedup.drop_repeated_lines(docs, "text", "doc_id"))


@_after_the_last
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, "text", "doc_id")


@_after_the_last
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that still occur more than once; a character cut in half goes whole."""
    cut = substring_dedup.drop_repeated_passages(docs, "text")
    return _with_text(docs, cut.withColumn("text", substring_dedup.whole_characters("text", "removed")))


@_after_the_last
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.packed_sequences(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on what the one before it stored.

    Each stored result is removed once the next stage has been stored; only
    the tables that the packed sequences are read from remain.
    """
    docs, previous = read_table(spark, folder, "documents"), []
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, folder)
        with noting_tables() as kept:
            docs = stored(result, name.replace(" ", "-"))
        remove_tables(spark, previous)
        previous = kept
    return STAGES[-1][1](spark, docs, folder)
