"""Exact copies among texts, found by sorting their content.

The normalised texts are sorted across the cluster: splitters taken from a
sample deal them into ranges, and each task sorts its range on disk. Equal
texts then stand side by side, so comparing neighbours in full finds every
copy. A text with very many copies gets further splitters within, so that no
task holds them all; its parts are joined up again afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import read_table, stored

#: Runs of these characters count as one space.
SPACES = r"[\x20\x09-\x0D]+"
#: Rows sampled per shuffle partition to find texts with very many copies, and how many of them make a part.
SAMPLED, PART = 100, 25
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _crowded(docs: DataFrame, text: str) -> DataFrame:
    """Digests of texts that would fill a good part of a task, and into how many parts to split them.

    At most ``SAMPLED / PART`` rows per shuffle partition. The sample only
    decides how rows are spread, never the result.
    """
    wanted = SAMPLED * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = docs.select(text).sample(min(1.0, wanted / max(docs.count(), 1)), seed=7)
    return (sample.groupBy(F.xxhash64(normalised(F.col(text))).alias("_digest")).count().where(F.col("count") >= PART)
            .select("_digest", F.ceil(F.col("count") / PART).alias("_parts")))


def find_copies(docs: DataFrame, text: str, id: str) -> DataFrame:
    """Which rows have equal texts, and which of them stays.

    Adds ``keep_id`` (the smallest id among the equal texts), ``group_size``,
    ``kept`` (true for one row of each group) and ``text_sha256`` of the
    normalised text; the text column goes, and columns of these names are
    replaced. Null texts equal empty ones. Null ids come last; of rows that
    share the smallest id, any one stays. An empty table stays empty. ``docs``
    is read several times, so store it first if it is dear to compute.
    """
    others = [c for c in docs.columns if c.lower() not in (text.lower(), *ADDED)]
    rank = F.struct(F.col(id).isNull().alias("missing"), F.col(id).alias("id"))
    rows = (docs.select(F.struct(*others).alias("_row"), rank.alias("_rank"), normalised(F.col(text)).alias("_text"))
            .withColumns({"_start": F.substring("_text", 1, 16), "_digest": F.xxhash64("_text")})
            .join(F.broadcast(_crowded(docs, text)), "_digest", "left")
            .withColumn("_part", F.when(F.col("_parts").isNotNull(), F.pmod(F.xxhash64("_rank"), "_parts"))))
    # The start and a digest order the texts, so that splitters stay short however long the texts are.
    order = ["_start", "_digest", "_part"]
    groups = (rows.repartitionByRange(*order).groupBy(*order, "_text")
              .agg(F.collect_list("_row").alias("_rows"), F.min("_rank").alias("_least"))
              .select("_rows", "_least", F.size("_rows").cast("long").alias("_size"), F.sha2("_text", 256).alias("text_sha256"),
                      F.when(F.col("_part").isNotNull(), F.col("_text")).alias("_text")))
    groups = stored(groups, "equal-texts")
    whole = groups.where("_text IS NULL").withColumns({"_keep": F.col("_least"), "group_size": F.col("_size")})
    parts = groups.where("_text IS NOT NULL")
    joined = parts.join(parts.groupBy("_text").agg(F.min("_least").alias("_keep"), F.sum("_size").alias("group_size")), "_text")
    ranks = F.transform("_rows", lambda r: F.struct(r[id].isNull().alias("missing"), r[id].alias("id")))
    first = F.when(F.col("_least") == F.col("_keep"), F.array_position(ranks, F.col("_least")) - 1).otherwise(-1)
    return (whole.unionByName(joined).withColumn("_first", first)
            .select("*", F.posexplode("_rows").alias("_nth", "_row"))
            .select("_row.*", F.col("_keep.id").alias("keep_id"), "group_size", (F.col("_nth") == F.col("_first")).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, text: str, id: str) -> DataFrame:
    """The documents without those whose text a document with a smaller id has.

    Rows that share an id stay or go together; rows without an id all stay.
    """
    kept = find_copies(docs.select(id, text), text, id).groupBy(id).agg(F.bool_or("kept").alias("_kept"))
    return docs.join(kept.where("NOT _kept"), id, "left_anti")


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return find_copies(read_table(spark, folder, "documents").select("doc_id", "text"), "text", "doc_id")


#: The same result with an ordinary grouping.
EQUAL_DOCUMENTS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""
