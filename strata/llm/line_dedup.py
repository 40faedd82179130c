"""Deleting runs of lines that an earlier document already has.

Lines are hashed. A window is the shortest stretch of lines with enough words
from (or up to) a line, so it depends only on its own content, and every
repeated run with that many words holds whole windows that together cover it.
The smallest line hash of a window is its fingerprint: equal windows always
share it, so windows whose fingerprint occurs at one place only are passed
over. The others are grouped by a hash of their whole content, and every line
in a window that occurred earlier is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.frames import let, read_table, stored

#: Whole header and footer lines count as runs; lines of one or two words that recur by chance are left alone.
RUN_WORDS = 3


def _windows(lines: DataFrame) -> DataFrame:
    """The two windows of every line, one from it onwards and one up to it, where the text has enough words."""
    of_text = Window.partitionBy("_row")
    words_to = F.sum("_words").over(of_text.orderBy("_line").rowsBetween(Window.unboundedPreceding, 0))
    placed = lines.withColumn("_to", words_to).withColumn("_from", F.col("_to") - F.col("_words"))
    onwards = of_text.orderBy("_from").rangeBetween(0, RUN_WORDS - 1)
    up_to = of_text.orderBy("_to").rangeBetween(-(RUN_WORDS - 1), 0)

    def window(frame) -> Column:
        return F.struct(F.min("_line").over(frame).alias("first"), F.max("_line").over(frame).alias("last"),
                        F.sum("_words").over(frame).alias("words"), F.min(F.struct("_hash", "_line")).over(frame).alias("least"),
                        F.xxhash64(F.collect_list("_hash").over(frame)).alias("content"))

    spans = placed.select("_order", "_row", window(onwards).alias("a"), window(up_to).alias("b"))
    return (spans.select("_order", "_row", F.explode(F.array_distinct(F.array("a", "b"))).alias("w")).where(F.col("w.words") >= RUN_WORDS)
            .select("_order", "_row", F.col("w.first").alias("_first"), F.col("w.last").alias("_last"),
                    F.col("w.least._hash").alias("_print"), F.col("w.least._line").alias("_at"), F.col("w.content").alias("_content")))


def drop_repeated_lines(docs: DataFrame, text: str, order: str) -> DataFrame:
    """Delete from every text the runs of lines that occur earlier, in a text with a smaller ``order`` or higher up.

    Lines are compared without blanks at their ends. A run counts from
    ``RUN_WORDS`` words. All rows and columns stay; the text loses lines and
    ``n_removed_lines`` is added or replaced. Null texts stay null. Rows with
    a null order come last, and equal ones in the order they are stored.
    """
    blanks = " \t\r\x0b\x0c"
    docs = docs.drop("n_removed_lines")
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "line-texts")
    split = rows.select(F.struct(F.col(order).isNull().alias("n"), F.col(order).alias("o")).alias("_order"), "_row",
                        F.posexplode(F.split(text, "\n")).alias("_line", "_content"))
    trimmed = F.trim(F.col("_content"), F.lit(blanks))
    lines = split.select("_order", "_row", "_line", F.xxhash64(trimmed).alias("_hash"),
                         F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, f"[{blanks}]+"))).cast("long").alias("_words"))
    windows = stored(_windows(lines.where("_words > 0")), "line-windows")

    # A window can only repeat where its fingerprint does.
    place = F.struct("_row", "_at")
    repeated = windows.groupBy("_print").agg((F.min(place) != F.max(place)).alias("_again")).where("_again").select("_print")
    matched = windows.join(repeated, "_print")
    start = F.struct("_order", "_row", "_first")
    earliest = matched.groupBy("_content").agg(F.min(start).alias("_earliest"))
    later = matched.join(earliest, "_content").where(start > F.col("_earliest")).select("_row", "_first", "_last")

    # What stays of a text are the gaps between its deleted windows, and the lines after the last one.
    of_text = Window.partitionBy("_row").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    free = F.coalesce(F.max("_last").over(of_text) + 1, F.lit(0))
    gaps = (later.groupBy("_row", "_first").agg(F.max("_last").alias("_last"))
            .withColumn("_free", free).groupBy("_row").agg(
                F.array_sort(F.collect_list(F.when(F.col("_first") > F.col("_free"), F.struct(
                    F.col("_free").alias("at"), (F.col("_first") - F.col("_free")).alias("n"))))).alias("_gaps"),
                (F.max("_last") + 1).alias("_tail")))

    def stays(content: Column) -> Column:
        between = F.flatten(F.transform("_gaps", lambda g: F.slice(content, g["at"] + 1, g["n"])))
        left = F.concat(between, F.slice(content, F.col("_tail") + 1, F.size(content)))
        return let(left, lambda x: F.struct(F.array_join(x, "\n").alias("text"), (F.size(content) - F.size(x)).alias("n")))

    edited = rows.join(gaps, "_row", "left").withColumn(
        "_left", F.when(F.col("_tail").isNotNull(), let(F.split(text, "\n"), stays)))
    return edited.select(*(F.coalesce("_left.text", text).alias(text) if c == text else F.col(c) for c in docs.columns),
                         F.coalesce("_left.n", F.lit(0)).alias("n_removed_lines"))


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that earlier documents have."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"), "text", "doc_id")
