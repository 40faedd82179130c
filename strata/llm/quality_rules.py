"""Quality rules whose thresholds follow the corpus.

Fixed limits catch texts that are bad anywhere. For the rest, every measure of
a text is held against what is usual for its language and source: quantile
sketches are built for each such group, merged upwards for small groups, and
turned into fences that only far outliers cross. The fences are joined back
to the documents to filter them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import let, read_table, stored

BLANKS = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: A group with fewer texts than this takes the sketch of its language, and a small language that of the corpus.
MIN_GROUP = 200
#: A fence lies so many interquartile ranges outside the quartiles.
FENCE_WIDTH = 3.0
#: The measures held against fences, and the least range taken for each, so that very even groups reject nothing usual.
MEASURES = {"word_length": 0.5, "symbol_share": 0.02, "duplicate_line_share": 0.1}


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window that occurs twice or more in the text.

    Windows are compared by 64-bit hashes, built from the hashes of their
    words. Most texts repeat none, which one pass over the hashes shows; only
    the others have their windows sorted.
    """
    width = REPEAT_WINDOW

    def covered(repeated: Column) -> Column:
        gaps = F.transform(repeated, lambda at, i: F.least(
            F.lit(width), F.coalesce(F.get(repeated, i + 1) - at, F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def positions(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(by_hash, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, k: (
            x["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"]))),
            lambda x: x["i"])))

    def in_windows(hashes: Column) -> Column:
        windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0))),
                              lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width))))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
                    .otherwise(let(positions(w), covered)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), in_windows)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules judge to every document.

    Words are runs of characters other than blanks. ``word_chars`` counts the
    characters in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in five-word windows found twice or more. A
    null text counts as empty. Columns with these names are replaced.
    """
    # One array for each text holds what all counts need, so that the text is split once.
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    rows = docs.drop(*BASE_COLUMNS)

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.octet_length(whole) - F.octet_length(F.regexp_replace(whole, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))

    counted = rows.withColumn("_counts", let(F.array_remove(F.split(whole, BLANKS), ""), counts))
    return counted.select(*rows.columns, *(F.col("_counts")[c].alias(c) for c in BASE_COLUMNS))


def fences(measured: DataFrame, groups: tuple[str, str]) -> DataFrame:
    """Lowest and highest usual value of every measure for each language and source.

    ``measured`` holds the measures and the two group columns; nulls form
    groups of their own. Small groups borrow from the next wider one.
    """
    language, source = groups
    sketch = {m: F.kll_sketch_agg_double(m).alias(m) for m in MEASURES}
    merged = {m: F.kll_merge_agg_double(m).alias(m) for m in MEASURES}
    by_source = measured.groupBy(language, source).agg(F.count("*").alias("_n"), *sketch.values())
    by_source = stored(by_source, "quality-sketches")
    by_language = by_source.groupBy(F.col(language).alias("_language")).agg(F.sum("_n").alias("_language_n"), F.struct(*merged.values()).alias("_wider"))
    overall = by_source.agg(F.struct(*merged.values()).alias("_widest"))
    chosen = (by_source.join(by_language, F.col(language).eqNullSafe(F.col("_language"))).join(F.broadcast(overall))
              .withColumn("_used", F.when(F.col("_n") >= MIN_GROUP, F.struct(*MEASURES))
                          .when(F.col("_language_n") >= MIN_GROUP, F.col("_wider")).otherwise(F.col("_widest"))))
    limits = []
    for m, least in MEASURES.items():
        quartiles = F.kll_sketch_get_quantile_double(F.col("_used")[m], F.array(F.lit(0.25), F.lit(0.75)))
        reach = FENCE_WIDTH * F.greatest(quartiles[1] - quartiles[0], F.lit(least))
        limits += [(quartiles[0] - reach).alias(f"_low_{m}"), (quartiles[1] + reach).alias(f"_high_{m}")]
    return chosen.select(F.col(language).alias("_language"), F.col(source).alias("_source"), *limits)


def judge(measured: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with the counts of ``measure``.

    A text fails the base rules with too few words or too many repeated ones.
    Texts that pass are kept unless a measure lies beyond the fences of their
    language and source. An empty table stays empty.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    ready = stored(measured.drop("base_failed", "kept"), "quality-counts").withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") * MIN_WORDS / words})
    usual = fences(ready.where(~F.col("base_failed")), groups)
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.coalesce(F.col(m).between(F.col(f"_low_{m}"), F.col(f"_high_{m}")), F.lit(True))
    joined = ready.join(usual, F.col(groups[0]).eqNullSafe(F.col("_language")) & F.col(groups[1]).eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & inside).drop(*MEASURES, *usual.columns)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return judge(measure(docs).drop("text")).drop("lang", "source")
