"""Spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter leads from one
to the other. A word is cut into a few parts, of which such an edit affects
one; all others together are a gram that near words share. How long grams are
depends on how many words have them: a dictionary holds the grams that many
words share, and where a word's gram is in it, the part left out is halved, so
that the gram grows. This keeps the lists of words with the same gram short.
Only words in one list are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import stored

#: Words are at least this long, and occur at least this often.
MIN_LETTERS, MIN_COUNT = 5, 3
#: A whole word: the longest run of Latin letters.
WORD = f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}"
#: Words are cut into this many parts at first; grams that more than COMMON words share are in the dictionary.
PARTS, COMMON = 4, 50
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(docs: DataFrame, text: str, *kept: str) -> DataFrame:
    """One row with ``word`` and the ``kept`` columns for every run of five or more Latin letters; A-Z are lower-cased.

    Null and empty texts have no words.
    """
    runs = docs.select(*kept, F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))).alias("word"))
    # Lower-casing is much faster than translating, but changes other letters too.
    lower = F.when(F.octet_length("word") == F.length("word"), F.lower("word")).otherwise(F.translate("word", _UPPER, _UPPER.lower()))
    return runs.select(*kept, lower.alias("word"))


def _edges(parts: int) -> tuple[Column, Column]:
    """Where the part ``_part`` of a word of ``_size`` letters begins and ends."""
    return tuple(F.floor(F.col("_size") * at / parts).cast("int") for at in (F.col("_part"), F.col("_part") + 1))


def _with_gram(rows: DataFrame, word: str, parts: int) -> DataFrame:
    """Add the gram that is left of a word without one of its parts, as a number, and that part."""
    first, last = _edges(parts)
    after = F.col("_size") - last
    gram = F.xxhash64("_size", "_part", F.substring(word, F.lit(1), first), F.substring(word, F.length(word) - after + 1, after))
    return rows.withColumns({"_gram": gram, f"_rest_of_{word}": F.substring(word, first + 1, F.length(word) - first - after)})


def _split(rows: DataFrame, parts: int) -> DataFrame:
    """Halve every part that has letters to halve; the smaller parts leave longer grams."""
    halves = rows.drop("_gram").withColumn("_part", F.explode(F.array(2 * F.col("_part"), 2 * F.col("_part") + 1)))
    first, last = _edges(2 * parts)
    return halves.where(first < last)


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and all words ``near`` it, for every word that has some.

    ``words`` has distinct words of at least five letters in ``word`` and
    their counts in ``n``. A near word comes with its negative count, so that
    the most frequent one, of equals the smallest, is the least. The length of
    a word bounds how many can be near it.
    """
    size, parts, found = F.length("word"), PARTS, []
    places = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part")
    asked = words.select("word", size.alias("_size"), places)
    # A near word may be one letter shorter or longer, so each word is listed for three sizes.
    listed = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(
        F.filter(F.array(size - 1, size, size + 1), lambda n: n >= MIN_LETTERS)).alias("_size")).select("*", places)
    while True:
        asked, listed = stored(_with_gram(asked, "word", parts), "asked-grams"), stored(_with_gram(listed, "near", parts), "listed-grams")
        first, last = _edges(parts)
        common = stored(listed.where(last - first > 1).groupBy("_gram").count().where(F.col("count") > COMMON).select("_gram"), "common-grams")
        found.append(asked.join(common, "_gram", "left_anti").join(listed.select("_gram", "near", "near_n", "_rest_of_near"), "_gram")
                     .where((F.levenshtein("_rest_of_word", "_rest_of_near", 1) == 1) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n"))
        if common.isEmpty():
            near = F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))
            return reduce(DataFrame.union, found).groupBy("word").agg(F.collect_set(near).alias("near"))
        asked, listed = (_split(rows.join(common, "_gram", "left_semi"), parts) for rows in (asked, listed))
        parts *= 2


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that following its forms leads to; every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")


def group_variants(occurrences: DataFrame, word: str) -> DataFrame:
    """Every frequent word with its likely proper form.

    ``occurrences`` has a row for each time that a word occurs. Words with
    fewer than five letters, fewer than three occurrences or null are left
    out; other columns are ignored. Returns ``word``; ``form``, its most
    frequent near word (of equals the smallest) if that is at least twice as
    frequent, else null; ``root``, where following the forms ends; ``n``;
    ``n_near``, how many near words it has; and ``form_n``. Forms grow at
    least twice as frequent with every step, so following them ends.
    """
    # The length is checked on groups, as a filter before would compute every word twice.
    words = stored(occurrences.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"), F.max(F.length(word)).alias("_letters"))
                   .where((F.col("_letters") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)).select("word", "n"), "words")
    best = near_words(words).select("word", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("_best"))
    enough = -F.col("_best.less") >= 2 * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("_best.word")).alias("form"),
        F.when(enough, -F.col("_best.less")).alias("form_n")), "word-forms")
    return (found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
