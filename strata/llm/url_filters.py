"""Allow and block rules for web addresses.

A rule names a host and a path. It fits its host and every subdomain where the
path of the address starts with the rule's path; the longest fitting rule
decides. Each address is expanded into expressions, one for each host suffix
and directory of its path. They meet the rules in an equi-join on short hash
prefixes; full digests then confirm the hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import read_table

#: Host, path and verdict of the rules applied to a crawl by default.
CRAWL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
               ("net", "/es/", "block"), ("net", "/fr/", "block")]
RULE_COLUMNS = "host string, path string, verdict string"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null where none fits) and ``verdict`` to every row.

    ``rules`` has host, path and verdict. Of two equal rules ``block`` wins;
    rules with a null in a column are ignored. Null and malformed addresses
    get an empty host and path. Columns with the four names are replaced;
    repeated rows stay as they are.
    """
    listed = rules.select(
        F.lower("host").alias("_rule_host"), F.col("path").alias("_rule_path"), F.col("verdict").alias("_verdict"),
    ).dropna().withColumn("_directory", F.regexp_extract("_rule_path", r"(?s)^(.*/)?", 0))
    listed = listed.withColumn("_rule_digest", F.sha2(F.concat("_rule_host", "_directory"), 256))
    # No rule has more host labels or directories than these, so longer expressions can fit none.
    labels, depth = listed.agg(F.coalesce(F.max(F.size(F.split("_rule_host", r"\."))), F.lit(1)),
                               F.coalesce(F.max(F.size(F.split("_rule_path", "/")) - 1), F.lit(0))).first()

    rows = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    host_labels, parts = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(host_labels) - labels + 1), F.size(host_labels)),
        lambda i: F.array_join(F.slice(host_labels, i, F.size(host_labels)), "."))
    directories = F.transform(
        F.sequence(F.lit(0), F.least(F.lit(depth), F.size(parts) - 1)),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.when(i > 0, "/").otherwise("")))
    digest = F.sha2(F.concat("_suffix", "_prefix"), 256)
    expressions = (rows.select("host", "path").distinct()
                   .select("host", "path", F.explode(suffixes).alias("_suffix"), directories.alias("_directories"))
                   .select("host", "path", "_suffix", F.explode("_directories").alias("_prefix"))
                   .withColumn("_short", _short(digest)))
    longest = F.struct(F.length("_rule_host") + F.length("_rule_path"), F.length("_rule_host"), F.col("_verdict") == "block")
    best = (expressions.join(listed.withColumn("_short", _short(F.col("_rule_digest"))), "_short")
            .where((digest == F.col("_rule_digest")) & F.startswith("path", F.col("_rule_path")))
            .groupBy("host", "path")
            .agg(F.max_by(F.struct(F.concat("_rule_host", "_rule_path").alias("rule"), F.col("_verdict").alias("verdict")),
                          longest).alias("_best")))
    return (rows.join(best, ["host", "path"], "left")
            .select(*(c for c in rows.columns), F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict")))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the crawl rules on the address of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(CRAWL_RULES, RULE_COLUMNS)).drop("url")
