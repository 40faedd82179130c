"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Both ends of every link, with the smallest node next to (or equal to) each ``a``."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component as ``root``, for every node in a link.

    ``links`` has two columns ``a`` and ``b`` of the same type, without
    nulls. Each round hangs every larger neighbour of a node on its smallest
    one, then does the same among the smaller neighbours, so the depth of a
    component shrinks fast. Minima combine before the shuffle and the joins
    can split a node with very many links.
    """
    links = stored(links.where("a != b").distinct(), "links")
    state = None
    while True:
        large = _smallest_neighbour(links).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        links = stored(small.where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
