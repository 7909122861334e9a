"""Connected components of a link table that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import materialise


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """Per node that has a link, the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links
    do not matter, and rows with a null are ignored. Returns ``node`` and ``root``.
    An empty table gives an empty table.

    Alternates the large-star and small-star steps: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour. The link count never
    grows, and the table ends as one star per component after few passes, also for
    long chains. Each pass is written to the checkpoint folder.
    """
    links = materialise(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _fingerprint(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b"))
        links = materialise(least.select("a", F.col("m").alias("b")).union(small).distinct())
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
