"""Connected components of a graph given as links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.session import materialize


def _to_smallest(pairs: DataFrame, strict: bool) -> DataFrame:
    """Link every partner b of a node a to the smallest node among a and its partners.

    strict: only partners above a. Links are found by key, and adaptive joins split hot nodes.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = pairs.join(least, "a")
    links = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not strict:
        links = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return links.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(a, b) links between bigint nodes -> (node, component), the component named by its smallest node.

    Each step writes its links to the shared checkpoint folder; only their count and hash
    reach the driver, which stops when they no longer change.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(_to_smallest(both, strict=True))
        links = materialize(_to_smallest(large, strict=False))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
