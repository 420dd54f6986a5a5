"""Connected components of a graph given by its edges.

Alternates two steps until nothing changes: every node hands its larger neighbours, then its
smaller ones, to the least node it knows.  Both work by minimum and join, so no task gathers
the neighbours of a node, and the number of rounds grows with the logarithm of the longest
chain.  Each round is checkpointed, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every node on an edge except the least of its component: ``node`` and that least node as ``root``.

    Edges with a null end and loops are ignored.
    """
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        (F.col(a) != F.col(b))).distinct().checkpoint()
    before = None
    while (state := _signature(links)) != before:
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(root, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.unionAll(root.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
