"""Shards of near-equal bytes and similar documents, by a k-d tree over metadata.

The tree starts with all documents.  Each node is split along the dimension in which its
documents are spread widest, at the weighted median of their sizes, until every leaf is one
shard.  The bytes before a document in its node's order come from sums over range slices, so
no node is sorted in one task.  Documents equal in the chosen dimension are split by their
ids: a source with a third of all documents does not unbalance the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table
from learnlake.operators.prefix import ordered_positions

SHARDS = 16


def by_node(values: dict[int, Column]) -> Column:
    """An expression that depends on the row's ``node``; there are at most as many nodes as shards."""
    out = F.lit(None)
    for node, value in values.items():
        out = F.when(F.col("node") == node, value).otherwise(out)
    return out


def kd_leaves(rows: DataFrame, dimensions: list[str], leaves: int) -> DataFrame:
    """``rows`` with a column ``node`` from 0 to ``leaves`` - 1, whose ``size`` adds up to near-equal sums.

    ``rows`` has a long ``size`` and ``id``, and dimensions as numbers from 0 to 1.
    """
    rows = rows.withColumn("node", F.lit(0))
    below = {0: leaves}  # leaves under each node, which has the number of its first leaf
    while any(n > 1 for n in below.values()):
        stats = rows.groupBy("node").agg(
            F.sum("size").alias("size"), *[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).collect()
        widest = {r["node"]: max(dimensions, key=lambda d: r[d]) for r in stats}
        if not widest:
            break
        placed = ordered_positions(rows.withColumn("at", by_node({n: F.col(d) for n, d in widest.items()})),
                                   "node", ["at", "id", "size"], ["size"])
        # The half of the leaves on the left gets its share of the bytes; a document goes where its middle lies.
        goal = by_node({r["node"]: F.lit(r["size"] * (below[r["node"]] // 2) / below[r["node"]]) for r in stats})
        step = by_node({n: F.lit(below[n] // 2) for n in widest})
        right = (F.col("earlier_size") + F.col("size") / 2 > goal) & (step > 0)
        rows = placed.withColumn("node", F.when(right, F.col("node") + step).otherwise(F.col("node"))).select(*rows.columns)
        below = {n: m for first, k in below.items() for n, m in ((first, max(1, k // 2)), (first + k // 2, k - k // 2))}
    return rows


def coordinate(category: str) -> Column:
    """A fixed place from 0 to 1 for each value of a category; null is at 0."""
    return F.coalesce(F.crc32(F.col(category).cast("string")), F.lit(0)) / (1 << 32)


def shard(docs: DataFrame, shards: int = SHARDS, target_bytes: int | None = None, key: str = "doc_id", text: str = "text",
          categories: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """A ``shard`` for every document and its ``slot`` there, numbered without gaps from 0.

    Given ``target_bytes``, there are as many shards as it takes to keep them at that size.  A
    document's size is its UTF-8 bytes plus one, so null and empty texts count too.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    rows = docs.select(F.col(key).alias("id"), size.alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
                       (F.log2(size) / 64).alias("length"), *[coordinate(c).alias(f"by_{c}") for c in categories]).checkpoint()
    if target_bytes:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    leaves = kd_leaves(rows, ["length", *[f"by_{c}" for c in categories]], shards)
    placed = ordered_positions(leaves, "node", ["id", "size", "text_crc32"])
    return placed.select(F.col("id").alias(key), "size", "text_crc32", F.lit("bytes").alias("law"), F.col("node").alias("shard"),
                         (F.col("position") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of all documents."""
    return shard(text_table(spark, root, "documents"))
