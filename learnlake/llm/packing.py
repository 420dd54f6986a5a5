"""Best-fit packing of documents into training sequences, keeping look-alikes apart.

A sequence has room for ``CAPACITY`` bytes.  Longest pieces go first, each into the fullest
sequence that still has room and does not conflict: a sequence takes no two documents of one
duplicate cluster, and at most ``PER_SOURCE`` of one source.  Sequences are kept in order of
their room, so the search starts at the tightest fit and moves on until one is compatible.

Documents are dealt at random into packs of bounded size that are packed independently; that
costs a few part-filled sequences per pack of thousands, and no source or cluster, however
common, meets in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table

CAPACITY = 16_384
PER_SOURCE = 2
PACK = 12_000


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[tuple[int, int]]:
    """The bin and the offset in it of every item; items are best given largest first.

    Each bin carries a bitmap of its clusters, and one bitmap for every time that a source may
    occur: the first has the sources seen once, the next those seen twice, and so on.  A null
    source or cluster conflicts with nothing.
    """
    bit = {c: 1 << i for i, c in enumerate(c for c, n in Counter(clusters).items() if n > 1 and c is not None)}
    mark = {s: 1 << i for i, s in enumerate(s for s, n in Counter(sources).items() if n > per_source and s is not None)}
    room: list[tuple[int, int]] = []  # (free bytes, bin), ascending
    used_clusters: list[int] = []
    used_sources: list[list[int]] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        c, s = bit.get(cluster, 0), mark.get(source, 0)
        at = bisect_left(room, (size, -1))
        while at < len(room) and (used_clusters[room[at][1]] & c or used_sources[room[at][1]][-1] & s):
            at += 1
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            free, chosen = capacity, len(used_clusters)
            used_clusters.append(0)
            used_sources.append([0] * per_source)
        placed.append((chosen, capacity - free))
        used_clusters[chosen] |= c
        if s:
            seen = used_sources[chosen]
            seen[next(i for i, plane in enumerate(seen) if not plane & s)] |= s
        insort(room, (free - size, chosen))
    return placed


def pack(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, key: str = "doc_id", text: str = "text",
         source: str = "source") -> DataFrame:
    """Where every document goes: one row per piece, with its ``sequence`` and ``position`` there, in bytes.

    A text longer than ``capacity`` is cut into pieces, numbered by ``part``, of which only the
    last can share a sequence.  Null and empty texts take no room but get a place.  Documents
    with equal texts form a duplicate cluster.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    items = docs.select(F.col(key).alias("id"), size.alias("size"), F.col(source).cast("string").alias("source"),
                        F.when(size > 0, F.xxhash64(text)).alias("cluster"))
    last = F.expr(f"greatest(0L, size - 1) div {capacity}")
    pieces = items.select("*", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("part"))
    pieces = pieces.withColumn("start", F.col("part").cast("long") * capacity)
    pieces = pieces.withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity)).cast("int")).drop("size").checkpoint()
    packs = 1 + pieces.count() // PACK
    id_type = docs.schema[key].dataType.simpleString()

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("part", "ascending")])
        placed = best_fit(*(table[c].to_pylist() for c in ("length", "source", "cluster")), capacity, per_source)
        first = table["pack"][0].as_py() << 32
        return pa.table({
            "id": table["id"], "part": table["part"], "start": table["start"], "length": table["length"],
            "sequence": pa.array([first + b for b, _ in placed], pa.int64()),
            "position": pa.array([at for _, at in placed], pa.int32()),
        })

    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("id", "part"), F.lit(packs)))
    return dealt.groupBy("pack").applyInArrow(
        fill, f"id {id_type}, part int, start long, length int, sequence long, position int").withColumnRenamed("id", key)


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """A place in a training sequence for every document."""
    return pack(text_table(spark, root, "documents"))
