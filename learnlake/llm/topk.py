"""Exact nearest vectors by inner product, in three phases with a uniform threshold.

The score of a pair is the sum of its partial scores over ``SLICES`` slices of the vector;
each slice gives every query a list of candidates by partial score.

1. Each block of candidates gathers the best of its lists and scores those few in full.  The
   k-th best score that a query has found anywhere is a safe cutoff: its answer is no worse.
2. The cutoff goes back to all blocks.  A candidate that reaches it must have at least the
   cutoff's equal share in some slice, so only such entries are collected.
3. The collected entries are scored exactly, and the best k of all blocks are merged.

Queries and candidates are packed in blocks of bounded size, and every task handles one block
of each, so memory does not depend on the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table

K = 5
SLICES = 4
QUERY_ROWS = 512
CANDIDATE_ROWS = 8192
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: str, scale: int):
    """The components times ``scale``, rounded down; null if the vector is null or a component isn't finite."""
    x = F.col(vector).cast("array<double>")
    good = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.when(good, F.transform(x, lambda v: F.floor(v * scale)))


def in_blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Rows ``id``, ``v`` packed into blocks of about ``size`` vectors of equal length, dealt at random; their number."""
    blocks = 1 + rows.count() // size

    def packed(table: pa.Table) -> pa.Table:
        vectors = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.table({"dim": table["dim"][:1], "block": table["block"][:1],
                         "ids": [table["id"].to_numpy().tobytes()], "vectors": [vectors.tobytes()]})

    dealt = rows.select("id", "v", F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    return dealt.groupBy("dim", "block").applyInArrow(packed, "dim int, block long, ids binary, vectors binary"), blocks


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exactly: in floating point where every sum is sure to fit its 53 bits."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    ordered = query[order]
    starts = np.flatnonzero(np.insert(ordered[1:] != ordered[:-1], 0, True)) if len(order) else order
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


class Pair:
    """One block of queries against one block of candidates: a list of partial scores for each slice."""

    def __init__(self, row: dict, slices: int):
        self.query_ids, self.ids = (np.frombuffer(row[x], np.int64) for x in ("query_ids", "ids"))
        queries, candidates = (np.frombuffer(row[x], np.int64).reshape(-1, row["dim"]) if row["dim"] else
                               np.zeros((len(ids), 0), np.int64)
                               for x, ids in (("query_vectors", self.query_ids), ("vectors", self.ids)))
        edges = np.linspace(0, row["dim"], min(slices, max(row["dim"], 1)) + 1).astype(int)
        self.lists = [products(queries[:, a:b], candidates[:, a:b]) for a, b in zip(edges[:-1], edges[1:])]

    def gather(self, k: int) -> np.ndarray:
        """Entries that are among the best of some list; one more than ``k``, as one may be the query itself."""
        chosen = np.zeros(self.lists[0].shape, bool)
        for part in self.lists:
            top = np.argpartition(-part, k, axis=1)[:, :k + 1] if len(self.ids) > k + 1 else np.arange(len(self.ids))[None, :]
            np.put_along_axis(chosen, top, True, axis=1)
        return chosen

    def sufficient(self, cutoffs: dict[int, int]) -> np.ndarray:
        """Entries that have the equal share of their query's cutoff in some list; all, where there is no cutoff."""
        share = np.array([-(-cutoffs[q] // len(self.lists)) if q in cutoffs else np.iinfo(np.int64).min
                          for q in self.query_ids.tolist()], np.int64)
        return np.logical_or.reduce([part >= share[:, None] for part in self.lists])

    def resolved(self, chosen: np.ndarray, k: int) -> pa.RecordBatch:
        """Exact scores of the chosen entries but the queries' own; of these the best ``k`` of each query."""
        rows, columns = np.nonzero(chosen & (self.query_ids[:, None] != self.ids[None, :]))
        scores = np.sum([part[rows, columns] for part in self.lists], axis=0, dtype=np.int64)
        top = best(rows, self.ids[columns], scores, k)
        return pa.RecordBatch.from_arrays([pa.array(self.query_ids[rows[top]]), pa.array(self.ids[columns[top]]),
                                           pa.array(scores[top])], names=["query_id", "vec_id", "score"])


def search(queries: DataFrame, candidates: DataFrame, k: int = K, slices: int = SLICES) -> DataFrame:
    """For every query its ``k`` highest scores over the candidates of other ids: query_id, rank, vec_id, score.

    Both sides have whole-number vectors ``v`` with a long ``id``.  Ties go to the smaller id; a
    query with fewer candidates gets all of them.  Rows without an id or a vector take no part,
    equal rows count once, and vectors are compared with those of their own length only.
    """
    asked, _ = in_blocks(queries.dropna().distinct(), QUERY_ROWS)
    asked = asked.selectExpr("dim", "block as query_block", "ids as query_ids", "vectors as query_vectors").checkpoint()
    stored, blocks = in_blocks(candidates.dropna().distinct(), CANDIDATE_ROWS)
    stored = stored.checkpoint()
    each_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def merged(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    def gather(batches):
        for row in (r for batch in batches for r in batch.to_pylist()):
            pair = Pair(row, slices)
            yield pair.resolved(pair.gather(k), k)

    def resolve(batches):
        for row in (r for batch in batches for r in batch.to_pylist()):
            pair = Pair(row, slices)
            yield pair.resolved(pair.sufficient({c["query_id"]: c["score"] for c in row["cutoffs"] or []}), k)

    first = merged(asked.select("*", each_block).join(stored, ["dim", "block"]).mapInArrow(gather, FOUND))
    cutoffs = first.where(F.col("rank") == k).select("query_id", "score")
    places = asked.select("dim", "query_block", "query_ids").mapInArrow(
        lambda batches: (pa.RecordBatch.from_pylist(
            [{"dim": r["dim"], "query_block": r["query_block"], "query_id": q} for r in batch.to_pylist()
             for q in np.frombuffer(r["query_ids"], np.int64).tolist()],
            pa.schema([("dim", pa.int32()), ("query_block", pa.int64()), ("query_id", pa.int64())])) for batch in batches),
        "dim int, query_block long, query_id long")
    # At most as many entries as a block has queries.
    by_block = places.join(cutoffs, "query_id").groupBy("dim", "query_block").agg(
        F.collect_list(F.struct("query_id", "score")).alias("cutoffs"))
    told = asked.join(by_block, ["dim", "query_block"], "left").select("*", each_block)
    return merged(told.join(stored, ["dim", "block"]).mapInArrow(resolve, FOUND)).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = text_table(spark, root, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), whole_numbers("embedding", 256).alias("v"))
    return search(rows.where(F.col("id") % 50 == 0), rows)
