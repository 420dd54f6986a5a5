"""Exact ranked search of documents by their words, with posting lists in blocks of similar documents.

Every term that an item shares with a document adds its weight times a rising, levelling
function of how often the document has it; the highest sums win.  All parts are whole numbers.

Documents are packed into shards of bounded size.  In a shard each term has a posting list, cut
into blocks by clustering: a document joins the listed one that points the same way.  A block
carries the highest value that any of its documents has for each term, so an item's sum over
that summary is never less than the score of a document in it.  A block is skipped only if this
bound fails to reach the item's k-th best score so far.  Lists whose terms, even all together,
can't reach it are not opened.  The documents of the other blocks are scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table

K = 20
BLOCK = 32
SHARD_DOCUMENTS, SHARD_BYTES = 4096, 4 << 20
# Every shard has a bucket of its own up to this many; beyond it, eight more shards add one bucket.
BUCKETS = 64
# About how many items, and terms of items, are looked for together; longer items are on their own.
ITEMS, ITEM_TERMS = 256, 8192
# Blocks of items whose best documents a task remembers; others start afresh when they return.
BLOCKS_HELD = 4
# Values of documents by terms that a task holds at once.
CELLS = 2 << 20

# ASCII characters that aren't letters or digits separate terms; A to Z become lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SHARD = "shard long, documents long, terms_total long, ids binary, lengths binary, distinct binary, terms binary, times binary"


def shards(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with at least one term, packed: their ids, lengths, and distinct terms with the times each occurs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            row = {"shard": (TaskContext.get().partitionId() << 32) + number, "documents": len(ids), "terms_total": sum(lengths),
                   "ids": np.array(ids, np.int64).tobytes(), "lengths": np.array(lengths, np.int64).tobytes(),
                   "distinct": np.array(distinct, np.int64).tobytes(), "terms": b" ".join(terms), "times": np.array(times, np.int64).tobytes()}
            return pa.RecordBatch.from_pylist([row])

        number, size, ids, lengths, distinct, terms, times = 0, 0, [], [], [], [], []
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = (value.as_py() or b"").lower().translate(TERM_BYTES).split()
                if not found:
                    continue
                counted = Counter(found)
                ids.append(doc), lengths.append(len(found)), distinct.append(len(counted))
                terms.extend(counted), times.extend(counted.values())
                size += sum(map(len, counted))
                if len(ids) == SHARD_DOCUMENTS or size > SHARD_BYTES:
                    yield packed()
                    number, size, ids, lengths, distinct, terms, times = number + 1, 0, [], [], [], [], []
        if ids:
            yield packed()

    return docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(pack, SHARD)


def documents_with(packed: DataFrame) -> DataFrame:
    """Per term the number of documents ``df`` that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms in batch.column(0):
                held = Counter(terms.as_py().split(b" "))
                yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()).cast(pa.string()), pa.array(list(held.values()), pa.int64())], names=["term", "df"])

    return packed.select("terms").mapInArrow(count, "term string, df long").groupBy("term").agg(F.sum("df").alias("df"))


def weighed_items(items: DataFrame, df: DataFrame, documents: int, key: str, text: str) -> DataFrame:
    """Items in blocks, each with its terms that documents hold, how often it has them, and their weights."""
    terms = F.filter(F.split(F.translate(text, LETTERS, LETTERS.lower()), BETWEEN), lambda t: t != "")
    listed = items.where(F.col(key).isNotNull()).select(F.col(key).alias("item"), F.col(text)).distinct().select("item", F.explode(terms).alias("term"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    asked = listed.groupBy("item", "term").agg(F.count(F.lit(1)).alias("times")).join(df, "term").select(
        "item", F.struct(F.col("term").cast("binary").alias("term"), "times", weight.alias("weight")).alias("term"))
    whole = asked.groupBy("item").agg(F.collect_list("term").alias("terms")).checkpoint()
    n, held = whole.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = 1 + n // ITEMS + held // ITEM_TERMS
    own = F.when(F.size("terms") > ITEM_TERMS, F.col("item").cast("string"))
    return whole.groupBy(own.alias("long_item"), F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("item_block")).agg(
        F.collect_list(F.struct("item", "terms")).alias("items"))


class Ranking:
    """The best documents so far for one block of items."""

    def __init__(self, items: list[dict], documents: int, terms_total: int, k: int):
        self.items, self.documents, self.terms_total, self.k = [x["item"] for x in items], documents, terms_total, k
        weights = {t["term"]: t["weight"] for x in items for t in x["terms"]}
        self.columns = {term: i for i, term in enumerate(weights)}
        self.weights = np.array(list(weights.values()), np.int64)
        # Sums of at most 53 bits are exact in floating point, which multiplies matrices much faster.
        most = max(sum(t["times"] * t["weight"] for t in x["terms"]) for x in items)
        self.times = np.zeros((len(items), len(weights)), np.float64 if most * 1_000_000 < 2 ** 53 else np.int64)
        for i, x in enumerate(items):
            self.times[i, [self.columns[t["term"]] for t in x["terms"]]] = [t["times"] for t in x["terms"]]
        self.terms_of = [np.flatnonzero(row) for row in self.times]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        self.cutoffs = np.ones(len(items))

    def add(self, shard: dict) -> None:
        """Rank the documents of a shard among those seen before."""
        ids, lengths, distinct, times = (np.frombuffer(shard[x], np.int64) for x in ("ids", "lengths", "distinct", "times"))
        columns = np.array([self.columns.get(t, -1) for t in shard["terms"].split(b" ")], np.int64)
        known = np.flatnonzero(columns >= 0)
        docs, columns, times = np.repeat(np.arange(len(ids)), distinct)[known], columns[known], times[known]
        norm = 75 + 25 * lengths * self.documents // self.terms_total
        values = self.weights[columns] * (1_000_000_000 * times // (1000 * times + 12 * norm[docs]))
        step = max(1, CELLS // len(self.weights))
        for first in range(0, len(ids), step):
            a, b = np.searchsorted(docs, [first, first + step])
            table = np.zeros((min(step, len(ids) - first), len(self.weights)), self.times.dtype)
            table[docs[a:b] - first, columns[a:b]] = values[a:b]
            self.search(table, ids[first:first + step])

    def search(self, table: np.ndarray, ids: np.ndarray) -> None:
        chosen = np.zeros((len(self.items), len(ids)), bool)
        opened = self.lists_to_open(table.max(0))
        lengths = np.sqrt((table.astype(np.float64) ** 2).sum(1, keepdims=True))
        outline = (table / np.maximum(lengths, 1)) @ np.random.default_rng(0).normal(size=(table.shape[1], 16))
        for term in np.flatnonzero(opened.any(0)):
            who = np.flatnonzero(opened[:, term])
            docs, starts = blocks(np.flatnonzero(table[:, term]), outline)
            read = np.flatnonzero(self.times[who].any(0))
            summaries = np.maximum.reduceat(table[np.ix_(docs, read)], starts, axis=0)
            reached = summaries @ self.times[np.ix_(who, read)].T >= self.cutoffs[who]
            chosen[np.ix_(who, docs)] |= np.repeat(reached, np.diff(np.append(starts, len(docs))), axis=0).T
        for i in np.flatnonzero(chosen.any(1)):
            docs = np.flatnonzero(chosen[i])
            scores = (table[np.ix_(docs, self.terms_of[i])] @ self.times[i, self.terms_of[i]]).astype(np.int64)
            good = scores >= self.cutoffs[i]
            self.merge(i, ids[docs[good]], scores[good])

    def lists_to_open(self, highest: np.ndarray) -> np.ndarray:
        """For each item the terms of which a document must have one to reach the cutoff."""
        opened = np.zeros(self.times.shape, bool)
        for i, terms in enumerate(self.terms_of):
            most = self.times[i, terms] * highest[terms]
            order = np.argsort(most)
            enough = np.cumsum(most[order]) >= self.cutoffs[i]
            opened[i, terms[order[enough & (most[order] > 0)]]] = True
        return opened

    def merge(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.found[i][0], ids), np.append(self.found[i][1], scores)
        top = np.lexsort((ids, -scores))[:self.k]
        self.found[i] = ids[top], scores[top]
        if len(top) == self.k:
            self.cutoffs[i] = scores[top[-1]]

    def rows(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate([f[x] for f in self.found]) for x in (0, 1))
        items = pa.array(self.items).take(pa.array(np.repeat(np.arange(len(self.items)), [len(f[0]) for f in self.found])))
        return pa.RecordBatch.from_arrays([items, pa.array(ids), pa.array(scores)], names=["item", "doc", "score"])


def blocks(listed: np.ndarray, outline: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a posting list ordered by block, and where each block starts.

    One document in ``BLOCK`` heads a block; the others join the one whose outline is closest.
    """
    head = (outline[listed] @ outline[listed[::BLOCK]].T).argmax(1)
    order = np.argsort(head, kind="stable")
    head = head[order]
    return listed[order], np.flatnonzero(np.insert(head[1:] != head[:-1], 0, True))


def search(docs: DataFrame, items: DataFrame, k: int = K, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """For every item its ``k`` highest-scoring documents with a score above 0: item_id, rank, doc_id, score.

    Ties go to the smaller id.  Null and empty texts have no terms.  Rows without an id take no
    part.  A document row that is repeated is found as often; repeated items count once, and
    different texts of one item are searched together.
    """
    packed = shards(docs, key, text).checkpoint()
    n, documents, terms_total = packed.agg(F.count(F.lit(1)), F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms_total"), F.lit(0))).first()
    asked = weighed_items(items, documents_with(packed), documents, item_key, text)
    # Every block of items goes to every bucket of shards.  The merge keeps these copies out of a
    # broadcast, which Spark would choose by the size of the items before they are copied.
    buckets = max(1, min(n, BUCKETS + n // 8))
    bucket = F.pmod(F.xxhash64("shard"), F.lit(buckets))
    everywhere = asked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket")).hint("merge")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = {}
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                block = row["long_item"].as_py(), row["item_block"].as_py()
                if block not in rankings:
                    if len(rankings) == BLOCKS_HELD:
                        yield rankings.pop(next(iter(rankings))).rows()
                    rankings[block] = Ranking(row["items"].as_py(), documents, terms_total, k)
                rankings[block].add({x: row[x].as_py() for x in ("ids", "lengths", "distinct", "terms", "times")})
        for ranking in rankings.values():
            yield ranking.rows()

    found = packed.withColumn("bucket", bucket).join(everywhere, "bucket").mapInArrow(rank, f"item {items.schema[item_key].dataType.simpleString()}, doc long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_key), "rank", F.col("doc").alias(key), "score")


def search_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents nearest to every benchmark item."""
    return search(text_table(spark, root, "documents"), text_table(spark, root, "benchmark"))
