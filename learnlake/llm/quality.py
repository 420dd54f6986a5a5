"""Document quality by a factorisation machine.

A text is described by its hashed words, by statistics of its structure (letter case,
symbols, repetition, line shape) and by its length.  The machine scores single features and
all their pairs, the weight of a pair being the product of two low-rank vectors, so that for
example a common word may count differently in an all-capitals text.  The sum over pairs
comes in linear time from the identity  2 * sum_{i<j} <v_i,v_j> x_i x_j  =
|sum_i v_i x_i|^2 - sum_i |v_i|^2 x_i^2.

It is trained here on a bounded sample of the labelled documents (``SAMPLE`` of them, chosen
by a hash of their ids).  Neither ids, languages, sources nor labels are inputs of a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table

BUCKETS = 1 << 16
RANK = 8
SAMPLE = 8_000
THRESHOLD = 0.7
STATISTICS = 16
_ASCII = np.arange(256)
_UPPER = (_ASCII >= 65) & (_ASCII <= 90)
_LETTER = _UPPER | ((_ASCII >= 97) & (_ASCII <= 122)) | (_ASCII >= 128)
_DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
_BLANK = (_ASCII == 32) | ((_ASCII >= 9) & (_ASCII <= 13))
_STOP = np.isin(_ASCII, list(b".,;:'\"!?-()"))
_SYMBOL = ~(_LETTER | _DIGIT | _BLANK | _STOP)


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets with their weights (of length one together), and the structure statistics."""
    text = text or b""
    words = text.split()
    hashed = np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS
    ids, counts = np.unique(hashed, return_counts=True)
    weights = np.sqrt(counts, dtype=np.float32)
    weights /= max(1.0, float(np.sqrt(counts.sum())))
    by = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, w = max(1, len(text)), max(1, len(words))
    letters, lines = max(1, by[_LETTER].sum()), 1 + by[10]
    repeats = np.count_nonzero(hashed[1:] == hashed[:-1])
    statistics = np.array([
        np.log1p(len(text)),
        np.sqrt(by[_UPPER].sum() / letters),
        np.sqrt(by[_SYMBOL].sum() / n),
        np.sqrt(by[_DIGIT].sum() / n),
        np.sqrt(by[_STOP].sum() / n),
        np.sqrt(by[33] / w),
        np.sqrt(by[124] / w),
        np.sqrt((by[35] + by[36] + by[37] + by[38] + by[42]) / w),
        np.sqrt(by[46] / w),
        np.sqrt(by[44] / w),
        len(text) / w if words else 0.0,
        len(ids) / w,
        counts.max() / w if words else 0.0,
        np.sqrt(repeats / w),
        np.log1p(w / lines),
        float(not words),
    ], np.float32)
    return ids.astype(np.int32), weights, statistics


@dataclass
class Machine:
    """Weights of a factorisation machine; its last ``STATISTICS`` features are the standardised statistics."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def assemble(self, rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature ids and values of all rows in a line, and where each row starts."""
        last = np.arange(BUCKETS, BUCKETS + STATISTICS, dtype=np.int32)
        ids, values = [], []
        for words, weights, statistics in rows:
            ids += [words, last]
            values += [weights, np.clip((statistics - self.mean) / self.scale, -4, 4) / 4]
        sizes = [len(words) + STATISTICS for words, _, _ in rows]
        return np.concatenate(ids), np.concatenate(values).astype(np.float32), np.cumsum([0, *sizes[:-1]])

    def margin(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The raw score of each row, and its sum of weighted factors."""
        weighted = self.factors[ids] * values[:, None]
        total = np.add.reduceat(weighted, starts)
        squares = np.add.reduceat(np.einsum("ij,ij->i", weighted, weighted), starts)
        single = np.add.reduceat(self.linear[ids] * values, starts)
        return self.bias + single + 0.5 * (np.einsum("ij,ij->i", total, total) - squares), total

    def scores(self, rows: list) -> np.ndarray:
        if not rows:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.margin(*self.assemble(rows))[0].astype(np.float64), -30, 30)))


def train(rows: list, labels: np.ndarray, steps: int = 500, rate: float = 0.05, decay: float = 1e-5, batch: int = 128,
          seed: int = 7) -> Machine:
    """Fit by about ``steps`` batches of gradient descent, however few the rows; one class alone gives its own constant score."""
    chance = np.random.default_rng(seed)
    statistics = np.array([s for _, _, s in rows]) if rows else np.zeros((1, STATISTICS), np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(
        float(np.log(share / (1 - share))), np.zeros(BUCKETS + STATISTICS, np.float32),
        chance.normal(0, 0.02, (BUCKETS + STATISTICS, RANK)).astype(np.float32),
        statistics.mean(0), np.maximum(statistics.std(0), 1e-3))
    if len(np.unique(labels)) < 2:
        return machine
    slopes = np.full(BUCKETS + STATISTICS, 1e-2, np.float32), np.full((BUCKETS + STATISTICS, RANK), 1e-2, np.float32)
    for _ in range(-(-steps * batch // len(rows))):
        order = chance.permutation(len(rows))
        for chosen in np.split(order, range(batch, len(order), batch)):
            ids, values, starts = machine.assemble([rows[i] for i in chosen])
            margin, total = machine.margin(ids, values, starts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            row = np.repeat(np.arange(len(starts)), np.diff([*starts, len(ids)]))
            each = (error[row] * values).astype(np.float32)
            slope = each[:, None] * (total[row] - machine.factors[ids] * values[:, None])
            # Sum the slopes of a feature over the rows that have it.
            by_id = np.argsort(ids, kind="stable")
            used, first = np.unique(ids[by_id], return_index=True)
            for weights, sums, g in ((machine.linear, slopes[0], each), (machine.factors, slopes[1], slope)):
                g = np.add.reduceat(g[by_id], first) + decay * weights[used]
                sums[used] += g * g
                weights[used] -= rate * g / np.sqrt(sums[used])
            machine.bias -= rate * float(error.sum())
    return machine


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> Machine:
    """Train on at most ``sample`` labelled documents; rows without a label, id or known class are left out."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(sample)

    @F.arrow_udf("words binary, weights binary, statistics binary")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [[part.tobytes() for part in features(t)] for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.binary())] * 3, names=["words", "weights", "statistics"])

    found = (docs.select(key, text).join(F.broadcast(chosen), key)
             .select(key, "_label", described(F.col(text).cast("binary")).alias("f")).toArrow().sort_by(key).to_pylist())
    kinds = ("words", np.int32), ("weights", np.float32), ("statistics", np.float32)
    rows = [tuple(np.frombuffer(r["f"][name], kind) for name, kind in kinds) for r in found]
    return train(rows, np.array([r["_label"] for r in found], np.float32))


def quality_scorer(spark: SparkSession, machine: Machine):
    """A column function: the probability, 0 to 1, that a text is of good quality.

    Null and empty texts get the score of a text without words.
    """
    shared = spark.sparkContext.broadcast(vars(machine))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = Machine(**shared.value)
        for texts in batches:
            rows = [features(t) for t in texts.to_pylist()]
            parts = [machine.scores(rows[i:i + 256]) for i in range(0, len(rows), 256)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return lambda text: score.asNondeterministic()(F.col(text).cast("binary"))


def is_held_out(key: str):
    """A fixed quarter of the documents that no model here learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id",
                   text: str = "text", corpus: DataFrame | None = None) -> DataFrame:
    """Score every document after learning from the labels that are not held out.

    ``corpus`` holds the texts of the labelled documents, if ``docs`` does not.
    """
    machine = fit_quality(docs if corpus is None else corpus, labels.where(~is_held_out(key)), key=key, text=text)
    score = quality_scorer(docs.sparkSession, machine)
    scored = docs.select(key, is_held_out(key).alias("held_out"), score(text).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The documents that score ``threshold`` or more, unchanged."""
    score = quality_scorer(docs.sparkSession, fit_quality(docs, labels.where(~is_held_out(key)), key=key, text=text))
    return docs.select(F.struct("*").alias("doc"), score(text).alias("score")).where(F.col("score") >= threshold).select("doc.*")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels table."""
    return quality_scores(text_table(spark, root, "documents"), text_table(spark, root, "labels"))
