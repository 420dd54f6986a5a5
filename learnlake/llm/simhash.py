"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within ``bits`` of each other meet half way: there is a value within half
that distance of both.  Every distinct fingerprint therefore emits all values of its ball of
half the radius, values are shuffled, and fingerprints that share one are linked.

For an odd distance one side has to go a bit further.  Fingerprints at an odd distance differ
in the parity of their set bits, so only those of even parity do, and as more than half of
the differing bits lie in one half of the word, it is enough that they flip those.  This
loses no pair and emits about a quarter of the values.

Values that many fingerprints share link them as a star, not pair by pair, so large groups of
near copies stay linear.  Values travel packed, in buckets of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.components import components
from learnlake.llm.tables import text_table

SHINGLE = 3
BITS = 3
BUCKET_VALUES = 2_000_000
FINGERPRINTS_A_TIME = 4096
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The bits set in over half the hashes of the word shingles, as a signed number; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split() if text else []
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = [x - 1 for x in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(x + 1 for x in ends[:n - 1])]
    spans = map(joined.__getitem__, map(slice, starts, ends[min(shingle, len(words)) - 1:]))
    hashes = np.fromiter(map(xxh64_intdigest, spans, repeat(42)), np.uint64, n).astype("<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += np.add.reduceat(part, np.arange(0, len(part), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its SimHash ``fp`` over word shingles; null texts count as empty."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return docs.select(F.col(key), simhash(F.col(text).cast("binary")).alias("fp"))


def flips(bits: int) -> tuple[np.ndarray, int]:
    """The masks to apply for a distance, and how many of them, at the start, all fingerprints use."""
    near = [sum(1 << i for i in c) for r in range(bits // 2 + 1) for c in combinations(range(64), r)]
    far = [sum(1 << i for i in c) for half in (range(32), range(32, 64)) for c in combinations(half, bits // 2 + 1)]
    return np.array(near + far * (bits % 2), np.uint64), len(near)


def close_links(distinct: DataFrame, bits: int = BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``bits`` of each other, directly or not."""
    masks, near = flips(bits)
    buckets = 1 + distinct.count() * (near + len(masks)) // 2 // BUCKET_VALUES

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(fps), FINGERPRINTS_A_TIME):
                some = fps[i:i + FINGERPRINTS_A_TIME]
                even = some[np.bitwise_count(some) % 2 == 0]
                values = np.concatenate([(some[:, None] ^ masks[:near]).ravel(), (even[:, None] ^ masks[near:]).ravel()])
                codes = np.concatenate([np.tile(np.arange(near), len(some)), np.tile(np.arange(near, len(masks)), len(even))]).astype(np.uint16)
                bucket = ((values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
                used, first = np.unique(bucket[order], return_index=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(used, pa.int32()),
                    pa.array([x.tobytes() for x in np.split(values[order], first[1:])], pa.binary()),
                    pa.array([x.tobytes() for x in np.split(codes[order], first[1:])], pa.binary()),
                ], names=["bucket", "values", "codes"])

    def meet(table: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint64)
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint16)
        order = np.argsort(values)
        values = values[order]
        same = values[1:] == values[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        values, codes = values[shared], codes[order[shared]]
        if not len(values):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        starts = np.flatnonzero(np.insert(values[1:] != values[:-1], 0, True))
        # All that share a value are within reach of each one that is near it.
        fps = values ^ masks[codes]
        centre = np.minimum.reduceat(np.where(codes < near, fps, _NONE), starts)
        centre = np.repeat(centre, np.diff(np.append(starts, len(values))))
        # Without one that is near, those that share the value are farther from each other than ``bits`` or meet elsewhere.
        met = np.repeat(np.logical_or.reduceat(codes < near, starts), np.diff(np.append(starts, len(values))))
        real = met & (fps != centre) & (np.bitwise_count(fps ^ centre) <= bits)
        pairs = np.unique(np.stack([fps[real], centre[real]], 1).view("V16").ravel()).view(np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    packed = distinct.select("fp").mapInArrow(emit, "bucket int, values binary, codes binary")
    return packed.groupBy("bucket").applyInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per document its ``fingerprint`` in hex and ``component_id``, the least id reachable over close fingerprints.

    Documents without words have fingerprint zero and are linked like any other.
    """
    marked = fingerprints(docs, shingle, key, text).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min(key).alias("first")).checkpoint()
    groups = components(close_links(distinct, bits))
    rooted = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("fp", "component_id"), "fp").select(
        key, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS, key: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, unchanged, whatever its columns are called.

    The one of least id stays; rows without an id come last.  Among rows that share an id, or have none,
    a digest of the row decides, and of rows that are equal throughout one stays.
    """
    hashed = [f.name for f in docs.schema.fields if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    order = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("id"), F.xxhash64(*hashed).alias("row")).alias("order")
    groups = near_duplicates(docs.select(order, F.col(text).alias("text")), shingle, bits, "order").checkpoint()
    stays = F.col("order") == F.col("component_id")
    repeated = groups.where(stays).groupBy("order").count().where("count > 1").select("order").checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), order)
    single = rows.join(groups.where(~stays).select("order").unionAll(repeated), "order", "left_anti")
    return single.unionAll(rows.join(repeated, "order", "left_semi").dropDuplicates(["order"])).select("doc.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(text_table(spark, root, "documents"))
