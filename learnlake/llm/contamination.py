"""Benchmark decontamination by winnowed fingerprints.

Texts become lower-case words.  A document is hit where it repeats ``WINDOW`` consecutive
words of a benchmark item, or a whole item that is shorter.  Each window is represented by the
least hash among its ``GRAM``-word grams: equal windows always have equal least hashes, hence no
shared span of ``WINDOW`` words can be missed.  Windows of documents and benchmark are joined on
that fingerprint and, so that only true repeats meet, on a digest of their words.  The hits then
extend over all words of the windows found.

Most windows of a corpus have a fingerprint that no benchmark item has.  A bit set of fixed size
(``SLOTS`` bits) over the benchmark's fingerprints keeps those out of the shuffle.  The larger the
benchmark, the more windows pass it needlessly; the join decides, so results stay the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table

WINDOW = 13
GRAM = 5
SLOTS = 1 << 26  # 8 MB
BITMAP = 1 << 15  # bits in one of Spark's bitmaps
SALTS = 8
BROADCAST_BYTES = 32 << 20
# In UTF-8: digits, lower-case letters, and every byte of a non-ASCII character.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOWS = "array<struct<print: bigint, digest: binary, start: int, size: int>>"


def words_of(text: bytes | None) -> list[bytes]:
    return WORD.findall(text.lower()) if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """Per window of ``window`` words, given by their hashes, the least hash of the grams in it."""
    gram = min(GRAM, window)
    count = max(0, len(hashes) - gram + 1)
    least = np.zeros(count, np.uint64)
    for i in range(gram):
        least = least * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    least ^= least >> np.uint64(29)
    least *= np.uint64(0xBF58476D1CE4E5B9)
    span, width = 1, window - gram + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least


def windows_of(words: list[bytes], sizes: list[int], known: np.ndarray | None = None) -> list[tuple]:
    """Fingerprint, digest, start and size of the windows whose fingerprint is in the bit set ``known``, or of all."""
    from xxhash import xxh3_128_digest

    hashes, out = word_hashes(words), []
    for size in sizes:
        prints = fingerprints(hashes, size)
        slots = (prints % np.uint64(SLOTS if known is None else 8 * len(known))).astype(np.int64)
        near = range(len(prints)) if known is None else np.flatnonzero(known[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).tolist()
        signed = prints.view(np.int64)
        out += [(int(signed[i]), xxh3_128_digest(b" ".join(words[i:i + size])), i, size) for i in near]
    return out


def benchmark_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Every different window of the items with its ``print``, ``digest``, ``size`` and the ``items`` that have it."""

    @F.arrow_udf(WINDOWS)
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            each = [words_of(t) for t in texts.to_pylist()]
            yield struct_lists([windows_of(words, [min(WINDOW, len(words))]) if words else [] for words in each])

    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.inline(split(F.col(text).cast("binary"))))
    return rows.groupBy("print", "digest", "size").agg(F.collect_set("item").alias("items")).checkpoint()


def struct_lists(rows: list[list[tuple]]) -> pa.Array:
    """Lists of windows as Arrow reads them."""
    flat = [window for row in rows for window in row]
    columns = zip(*flat) if flat else ((), (), (), ())
    types = (pa.int64(), pa.binary(), pa.int32(), pa.int32())
    values = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["print", "digest", "start", "size"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)


def bit_set(windows: DataFrame) -> np.ndarray:
    """The fingerprints of ``windows`` as ``SLOTS`` bits, eight to a byte."""
    slots = windows.select(F.col("print").bitwiseAND(F.lit(SLOTS - 1)).alias("slot"))
    parts = slots.groupBy(F.expr(f"slot div {BITMAP}").alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % BITMAP).alias("bits"))
    known = np.zeros((SLOTS // BITMAP, BITMAP // 8), np.uint8)
    for row in parts.collect():
        known[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return known.ravel()


def scan_windows(docs: DataFrame, windows: DataFrame, text: str) -> Column:
    """A struct of ``n_words`` and the ``windows`` of a text that the benchmark may have."""
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(bit_set(windows))

    @F.arrow_udf(f"struct<n_words: bigint, windows: {WINDOWS}>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            each = [words_of(t) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(map(len, each), pa.int64()), struct_lists([windows_of(words, sizes, shared.value) for words in each])],
                                             names=["n_words", "windows"])

    return scan(F.col(text).cast("binary"))


def find_hits(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """Per different text ``digest_of`` with hits: its ``hits`` as start and end words of windows, ``n_hit`` and ``items``.

    A window that very many documents have is dealt over ``SALTS`` tasks.
    """
    salted = windows.select("print", "digest", "size", "items", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    asked = scanned.where(F.size("scan.windows") > 0).select(
        "digest_of", "scan.n_words", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int").alias("salt"), F.inline("scan.windows"))
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    found = asked.join(salted, ["print", "digest", "size", "salt"]).groupBy("digest_of").agg(
        F.first("n_words").alias("n_words"), F.array_sort(F.collect_set(span)).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # Windows overlap: each adds the words after the furthest end so far.
    n_hit = F.expr("""aggregate(hits, struct(0L as n, 0 as reached),
        (a, w) -> struct(a.n + greatest(0, w.end - greatest(w.start, a.reached)) as n, greatest(a.reached, w.end) as reached), a -> a.n)""")
    return found.withColumn("n_hit", n_hit)


def small_enough(found: DataFrame) -> DataFrame:
    """``found``, which is checkpointed, marked for broadcast if it is measured to be small."""
    rows = found.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(found) if rows <= BROADCAST_BYTES else found


def is_contaminated(n_hit, n_words):
    """A document counts as contaminated when a twentieth of its words or more are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Per row of ``docs`` its words, hit words, and the benchmark items that occur in it.

    ``hits`` lists the benchmark windows in the text by their first word and the word after their
    last, ``items`` the ids of the items found, in order.  Null and empty texts have no words.  Items
    without words, and an empty benchmark, hit nothing.  An item whose id is null hits words but is
    not listed.  Repeated rows each get their row.
    """
    windows = benchmark_windows(benchmark, item, item_text)
    scanned = docs.select(F.col(key), F.md5(F.col(text).cast("binary")).alias("digest_of"),
                          scan_windows(docs, windows, text).alias("scan")).checkpoint()
    found = find_hits(scanned, windows).drop("n_words").checkpoint()
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return scanned.select(key, "digest_of", "scan.n_words").join(small_enough(found), "digest_of", "left").select(
        key, "n_words", n_hit.alias("n_hit"), F.coalesce("hits", F.array()).alias("hits"), F.coalesce("items", F.array()).alias("items"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def contamination_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The result of :func:`contamination` with the items as their number and a digest."""
    return found.select(key, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged, whatever their columns are called.

    Documents without a text stay, and so does everything if the benchmark is empty.
    """
    windows = benchmark_windows(benchmark, item, item_text)
    digest = F.md5(F.col(text).cast("binary")).alias("digest_of")
    scanned = docs.select(digest, scan_windows(docs, windows, text).alias("scan")).checkpoint()
    bad = find_hits(scanned, windows).where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("digest_of").checkpoint()
    return docs.select(F.struct("*").alias("doc"), digest).join(small_enough(bad), "digest_of", "left_anti").select("doc.*")


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    return contamination_digest(contamination(text_table(spark, root, "documents"), text_table(spark, root, "benchmark")))
