"""Removal of passages that an earlier document already has, found with suffix arrays.

Every byte of a document goes that lies in a ``SPAN``-byte string which also starts in a
document with a smaller id.  A corpus has no room for one suffix array, so strings that could
be equal are first brought together.  Each ``SPAN``-byte window is filed under its anchor, the
``GRAM``-byte piece in it with the least hash; equal windows have equal anchors.

1. Documents are packed in chunks, which are kept in a bucketed table so that later steps
   join on the chunk without moving texts again.
2. Chunks report their anchors, and learn which ones other documents have too.
3. Around those, chunks send the text that the windows cover.  Texts with an anchor in common
   meet in one task; equal ones count once, so a passage in a third of all documents takes no
   more than one place for each chunk.  An anchor with many different texts would fill a task,
   so its windows are sent one by one and meet by their own hash instead.  Strings that occur in several different texts are put
   in order by a suffix array, which brings equal strings together and tells the least
   document that has each.
4. Chunks remove what an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from learnlake.llm.suffixes import suffix_array
from learnlake.llm.tables import text_table

SPAN = 50
GRAM = 24
CHUNK_BYTES = 2 << 20
SLICE = 1 << 20
SORT_BYTES = 1 << 16
TEXTS_AN_ANCHOR = 1 << 13
STEPS = np.array([1, 4, 32, 256])  # chunks tell the number of texts with an anchor as the last step that it reaches
SCRATCH = "repeats_scratch_"
RUN = np.dtype([("windows", "<u4"), ("id", "<i8")])
NO_ID = np.iinfo(np.int64).max


def hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (8 or more) from every position on."""
    count = len(text) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    u, word, width = np.uint64, text.astype(np.uint64), 1
    while width < 8:
        word = word[:-width] | (word[width:] << u(8 * width))
        width *= 2
    out = np.zeros(count, np.uint64)
    for at in [*range(0, size - 8, 8), size - 8]:
        out = (out ^ (out >> u(31))) * u(0xBF58476D1CE4E5B9) + word[at:at + count]
    out = (out ^ (out >> u(29))) * u(0x94D049BB133111EB)
    return out ^ (out >> u(32))


class Chunk:
    """Some documents in a row, cut into runs of windows that have one anchor."""

    def __init__(self, row: dict):
        self.text = row["text"]
        self.ids, self.ends = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64)
        starts = np.append(0, self.ends[:-1])
        anchors, firsts, lasts = [], [], []
        data = np.frombuffer(self.text, np.uint8)
        for low in range(0, max(0, len(data) - SPAN + 1), SLICE):
            least = hashes(data[low:low + SLICE + SPAN - 1], GRAM)
            span, width = 1, SPAN - GRAM + 1
            while span < width:
                step = min(span, width - span)
                least = np.minimum(least[:-step], least[step:])
                span += step
            # Windows must not reach over the end of their document.
            inside = (starts < low + len(least)) & (self.ends - SPAN >= low) & (self.ends - starts >= SPAN)
            edges = np.concatenate([starts[inside], self.ends[inside] - SPAN + 1]) - low
            cut = np.flatnonzero(least[1:] != least[:-1]) + 1
            cuts = np.unique(np.concatenate([[0, len(least)], cut, np.clip(edges, 0, len(least))])).astype(np.int64)
            first, last = cuts[:-1], cuts[1:]
            fits = first + low + SPAN <= self.ends[np.searchsorted(self.ends, first + low, side="right")]
            anchors.append(least[first[fits]])
            firsts.append(first[fits] + low)
            lasts.append(last[fits] + low)
        self.anchor, self.first, self.last = (np.concatenate(x) if x else np.zeros(0, kind) for x, kind in
                                              ((anchors, np.uint64), (firsts, np.int64), (lasts, np.int64)))
        self.doc = np.searchsorted(self.ends, self.first, side="right")

    def digests(self, runs: np.ndarray) -> np.ndarray:
        """A hash of the text that each of these runs covers."""
        from xxhash import xxh64_intdigest

        spans = zip(self.first[runs].tolist(), (self.last[runs] + SPAN - 1).tolist())
        return np.fromiter((xxh64_intdigest(self.text[a:b]) for a, b in spans), np.uint64, len(runs))

    def prints(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The offered anchors in short, and their buckets.

        The last bit tells whether several documents here have the anchor, the two before it
        the step of ``STEPS`` that the number of its different texts reaches.
        """
        anchor, bucket, several = self.offers(buckets)
        every, number, count = np.unique(self.anchor, return_inverse=True, return_counts=True)
        many = np.flatnonzero(count[number] >= STEPS[1])
        _, different = np.unique(self.digests(many), return_index=True)
        texts = np.bincount(number[many[different]], minlength=len(every))[np.searchsorted(every, anchor)]
        step = np.searchsorted(STEPS, np.maximum(texts, 1), side="right") - 1
        return (anchor >> np.uint64(32) << np.uint64(3)).astype(np.uint32) | (step << 1 | several).astype(np.uint32), bucket

    def offers(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different anchors by bucket, their buckets, and whether several documents here have them."""
        order = np.lexsort((self.ids[self.doc], self.anchor))
        anchor, owner = self.anchor[order], self.ids[self.doc][order]
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
        ends = np.append(starts[1:], len(anchor))[:len(starts)] - 1
        anchor, several = anchor[starts], owner[starts] != owner[ends]
        bucket = anchor % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        return anchor[order], bucket[order].astype(np.int64), several[order]

    def keep(self, buckets: int, marks: list[dict]) -> None:
        """Forget the windows whose anchor no other document has, and number the different texts left.

        Windows of an anchor with too many texts become texts of their own, with their hash as anchor.
        """
        anchor, bucket, _ = self.offers(buckets)
        shared, crowded = np.zeros((2, len(anchor)), bool)
        for mark in marks:
            low, high = np.searchsorted(bucket, [mark["bucket"], mark["bucket"] + 1])
            bits = np.unpackbits(np.frombuffer(mark["data"], np.uint8), count=2 * (high - low))
            shared[low:high], crowded[low:high] = bits.reshape(2, -1)
        left = np.flatnonzero(np.isin(self.anchor, anchor[shared]))
        alone = np.isin(self.anchor[left], anchor[crowded])
        counts = np.where(alone, (self.last - self.first)[left], 1)
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        left, alone = np.repeat(left, counts), np.repeat(alone, counts)
        self.anchor, self.doc, self.first = self.anchor[left], self.doc[left], self.first[left] + step
        self.last = np.where(alone, self.first + 1, self.last[left])
        digest = self.digests(np.arange(len(left)))
        self.anchor = np.where(alone, digest, self.anchor)
        _, self.sample, self.number = np.unique(digest, return_index=True, return_inverse=True)
        # By bucket, so that answers can be read in the order of the questions.
        order = np.argsort(self.anchor[self.sample] % np.uint64(buckets), kind="stable")
        self.sample, place = self.sample[order], np.argsort(order)
        self.number = place[self.number]


def batch_of(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())


def packed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents in chunks of about ``CHUNK_BYTES``; columns other than the text travel as one Arrow batch."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.array(pa.compute.fill_null(pa.compute.binary_length(batch["_text"]), 0), np.int64)
            groups = np.cumsum(sizes) // CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
            for low, high in zip(cuts, cuts[1:] if len(sizes) else []):
                part = batch.slice(low, high - low)
                rest, sink = part.drop_columns(["_text", "_id"]), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rest.schema) as out:
                    out.write_batch(rest)
                yield batch_of(
                    chunk=pa.array([number], pa.int64()),
                    ids=[np.array(part["_id"], np.int64).tobytes()], ends=[np.cumsum(sizes[low:high]).tobytes()],
                    text=[b"".join(t or b"" for t in part["_text"].to_pylist())], rest=[sink.getvalue().to_pybytes()])
                number += 1

    others = [c for c in docs.columns if c != text]
    rows = docs.select(*others, F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("_id"),
                       F.col(text).cast("binary").alias("_text"))
    return rows.mapInArrow(pack, "chunk long, ids binary, ends binary, text binary, rest binary")


def common_anchors(table: pa.Table) -> pa.Table:
    """For one bucket, two bits for each anchor of each chunk: whether more than one document has it, and whether too many texts do."""
    parts = [np.frombuffer(x, np.uint32) for x in table["data"].to_pylist()]
    prints = np.concatenate(parts)
    _, number, count = np.unique(prints >> 3, return_inverse=True, return_counts=True)
    known = np.bincount(number, weights=prints & 1) > 0
    crowded = np.bincount(number, weights=STEPS[prints >> 1 & 3]) > TEXTS_AN_ANCHOR
    bits = np.split(np.stack([known | (count > 1), crowded])[:, number], np.cumsum([len(p) for p in parts])[:-1], axis=1)
    return table.set_column(table.column_names.index("data"), "data", [[np.packbits(b).tobytes() for b in bits]])


def least_owners(texts: list[bytes], anchors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per window of different ``texts`` the least id that has its string, and where each text's windows start.

    ``texts`` are in the order of their ``anchors``; equal strings have equal anchors.  A string
    that occurs only once needs no sorting.  The stretches of text that hold the others go into
    suffix arrays, equal stretches once.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts, starts = sizes - SPAN + 1, np.cumsum(sizes) - sizes
    offsets = np.append(0, np.cumsum(counts))
    text_of = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(text_of)) - offsets[text_of]
    owners = ids[text_of]
    marks = hashes(np.frombuffer(b"".join(texts), np.uint8), SPAN)[starts[text_of] + within]
    order = np.argsort(marks)
    same = marks[order][1:] == marks[order][:-1]
    repeated = np.sort(order[np.append(same, False) | np.append(False, same)])
    which = text_of[repeated]
    first = np.flatnonzero(np.append(True, which[1:] != which[:-1])[:len(which)])
    last = np.append(first[1:], len(which))[:len(first)] - 1
    stretches: dict[bytes, list[int]] = {}
    size, anchor = 0, None
    for t, low, high in zip(which[first].tolist(), repeated[first].tolist(), repeated[last].tolist()):
        if size > SORT_BYTES and anchors[t] != anchor:
            settle(stretches, owners)
            stretches, size = {}, 0
        anchor, begin = anchors[t], low - int(offsets[t])
        stretch = texts[t][begin:begin + high - low + SPAN]
        stretches.setdefault(stretch, []).append(low)
        size += len(stretch)
    settle(stretches, owners)
    return owners, offsets


def settle(stretches: dict[bytes, list[int]], owners: np.ndarray) -> None:
    """Lower ``owners`` to the least one of each string; stretches come with the places of their windows."""
    if not stretches:
        return
    text = b"".join(stretches)
    own = np.full(len(text), NO_ID)
    valid, at = np.zeros(len(text), bool), 0
    for stretch, places in stretches.items():
        n = len(stretch) - SPAN + 1
        valid[at:at + n] = True
        own[at:at + n] = owners[places[0]] if len(places) == 1 else owners[places].min()
        at += len(stretch)
    array = np.array(suffix_array(text))
    array = array[valid[array]]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), SPAN)[array]
    new = np.append(True, (strings[1:] != strings[:-1]).any(axis=1))
    own[array] = np.minimum.reduceat(own[array], np.flatnonzero(new))[np.cumsum(new) - 1]
    at = 0
    for stretch, places in stretches.items():
        n = len(stretch) - SPAN + 1
        for place in places:
            owners[place:place + n] = own[at:at + n]
        at += len(stretch)


def answers(table: pa.Table) -> pa.Table:
    """For one bucket, the least owners of the windows in every text that each chunk sent."""
    number: dict[bytes, int] = {}
    anchors, ids, asked = [], [], []
    for row in table.select(["anchors", "ids", "sizes", "data"]).to_pylist():
        ends = np.cumsum(np.frombuffer(row["sizes"], np.uint32), dtype=np.int64).tolist()
        data = row["data"]
        asked.append(np.array([number.setdefault(data[a:b], len(number)) for a, b in zip([0, *ends], ends)], np.int64))
        anchors.append(np.frombuffer(row["anchors"], np.uint64))
        ids.append(np.frombuffer(row["ids"], np.int64))
    every, least = np.concatenate(asked), np.full(len(number), NO_ID)
    np.minimum.at(least, every, np.concatenate(ids))
    anchor = np.zeros(len(number), np.uint64)
    anchor[every] = np.concatenate(anchors)
    order = np.argsort(anchor, kind="stable")
    texts = list(number)
    owners, offsets = least_owners([texts[i] for i in order.tolist()], anchor[order], least[order])
    # Neighbouring windows of a text mostly have one owner.
    begin = np.zeros(len(owners), bool)
    begin[offsets[:-1]] = True
    begin[1:] |= owners[1:] != owners[:-1]
    begin = np.flatnonzero(begin)
    runs = np.zeros(len(begin), RUN)
    runs["windows"], runs["id"] = np.diff(np.append(begin, len(owners))), owners[begin]
    data, cuts = runs.tobytes(), (np.searchsorted(begin, offsets) * RUN.itemsize).tolist()
    coded: list[bytes] = [b""] * len(texts)
    for i, a, b in zip(order.tolist(), cuts, cuts[1:]):
        coded[i] = data[a:b]
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                     "data": pa.array([b"".join(map(coded.__getitem__, x.tolist())) for x in asked], pa.binary())})


def removed_bytes(chunk: Chunk, found: list[dict]) -> np.ndarray:
    """A mark for every byte of the chunk that an earlier document has, given the answers to its texts."""
    runs = np.frombuffer(b"".join(f["data"] for f in sorted(found, key=lambda f: f["bucket"])), RUN)
    owners = np.repeat(runs["id"], runs["windows"])
    counts = (chunk.last - chunk.first)
    offsets = np.append(0, np.cumsum(counts[chunk.sample]))[chunk.number]
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    earlier = owners[np.repeat(offsets, counts) + step] < np.repeat(chunk.ids[chunk.doc], counts)
    at = (np.repeat(chunk.first, counts) + step)[earlier]
    depth = np.bincount(at, minlength=len(chunk.text) + 1) - np.bincount(at + SPAN, minlength=len(chunk.text) + 1)
    return np.cumsum(depth)[:-1] > 0


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", kept: str = "kept", removed: str = "removed") -> DataFrame:
    """``docs`` with, in place of the text, its remaining bytes ``kept`` and the runs ``removed`` as start, end, ....

    Null texts count as empty.  Rows without an id come after all others.  Of rows that share an
    id none is earlier, so they keep what only they have in common.  The chunks stay in scratch
    tables, which ``drop_scratch`` removes once the result is written.
    """
    spark = docs.sparkSession
    table = SCRATCH + uuid4().hex
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (packed(docs, key, text).repartition(parts, "chunk").write.option("compression", "zstd")
     .bucketBy(parts, "chunk").saveAsTable(table))
    chunks = spark.table(table)
    size = chunks.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + size // (8 << 20)
    others = StructType([f for f in docs.schema if f.name != text])

    def offer(batches):
        for row in rows_of(batches):
            prints, bucket = Chunk(row).prints(buckets)
            used, first = np.unique(bucket, return_index=True)
            yield batch_of(chunk=pa.array([row["chunk"]] * len(used), pa.int64()), bucket=pa.array(used, pa.int32()),
                           data=pa.array([x.tobytes() for x in np.split(prints, first[1:])][:len(used)], pa.binary()))

    def send(batches):
        for row in rows_of(batches):
            chunk = Chunk(row)
            chunk.keep(buckets, row["found"] or [])
            least = np.full(len(chunk.sample), NO_ID)
            np.minimum.at(least, chunk.number, chunk.ids[chunk.doc])
            anchor, first = chunk.anchor[chunk.sample], chunk.first[chunk.sample]
            last = chunk.last[chunk.sample] + SPAN - 1
            used, cuts = np.unique((anchor % np.uint64(buckets)).astype(np.int64), return_index=True)
            cuts = [*cuts.tolist(), len(anchor)]
            for bucket, a, b in zip(used.tolist(), cuts, cuts[1:]):
                yield batch_of(chunk=pa.array([row["chunk"]], pa.int64()), bucket=pa.array([bucket], pa.int32()),
                               anchors=[anchor[a:b].tobytes()], ids=[least[a:b].tobytes()],
                               sizes=[(last - first)[a:b].astype(np.uint32).tobytes()],
                               data=[b"".join(chunk.text[x:y] for x, y in zip(first[a:b].tolist(), last[a:b].tolist()))])

    def remove(batches):
        for row in rows_of(batches):
            chunk = Chunk(row)
            chunk.keep(buckets, row["found"] or [])
            gone = removed_bytes(chunk, row["answers"] or [])
            left, cuts = [], []
            for a, b in zip([0, *chunk.ends.tolist()], chunk.ends.tolist()):
                edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False))
                bounds = [0, *edges.tolist(), b - a]
                left.append(b"".join(chunk.text[a + x:a + y] for x, y in zip(bounds[::2], bounds[1::2])))
                cuts.append(edges)
            rest = pa.ipc.open_stream(row["rest"]).read_all().combine_chunks().to_batches()
            columns = rest[0].columns if rest else []
            yield pa.RecordBatch.from_arrays([*columns, pa.array(left, pa.binary()), pa.array(cuts, pa.list_(pa.int32()))],
                                             names=[*others.names, kept, removed])

    def by_chunk(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "data")).alias(name))

    found = by_chunk(chunks.select("chunk", "ids", "ends", "text").mapInArrow(offer, "chunk long, bucket int, data binary")
                     .groupBy("bucket").applyInArrow(common_anchors, "chunk long, bucket int, data binary"), "found").checkpoint()
    marked = chunks.join(found, "chunk", "left")
    told = by_chunk(marked.select("chunk", "ids", "ends", "text", "found")
                    .mapInArrow(send, "chunk long, bucket int, anchors binary, ids binary, sizes binary, data binary")
                    .groupBy("bucket").applyInArrow(answers, "chunk long, bucket int, data binary"), "answers")
    result = StructType([*others, StructField(kept, BinaryType()), StructField(removed, ArrayType(IntegerType()))])
    return marked.join(told, "chunk", "left").mapInArrow(remove, result)


def drop_scratch(spark: SparkSession) -> None:
    """Remove the chunks of all finished runs of this session."""
    for table in spark.catalog.listTables():
        if table.name.startswith(SCRATCH):
            spark.sql(f"DROP TABLE {table.name}")


def whole_characters(kept: bytes, removed: list[int]) -> str:
    """The text of what is left around the removed runs, without the characters that a cut went through."""
    text, at, before = [], 0, 0
    for start, end in zip([*removed[::2], None], [*removed[1::2], None]):
        size = len(kept) - at if start is None else start - before
        text.append(kept[at:at + size].decode(errors="ignore"))
        at, before = at + size, end
    return "".join(text)


def remaining_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; characters cut in half go too.  Null texts stay null."""

    @F.arrow_udf("string")
    def joined(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for kept, removed in batches:
            yield pa.array([None if k is None else whole_characters(k, r) for k, r in zip(kept.to_pylist(), removed.to_pylist())], pa.string())

    # The other columns travel as one, so that none can clash with those added here.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("doc"), F.col(key).alias("id"),
                       F.col(text).isNull().alias("empty"), F.col(text).alias("text"))
    cut = without_repeats(rows, "id", "text", "kept", "removed")
    # Only texts with cuts go through Python.
    some = joined(F.when(F.size("removed") > 0, F.col("kept")), F.when(F.size("removed") > 0, F.col("removed")))
    left = F.when(~F.col("empty"), F.coalesce(some, F.col("kept").cast("string"))).alias(text)
    return cut.select(*[left if c == text else F.col("doc")[c].alias(c) for c in docs.columns])


def repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its bytes, the bytes and runs removed, and a digest of what is left."""
    cut = without_repeats(docs.select(key, text), key, text)
    gone = F.expr("aggregate(removed, 0L, (n, edge) -> edge - n)")
    return cut.select(key, (F.length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
                      F.expr("size(removed) div 2").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeats(text_table(spark, root, "documents"))
