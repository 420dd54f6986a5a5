"""Encoding texts into SentencePiece ids and back, for vocabularies built by merging.

A text starts as single characters.  An agenda holds every pair of neighbouring symbols that
together are in the vocabulary, ordered by the score of what they make and then from left to
right; the first pair is merged, its new neighbours join the agenda, and so on until it is
empty.  Characters outside the vocabulary become one id for each of their bytes.

Words come back often, so a text is first split where no string of the vocabulary goes on,
as between words or before a full stop, and the agenda runs once for each distinct stretch.
In every batch, the stretches that are new are also encoded and decoded by the sentencepiece
library and compared; column ``agrees`` tells whether all of a text's are equal.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, count, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlake.llm.tables import text_table
from learnlake.llm.tokens import plain_processor

# Latin, Greek and Cyrillic letters.
LETTERS = "A-Za-zÀ-ԯḀ-ỿ"
# Letters or other characters with the blanks before them; words with the blanks before them; the whole
# text.  A vocabulary takes the first that cuts none of its strings.
SPLITS = (f" *[{LETTERS}]+| *[^ {LETTERS}]+| +", r" *[^ ]+| +", r"(?s:.+)")
REMEMBERED = 800_000
# Bytes of text whose stretches are looked up together.
TOGETHER = 1 << 20
# Characters up to which the agenda of a stretch is a plain list.
SHORT = 64
NEVER = float("inf")
ENCODED = "struct<ids: array<int>, decoded: string, agrees: boolean>"


def upto(sizes) -> np.ndarray:
    """Where each of several stretches in a row begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Coder:
    """Encodes and decodes under one vocabulary, as the library does without sampling."""

    def __init__(self, model: bytes, begin: bool = True, end: bool = True):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        proto = ModelProto.FromString(model)
        kinds, norm = ModelProto.SentencePiece, proto.normalizer_spec
        if (proto.trainer_spec.model_type != TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
                or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
            raise ValueError("needs a merge-type vocabulary with byte fallback and plain normalisation")
        # Every stray byte counts for itself, where Python would replace some together.
        codecs.register_error("one by one", lambda error: ("\ufffd" * (error.end - error.start), error.end))
        self.library, self.begin, self.end = plain_processor(model), begin, end
        self.ids, self.order, self.bytes_of, single = {}, {}, [], {}
        for i, piece in enumerate(proto.pieces):
            text = piece.piece.replace("▁", " ")
            if piece.type == kinds.BYTE:
                single[int(piece.piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece.piece[1:-1], 16)]))
            elif piece.type == kinds.NORMAL:
                self.ids[text], self.order[text] = i, -piece.score
                self.bytes_of.append(text.encode())
            else:
                self.bytes_of.append(proto.trainer_spec.unk_surface.encode() if piece.type == kinds.UNKNOWN else b"")
        self.byte_ids = [single[b] for b in range(256)]
        self.stretches = re.compile(next(s for s in SPLITS if all(re.fullmatch(s, x) for x in self.ids)))
        self.forget()

    def forget(self) -> None:
        """Start without known stretches: their numbers, all their ids in a row, where each one's end, and which differ from the library's."""
        self.known, self.learnt, self.ends, self.differing = defaultdict(count().__next__), array("i"), array("q", [0]), array("b")

    def merge(self, text: str) -> list[int]:
        """The ids of one stretch of text, by the agenda."""
        symbols = self.merge_short(list(text)) if len(text) <= SHORT else self.merge_long(list(text))
        ids = list(map(self.ids.get, symbols))
        return ids if None not in ids else [
            x for s, i in zip(symbols, ids) for x in ([i] if i is not None else map(self.byte_ids.__getitem__, s.encode()))]

    def merge_short(self, symbols: list[str]) -> list[str]:
        """Keeps the agenda as a list with the order of every neighbouring pair, which is quickest for single words."""
        order = self.order.get
        agenda = [order(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (first := min(agenda)) != NEVER:
            i = agenda.index(first)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = order(symbols[i - 1] + symbols[i], NEVER)
            if i < len(agenda):
                agenda[i] = order(symbols[i] + symbols[i + 1], NEVER)
        return symbols

    def merge_long(self, symbols: list[str | None]) -> list[str]:
        """Keeps the agenda as a heap, so that the time hardly grows faster than the text."""
        following, previous = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(self.order[pair], i, pair) for i, pair in enumerate(map("".join, zip(symbols, symbols[1:]))) if pair in self.order]
        heapify(agenda)

        def offer(left: int, right: int) -> None:
            pair = symbols[left] + symbols[right]
            if pair in self.order:
                heappush(agenda, (self.order[pair], left, pair))

        while agenda:
            _, i, pair = heappop(agenda)
            j = following[i]
            # Entries whose symbols have since been merged with others are out of date.
            if symbols[i] is None or j == len(symbols) or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, None
            following[i] = after = following[j]
            if after < len(symbols):
                previous[after] = i
                offer(i, after)
            if previous[i] >= 0:
                offer(previous[i], i)
        return [s for s in symbols if s is not None]

    def encode(self, text: str) -> tuple[np.ndarray, bool]:
        """The ids of a whole text, and whether the library agrees; an empty text has no more than its begin and end."""
        ids, _, agrees = self.encode_all([text])
        return ids, agrees[0]

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """The ids of all texts in a row, where those of each text end, and whether the library agrees on it."""
        if len(self.known) > REMEMBERED:
            self.forget()
        found = [self.stretches.findall(" " + text.replace("▁", " ")) if text else [] for text in texts]
        cuts = upto(list(map(len, found)))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(found)), np.int64, cuts[-1])
        if len(self.known) > len(self.differing):
            self.learn(list(islice(self.known, len(self.differing), None)))
        known_ends = np.asarray(self.ends)
        sizes = np.diff(known_ends)[numbers]
        ends = upto(sizes)
        ids = np.asarray(self.learnt)[np.repeat(known_ends[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        differing = upto(np.asarray(self.differing)[numbers])[cuts]
        ends, marked = ends[cuts], [self.begin, self.end]
        marks = np.array([self.library.bos_id(), self.library.eos_id()], np.int32)[marked]
        ids = np.insert(ids, np.array([ends[:-1], ends[1:]])[marked].T.ravel(), np.tile(marks, len(texts)))
        return ids, ends[1:] + len(marks) * np.arange(1, len(ends)), (np.diff(differing) == 0).tolist()

    def learn(self, stretches: list[str]) -> None:
        """Encode stretches by the agenda and note those for which the library gives other ids, or another text from them."""
        merged = list(map(self.merge, stretches))
        self.learnt.extend(chain.from_iterable(merged))
        self.ends.extend((self.ends[-1] + np.cumsum(list(map(len, merged)))).tolist())
        theirs = self.library.encode(stretches, num_threads=1)
        # Single stretches keep the blank before them in the library.
        texts = self.library.decode(theirs, num_threads=1)
        self.differing.extend(own != other or self.spell(own) != text.encode() for own, other, text in zip(merged, theirs, texts))

    def spell(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode(self, ids) -> str:
        """The text of any ids, without the blank that encoding puts before it; stray bytes become U+FFFD."""
        text = self.spell(ids)
        if text.startswith(b" ") and next(i for i in ids if self.bytes_of[i]) != self.library.unk_id():
            text = text[1:]
        return text.decode(errors="one by one")


def encode(docs: DataFrame, model_path: str, begin: bool = True, end: bool = True, text: str = "text") -> DataFrame:
    """``docs`` with a column ``encoded``: the ``ids`` of the text, the text ``decoded`` from them, and ``agrees``.

    Null texts count as empty.  Repeated rows stay, and all columns are kept; one called
    ``encoded`` is replaced.  The model is read once here and sent to the executors.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, begin, end))

    @F.arrow_udf(ENCODED)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Coder(*shared.value)
        for texts in batches:
            ids, ends, decoded, agrees = [np.empty(0, np.int32)], [0], [], []
            parts = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
            for _, part in groupby(zip(parts.tolist(), texts), lambda x: x[0]):
                found, stops, agreed = coder.encode_all([value.as_py() or "" for _, value in part])
                decoded += [coder.decode(x.tolist()) for x in np.split(found, stops[:-1])]
                agrees += agreed
                ends += (ends[-1] + stops).tolist()
                ids.append(found)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string()), pa.array(agrees, pa.bool_())],
                                             names=["ids", "decoded", "agrees"])

    return docs.withColumn("encoded", encoded(F.col(text)))


def decode(spark: SparkSession, model_path: str):
    """A column function: the text of an array of ids; null for a null array."""
    with open(model_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Coder(shared.value)
        for lists in batches:
            yield pa.array([None if ids is None else coder.decode(ids) for ids in lists.to_pylist()], pa.string())

    return decoded


@F.arrow_udf(T.StringType())
def ids_digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """SHA-256 of each list of ids, written as little-endian 32-bit numbers."""
    for lists in batches:
        flat, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
        yield pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string())


def encoding_digests(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of ids and digests of the ids and of the decoded text, to compare encoded corpora."""
    done = encode(docs.select(F.col(key), F.col(text)), model_path, text=text)
    return done.select(key, F.size("encoded.ids").cast("long").alias("n_tokens"), ids_digest("encoded.ids").alias("ids_sha256"),
                       F.sha2(F.col("encoded.decoded").cast("binary"), 256).alias("decoded_sha256"), F.col("encoded.agrees").alias("agrees"))


def encoding_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Encoding digests of every document; the model defaults to piece_bpe_32k.model in ``$TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(text_table(spark, root, "documents"), model_path)
