"""Exact token counts under a SentencePiece BPE vocabulary.

Byte-pair merging only ever builds strings of the vocabulary.  Where no vocabulary string
spans two neighbouring characters, no merge can cross them, so a text falls apart into
pre-tokens that are encoded independently.  ``prepare`` proves, once and before the job
starts, that a split pattern respects this for the whole vocabulary, and which vocabulary
strings encode alone as one token.  Counting then looks each pre-token up in that table and
runs the merges only for the rest, remembering recent results.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table

# From fine to coarse: letters apart from other characters, each with the blanks before
# them; blanks with all that follows; the whole text.
SPLITS = (r" *(?:[^\W\d_²]+|(?:[^\w ]|[\d_²])+)| +", r" *[^ ]+| +", r"(?s:.+)")
REMEMBERED = 400_000


def prepare(model: bytes) -> tuple[str, dict[str, int]]:
    """The finest split that no vocabulary string crosses, and the strings that are one token alone."""
    processor = plain_processor(model)
    pieces = [processor.id_to_piece(i).replace("▁", " ") for i in range(processor.get_piece_size())
              if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    split = next(s for s in SPLITS if all(re.fullmatch(s, p) for p in pieces))
    return split, {p: 1 for p, ids in zip(pieces, processor.encode(pieces, num_threads=1)) if len(ids) == 1}


def plain_processor(model: bytes):
    """A processor that encodes exactly the given characters, without the blank put before a text."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    plain = ModelProto.FromString(model)
    plain.normalizer_spec.add_dummy_prefix = False
    return SentencePieceProcessor(model_proto=plain.SerializeToString())


class Counter:
    """Counts tokens by known pre-tokens; merges new ones together and remembers a bounded number."""

    def __init__(self, model: bytes, split: str, single: dict[str, int]):
        self.single, self.known = single, dict(single)
        self.processor, self.pretokens = plain_processor(model), re.compile(split)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        found = self.pretokens.findall(" " + text.replace("▁", " "))
        if new := list(set(found).difference(self.known)):
            if len(self.known) > len(self.single) + REMEMBERED:
                self.known = dict(self.single)
                new = list(set(found).difference(self.known))
            self.known.update(zip(new, map(len, self.processor.encode(new, num_threads=1))))
        return sum(map(self.known.__getitem__, found))


def token_counter(spark: SparkSession, model_path: str):
    """A column function: the number of tokens of a text, without begin, end or added special tokens.

    Null and empty texts have none.  The model is read once here and sent to the executors.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    shared = spark.sparkContext.broadcast((model, *prepare(model)))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens_of = Counter(*shared.value)
        for texts in batches:
            yield pa.array(map(tokens_of, texts.to_pylist()), pa.int64())

    return count


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its UTF-8 bytes, tokens, and whether the tokens exceed ``limit``; null texts count as empty."""
    count = token_counter(docs.sparkSession, model_path)
    counted = docs.select(
        F.col(key),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        count(F.col(text)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token counts of every document; the model defaults to piece_bpe_32k.model in ``$TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(text_table(spark, root, "documents"), model_path)
