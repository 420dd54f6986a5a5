"""Token counts and quality scores."""

import os

import numpy as np
import pytest

from learnlake.llm import quality, tokens

from .conftest import ODD_TEXTS

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a vocabulary in TOKENIZER_DIR")
def test_tokens_equal_those_of_the_library(odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=MODEL)
    rows = {r.doc_id: r for r in tokens.token_counts(odd_docs, MODEL, limit=100).collect()}
    for i, text in enumerate(ODD_TEXTS):
        n = len(library.encode(text or ""))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 100), text
    assert tokens.token_counts(no_docs, MODEL).count() == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a vocabulary in TOKENIZER_DIR")
def test_forgetting_pretokens_changes_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    with open(MODEL, "rb") as f:
        model = f.read()
    count, library = tokens.Counter(model, *tokens.prepare(model)), tokens.plain_processor(model)
    for text in ("unusualword anotherone thirdthing fourth", "unusualword fifthly", "sixthword and unusualword"):
        assert count(text) == len(library.encode(" " + text))


def test_pairs_add_up_in_linear_time():
    chance = np.random.default_rng(1)
    machine = quality.train([quality.features(b"some words here")], np.array([1.0]))
    machine.linear[:], machine.factors[:] = chance.normal(size=machine.linear.shape), chance.normal(size=machine.factors.shape)
    ids, values, starts = machine.assemble([quality.features(b"some words here"), quality.features(b"others")])
    got, _ = machine.margin(ids, values, starts)
    for low, high, score in zip(starts, [*starts[1:], len(ids)], got):
        x, v = values[low:high], machine.factors[ids[low:high]]
        pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(len(x)) for j in range(i))
        assert score == pytest.approx(machine.bias + machine.linear[ids[low:high]] @ x + pairs, rel=1e-3)


def test_quality_of_documents_that_were_held_out(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in quality.quality_job(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_odd_texts_and_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(3, None), (None, 1), (3, 1)], "doc_id long, quality int")
    assert quality.quality_scores(odd_docs, labels).where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert quality.quality_scores(no_docs, labels).count() == 0
    assert quality.quality_scores(odd_docs, labels.limit(0)).count() == len(ODD_TEXTS)
    assert quality.good_quality(odd_docs, labels, threshold=0).schema == odd_docs.schema
