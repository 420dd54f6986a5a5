"""The stages from raw documents to training sequences, on odd tables."""

import random

import pytest

import corpus_pipeline
from learnlake.llm import quality

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars int, _score string, scan int"


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents: good ones have many different words, bad ones repeat one."""
    chance = random.Random(8)
    words = ["".join(chance.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(400)]
    good = [" ".join(chance.choice(words) for _ in range(60)) for _ in range(60)]
    bad = ["spam " * chance.randint(20, 80) + str(i) for i in range(60)]
    item = " ".join(chance.choice(words) for _ in range(30))
    texts = good + bad + [good[0], good[1] + "!", item + " " + good[2][:40], None, "", good[3]]
    docs = [(i, t, "web", None, len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    docs += [docs[5], (None, *docs[6][1:])]  # a repeated row, and a copy without an id
    tables = {
        "documents": spark.createDataFrame(docs, DOCUMENTS),
        "labels": spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, ids = dict(corpus_pipeline.STAGES), {}
    for name, stage in list(stages.items())[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.columns == docs.columns
        ids[name], docs = sorted(-1 if r.doc_id is None else r.doc_id for r in out.collect()), out
    judged = ids["quality classifier"]
    assert set(range(60)) <= set(judged) and not set(range(60, 120)) & set(judged) and judged.count(5) == 2
    distinct = ids["near-duplicate removal"]
    assert len(distinct) == len(set(distinct)) and set(range(60)) <= set(distinct) and not {-1, 120, 125} & set(distinct)
    assert ids["repeated-passage removal"] == distinct
    assert ids["benchmark decontamination"] == [i for i in distinct if i != 122]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == set(ids["benchmark decontamination"])


def test_empty_documents_give_an_empty_result(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, folder).count() == 0, name
