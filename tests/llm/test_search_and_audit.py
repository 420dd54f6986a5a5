"""Encoding, lexical search and the source audit against the library and plain versions of the same rules."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from learnlake.llm import divergence, lexical, pieces

from .conftest import ODD_TEXTS

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a vocabulary in TOKENIZER_DIR")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------- encoding


@needs_model
def test_ids_and_texts_equal_those_of_the_library(spark, odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=MODEL)
    for row in pieces.encode(odd_docs, MODEL).collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.encoded.ids, row.encoded.decoded, row.encoded.agrees) == (ids, library.decode(ids), True)
    for row in pieces.encoding_digests(odd_docs, MODEL).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert pieces.encoding_digests(no_docs, MODEL).count() == 0


@pytest.fixture()
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


@needs_model
def test_any_ids_decode_as_in_the_library(spark, library):
    coder, chance = pieces.Coder(open(MODEL, "rb").read()), random.Random(5)
    lists = [[chance.choice([0, 1, 2, 200, 258, 230, chance.randrange(32000)]) for _ in range(chance.randrange(7))] for _ in range(2000)]
    assert [coder.decode(x) for x in lists] == [library.decode(x) for x in lists]
    rows = spark.createDataFrame([(x,) for x in lists[:20]] + [(None,)], "ids array<int>")
    assert [r[0] for r in rows.select(pieces.decode(spark, MODEL)("ids")).collect()] == [library.decode(x) for x in lists[:20]] + [None]


@needs_model
@pytest.mark.parametrize("short", [0, 5, 64])
def test_random_and_very_long_texts_encode_as_in_the_library(monkeypatch, library, short):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    monkeypatch.setattr(pieces, "SHORT", short)
    coder, chance = pieces.Coder(open(MODEL, "rb").read()), random.Random(3)
    parts = ["▁", " ", "  ", "a", "the", " and", "ß", "漢", "🙂", "\n", "\x00", "12", "²", "<s>", "<0x41>", "ing", "�", "é"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(12))) for _ in range(3000)] + ["ab" * 60_000, "word and " * 30_000]
    for text in texts:
        ids, agrees = coder.encode(text)
        theirs = library.encode(text, add_bos=True, add_eos=True)
        assert (list(ids), coder.decode(ids), agrees) == (theirs, library.decode(theirs), True), text[:80]


@needs_model
def test_a_difference_from_the_library_is_told(monkeypatch):
    monkeypatch.setattr(pieces.Coder, "merge", lambda self, text: [5] if "odd" in text else self.library.encode(text))
    coder = pieces.Coder(open(MODEL, "rb").read())
    assert [coder.encode(t)[1] for t in ("an odd one", "a plain one", "odd again", "plain")] == [False, True, False, True]


@needs_model
def test_a_word_is_merged_once_whatever_follows_it(monkeypatch, library):
    merged, merge = Counter(), pieces.Coder.merge
    monkeypatch.setattr(pieces.Coder, "merge", lambda self, text: merged.update([text]) or merge(self, text))
    texts = ["", "A zebra, two zebra.", "zebra; zebra", "", " zebra\nzebra 12"]
    for begin, end in ((True, True), (True, False), (False, True), (False, False)):
        merged.clear()
        ids, ends, agrees = pieces.Coder(open(MODEL, "rb").read(), begin, end).encode_all(texts)
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [library.encode(t, add_bos=begin, add_eos=end) for t in texts]
        assert agrees == [True] * len(texts)
        assert merged[" zebra"] == 1 and max(merged.values()) == 1
        assert [t for t in merged if "zebra" in t and not t.endswith("zebra")] == []


# ---------------------------------------------------------------- lexical search


def plain_search(docs, items, k):
    terms = {d: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t)) for d, t in docs}
    terms = {d: t for d, t in terms.items() if t}
    total, df = sum(map(len, terms.values())), Counter(x for t in terms.values() for x in set(t))
    out = []
    for item, text in items:
        scores = []
        for d, found in terms.items():
            tf, m = Counter(found), 100 - 25 + 25 * len(found) * len(terms) // total
            score = sum(math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df[x] + 1))) * (1000000000 * tf[x] // (1000 * tf[x] + 12 * m))
                        for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)) if tf[x])
            if score > 0:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [True, False])
def test_search_finds_what_a_full_comparison_finds(spark, monkeypatch, small):
    if small:  # several shards, tables and blocks of items, also an item that is searched on its own
        for name, value in {"SHARD_DOCUMENTS": 40, "CELLS": 1500, "ITEMS": 5, "ITEM_TERMS": 12, "BLOCK": 4, "BLOCKS_HELD": 2}.items():
            monkeypatch.setattr(lexical, name, value)
    chance = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["É", "ñandú", "x9"]
    text = lambda n: " ".join(words[min(int(chance.expovariate(0.08)), 62)].upper() if chance.random() < 0.2 else
                              words[min(int(chance.expovariate(0.08)), 62)] for _ in range(n))
    docs = [(i, text(chance.randrange(1, 40))) for i in range(300)] + [(1000 + i, "w1 w2 w40 same copy") for i in range(60)]
    docs += [(2000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    items = [(i, text(chance.randrange(1, 12))) for i in range(25)] + [(90, None), (91, "!?"), (92, "w1 W1 w1 copy"), (93, text(200)), (94, "nowhere")]
    found = lexical.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items + items[:3] + [(None, "w1")], "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 7)


def test_copies_of_items_are_not_broadcast(spark, odd_docs):
    found = lexical.search(odd_docs, odd_docs.select(F.col("doc_id").alias("item_id"), "text"))
    assert found.collect()
    assert "SortMergeJoin [bucket" in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_search_of_nothing(spark, odd_docs, no_docs):
    items = odd_docs.select(F.col("doc_id").alias("item_id"), "text")
    assert lexical.search(no_docs, items).count() == 0
    assert lexical.search(odd_docs, items.where("item_id < 0")).count() == 0


# ---------------------------------------------------------------- source audit


def plain_audit(docs, top):
    groups, langs, df = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or "", source or ""].update(found)
        langs[lang or ""].update(found)
        df[lang or ""].update(set(found))
    kept = {lang: [t for t in langs[lang] if df[lang][t] >= 3] for lang in langs}

    def shares(counts, lang):
        total = sum(counts[t] for t in kept[lang])
        return {t: 1 + 10 ** 9 * (counts[t] + 1) // (total + len(kept[lang])) for t in kept[lang]}

    f, out = lambda p, q: (p - q) ** 2 // q, []
    for (lang, source), counts in groups.items():
        p = shares(counts, lang)
        pairs = []
        for other_lang, other in groups:
            if other_lang == lang and other != source:
                q = shares(groups[lang, other], lang)
                pairs.append((-sum(f(p[t], q[t]) for t in p), other))
        q = shares(langs[lang], lang)
        terms = [(-f(p[t], q[t]), t) for t in p if counts[t] and p[t] > q[t]]
        for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
            found = sorted(found, key=lambda x: (x[0], x[1].encode()))
            out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_terms_are_counted_before_they_leave_a_batch():
    docs = [("en", "a", "The the, THE cat"), ("en", "b", "the"), ("en", "a", "the ñÑ 7"), ("de", "a", ""), ("en", "a", "cat-cat")]
    batch = pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "text"), x)) for x in docs])
    (found,) = divergence.counted(iter([batch]))
    assert sorted(tuple(x.values()) for x in found.to_pylist()) == [
        ("en", "a", "cat", 3, 2), ("en", "a", "the", 4, 2), ("en", "a", "ñÑ", 1, 1), ("en", "b", "the", 1, 1)]
    assert [x.num_rows for x in divergence.counted(iter([batch.slice(3, 1), batch.slice(0, 0)]))] == [0, 0]


@pytest.mark.parametrize("top", [4, 200])
def test_audit_equals_a_plain_count(spark, top):
    chance = random.Random(11)
    words = ["a", "b", "The", "the", "ñ", "漢", "🙂", "￮", "z_z", "x1y"] + [f"{a}{b}" for a in "klm" for b in "uvwxyz"]
    docs = [(chance.choice(["en", "de", None]), chance.choice(["s1", "s1", "s2", "s3", None, ""]),
             " ".join(chance.choices(words, range(len(words), 0, -1), k=chance.randrange(25)))) for _ in range(150)]
    docs += [("en", "silent", None), ("en", "silent", "12 34"), ("fr", "alone", "un deux"), ("xx", "p", ""), ("xx", "q", None)] + docs[:5]
    rows = spark.createDataFrame(docs, "lang string, source string, text string").withColumn("value", F.lit(1)).withColumn("term", F.lit(None))
    assert sorted(map(tuple, divergence.audit(rows, top=top).collect())) == plain_audit(docs, top)
    assert divergence.audit(rows.limit(0)).count() == 0
