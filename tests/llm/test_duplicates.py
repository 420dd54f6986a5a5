"""Near duplicates, repeated passages and benchmark overlap, against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from learnlake.llm import contamination, repeats, simhash
from learnlake.llm.components import components
from learnlake.llm.suffixes import suffix_array

from .conftest import ODD_TEXTS


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_all_close_fingerprints_are_connected(spark, bits):
    chance = random.Random(bits)
    centres = [chance.getrandbits(64) for _ in range(12)]
    fps = {c ^ sum(1 << b for b in chance.sample(range(64), chance.randint(0, 5))) for c in centres for _ in range(12)}
    signed = {f: f - (1 << 64) if f >> 63 else f for f in fps}
    rows = spark.createDataFrame([(f,) for f in signed.values()], "fp long")
    links = components(simhash.close_links(rows, bits)).collect()
    root = {r.node: r.root for r in links}
    group = {f: f for f in fps}
    for _ in fps:
        group = {f: min((group[g] for g in fps if bin(f ^ g).count("1") <= bits), key=lambda x: signed[x]) for f in fps}
    assert {f: root.get(signed[f], signed[f]) for f in fps} == {f: signed[g] for f, g in group.items()}


def test_fingerprints_and_groups_of_odd_texts(odd_docs, no_docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{plain_fingerprint(t):016x}" for i, t in enumerate(ODD_TEXTS)}
    assert rows[7].component_id == 6 and {rows[i].component_id for i in range(4)} == {0}
    kept = simhash.without_near_duplicates(odd_docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.schema == odd_docs.schema and {0, 6} <= ids and not ids & {1, 2, 3, 7}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_values_that_no_fingerprint_is_near_link_nothing(spark):
    full = (1 << 64) - 1  # both are two bits from all bits set, and four from each other
    rows = spark.createDataFrame([((full ^ flips) - (1 << 64),) for flips in (0b11, 0b1100)], "fp long")
    assert simhash.close_links(rows, 3).count() == 0


def test_one_row_of_each_group_stays(spark):
    same, other = "one two three four", "something else entirely in this one"
    rows = [(None, same, "x"), (4, same, "x"), (4, same, "x"), (4, same, "y"), (9, same, "x"), (None, other, "x"), (None, other, "x"), (7, None, "x"), (8, "", "y")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, order string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text) == [(0, other), (4, same)]
    assert [r.doc_id for r in kept if not r.text] == [7]


def test_long_chains_reach_their_least_node(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, 400), (400, 400), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, 500: 400}


def test_suffix_array_sorts_suffixes():
    chance = random.Random(2)
    for n in range(600):
        text = bytes(chance.choice(b"abcd"[:1 + n % 4]) for _ in range(chance.randint(0, 40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plain_repeats(rows):
    first, out = {}, {}
    for i, text in sorted(rows.items()):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    for i, text in rows.items():
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_texts_around_a_common_phrase_are_spread(monkeypatch):
    monkeypatch.setattr(repeats, "TEXTS_AN_ANCHOR", 100)
    chance, buckets = random.Random(6), 16
    letters = lambda n: "".join(chance.choice("abcdefgh ") for _ in range(n))
    phrase, chunks = letters(45), []
    for n in range(2):
        texts = [(letters(40) + phrase + letters(40)).encode() for _ in range(300)]
        ids, ends = np.arange(300) + 300 * n, np.cumsum([len(t) for t in texts])
        chunks.append(repeats.Chunk({"text": b"".join(texts), "ids": ids.tobytes(), "ends": ends.tobytes()}))
    offered, marks = [c.prints(buckets) for c in chunks], [[], []]
    for bucket in range(buckets):
        data = [prints[places == bucket].tobytes() for prints, places in offered]
        for mark, bits in zip(marks, repeats.common_anchors(pa.table({"data": data}))["data"].to_pylist()):
            mark.append({"bucket": bucket, "data": bits})
    loads = np.zeros(buckets)
    for chunk, found in zip(chunks, marks):
        chunk.keep(buckets, found)
        windows = (chunk.last - chunk.first)[chunk.sample]
        loads += np.bincount((chunk.anchor[chunk.sample] % np.uint64(buckets)).astype(int), weights=windows, minlength=buckets)
    assert loads.sum() > 5000 and loads.max() < 2 * loads.mean()


@pytest.mark.parametrize("texts_an_anchor", [repeats.TEXTS_AN_ANCHOR, 2])
def test_repeated_passages_go_but_for_the_first(spark, odd_docs, no_docs, monkeypatch, texts_an_anchor):
    monkeypatch.setattr(repeats, "TEXTS_AN_ANCHOR", texts_an_anchor)
    chance = random.Random(5)
    passages = ["".join(chance.choice("abc é") for _ in range(90)) for _ in range(5)]
    parts = lambda: chance.choice([chance.choice(passages)[chance.randint(0, 30):chance.randint(40, 90)], "x" * chance.randint(0, 400), ""])
    texts = {i: "".join(parts() for _ in range(chance.randint(0, 8))) for i in range(150)}
    try:
        for docs, rows in ((spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts), (odd_docs, dict(enumerate(ODD_TEXTS)))):
            got = {r[0]: tuple(r)[1:] for r in repeats.repeats(docs).collect()}
            assert got == plain_repeats({i: (t or "").encode() for i, t in rows.items()})
        odd_docs = odd_docs.withColumns({name: F.lit(name) for name in ("_id", "_text", "id", "doc", "kept", "removed")})
        left = repeats.remaining_texts(odd_docs)
        assert left.schema == odd_docs.schema and {r.doc_id: r.text for r in left.collect()}[8] == ODD_TEXTS[8]
        assert repeats.repeats(no_docs).count() == 0
    finally:
        repeats.drop_scratch(spark)


def test_only_characters_that_a_cut_went_through_are_lost(spark):
    passage = "some sixty characters that stand in both of these documents."
    # The last byte of é and © is the same, so the cut starts within ©.
    rows = [(1, "é" + passage), (2, "keep \ufffd me ©" + passage + " end \ufffd"), (3, "untouched \ufffd"), (4, passage), (5, None)]
    try:
        left = repeats.remaining_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert dict(map(tuple, left)) == {1: rows[0][1], 2: "keep \ufffd me  end \ufffd", 3: "untouched \ufffd", 4: "", 5: None}
    finally:
        repeats.drop_scratch(spark)


def test_benchmark_overlap(spark, odd_docs, no_docs, monkeypatch):
    chance = random.Random(4)
    say = lambda n: " ".join(chance.choice(["one", "two", "three", "Four", "fünf", "6"]) for _ in range(n))
    items = [(i, say(chance.choice([3, 13, 14, 40]))) for i in range(12)] + [(50, None), (51, "..."), (None, say(20)), (3, "again and again")]
    texts = {i: " ".join(chance.choice([say(9), (chance.choice(items)[1] or "").upper()]) for _ in range(4)) for i in range(80)}
    window = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = {}
    for item, text in items:
        words = window(text)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(item)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for slots, broadcast in ((1 << 26, 1 << 20), (1 << 15, 0)):  # a roomy bit set, and a full one without broadcasts
        monkeypatch.setattr(contamination, "SLOTS", slots)
        monkeypatch.setattr(contamination, "BROADCAST_BYTES", broadcast)
        rows = contamination.contamination(docs, benchmark)
        for r in contamination.contamination_digest(rows).collect():
            words, hit, found = window(texts[r.doc_id]), set(), set()
            for at in range(len(words)):
                for n in {len(w) for w in windows}:
                    if which := windows.get(tuple(words[at:at + n])) if at + n <= len(words) else None:
                        hit |= set(range(at, at + n))
                        found |= {str(x) for x in which if x is not None}
            digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
            assert tuple(r)[1:] == (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
        clean = contamination.without_contaminated(docs.withColumn("digest_of", F.lit("clash")).unionAll(docs.withColumn("digest_of", F.lit("again"))), benchmark)
        assert clean.columns == ["doc_id", "text", "digest_of"]
        assert sorted(r.doc_id for r in clean.collect()) == sorted(2 * [r.doc_id for r in rows.where("not contaminated").collect()])
    assert contamination.contamination(no_docs, benchmark).count() == 0
    assert contamination.without_contaminated(odd_docs, benchmark.limit(0)).count() == len(ODD_TEXTS)
