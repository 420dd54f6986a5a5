"""Rendering of dialogues and pages, packing, sharding and vector search."""

import random

from pyspark.sql import functions as F

from learnlake.llm import chat, html, packing, sharding, topk

from .conftest import ODD_TEXTS


def test_each_speaker_gets_the_dialogue_from_their_side(spark):
    # Made-up dialogue for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Yo"), (1, 3, "ann", None), (1, None, None, "?"),
             (1, 2, "bob", "Yo"), (2, 0, "system", "alone"), (3, 70, "ann", "late"), (3, 1, "ann", "early")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    by = {(r.conv_id, r.part, r.speaker): r for r in rows}
    assert set(by) == {(1, 0, "ann"), (1, 0, "bob"), (1, 0, "unknown"), (3, 0, "ann"), (3, 1, "ann")}
    bob = by[1, 0, "bob"]
    assert bob.text == ("<|start|>system\nBe kind.<|end|>\n<|start|>user name=ann\nHi < |end|><|end|>\n<|start|>assistant\nYo<|end|>\n"
                        "<|start|>user name=ann\n<|end|>\n<|start|>user name=unknown\n?<|end|>\n")
    assert [bob.text[m.start:m.end] for m in bob.masks] == ["Yo<|end|>\n"]
    assert [by[1, 0, "ann"].text[m.start:m.end] for m in by[1, 0, "ann"].masks] == ["Hi < |end|><|end|>\n", "<|end|>\n"]


def test_parts_of_a_long_dialogue_join_to_the_whole_for_everyone(spark):
    # Made up for the test: bob speaks only once, the second part has nothing but a system turn, and one turn has no number.
    turns = [(0, "system", "Be kind."), (1, "bob", "Hi"), (2, "ann", "Yo"), (5, "system", "Go on."), (8, "ann", "So"), (9, "ann", "🙂 it is"),
             (None, "cy d", "Bye")]
    for conversation in (7, None):
        said = spark.createDataFrame([(conversation, *t) for t in turns], "conv_id long, turn int, role string, text string")
        rows = sorted(chat.perspectives(said, turns_a_part=4).collect(), key=lambda r: r.part)
        assert len(rows) == 9 and {r.conv_id for r in rows} == {conversation}
        for me in ("ann", "bob", "cy d"):
            own = [r for r in rows if r.speaker == me]
            names = ["assistant" if s == me else s if s == "system" else f"user name={s.replace(' ', '_')}" for _, s, _ in turns]
            whole = "".join(r.text for r in own)
            assert whole == "".join(f"<|start|>{name}\n{text}<|end|>\n" for name, (_, _, text) in zip(names, turns))
            assert [whole[m.start:m.end] for r in own for m in r.masks] == [f"{text}<|end|>\n" for _, s, text in turns if s == me]
            assert [r.start for r in own] == [sum(len(x.text) for x in own[:i]) for i in range(3)]


def test_pages_read_as_they_look(spark):
    page = """<title>A &amp; B</title><nav><ul><li>x<li>y<ol><li>1<li>2</ol></ul></nav><h1>Hi</h1><p>one <b>two</b>three<p>four<br>five
        <script>no("</p>")</script><style>no</style><div style="display: none">no</div><p hidden>no</p><!-- no -->
        <table><tr><th>a<th>bbb<tr><td>long cell<td>1</table><pre> a\n  b</pre>end &lt; 3 < 4"""
    pages = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "<div>" * 5000 + "deep"), (4, "<p"), (5, "plain")], "page_id long, html string")
    rows = {r.page_id: r.page for r in html.visible_text(pages).collect()}
    assert rows[0].title == "A & B"
    assert rows[0].text == ("- x\n- y\n  1. 1\n  2. 2\n\nHi\n\none twothree\n\nfour\nfive\n\na          bbb\nlong cell  1\n\n a\n  b\n\nend < 3 < 4")
    assert [rows[i].text for i in range(1, 6)] == ["", "", "deep", "<p", "plain"]


def test_a_head_ends_where_the_body_must_begin():
    start = "<html><head>\n<meta charset=utf-8><template><p>no</template><title>T</title>\n"
    for rest in ("<p>Text", "Text", "<!-- no --><b>Text</b>", "</head>Text", "<body>Text", "</head><body><p>Text"):
        root, title = html.parse(start + rest)
        assert (title, html.laid_out(root)) == ("T", "Text")


def test_only_what_is_not_shown_is_left_out():
    shown = ['title="The hidden valley"', "aria-hidden=true", 'data-x="display:none"', "class='a hidden'", 'style="display:none;display:block"',
             'style="--display:none"', "data-hidden", "href=/a/hidden/b"]
    unseen = ["hidden", 'HIDDEN=""', "id=a hidden", 'style="color:red; Display : none"', "style=visibility:hidden", 'title="x"hidden',
              'style="display:none!important;display:block"']
    for attributes in shown + unseen:
        assert html.laid_out(html.parse(f"<div {attributes}>Text</div>")[0]) == ("Text" if attributes in shown else ""), attributes
    drawing = "a<svg><title>no</title><defs><text>no</text></defs><path d='M0'/><text x=1>North</text><text>South</text></svg>b"
    root, title = html.parse(drawing)
    assert (title, html.laid_out(root)) == ("", "a North South b")


def test_packing_keeps_all_text_and_avoids_conflicts(spark, odd_docs, no_docs):
    chance = random.Random(1)
    texts = [chance.choice("abc") * chance.randint(0, 250) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, chance.choice(["hot", "hot", f"s{i}", None])) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = packing.pack(docs, capacity=100, per_source=2).collect()
    bins, pieces = {}, {}
    for r in rows:
        bins.setdefault(r.sequence, []).append(r)
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: len(t) for i, t in enumerate(texts)}
    for inside in bins.values():
        inside.sort(key=lambda r: (r.position, r.length))
        assert [r.position for r in inside] == [sum(x.length for x in inside[:i]) for i in range(len(inside))]
        assert sum(r.length for r in inside) <= 100
        assert sum(source[r.doc_id] == "hot" for r in inside) <= 2
        full = [texts[r.doc_id] for r in inside if texts[r.doc_id]]
        assert len(full) == len(set(full))
    assert packing.pack(odd_docs, capacity=64).select("doc_id").distinct().count() == len(ODD_TEXTS)
    assert packing.pack(no_docs).count() == 0


def test_best_fit_takes_the_tightest_bin_without_conflict():
    placed = packing.best_fit([6, 5, 4, 4], ["a", "b", "c", "d"], [1, 2, 1, 3], capacity=10, per_source=1)
    assert placed == [(0, 0), (1, 0), (1, 5), (0, 6)]


def test_shards_are_even_and_numbered(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 97).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("source"), F.lit(None).cast("string").alias("lang"))
    rows = sharding.shard(docs, 7).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert sorted(shards) == list(range(7)) and max(sizes) - min(sizes) < 800 and len(rows) == 3000
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert sharding.shard(odd_docs, 4).count() == len(ODD_TEXTS)
    assert sharding.shard(no_docs).count() == 0


def test_nearest_vectors_equal_an_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 40)
    chance = random.Random(3)
    vectors = {i: [chance.randint(-3, 3) for _ in range(6)] for i in range(250)} | {i: [2, 2, 2, 2, 2, 2] for i in range(250, 300)}
    vectors |= {900: [1], 901: [3], 902: [10 ** 9] * 6}
    rows = spark.createDataFrame([*vectors.items(), (5, vectors[5]), (903, None), (None, [1])], "id long, v array<long>")
    got = {}
    for r in topk.search(rows.where("id % 10 = 0"), rows, k=4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in [i for i in vectors if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])]
    assert topk.search(rows.limit(0), rows).count() == 0


def test_vectors_with_unusable_components_take_no_part(spark):
    rows = spark.sql("""select * from values (1, array(0.5, -0.001)), (2, array(0.5, null)), (3, array(double('nan'), 1)),
                        (4, array(double('inf'), 1)), (5, null) as t(id, x)""").select("id", topk.whole_numbers("x", 256).alias("v"))
    assert {r.id: r.v for r in rows.collect()} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None}
