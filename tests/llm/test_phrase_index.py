import random
import re

from chartprep.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")


def brute_force(text, items, n):
    words, hit, owners = WORD.findall(lower(text)), set(), set()
    for item_id, item in items:
        w = WORD.findall(lower(item))
        for k in range(max(len(w) - n + 1, min(len(w), 1))):
            window = w[k : k + n]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    owners.add(item_id)
    return len(words), hit, sorted(x for x in owners if x is not None)


def test_phrases_match_a_search_of_every_place(spark, monkeypatch):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["Aa", "b", "ç-1", "d.e", "É", "x9"]) for _ in range(n))
    items = [(k, text(draw.randrange(9))) for k in range(30)] + [(7, None), (None, text(6)), (31, "b b")]
    docs = [(k, text(draw.randrange(120))) for k in range(60)] + [(99, None), (100, "")]
    want = {d: brute_force(t, items, 4) for d, t in docs}
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 500)
    index = phrase_index.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    for group_bytes in (1 << 20, 100):  # in one group, then in several
        monkeypatch.setattr(phrase_index, "QUERY_BYTES", group_bytes)
        found = phrase_index.phrase_matches(index, spark.createDataFrame(items, "item_id long, text string"), 4).collect()
        got = {r.doc_id: (r.n_words, {k for s in r.spans for k in range(s.start, s.stop)}, r["items"]) for r in found}
        assert got == want


def test_proximity_finds_words_in_any_order_within_a_document(spark):
    docs = [(1, "a x b x c"), (2, "c b a"), (3, "a x x x x b c"), (4, "a"), (5, "b c"), (6, "c x a a b")]
    index = phrase_index.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in phrase_index.proximity_matches(index, items, 5).collect()}
    assert found == {1: [(0, 5)], 2: [(0, 3)], 3: [], 4: [], 5: [], 6: [(0, 5)]}


def test_odd_and_no_documents(odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id as item_id", "text")
    found = phrase_index.phrase_matches(phrase_index.build_index(odd_docs), items)
    assert found.count() == odd_docs.count() and found.filter("doc_id = 1").first()["items"] == [1, 4]
    assert phrase_index.phrase_matches(phrase_index.build_index(no_docs), no_docs.selectExpr("1 as item_id", "text")).count() == 0
