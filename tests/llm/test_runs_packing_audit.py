import os
import random
import zlib
from itertools import permutations

import numpy as np
import pytest

from chartprep.llm import filter_audit, packing, periodic_runs, queries

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def runs_by_lag(words):
    """Every run, by comparing the words with themselves at each lag."""
    found, n = {}, len(words)
    for lag in range(1, n // 3 + 1):
        at = lag
        while at < n:
            first = at
            while at < n and words[at] == words[at - lag]:
                at += 1
            if at - first + lag >= max(24, 3 * lag):
                found.setdefault((first - lag, at - first + lag), lag)
            at += 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def made_up_words(draw):
    words, kinds = [], draw.choice([1, 2, 3, 50])
    for _ in range(draw.randrange(6)):
        part = [str(draw.randrange(kinds)) for _ in range(draw.randrange(1, draw.choice([4, 12, 70])))]
        words += part * draw.randrange(1, 9)
        words = (words * draw.choice([1, 1, 2, 3]))[: draw.randrange(1, 1500)]
    return words


def test_runs_equal_a_comparison_at_every_lag(spark):
    draw = random.Random(3)
    texts = {n: made_up_words(draw) for n in range(700)}
    docs = spark.createDataFrame([(n, " \n".join(w)) for n, w in texts.items()], "doc_id long, text string")
    rows = periodic_runs.periodic_runs(docs).withColumn("top", periodic_runs.most_repeated()).collect()
    assert sum(len(r.runs) for r in rows) > 300 and len(rows) == len(texts)
    for row in rows:
        words, runs = texts[row.doc_id], [tuple(r) for r in row.runs]
        assert runs == runs_by_lag(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert row.top == best


def test_a_frequent_word_costs_little():
    words = np.where(np.arange(300_000) % 40 == 0, np.arange(300_000), 0)
    assert len(periodic_runs.find_runs(words)) == 7_500


def test_runs_of_odd_rows(odd_docs, no_docs):
    found = periodic_runs.periodic_runs(odd_docs)
    assert found.columns == [*odd_docs.columns, "runs", "collapsed"]
    rows = {r.doc_id: r for r in found.collect()}
    assert [tuple(r) for r in rows[5].runs] == [(0, 50_000, 1)] and rows[5].collapsed == "word"
    assert rows[2].runs == rows[6].runs == [] and rows[2].collapsed == rows[6].collapsed == ""
    assert periodic_runs.periodic_runs(no_docs).count() == 0
    assert queries.repeated_stretches(odd_docs).count() == odd_docs.count()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file in TOKENIZER_DIR")
def test_packed_pieces_make_up_the_documents(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    draw = random.Random(5)
    signs = ["a", "É", "é", "'s", " ", "\n", " ", "\x1c", "\x85", " ", "9", "²", "漢", "🙂", "<|endoftext|>", "!", "ſ", "Σ", "́"]
    texts = {n: "".join(draw.choices(signs, k=draw.randrange(300))) for n in range(1500)} | {7777: "long text " * 9_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(docs, TOKENIZER, size=512).collect()
    ids = {n: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [2], "<u4") for n, t in texts.items()}
    ends, documents = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        documents.setdefault(r.doc_id, []).append((r.start, r.length))
    for n, pieces in documents.items():
        pieces.sort()
        assert [start for start, _ in pieces] == list(np.cumsum([0, *(length for _, length in pieces[:-1])]))
        assert sum(length for _, length in pieces) == len(ids[n])
    assert documents.keys() == texts.keys()
    short = [n for n in ends.values() if n != 512]
    assert len(short) == len(set(short)) and all(n.bit_count() == 1 and n < 512 for n in short)
    odd = packing.pack_documents(odd_docs, TOKENIZER)
    assert odd.filter("start = 0").count() == odd_docs.count()
    assert {r.doc_tokens for r in odd.filter("doc_id in (2, 3, 6)").collect()} == {1}
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0


def by_hand(rows, marks, order):
    """The steps of one order, by going through the filters one after another."""
    smallest = {}
    for doc_id, text, _ in rows:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))

    def fails(doc_id, text):
        words = (text or "").split()
        capitals = sum("A" <= c <= "Z" for c in text or "")
        return {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 2 * len(text or ""),
            "D": any(c in "#$%&*|" for c in text or ""), "E": smallest[text or ""] < doc_id,
        }

    found = {}
    for part in {r[2] or "" for r in rows}:
        left = [(r[0], fails(r[0], r[1])) for r in rows if (r[2] or "") == part]
        every = left
        for step, f in enumerate(order, 1):
            gone, left = [r for r in left if r[1][f]], [r for r in left if not r[1][f]]
            found[part, step] = (
                len(left), len(gone), sum(r[1][f] for r in every) - len(gone), sum(r[1][f] and sum(r[1].values()) == 1 for r in every),
                sum(marks.get(r[0], (0, 0))[0] == 1 for r in gone), sum(marks.get(r[0], (0, 0))[1] == 1 for r in gone),
            )
    return found


def test_filter_steps_equal_applying_the_filters(spark):
    draw = random.Random(4)
    kinds = ["word ", "Ab ", "x$ ", "é ", "one two three four five six seven "]
    texts = [draw.choice(kinds) * draw.choice([0, 1, 150, 210]) + " ".join(map(str, range(draw.choice([0, 0, 300])))) for _ in range(60)]
    rows = [(n, draw.choice([*texts, None]), draw.choice(["a", "b", "", None])) for n in range(200)]
    marks = {n: (draw.randrange(2), draw.randrange(2)) for n in range(0, 200, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(n, *m) for n, m in marks.items()] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_steps(filter_audit.failures(docs), labels).collect()
    assert len(found) == 3 * 120 * 5
    total = {}
    for order in permutations("ABCDE"):
        want = by_hand(rows, marks, order)
        of_order = {(r.part, r.step): r for r in found if r.filter_order == "".join(order)}
        assert {k: tuple(r)[3:9] for k, r in of_order.items()} == want
        for (part, step), values in want.items():
            total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + values[1]
    assert all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in found)


def test_audit_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    judged = filter_audit.failures(odd_docs)
    assert judged.count() == odd_docs.count()
    copied = {r.doc_id for r in judged.filter("failed >= 16").collect()}
    assert copied == {3, 4}  # an empty text after a NULL one, and the second copy of a sentence
    assert filter_audit.filter_steps(judged, labels).count() == 4 * 600
    assert filter_audit.filter_steps(filter_audit.failures(no_docs), labels).count() == 0
