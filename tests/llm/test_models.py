import os
import random

import pytest

from chartprep.llm import language, line_quality, queries, token_counts
from chartprep.llm.common import held_out

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file in TOKENIZER_DIR")
def test_token_counts_equal_the_tokenizer(spark, sf, odd_docs, no_docs):
    from tokenizers import Tokenizer

    draw = random.Random(2)
    signs = ["a", "É", "“", "”", "–", "да", "\xa0", "\u2003", "\u0301", "'s", " ", "  ", "\n", "\t", " ", "\x1c", "9", "²", "漢", "🙂", "<|endoftext|>", "!", "_", "ſ", "'", "ll"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(2000)]
    texts += [r.text for r in spark.read.parquet(f"{sf}/documents.parquet").limit(100).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {k: (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for k, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, TOKENIZER).collect()} == want
    odd = {r.doc_id: r.n_tokens for r in token_counts.token_counts(odd_docs, TOKENIZER).collect()}
    assert odd[2] == odd[3] == 0 and odd[1] == odd[4] > 0
    assert token_counts.token_counts(no_docs, TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file in TOKENIZER_DIR")
def test_texts_of_any_script_are_looked_up(spark, monkeypatch):
    text = "“Quoted” words – да, это слово — и 漢字 слово слово, " * 50
    lengths = token_counts._Lengths(token_counts.load(TOKENIZER), {})
    calls = []
    monkeypatch.setattr(lengths, "encoded", lambda t, encode=lengths.encoded: calls.append(t) or encode(t))
    assert lengths.count(text) == len(lengths.tokenizer.encode(text).ids)
    assert len(calls) < 15 and max(map(len, calls)) < 12
    docs = spark.createDataFrame([(text,), (None,), ("word " * 100,)], "text string").repartition(2)
    assert {r.piece: r.n for r in token_counts.frequent_pieces(docs, 2).collect()} == {" слово": 100, " word": 99}


def test_forward_backward_equals_a_sum_over_all_labels():
    import itertools

    import numpy as np

    field = line_quality.LineField(np.zeros(1), np.array([[0.5, -1.0], [0.2, 0.9]]))
    evidence, sizes = np.random.default_rng(1).normal(size=11), np.array([4, 1, 6])
    found, _ = field.marginals(evidence, sizes)
    for first, size in ((0, 4), (4, 1), (5, 6)):
        total, good = 0.0, np.zeros(size)
        for labels in itertools.product((0, 1), repeat=size):
            weight = np.exp(evidence[first : first + size] @ labels + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(found[first : first + size], good / total)


def test_held_out_quality(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    rows = queries.document_quality(spark, sf).filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (5, 0), (None, 1), (2, None), (77, 1)], "doc_id long, quality int")
    field = line_quality.train(odd_docs, labels)
    found = line_quality.score(odd_docs, field)
    assert found.columns == [*(c for c in odd_docs.columns if c != "score"), "score"]
    assert all(0 <= r.score <= 1 for r in found.collect()) and found.count() == odd_docs.count()
    untaught = line_quality.train(no_docs, labels)
    assert {r.score for r in line_quality.score(odd_docs, untaught).collect()} == {0.5}
    assert line_quality.score(no_docs, field).count() == 0


def test_held_out_languages(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf).filter("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 200 and sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_languages_of_odd_rows(odd_docs, no_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "source as lang")
    langs, table = language.prototypes(docs.filter(~held_out()))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, langs, table).collect()}
    assert found[2] == found[3] == found[6] == "und" and found[1] in langs
    assert language.prototypes(no_docs.selectExpr("doc_id", "text", "source as lang"))[0] == []
    assert {r.lang_pred for r in language.identify(docs, [], table[:0]).collect()} == {"und"}
