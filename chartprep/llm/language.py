"""Language identification with hypervectors of letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.common import join_counted, stored

#: Length of a hypervector; texts a language is learnt from, about.
DIMENSIONS = 1024
TRAIN_DOCS = 500
_SPLIT = 1 << 20


@cache
def _letters() -> np.ndarray:
    """A number from 1 to 255 for every letter of Unicode, 0 for anything else."""
    codes = np.arange(0x110000)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)
    return np.where(letter, codes % 255 + 1, 0).astype(np.uint8)


@cache
def _vectors(seed: int = 42) -> tuple[np.ndarray, ...]:
    """Random vectors of +1 and -1 for the letters, and the same turned by one place and by two."""
    base = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (256, DIMENSIONS))
    return tuple(np.ascontiguousarray(np.roll(base, turn, axis=1)) for turn in range(3))


def hypervector(text: str) -> np.ndarray | None:
    """The sum of a text's trigram vectors at length 1; None without a letter.

    A trigram's vector is the product of its letters' vectors, turned by their places.
    Runs of other characters count as one blank.
    """
    total = np.zeros(DIMENSIONS, np.float32)
    some = False
    for start in range(0, len(text), _SPLIT):
        part = text[max(start - 2, 0) : start + _SPLIT].lower()
        letters = _letters()[np.frombuffer(part.encode("utf-32-le"), np.uint32)]
        some = some or bool(letters.any())
        letters = np.concatenate([[0], letters, [0]])
        letters = letters[np.r_[True, (letters[1:] > 0) | (letters[:-1] > 0)]].astype(np.int32)
        found, counts = np.unique(letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:], return_counts=True)
        last, middle, first = _vectors()
        for k in range(0, len(found), 1 << 14):
            some_found = found[k : k + (1 << 14)]
            bound = first[some_found >> 16] * middle[some_found >> 8 & 255] * last[some_found & 255]
            total += counts[k : k + (1 << 14)].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9) if some else None


def prototypes(docs: DataFrame, limit: int = TRAIN_DOCS) -> tuple[list[str], np.ndarray]:
    """The languages of `docs` (doc_id, text, lang) and a vector of length 1 for each.

    Each language is the sum of about `limit` of its texts, or all if it has fewer, chosen by
    a hash of their ids.
    Rows with a NULL lang or text teach nothing.
    """
    known = docs.filter("lang is not null and text is not null")
    counts = stored(known.groupBy("lang").agg(F.count("*").alias("n")), "language_counts")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(1 << 40)
    texts = join_counted(known, counts, "lang", "inner").filter(place < F.lit(limit) / F.col("n")).select("lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (vector := hypervector(text)) is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([vector.tobytes()])], ["lang", "vector"])

    sums: dict[str, np.ndarray] = {}
    for row in texts.mapInArrow(vectors, "lang string, vector binary").toLocalIterator():
        sums[row.lang] = sums.get(row.lang, 0) + np.frombuffer(row.vector, np.float32)
    langs = sorted(sums)
    table = np.array([sums[lang] / max(float(np.linalg.norm(sums[lang])), 1e-9) for lang in langs], np.float32)
    return langs, table.reshape(-1, DIMENSIONS)


def identify(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score, the cosine with the nearest language's vector, for every row of `docs`.

    Texts without a letter, NULL ones too, are `und` with score 0; so are all if no
    language is known.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                vector = hypervector(text or "") if langs else None
                near = table @ vector if vector is not None else np.zeros(1)
                names.append(langs[int(near.argmax())] if vector is not None else "und")
                scores.append(min(max(float(near.max()), 0.0), 1.0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predicted, "doc_id bigint, lang_pred string, score double")
