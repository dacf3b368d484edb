"""What each of several filters removes, alone and in every order of applying them."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.common import byte_values, join_counted, stored, text_parts

#: The filters, by letter, and whom they remove.
FILTERS = {
    "A": "texts of fewer than 200 words",
    "B": "texts with under 50 distinct words in 100",
    "C": "texts with over 2 capital letters A-Z in 100 characters",
    "D": "texts with any of # $ % & * |",
    "E": "texts that a document with a smaller id has too",
}
_UPPER = string.ascii_uppercase.encode()
_WITHIN_CHARACTER = bytes(range(0x80, 0xC0))

STEPS = """part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint,
    unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"""


def _fails(text: bytes) -> int:
    """The filters A to D that remove a text, as bits from the lowest on."""
    words, distinct = 0, set()
    for part in text_parts(text):
        found = part.split()
        words += len(found)
        distinct.update(found)
    count = lambda these: len(text) - len(text.translate(None, these))
    few, repetitive = words < 200, 100 * len(distinct) < 50 * words
    loud = 100 * count(_UPPER) > 2 * (len(text) - count(_WITHIN_CHARACTER))
    return few | repetitive << 1 | loud << 2 | (count(b"#$%&*|") > 0) << 3


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source) and `failed`, the bits of the `FILTERS` that remove each row of `docs`.

    Needs doc_id, text and source. NULL texts count as empty ones, a NULL source as an
    empty name. Rows that share a text and the smallest doc_id are no copies of each
    other, nor is a row without doc_id. Texts are told apart by SHA-256.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(byte_values(batch.column(2)))
            failed = pa.array(map(_fails, texts), pa.int32())
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], failed, digests], ["doc_id", "part", "failed", "digest"])

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    rows = docs.select(F.col("doc_id").cast("long"), part, "text")
    rows = stored(rows.mapInArrow(judged, "doc_id bigint, part string, failed int, digest binary"), "judged_texts")
    copies = rows.groupBy("digest").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).filter("n > 1")
    found = join_counted(rows, stored(copies.select("digest", "first"), "copied_texts"), "digest")
    copied = F.when(F.col("doc_id") > F.col("first"), 16).otherwise(0)
    return found.select("doc_id", "part", (F.col("failed") + copied).alias("failed"))


def potentials(removed: list[int], filters: int) -> list[int]:
    """The potential of the removal game of each coalition of filters, times the factorial of its size.

    `removed` says for each coalition, a number whose bits are its filters, how many
    documents it removes. A coalition's potential is the mean over its filters of the
    potentials without each, plus what it removes by its number of filters; the factors
    keep these whole numbers.
    """
    found = [0] * len(removed)
    for coalition in range(1, len(removed)):
        without = sum(found[coalition & ~(1 << f)] for f in range(filters) if coalition >> f & 1)
        found[coalition] = factorial(coalition.bit_count() - 1) * removed[coalition] + without
    return found


def _steps(cells: pd.DataFrame, filters: str) -> Iterator[tuple]:
    """The rows of one part; `cells` counts its documents by the filters they fail."""
    size, every = len(filters), (1 << len(filters)) - 1
    rows = list(zip(cells["failed"], cells["documents"], cells["good"], cells["toxic"]))
    documents = sum(int(r[1]) for r in rows)
    removes = lambda measure: [sum(int(r[measure]) for r in rows if r[0] & c) for c in range(every + 1)]
    removed, good, toxic = removes(1), removes(2), removes(3)
    potential = potentials(removed, size)
    for order in permutations(range(size)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            own = removed[after] - removed[before]
            yield (
                cells["part"].iloc[0], "".join(filters[k] for k in order), step, documents - removed[after], own,
                removed[1 << f] - own, removed[every] - removed[every & ~(1 << f)],
                good[after] - good[before], toxic[after] - toxic[before],
                potential[every] - size * potential[every & ~(1 << f)],
            )
            before = after


def filter_steps(judged: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """A row for each part, order of the filters and step in it, from the bits in `judged` (see `failures`).

    Counts the part's documents after the step (kept), those it removes, those it would
    remove had earlier steps not done so (redundant), those that no other filter removes
    (unique_fails), and the good and toxic ones lost, by `labels` (doc_id, quality,
    toxic). shapley is what the filter removes in this place summed over all orders: its
    Shapley value in the game where a coalition of filters earns the documents it removes,
    times the number of orders. Only counts by part and failed filters leave the tasks.
    Documents without labels count as neither good nor toxic; of repeated labels any counts.
    """
    is_one = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int"))
    marks = labels.filter("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id")
    marks = stored(marks.agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic")), "label_marks")
    rows = join_counted(judged, marks, "doc_id")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    cells = rows.groupBy("part", "failed").agg(F.count("*").alias("documents"), *sums)
    names = [field.split()[0] for field in STEPS.split(",")]
    of_part = lambda own: pd.DataFrame(_steps(own, filters), columns=names)
    return cells.groupBy("part").applyInPandas(of_part, STEPS)
