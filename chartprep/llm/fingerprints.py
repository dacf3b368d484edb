"""Exact deduplication by polynomial fingerprints that combine across parts of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.common import byte_values, join_counted, stored

#: Two primes just below 2^31 and a base for each; a fingerprint has a value for each pair.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525013)
PART_BYTES = 1 << 20
_CHUNK = 1 << 16


def _powers(base: int, prime: int) -> np.ndarray:
    """base^(n-1) .. base^0, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < _CHUNK:
        out = np.concatenate([out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime), out])
    return out


_POWERS = [_powers(b, p) for b, p in zip(BASES, PRIMES)]


def combine(left: int, right: int, right_bytes: int, k: int) -> int:
    """The value of two joined byte strings from their own values: shift by length, then add."""
    return (left * pow(BASES[k], right_bytes, PRIMES[k]) + right) % PRIMES[k]


def polynomial(data: bytes, k: int) -> int:
    """The k-th value of a byte string, combined from chunks."""
    value, codes = 0, np.frombuffer(data, np.uint8).astype(np.uint64)
    for start in range(0, len(codes), _CHUNK):
        chunk = codes[start : start + _CHUNK]
        value = combine(value, int(chunk @ _POWERS[k][_CHUNK - len(chunk) :] % np.uint64(PRIMES[k])), len(chunk), k)
    return value


def _part_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each part by its share of the text's fingerprint: its value shifted by what follows."""
    for batch in batches:
        after = batch.column("after").to_pylist()
        parts = list(byte_values(batch.column("part")))
        shares = [
            pa.array([combine(polynomial(part, k), 0, n, k) for part, n in zip(parts, after)], pa.int64())
            for k in range(len(PRIMES))
        ]
        kept = [batch.column(name) for name in ("doc_id", "text_sha256", "n_bytes", "part_no")]
        yield pa.RecordBatch.from_arrays([*kept, *shares], ["doc_id", "text_sha256", "n_bytes", "part_no", "f0", "f1"])


def _parts(texts: DataFrame, part_bytes: int) -> DataFrame:
    """`data` in pieces of `part_bytes`, so that no step holds a huge text more than once."""
    last = F.expr(f"cast(greatest(n_bytes - 1, 0) div {part_bytes} as int)")
    return (
        texts.withColumn("part_no", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("part", F.expr(f"substring(data, part_no * {part_bytes} + 1, {part_bytes})"))
        .withColumn("after", F.greatest(F.col("n_bytes") - (F.col("part_no") + 1) * F.lit(part_bytes).cast("long"), F.lit(0)))
        .drop("data")
    )


def _texts(docs: DataFrame) -> DataFrame:
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", data.alias("data"), F.length(data).cast("long").alias("n_bytes"))


def fingerprints(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """doc_id, text_sha256, n_bytes, f0 and f1 for every row of `docs`.

    The parts of a text are hashed apart, in any order, and their shares summed. A row
    that repeats another in id and text appears as often as it does in `docs`.
    """
    parts = _parts(_texts(docs).withColumn("text_sha256", F.sha2("data", 256)), part_bytes)
    shares = parts.select("doc_id", "text_sha256", "n_bytes", "part_no", "after", "part").mapInArrow(
        _part_values, "doc_id bigint, text_sha256 string, n_bytes bigint, part_no int, f0 bigint, f1 bigint"
    )
    rows = F.sum((F.col("part_no") == 0).cast("long"))  # repeated rows add up too, each alike
    value = lambda k: F.expr(f"(total{k} div copies) % {PRIMES[k]}L").alias(f"f{k}")
    return (
        shares.groupBy("doc_id", "text_sha256", "n_bytes")
        .agg(rows.alias("copies"), F.sum("f0").alias("total0"), F.sum("f1").alias("total1"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc_id", "text_sha256", "n_bytes", value(0), value(1))
    )


def _differing(docs: DataFrame, found: DataFrame, shared: DataFrame, part_bytes: int) -> DataFrame:
    """Fingerprints whose texts are not all equal: some part has a smallest and a largest value that differ."""
    key = ["n_bytes", "f0", "f1"]
    suspects = join_counted(found, shared.select(key), key, "inner").select("doc_id", "text_sha256", "f0", "f1")
    texts = _texts(docs).withColumn("text_sha256", F.sha2("data", 256))
    suspects = stored(suspects.distinct(), "suspects")
    texts = join_counted(texts.filter("doc_id is not null"), suspects, ["doc_id", "text_sha256"], "inner")
    parts = _parts(texts, part_bytes).groupBy(*key, "part_no").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    return parts.filter("low <> high").select(key).distinct()


def exact_duplicates(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per row of `docs` (doc_id: long, text): which equal text stays.

    Of equal texts the row with the largest doc_id stays. NULL texts count as empty; rows
    that share a doc_id and a text are one document and stay or go together; a NULL
    doc_id stays only where no equal text has an id. Returns doc_id, keep_id, group_size
    (rows), kept and text_sha256. Texts of equal fingerprints are compared part by part;
    should any differ, their group is told apart by SHA-256.
    """
    key = ["n_bytes", "f0", "f1"]
    found = stored(fingerprints(docs, part_bytes), "fingerprints")
    shared = stored(found.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1"), "shared_fingerprints")
    unequal = stored(_differing(docs, found, shared, part_bytes), "unequal_texts")
    rows = join_counted(found, unequal.withColumn("unequal", F.lit(True)), key)
    rows = rows.withColumn("apart", F.when(F.col("unequal"), F.col("text_sha256")).otherwise(""))
    key = [*key, "apart"]
    groups = rows.groupBy(key).agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    rows = join_counted(rows, stored(groups.filter("group_size > 1"), "text_groups"), key)
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
