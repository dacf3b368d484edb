"""Near-duplicate documents by SimHash, found along chains of fingerprint segments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.common import byte_values, join_counted, stored
from chartprep.llm.components import components

#: The bits of each byte value, lowest first.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, shingle: int) -> int:
    """The bits set in over half the hashes of a text's word shingles, repeats included."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    if len(hashes) < 256:
        counts = np.unpackbits(by_byte, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:
        counts = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every row; a text without words has 0."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in byte_values(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id bigint, fingerprint bigint")


def chain_masks(distance: int, chain: int) -> list[int]:
    """Bit masks, one of which two fingerprints within `distance` bits always agree on.

    The fingerprint is a ring of four 16-bit segments. If the differences sum to 3 at
    most, some segment starts a chain whose first l segments differ in at most l * 3/4
    bits, for every l: the first in none, the first two in at most 1, three in at most
    2. Counted in bytes, a chain so has an unchanged segment, then an unchanged byte among
    the next two, a second one among the next four and so on. Each mask is one way to
    place these unchanged bytes.
    """
    if not 0 <= distance <= 3 or not 1 <= chain <= 4:
        raise ValueError("distance must be 0 to 3 bits and chain 1 to 4 segments")
    more = chain - 1
    ways = [c for c in combinations(range(2 * more), more) if all(b < 2 * (k + 1) for k, b in enumerate(c))]
    masks = {
        sum(0xFF << 8 * ((2 * first + b) % 8) for b in (0, 1, *(2 + x for x in way)))
        for first in range(4)
        for way in ways
    }
    return sorted(masks)


def _spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever values are connected at `distance` bits, one per value at most."""
    links, left = [], values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            value = queue.pop()
            # unsigned, because of a negative number the bits of its absolute value are counted
            near = np.bitwise_count((left ^ value).view(np.uint64)) <= distance
            if near.any():
                queue += list(left[near])
                links += [(int(value), int(x)) for x in left[near]]
                left = left[~near]
    return links


def near_links(distinct: DataFrame, distance: int, chain: int = 3) -> DataFrame:
    """Links (a, b) among distinct fingerprints that connect all pairs within `distance` bits.

    Fingerprints meet where they agree on a chain mask. What agrees on one is compared in
    full, but yields a link for each fingerprint, not for each pair.
    """
    masks = chain_masks(distance, chain)
    meets = F.explode(F.array(*[F.struct(F.lit(n).alias("way"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("agreed")) for n, m in enumerate(masks)]))
    keyed = distinct.select("fingerprint", meets.alias("key")).select("key.way", "key.agreed", "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for batch in _and_end(batches):
            if batch is not None:
                new = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1)
                rest = np.concatenate([rest, new])
            ends = np.flatnonzero((rest[1:, :2] != rest[:-1, :2]).any(axis=1)) + 1
            if batch is None:
                ends = np.append(ends, len(rest))
            starts, found = np.concatenate([[0], ends[:-1]]).astype(int), []
            for k in np.flatnonzero(ends - starts > 1) if len(ends) else ():
                found += _spanning_links(rest[starts[k] : ends[k], 2], distance)
            rest = rest[ends[-1] :] if len(ends) else rest
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    dealt = keyed.repartition("way", "agreed").sortWithinPartitions("way", "agreed")
    return dealt.mapInArrow(links, "a bigint, b bigint")


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, chain: int = 3) -> DataFrame:
    """One row per row of `docs` (doc_id: long, text) with its group of near-duplicates.

    Fingerprints link at `distance` or fewer differing bits (up to 3), groups are what
    links connect. Returns doc_id, fingerprint (a long) and component_id, the smallest
    doc_id of the group; it is NULL only where no row of the group has an id. A longer
    `chain` compares fewer fingerprints in more places, which suits larger corpora; the
    result is the same. Equal fingerprints are linked once, whatever their number.
    """
    prints = stored(fingerprints(docs, shingle), "simhashes")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    distinct = stored(distinct, "distinct_simhashes")
    roots = components(near_links(distinct, distance, chain)).withColumnRenamed("node", "fingerprint")
    grouped = join_counted(distinct, roots, "fingerprint").filter("rows > 1 or root is not null")
    grouped = stored(grouped.withColumn("root", F.coalesce("root", "fingerprint")), "near_fingerprints")
    firsts = stored(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "near_groups")
    ids = join_counted(grouped, firsts, "root").select("fingerprint", "component_id", F.lit(True).alias("grouped"))
    rows = join_counted(prints, stored(ids, "near_ids"), "fingerprint")
    own = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "fingerprint", own.alias("component_id"))
