"""Packing documents into training sequences of one length, with next to no padding."""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.byte_level import LETTERS, as_written, load
from chartprep.llm.common import byte_values, stored, text_parts

#: Sequences a task fills at a time.
OPEN = 32
#: Partitions whose last sequences one task merges.
MERGED = 512
CACHE_SIZE = 1_000_000

_PIECES_OF_WORD = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
_OTHER = re.compile(rf"[^!-~{LETTERS}]|İ")  # the capital I with a dot becomes two characters
_TRIAL = "It's Été,12 a--b'Re 'quoted' (x) NAÏVE's ... they'll"
_IDS = [struct.Struct(f"<{n}I") for n in range(16)]

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]
    + [("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class _Words(dict):
    """The ids of words, as little-endian 32-bit numbers; the first `CACHE_SIZE` words are kept.

    A tokenizer that drops white space encodes a word alike wherever it stands. If it also
    splits words as `_PIECES_OF_WORD` does, words of Latin letters go to its model piece by
    piece. Both are tried out first; the tokenizer encodes whatever is not covered itself.
    """

    def __init__(self, path: str):
        self.tokenizer = tokenizer = load(path)
        self.tokenize = tokenizer.model.tokenize
        added = tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(t.content) for t in added) or "(?!)")
        plain = not any(t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content) for t in added)
        self.apart = plain and self._encoded(" a  b\n\tc ") == b"".join(map(self._encoded, "abc"))
        self.by_piece = all(self._in_pieces(w) == self._encoded(w) for w in _TRIAL.split())

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _in_pieces(self, word: str) -> bytes:
        ids = [t.id for piece in _PIECES_OF_WORD.findall(word.lower()) for t in self.tokenize(as_written(piece))]
        return _IDS[len(ids)].pack(*ids) if len(ids) < len(_IDS) else np.array(ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        known = self.by_piece and not _OTHER.search(text) and not self.special.search(text)
        ids = self._in_pieces(text) if known else self._encoded(text)
        if len(word) < 100 and len(self) < CACHE_SIZE:
            self[word] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        if not self.apart:
            return self._encoded(text.decode())
        return b"".join(b"".join(map(self.__getitem__, part.split())) for part in text_parts(text))


@lru_cache(maxsize=1)
def _words(path: str) -> _Words:
    """The words of a tokenizer file, kept between the tasks of a worker."""
    return _Words(path)


class Packer:
    """Open sequences of `size` ids; a sequence is handed out when it is full.

    A piece goes where it leaves the least room. If it fits nowhere and no more sequences
    may be open, the fullest takes its first ids, is handed out, and an empty one follows.
    """

    def __init__(self, size: int, most: int = OPEN):
        self.size, self.most = size, most
        self.open: list[tuple[int, int, list]] = []  # room, number, pieces; by room
        self.made = 0

    def add(self, doc: tuple, start: int, ids: bytes) -> Iterator[list]:
        """Place the `ids` of a document from number `start` on; yields the sequences this fills."""
        at = 0
        while at < len(ids):
            left = (len(ids) - at) // 4
            fit = next((k for k, (room, *_) in enumerate(self.open) if room >= left), None)
            if left >= self.size or (fit is None and len(self.open) < self.most):
                self.made += 1
                room, number, pieces = self.size, self.made, []
            else:
                room, number, pieces = self.open.pop(fit or 0)
            take = min(room, left)
            pieces.append((doc, start + at // 4, ids[at : at + 4 * take]))
            at += 4 * take
            if take == room:
                yield pieces
            else:
                insort(self.open, (room - take, number, pieces), key=lambda s: s[:2])

    def merged(self) -> Iterator[list]:
        """Pour the open sequences together, fullest first; the last one yielded may not be full."""
        rest = Packer(self.size, 1)
        for _, _, pieces in self.open:
            for piece in pieces:
                yield from rest.add(*piece)
        self.open = []
        yield from (pieces for _, _, pieces in rest.open)


def _rows(pieces: list, sequence_id: int, keep_ids: bool = False) -> Iterator[tuple]:
    offset = 0
    for (doc_id, tokens), start, ids in pieces:
        yield doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, sequence_id, offset, ids if keep_ids else None
        offset += len(ids) // 4


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)


def _tokens(pieces: list) -> int:
    return sum(len(ids) // 4 for _, _, ids in pieces)


def _in_powers_of_two(pieces: list) -> Iterator[list]:
    """A sequence cut into ever shorter ones whose lengths are powers of two."""
    left = _tokens(pieces)
    while pieces:
        packer = Packer(1 << left.bit_length() - 1, 1)
        done = []
        for piece in pieces:
            done += packer.add(*piece)
        yield done[0]
        pieces = [p for rest in done[1:] for p in rest] + [p for _, _, rest in packer.open for p in rest]
        left = _tokens(pieces)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """The pieces of all `docs` (doc_id: long, text) in sequences of `size` ids.

    A document is its text's ids and `end_id`; a NULL text counts as empty. Each task reads
    its documents once, keeping `OPEN` sequences open (see `Packer`), and pours together
    what is open at its end. The one sequence this leaves per task is merged with those of
    `MERGED` tasks; what is left then is cut into sequences of 1, 2, 4, ... ids, lengths
    that need no padding. So all other sequences are full.

    A piece has its document's ids before it (start), its length, the CRC-32 of its
    ids (little-endian, 32 bits each), its document's number of ids, its sequence and its
    place there. Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, ready = _words(SparkFiles.get(name)), Packer(size), []
        number = TaskContext.get().partitionId() << 32  # even ids: tasks; odd ids: what was merged
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_values(batch.column(1))):
                ids = words.ids(text) + end
                for pieces in packer.add((doc_id, len(ids) // 4), 0, ids):
                    ready += _rows(pieces, 2 * number)
                    number += 1
                if len(ready) > 10_000:
                    yield _batch(ready)
                    ready = []
        for pieces in packer.merged():
            ready += _rows(pieces, 2 * number, keep_ids=_tokens(pieces) < size)
            number += 1
        if ready:
            yield _batch(ready)

    def merged(key: tuple, pieces: pa.Table) -> pa.Table:
        packer, ready, number = Packer(size, 1), [], key[0].as_py() << 32
        pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        whole = []
        for row in pieces.to_pylist():
            whole += packer.add((row["doc_id"], row["doc_tokens"]), row["start"], row["ids"])
        for _, _, rest in packer.open:
            whole += _in_powers_of_two(rest)
        for n, found in enumerate(whole):
            ready += _rows(found, 2 * (number + n) + 1)
        return pa.Table.from_batches([_batch(ready)])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(rows.mapInArrow(packed, PIECES), "packed_pieces")
    last = found.filter("ids is not null").withColumn("task", F.expr(f"sequence_id div {2 * MERGED << 32}"))
    last = last.groupBy("task").applyInArrow(merged, PIECES)
    return found.filter("ids is null").union(last).drop("ids")
