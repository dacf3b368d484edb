"""Token counts of whole texts, by looking up the lengths of their pre-tokens."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.byte_level import LETTERS, as_written, load
from chartprep.llm.common import stored

#: How a byte-level tokenizer splits text of these letters, ASCII digits and signs.
_PRE_TOKENS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
_OTHER = re.compile(rf"[^\t\n\r -~{LETTERS}]")
#: White space in every Unicode version and library; a word with that before it is split alike anywhere.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORDS = re.compile(rf"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
#: Characters that some libraries take for white space.
_UNSURE = re.compile("[\x1c-\x1f\u180e\u200b\ufeff]")

TABLE_SIZE = 50_000
#: Pieces a task reports for the table, and how many it counts at a time.
REPORTED, COUNTED = 5_000, 200_000
CACHE_SIZE = 500_000


class _Lengths(dict):
    """Tokens per pre-token: a fixed table of frequent ones, then a cache of bounded size."""

    def __init__(self, tokenizer, table: dict[str, int]):
        super().__init__(table)
        self.tokenizer, self.table = tokenizer, table
        self.tokenize = tokenizer.model.tokenize
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> int:
        if len(self) > CACHE_SIZE + len(self.table):
            self.clear()
            self.update(self.table)
        self[piece] = n = self.encoded(piece) if _OTHER.search(piece) else len(self.tokenize(as_written(piece)))
        return n

    def count(self, text: str) -> int:
        if self.special.search(text) or _UNSURE.search(text):
            return self.encoded(text)
        return sum(map(self.__getitem__, _pieces(text)))


def _pieces(text: str) -> Iterator[str]:
    """The pre-tokens of a text; a word with other characters than Latin ones stays whole, with the space before it."""
    if not _OTHER.search(text):
        yield from _PRE_TOKENS.findall(text)
        return
    for word in _SPACED_WORDS.findall(text):
        if _OTHER.search(word):
            yield word
        else:
            yield from _PRE_TOKENS.findall(word)


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    return load(path)


def frequent_pieces(docs: DataFrame, size: int = TABLE_SIZE) -> DataFrame:
    """The most frequent pre-tokens (piece, n) of all texts of `docs`, stored.

    Each task counts its own, forgetting rare ones when there are too many, and reports
    the `REPORTED` most frequent; so counts can be too low, which costs speed and no more.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(_pieces(text or ""))
                if len(seen) > COUNTED:
                    seen = Counter(dict(seen.most_common(COUNTED // 4)))
        top = [(piece, n) for piece, n in seen.most_common(REPORTED) if len(piece) < 100]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    found = docs.select("text").mapInArrow(counted, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    return stored(found.orderBy(F.desc("n"), "piece").limit(size), "frequent_pieces")


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of `docs` (doc_id: long, text); NULL counts as empty.

    `tokenizer_path` names a byte-level BPE file of the tokenizers library, which splits
    text before it encodes the pieces. The lengths of the `TABLE_SIZE` most frequent
    pieces are broadcast; each worker encodes any other piece once and keeps its length
    while its cache has room. Words with characters outside Latin are pieces of their own.
    Only texts with special strings or characters that may or may not be white space are
    encoded whole. The table and caches change the speed only, never a count.
    """
    sc = docs.sparkSession.sparkContext
    sc.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    first = _Lengths(_tokenizer(tokenizer_path), {})
    table = sc.broadcast({r.piece: first[r.piece] for r in frequent_pieces(docs).select("piece").collect()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _Lengths(_tokenizer(SparkFiles.get(name)), table.value)
        for batch in batches:
            tokens = pa.array([lengths.count(t or "") for t in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select(F.col("doc_id").cast("long"), size, "text")
    return rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
