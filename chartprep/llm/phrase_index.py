"""A positional inverted index of the corpus, and benchmark texts looked up in it.

Documents are indexed where they are read: each row of the index covers a block of whole
documents and lists, for every word of the block, its positions. No posting is shuffled,
so a frequent word never meets in one task. Benchmark texts are looked up in every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.common import byte_values, stored

#: Words are runs of digits, letters and bytes beyond ASCII; only A-Z changes case.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256)
)
BLOCK_WORDS = 1 << 18
QUERY_BYTES = 16 << 20
#: A row of the index has over a megabyte. Left to itself, Parquet puts a hundred rows or more
#: in a page, and compresses and reads it whole in memory outside the executors' heap.
INDEX_PAGES = {"parquet.page.size.row.check.min": "1", "parquet.block.row.count.limit": "8"}

INDEX_SCHEMA = (
    "block string, doc_ids array<bigint>, doc_starts binary, terms binary, term_starts binary, positions binary"
)
MATCH_SCHEMA = (
    "block string, row int, doc_id bigint, n_words bigint,"
    " spans array<struct<start:bigint,stop:bigint>>, items array<bigint>"
)


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class _Numbers(dict):
    """Numbers words in the order they first come up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_numbers(text: bytes, numbers: _Numbers) -> Iterator[np.ndarray]:
    """The words of a text as numbers, a megabyte of text at a time."""
    text, start = text.translate(_WORD_BYTES), 0
    while start < len(text):
        stop = text.find(b" ", start + (1 << 20)) if len(text) - start > 1 << 20 else -1
        stop = len(text) if stop < 0 else stop
        part = text[start:stop].split()
        yield np.fromiter(map(numbers.__getitem__, part), np.int32, len(part))
        start = stop


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    ids, starts, parts, numbers, made = [], [0], [], _Numbers(), 0

    def block() -> pa.RecordBatch:
        found = np.concatenate([np.empty(0, np.int32), *parts])
        positions = np.argsort(found, kind="stable").astype(np.int32)
        term_starts = np.concatenate([[0], np.cumsum(np.bincount(found, minlength=len(numbers)))])
        row = {
            "block": f"{TaskContext.get().partitionId()}-{made}",
            "doc_ids": ids,
            "doc_starts": np.array(starts, np.int64).tobytes(),
            "terms": b" ".join(numbers),
            "term_starts": term_starts.astype(np.int64).tobytes(),
            "positions": positions.tobytes(),
        }
        types = [pa.string(), pa.list_(pa.int64()), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), byte_values(batch.column(1))):
            new = list(_word_numbers(text, numbers))
            parts += new
            ids.append(doc_id)
            starts.append(starts[-1] + sum(map(len, new)))
            if starts[-1] >= BLOCK_WORDS or len(ids) >= BLOCK_WORDS:
                yield block()
                ids, starts, parts, numbers, made = [], [0], [], _Numbers(), made + 1
    if ids:
        yield block()


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of all rows of `docs` (doc_id: long, text); a NULL text has no words."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(rows.mapInArrow(_index_rows, INDEX_SCHEMA), "phrase_index", INDEX_PAGES)


class _Block:
    """One row of the index, opened for look-ups."""

    def __init__(self, row: dict):
        self.name, self.doc_ids = row["block"], row["doc_ids"]
        self.doc_starts = np.frombuffer(row["doc_starts"], np.int64)
        self.term_starts = np.frombuffer(row["term_starts"], np.int64)
        self.positions = np.frombuffer(row["positions"], np.int32)
        self.terms = {term: n for n, term in enumerate(row["terms"].split())}
        self.sizes = np.diff(self.term_starts)

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.term_starts[term] : self.term_starts[term + 1]]

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Where the terms follow one another, intersecting lists from the rarest term on."""
        at = None
        for k in np.argsort(self.sizes[terms], kind="stable"):
            here = self.postings(terms[k]) - k
            if at is None:
                at = here
            else:
                near = np.minimum(np.searchsorted(here, at), len(here) - 1)
                at = at[here[near] == at]
            if not len(at):
                return at
        doc = np.searchsorted(self.doc_starts, at, "right") - 1
        return at[(at >= 0) & (at + len(terms) <= self.doc_starts[np.minimum(doc + 1, len(self.doc_ids))])]

    def close_by(self, terms: np.ndarray, within: int) -> list[tuple[int, int]]:
        """(start, stop) of the shortest stretches, of at most `within` words, that hold all terms."""
        lists = sorted((self.postings(t) for t in np.unique(terms)), key=len)
        rare = lists[0]
        near = lambda at: np.searchsorted(rare, at + within) > np.searchsorted(rare, at - within, "right")
        lists = [here[near(here)] for here in lists]
        if not all(map(len, lists)):
            return []
        ends = start = np.unique(np.concatenate(lists))
        for here in lists:  # the latest place of each term up to the end
            k = np.searchsorted(here, ends, "right") - 1
            start = np.minimum(start, np.where(k < 0, -1, here[k]))
        doc = lambda at: np.searchsorted(self.doc_starts, at, "right")
        good = (start >= 0) & (ends - start < within) & (doc(start) == doc(ends))
        start, ends = start[good], ends[good]
        first = np.diff(start, prepend=-1) > 0
        return list(zip(start[first].tolist(), (ends[first] + 1).tolist()))


class _Phrases:
    """Distinct phrases of some query texts, with the texts each belongs to."""

    def __init__(self, items: list[tuple[int | None, bytes]], n: int | None):
        self.terms, owners = _Numbers(), {}
        for item_id, text in items:
            found = [self.terms[w] for w in words(text)]
            size = min(n or len(found), len(found))
            for k in range(len(found) - size + 1 if found else 0):
                owners.setdefault(tuple(found[k : k + size]), set()).add(item_id)
        self.phrases = [np.array(p, np.int32) for p in owners]
        self.owners = [sorted(x for x in ids if x is not None) for ids in owners.values()]
        self.words = np.concatenate([np.empty(0, np.int32), *self.phrases])
        self.starts = np.cumsum([0, *map(len, self.phrases)])

    def known(self, block: _Block) -> Iterator[tuple[np.ndarray, list[int]]]:
        """The phrases all of whose words the block has, in the block's numbers."""
        number = np.array([block.terms.get(t, -1) for t in self.terms], np.int32)
        if not len(number):
            return
        here = number[self.words]
        for k in np.flatnonzero(np.minimum.reduceat(here, self.starts[:-1]) >= 0):
            yield here[self.starts[k] : self.starts[k + 1]], self.owners[k]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _look_up(index: DataFrame, items: DataFrame, n: int | None, within: int | None) -> DataFrame:
    sc = index.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).dropna(subset=["text"])
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = total // QUERY_BYTES + 1
    schema = pa.schema(
        [("block", pa.string()), ("row", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64())]
        + [("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("items", pa.list_(pa.int64()))]
    )

    def one_group(group: int) -> DataFrame:
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        sent = sc.broadcast(_Phrases([(r.item_id, bytes(r.text)) for r in chosen], n))

        def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                    block, spans, owners = _Block(row), {}, {}
                    for terms, ids in sent.value.known(block):
                        if within is None:
                            found = [(s, s + len(terms)) for s in block.phrase(terms).tolist()]
                        else:
                            found = block.close_by(terms, within)
                        for start, stop in found:
                            doc = int(np.searchsorted(block.doc_starts, start, "right")) - 1
                            first = int(block.doc_starts[doc])
                            spans.setdefault(doc, set()).add((start - first, stop - first))
                            owners.setdefault(doc, set()).update(ids)
                    rows = range(len(block.doc_ids))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([block.name] * len(rows), pa.string()),
                            pa.array(rows, pa.int32()),
                            pa.array(block.doc_ids, pa.int64()),
                            pa.array(np.diff(block.doc_starts)),
                            pa.array([[{"start": a, "stop": b} for a, b in _merged(spans.get(k, ()))] for k in rows], schema.field("spans").type),
                            pa.array([sorted(owners.get(k, ())) for k in rows], schema.field("items").type),
                        ],
                        schema=schema,
                    )

        return index.mapInArrow(matches, MATCH_SCHEMA)

    found = one_group(0)
    if groups == 1:
        return found.drop("block", "row")
    for group in range(1, groups):
        found = found.union(one_group(group))
    flat = found.groupBy("block", "row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    joined = F.expr(
        """aggregate(spans, cast(array() as array<struct<start:bigint,stop:bigint>>), (done, s) ->
             if(size(done) > 0 and s.start <= element_at(done, -1).stop,
                concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
                       greatest(s.stop, element_at(done, -1).stop) as stop))),
                concat(done, array(s))))"""
    )
    return flat.select("doc_id", "n_words", joined.alias("spans"), "items")


def phrase_matches(index: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """For every indexed document, where it repeats `n` words in a row of an item.

    `items` has item_id and text; an item of fewer than `n` words counts as one phrase.
    Returns doc_id, n_words, spans (start and stop of the repeated stretches, in words,
    merged) and items (sorted ids). Documents without a match have empty lists. Items
    without words match nothing; one without an id marks spans but is not listed. The
    items are looked up in groups of about 16 MB of text, one pass over the index each.
    """
    return _look_up(index, items, n, None)


def proximity_matches(index: DataFrame, items: DataFrame, within: int) -> DataFrame:
    """For every indexed document, where all words of an item stand within `within` words, in any order.

    Returns the columns of `phrase_matches`; each span is a shortest stretch, merged where they overlap.
    """
    return _look_up(index, items, None, within)
