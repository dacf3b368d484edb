"""Stretches of text that repeat the same words over and over."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.llm.common import byte_values, pack, text_parts, unpack

#: A run has at least this many words and repeats its period at least this often.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Words of the shortest phrase looked up; every diagonal of a run matches a whole aligned one.
PHRASE = 8
#: Words looked at together, unless one text has more.
WORDS = 500_000

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _equal(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two arrays share before they first differ."""
    done, step, size = 0, 64, min(len(left), len(right))
    left, right = left[:size], right[:size]
    while done < size:
        same = left[done : done + step] == right[done : done + step]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), step * 2
    return size


def _earlier_phrases(phrases: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(at, lag) for each `size`-th word whose phrase of `size` words also stands `lag` words earlier.

    Lags run from `size` to twice that, for the shortest phrase from 1.
    """
    count = len(phrases) - 1 - size
    rows = max(0, count // size)
    heads = phrases[2 * size :: size][:rows]
    row, column = np.nonzero(phrases[1 : 1 + rows * size].reshape(rows, size) == heads[:, None])
    at = [(row + 2) * size]
    lag = [2 * size - 1 - column]
    for short in range(1, size) if size == PHRASE else ():
        heads, before = phrases[size::size], phrases[size - short :: size]
        found = np.flatnonzero(heads == before[: len(heads)])
        at.append((found + 1) * size)
        lag.append(np.full(len(found), short))
    at, lag = np.concatenate(at), np.concatenate(lag)
    order = np.lexsort((at, lag))
    return at[order], lag[order]


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in `words`, numbers that stand for words, by start and period.

    Follows the diagonals of the table that compares each word with those before it: while
    words equal the ones `lag` earlier, the match length of that lag grows, and where it
    ends, a long enough one is a run. The table is sparse: a diagonal is looked at only from
    where a phrase as long as about half its lag occurred that far before, which every run
    contains, and not at all inside a run whose period divides the lag. So the work grows with the
    words times the logarithm of the `longest` text among them, however frequent a word is.
    """
    longest, size = longest or len(words), 1
    phrases = _mixed(words.astype(np.uint64))
    reach = np.zeros(len(words), np.int64)  # where the run around a word ends
    found = {}
    while size < PHRASE or size * LEAST_REPEATS <= longest:
        if size >= PHRASE:
            new, followed = {}, {}
            at, lag = _earlier_phrases(phrases, size)
            apart = reach[at - lag] < at + size
            for at, lag in zip(at[apart].tolist(), lag[apart].tolist()):
                if at < followed.get(lag, 0):
                    continue
                ahead = _equal(words[at:], words[at - lag :])
                behind = _equal(words[:at][::-1], words[: at - lag][::-1])
                followed[lag] = at + ahead + 1
                start, length = at - behind - lag, behind + ahead + lag
                if length >= max(LEAST_WORDS, LEAST_REPEATS * lag):
                    new.setdefault((start, length), lag)
            for start, length in new:
                reach[start : start + length] = np.maximum(reach[start : start + length], start + length)
            found = new | found
        phrases = _mixed(phrases[:-size] + (phrases[size:] >> np.uint64(7)) * np.uint64(5)) if len(phrases) > size else phrases[:0]
        size *= 2
    return sorted((start, length, lag) for (start, length), lag in found.items())


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text joined by spaces, each run only once through its period."""
    drop, first, kept = [(s + p, s + n) for s, n, p in runs], 0, []
    for part in text_parts(text):
        words = part.split()
        if drop:
            stay = np.ones(len(words), bool)
            for start, stop in drop:
                stay[max(0, start - first) : max(0, stop - first)] = False
            first += len(words)
            words = [words[k] for k in np.flatnonzero(stay)]
        if words:
            kept.append(b" ".join(words))
    return b" ".join(kept)


def _runs_of(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text; texts are looked at together, with a word of its own after each."""
    codes = defaultdict()
    codes.default_factory = codes.__len__
    arrays, starts, size = [], [], 0
    for n, text in enumerate(texts):
        starts.append(size)
        for part in text_parts(text):
            words = part.split()
            arrays.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
            size += len(words)
        arrays.append(np.array([-1 - n]))
        size += 1
    found = [[] for _ in texts]
    for start, length, period in find_runs(np.concatenate(arrays), int(np.diff([*starts, size]).max())):
        of = int(np.searchsorted(starts, start, "right")) - 1
        found[of].append((start - starts[of], length, period))
    return found


def periodic_runs(docs: DataFrame) -> DataFrame:
    """`docs` (text and any others) with `runs` and `collapsed`, in place of columns so named.

    Words stand between ASCII white space and are numbered from 0. A run is a stretch in
    which every word equals the one `period` words before, for no smaller period; it cannot
    be made longer on either side, has at least `LEAST_WORDS` words and goes at least
    `LEAST_REPEATS` times through its period. `runs` lists them by start, then period;
    `collapsed` is the text without the words after a run's first period, its words joined
    by one space. A NULL or blank text has no runs and collapses to an empty one. Rows are
    treated one by one, so repeated rows have equal results.
    """
    packed = pack(docs, "text")
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, size = [], 0, 0
            for n, text in enumerate(byte_values(batch.column(0)), 1):
                texts.append(text)
                size += len(text)
                if size >= 6 * WORDS or n == batch.num_rows:
                    runs = _runs_of(texts)
                    collapsed = pa.array(map(_collapsed, texts, runs), pa.binary()).cast(pa.string())
                    rows = pa.array([[dict(zip(("start", "length", "period"), r)) for r in of] for of in runs], run_type)
                    own = batch.slice(first, len(texts)).columns
                    yield pa.RecordBatch.from_arrays([*own, rows, collapsed], ["text", "carried", "runs", "collapsed"])
                    texts, first, size = [], n, 0

    schema = packed.withColumn("runs", F.lit(None).cast(RUNS)).withColumn("collapsed", F.lit("")).schema
    return packed.mapInArrow(found, schema).select(*unpack(docs.columns, "text", added=("runs", "collapsed")))


def most_repeated(runs: str = "runs") -> Column:
    """Of a text's runs, the one that goes most often through its period; the first of equals."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
