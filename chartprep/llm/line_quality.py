"""Document quality from its lines, labelled good or bad by a linear-chain random field."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.common import byte_values, pack, unpack

#: Labelled documents the model is fitted on, at most.
TRAIN_DOCS = 3_000
#: Lines of each of them that the model is fitted on, at most.
TRAIN_LINES = 200
PASSES = 150
#: Lines looked at together, which bounds the memory of a very long text.
LINES = 50_000

_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SIGNS = bytes(set(string.punctuation.encode()) - set(b".,'-"))
_HIGH = bytes(range(128, 256))


def _line(line: bytes) -> tuple[float, ...]:
    """What a line looks like, whatever its language."""
    n, words = len(line) + 1, line.split()
    share = lambda these: (n - 1 - len(line.translate(None, these))) / n
    upper = share(_UPPER)
    if line[:1] != line[:1].lower():
        upper -= 1 / n  # a sentence may start with a capital
    repeats = sum(map(bytes.__eq__, words, words[1:])) / (len(words) + 1)
    return (
        np.log(n) / 5,
        upper**0.5 if upper > 0 else 0.0,
        share(_DIGITS) ** 0.5,
        share(_SIGNS) ** 0.5,
        share(_HIGH) ** 0.5,
        share(b" ") ** 0.5,
        share(b".,") ** 0.5,
        repeats**0.5,
        len(set(words)) / (len(words) + 1),
        n / (len(words) + 1) / 10 if words else 0.0,
        float(line[-1:] in (b".", b"!", b"?", b":")),
    )


def _own(lines: list[bytes]) -> np.ndarray:
    return np.array([_line(x) for x in lines], np.float32)


def _around(own: np.ndarray) -> np.ndarray:
    """A row for each line: its own features, those of the lines around it, and whether there are any."""
    zero = np.zeros((1, own.shape[1]), np.float32)
    edges = np.zeros((len(own), 3), np.float32)
    edges[:, 0], edges[0, 1], edges[-1, 2] = 1, 1, 1
    return np.concatenate([own, np.concatenate([zero, own[:-1]]), np.concatenate([own[1:], zero]), edges], axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LineField:
    """Weights of the features for a good line, and of each pair of neighbouring labels."""

    weights: np.ndarray
    pairs: np.ndarray
    documents: int = 0  # fitted on

    def evidence(self, lines: list[bytes]) -> np.ndarray:
        """How much each line looks good by itself and its neighbours, in log-odds."""
        found = []
        for start in range(0, len(lines), LINES):
            before = min(start, 1)
            rows = _around(_own(lines[start - before : start + LINES + 1])) @ self.weights
            found.append(rows[before : before + LINES])
        return np.concatenate(found)

    def marginals(self, evidence: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance to be good, by forward-backward over many documents at once.

        `evidence` holds the documents' lines one after another, `sizes` their numbers.
        Also returns the expected number of each pair of neighbouring labels.
        """
        good = _logistic(evidence)
        fit = np.stack([1 - good, good], axis=1)
        ahead, back, pair = fit.copy(), np.ones_like(fit), np.exp(self.pairs)
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")  # documents with over t lines
        ahead[first] /= ahead[first].sum(axis=1, keepdims=True)
        for t in range(1, len(active)):
            at = first[: active[t]] + t
            step = (ahead[at - 1] @ pair) * fit[at]
            ahead[at] = step / step.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            later = fit[at] * back[at]
            both = ahead[at - 1][:, :, None] * pair * later[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            step = later @ pair.T
            back[at - 1] = step / step.sum(axis=1, keepdims=True)
        chance = ahead * back
        return chance[:, 1] / chance.sum(axis=1), expected


def fit_field(docs: list[np.ndarray], good: np.ndarray, passes: int = PASSES) -> LineField:
    """A field fitted by gradient ascent to documents' line features; lines carry their document's label.

    Without documents every line is as likely good as bad.
    """
    width = _around(_own([b""])).shape[1]
    field = LineField(np.zeros(width), np.zeros((2, 2)))
    if not docs:
        return field
    sizes = np.array([len(d) for d in docs])
    rows = np.concatenate([_around(d) for d in docs]).astype(np.float64)
    scale = 1 / np.maximum(rows.std(axis=0), 0.05)
    rows, y = rows * scale, np.repeat(good, sizes)
    observed = np.diag([(sizes - 1)[good == 0].sum(), (sizes - 1)[good == 1].sum()])
    mean, square = 0.0, 0.0
    for step in range(1, passes + 1):
        chance, expected = field.marginals(rows @ field.weights, sizes)
        change = np.concatenate([(y - chance) @ rows, (observed - expected).ravel()]) / len(rows)
        change -= 1e-3 * np.concatenate([field.weights, field.pairs.ravel()])
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        field.weights = field.weights + move[:-4]
        field.pairs = field.pairs + move[-4:].reshape(2, 2)
    return LineField(field.weights * scale, field.pairs, len(docs))


def _middle(lines: list[bytes]) -> list[bytes]:
    first = max(0, (len(lines) - TRAIN_LINES) // 2)
    return lines[first : first + TRAIN_LINES]


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS) -> LineField:
    """A field for `docs` (doc_id, text) from `labels` (doc_id, quality: 1 good, 0 bad).

    Fitted on at most `limit` labelled documents, chosen by a hash of their ids, and of a
    longer one on `TRAIN_LINES` in a row from its middle, which bounds what the driver holds.
    Rows with a NULL id, quality or text teach nothing.
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(limit)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [_own(_middle(text.split(b"\n"))).tobytes() for text in byte_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.binary())], ["quality", "lines"])

    texts = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    found = texts.mapInArrow(features, f"quality {dict(labels.dtypes)['quality']}, lines binary").limit(limit).collect()
    width = _own([b""]).shape[1]
    return fit_field([np.frombuffer(r.lines, np.float32).reshape(-1, width) for r in found], np.array([r.quality for r in found]))


def score(docs: DataFrame, field: LineField) -> DataFrame:
    """`docs` with `score`, the share of its text, by length of line, that the field marks good.

    The columns of `docs` stay, but for one named score; a NULL text counts as one empty line.
    """
    packed = pack(docs, "text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, sizes, evidence, lengths = [], [], [], []
            for n, text in enumerate(byte_values(batch.column(0)), 1):
                lines = text.split(b"\n")
                sizes.append(len(lines))
                evidence.append(field.evidence(lines))
                lengths += [len(x) + 1 for x in lines]
                if len(lengths) >= LINES or n == batch.num_rows:
                    chance, _ = field.marginals(np.concatenate(evidence), np.array(sizes))
                    starts = np.cumsum([0, *sizes[:-1]])
                    done.append(np.add.reduceat(chance * lengths, starts) / np.add.reduceat(lengths, starts))
                    sizes, evidence, lengths = [], [], []
            values = np.clip(np.concatenate([np.empty(0), *done]), 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], ["text", "carried", "score"])

    schema = packed.withColumn("score", F.lit(0.0)).schema
    return packed.mapInArrow(scored, schema).select(*unpack(docs.columns, "text", added=("score",)))
