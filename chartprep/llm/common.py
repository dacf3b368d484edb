"""Helpers the corpus operators share: stored tables, size-checked joins, text bytes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.context import new_run_path

#: A joined side of at most this many narrow rows is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def held_out() -> Column:
    """Whether a document is kept out of training: every fourth one, chosen by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def stored(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """`df` written once to the shared folder, with the writer's `options`, and read back.

    Later steps start from the files, so a lost executor costs only its own tasks.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(
    rows: DataFrame, side: DataFrame, on: list[str] | str | Column, how: str = "left", limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Join a stored `side` of narrow rows, broadcasting it only if it has `limit` rows or fewer.

    A broadcast leaves a frequent key of `rows` where it is; beyond the limit Spark
    shuffles both sides and its adaptive execution splits the partitions of such keys.
    """
    small = side.limit(limit + 1).count() <= limit
    return rows.join(F.broadcast(side) if small else side, on, how)


def byte_values(column: pa.Array) -> Iterable[bytes]:
    """The UTF-8 bytes of a text column; NULL counts as empty."""
    return (value or b"" for value in column.cast(pa.binary()).to_pylist())


def text_parts(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text in parts of about `size` bytes, cut before ASCII white space, so that few of its words exist at a time."""
    start = 0
    while len(text) - start > size:
        space = _SPACE.search(text, start + size)
        stop = space.start() if space else len(text)
        yield text[start:stop]
        start = stop
    yield text[start:]


def pack(docs: DataFrame, *own: str) -> DataFrame:
    """`docs` with only its `own` columns, the others together in `carried`, where their names clash with none."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    return docs.select(*own, (F.struct(*others) if others else F.lit(0)).alias("carried"))


def unpack(columns: list[str], *own: str, added: tuple[str, ...] = ()) -> list[Column]:
    """What brings a packed table's `columns` back, before the `added` ones, which replace any of their name."""
    new = {c.lower() for c in added}
    old = [F.col(c) if c in own else F.col("carried").getField(c).alias(c) for c in columns if c.lower() not in new]
    return [*old, *map(F.col, added)]
