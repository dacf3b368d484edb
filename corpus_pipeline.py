"""From raw documents to sharded training data, in five stages.

Each stage takes all the documents its predecessor kept and returns those it keeps, with
the columns of the `documents` table; the last adds the shard and the place in it. Rows
without a doc_id pass the stages that drop documents by id; rows that share one pass or
go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.context import read_table
from chartprep.llm import line_quality, mixing, phrase_index, sharding, simhash
from chartprep.llm.common import held_out, join_counted, pack, stored, unpack

MIN_QUALITY = 0.7
SHINGLE_WORDS, MAX_BITS = 3, 3
PHRASE_WORDS = 10
WEIGHTS, MIX_SIZE, MAX_EPOCHS = (3, 1, 2), 1.5, 2
SHARDS = 16


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return join_counted(docs, stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, as learnt from the `labels` table.

    Where no document has a label, nothing tells good from bad, so all stay. A NULL or
    empty text is one empty line and scored like any other.
    """
    own = ("doc_id", "text")
    field = line_quality.train(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    if not field.documents:
        return docs
    scored = line_quality.score(pack(docs, *own), field)
    return scored.filter(F.col("score") >= MIN_QUALITY).select(*unpack(docs.columns, *own))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    found = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)
    first = F.bool_or(F.col("doc_id") == F.col("component_id"))
    return _without(docs, found.groupBy("doc_id").agg(first.alias("first")).filter("not first"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a `benchmark` text."""
    index = phrase_index.build_index(docs)
    found = phrase_index.phrase_matches(index, read_table(spark, tables_dir, "benchmark"), PHRASE_WORDS)
    return _without(docs, found.filter(F.size("spans") > 0))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as their source's share of the mix asks for, some in part.

    Documents without words, NULL and empty texts among them, add nothing and go.
    """
    own = ("doc_id", "source", "text")
    mixed = mixing.mix(pack(docs, *own), WEIGHTS, MIX_SIZE, MAX_EPOCHS)
    rows = mixing.copies(mixed).select(*unpack(docs.columns, *own))
    return rows.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else rows


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every row with its shard, of near-equal bytes, and its place there; NULL texts count as empty."""
    own = ("doc_id", "text")
    return sharding.shard(pack(docs, *own), SHARDS).select(*unpack(docs.columns, *own, added=("shard", "slot")))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table; each one's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
