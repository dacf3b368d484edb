"""Ready-made corpus jobs: each applies one operator to the whole of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.context import read_table
from chartprep.llm import (
    filter_audit,
    fingerprints,
    fuzzy_lines,
    language,
    line_quality,
    mixing,
    packing,
    periodic_runs,
    phrase_index,
    sharding,
    simhash,
    token_counts,
)
from chartprep.llm.common import held_out


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat ten-word windows of benchmark texts, and of which items."""
    index = phrase_index.build_index(read_table(spark, tables_dir, "documents"))
    found = phrase_index.phrase_matches(index, read_table(spark, tables_dir, "benchmark"), n=10)
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
        "items",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the copy of its text that stays and how many rows share it."""
    return fingerprints.exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document adds to a mix of 1.5 times the corpus, no source repeating over twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2).drop("source", "text")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, of 16 with near-equal bytes, and its place in it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.shard(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def token_counts_of_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    The tokenizer file defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts.token_counts(read_table(spark, tables_dir, "documents"), path)
    return found.withColumn("over_limit", F.col("n_tokens") > 512)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from labels of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    field = line_quality.train(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    scored = line_quality.score(docs, field)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    langs, table = language.prototypes(docs.filter(~held_out()))
    found = language.identify(docs, langs, table)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that near-duplicate an earlier document's."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fuzzy_lines.dedup_lines(docs).withColumn("n_removed", F.size("removed"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens.

    The tokenizer file defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), path)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    judged = filter_audit.failures(read_table(spark, tables_dir, "documents"))
    return filter_audit.filter_steps(judged, read_table(spark, tables_dir, "labels"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document, its runs of repeated words, the one repeated most, and digests of the runs and the text without them."""
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    line = lambda r: F.concat(F.concat_ws(",", *(r[f].cast("string") for f in ("start", "length", "period"))), F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    top = found.withColumn("top", periodic_runs.most_repeated())
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
