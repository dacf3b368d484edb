import re
import zlib

import pytest
from pyspark.sql import functions as F

from chartprep.llm import mixing, sharding


def filled(sizes, weights, total, epochs):
    """Water-filling by bisection."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        got = sum(min(epochs * s, w * level) for s, w in zip(sizes, weights))
        low, high = (level, high) if got < total else (low, level)
    return [min(epochs * s, w * high) for s, w in zip(sizes, weights)]


def test_mix_reaches_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 50 == 1, "").when(F.col("id") % 7 == 1, None).otherwise("é").alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
    )
    mixed = mixing.mix(docs, (3, 1, 2), 1.5, 2)
    rows = mixed.collect()
    again = mixing.mix(docs.repartition(5), (3, 1, 2), 1.5, 2).collect()
    assert len(rows) == 3000 and {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}
    names = ["", "big", "é", None]
    sizes = [sum(r.size for r in rows if r.source == s) for s in names]
    for name, size, target in zip(names, sizes, filled(sizes, (3, 1, 2, 3), 1.5 * sum(sizes), 2)):
        own = [r for r in rows if r.source == name]
        assert {r.source_size for r in own} == {size} and own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == round(target) and all(0 <= r.taken <= 2 * r.size for r in own)
    written = mixing.copies(mixed)
    words = lambda df: df.select(F.sum(mixing.n_words())).first()[0]
    assert words(written) == sum(r.taken for r in rows)


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix(odd_docs, (3, 1, 2), 1.5, 2)
    assert mixed.count() == odd_docs.count() and len(set(mixed.columns)) == len(mixed.columns)
    assert {r.taken for r in mixed.filter("text is null or trim(text) = ''").collect()} == {0}
    assert mixing.mix(no_docs, (3, 1, 2), 1.5, 2).count() == 0


def test_shards_are_near_equal_and_gapless(spark):
    text = F.when(F.col("id") % 3 == 0, "same").otherwise(F.repeat(F.col("id").cast("string"), (F.col("id") % 90).cast("int")))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    rows = sharding.shard(docs, 16).collect()
    assert len(rows) == 20_000
    for n in range(16):
        assert sorted(r.slot for r in rows if r.shard == n) == list(range(sum(r.shard == n for r in rows)))
    loads = [sum(r.size for r in rows if r.shard == n) for n in range(16)]
    assert max(loads) < 1.03 * sum(loads) / 16 and min(loads) > 0.97 * sum(loads) / 16
    assert all(r.text_crc32 == zlib.crc32(r.text.encode()) and r.size == len(r.text) + 1 for r in rows[:500])


def test_rebalancing_moves_few_slots_and_counts_versions(spark):
    loads = {s: 100 for s in range(sharding.SLOTS)}
    before = sharding.rebalanced([], loads, 16)
    after = sharding.rebalanced(before, loads, 17)
    moved = [(a, b) for (_, a), (_, b) in zip(before, after) if a != b]
    assert len(moved) < sharding.SLOTS / 16 and {b for _, b in moved} == {16}
    docs = spark.range(500).selectExpr("id as doc_id", "cast(id as string) as text")
    first = sharding.new_version(docs, 4, slots=64)
    second = sharding.new_version(docs, 5, first)
    assert (second.version, second.slots, second.shards.count()) == (2, 64, 64)


def test_equal_texts_keep_together_and_slots_keep_their_rows(spark):
    text = F.when(F.col("id") < 1_050, F.lit("copied " * 20)).when(F.col("id") < 1_350, F.lit("often " * 30))
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.coalesce(text, F.concat(F.lit("pair "), (F.col("id") % 3_700).cast("string"))).alias("text"))
    first = sharding.new_version(docs, 4, slots=256)
    place = lambda slot_map, rows: {r.doc_id: (r.text, r.virtual_slot, r.shard) for r in sharding.placed(
        sharding.in_slots(rows.withColumn("text_crc32", F.lit(0)), slot_map.slots, slot_map.own), slot_map.shards).collect()}
    before = place(first, docs)
    of_text = {}
    for text, _, shard in before.values():
        of_text.setdefault(text, set()).add(shard)
    assert len(of_text.pop("copied " * 20)) > 1 and {len(s) for s in of_text.values()} == {1}
    more = docs.union(spark.range(20_000, 40_000).selectExpr("id", "if(id < 39000, repeat('copied ', 20), repeat('new ', 20))"))
    second = sharding.new_version(more, 4, first)
    after = place(second, more)
    listed = {tuple(r) for r in second.own.collect()}
    assert {tuple(r) for r in first.own.collect()} < listed
    added = {slot for _, _, slot in listed} - {r.slot for r in first.own.collect()}
    moved = {after[n][1] for n, (_, slot, _) in before.items() if after[n][1] != slot}
    assert moved and moved <= added  # rows only move to new slots, those of other texts not at all
    assert {after[n][0] for n, (_, slot, _) in before.items() if after[n][1] != slot} == {"copied " * 20}


def test_shards_of_odd_rows(odd_docs, no_docs):
    found = sharding.shard(odd_docs, 4)
    assert found.count() == odd_docs.count() and len(set(found.columns)) == len(found.columns)
    assert sharding.shard(no_docs, 4).count() == 0
