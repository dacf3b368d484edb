"""Shards of near-equal bytes, through a fixed set of slots and a map from slots to shards."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartprep.llm.common import pack, stored, unpack

SLOTS = 4096
#: Parts of a slot that a frequent text has to itself.
SLOT_PARTS = 64
MAP_SCHEMA = "version int, slot int, shard int, bytes long"
#: Texts with slots of their own; part k of a text's rows goes to the slot in its row.
OWN_SCHEMA = "text_hash long, part int, slot int"


@dataclass(frozen=True)
class SlotMap:
    """A version of the map: the shard of each slot, and the slots that frequent texts have to themselves."""

    version: int
    slots: int
    shards: DataFrame
    own: DataFrame


def n_bytes() -> F.Column:
    """What a record counts for: its text's UTF-8 bytes and one more."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def in_slots(docs: DataFrame, slots: int = SLOTS, own: DataFrame | None = None) -> DataFrame:
    """`docs` with size, text_hash, virtual_slot and slot_part.

    The slot is a hash of the text, so that equal texts keep together. Texts listed in
    `own` (see `OWN_SCHEMA`) go to slots of their own instead, by a hash of the doc_id if
    they have several. Neither depends on how many records there are. A slot of its own is
    dealt into parts, so that no task numbers all copies of a text.
    """
    rows = docs.withColumn("size", n_bytes()).withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    usual = F.pmod("text_hash", F.lit(slots)).cast("int")
    if own is None or own.isEmpty():
        return rows.withColumn("virtual_slot", usual).withColumn("slot_part", F.lit(0))
    parts = F.array_sort(F.collect_list(F.struct("part", "slot")))["slot"].alias("own_slots")
    rows = rows.join(F.broadcast(own.groupBy("text_hash").agg(parts)), "text_hash", "left")
    part = F.pmod(F.xxhash64("doc_id"), F.size("own_slots")).cast("int")
    dealt = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(SLOT_PARTS)).cast("int")
    rows = rows.withColumn("slot_part", F.when(F.col("own_slots").isNotNull(), dealt).otherwise(0))
    return rows.withColumn("virtual_slot", F.coalesce(F.get("own_slots", part), usual)).drop("own_slots")


def frequent_texts(docs: DataFrame, shards: int, slots: int = SLOTS, own: DataFrame | None = None) -> list[tuple[int, int, int]]:
    """The rows of `own`, and new ones for texts whose copies weigh over an eighth of a fair shard.

    Such a text gets one slot. Only if its copies exceed a whole shard are they dealt to
    more, of at most half a shard, and then their number doubles, so that rows only
    ever move to new slots. At most 8 texts per shard are that heavy, so the lists are short.
    """
    rows = in_slots(docs, slots, own)
    loads = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()  # one row per slot
    fair = max(1, sum(r.bytes for r in loads) // shards)
    known = {}
    for r in sorted(own.collect() if own is not None else [], key=lambda r: r.part):
        known.setdefault(r.text_hash, []).append(r.slot)
    full = [r.virtual_slot for r in loads if r.bytes > fair // 8]
    texts = rows.filter(F.col("virtual_slot").isin(full)).groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    after = max([slots - 1, *(slot for of in known.values() for slot in of)]) + 1
    for r in sorted(texts.filter(F.col("bytes") > fair // 8).collect()):
        of = known.setdefault(r.text_hash, [])
        need = 1
        while r.bytes > fair and r.bytes / need > fair / 2:
            need *= 2
        more = range(after, after + max(0, need - len(of)))
        of.extend(more)
        after += len(more)
    return [(text, part, slot) for text, of in known.items() for part, slot in enumerate(of)]


def rebalanced(current: list[tuple[int, int]], loads: dict[int, int], shards: int, slack: float = 0.01) -> list[tuple[int, int]]:
    """A slot-to-shard map edited until the shards' bytes are near equal.

    Only slots of overfull shards, unknown slots and slots of shards that no longer exist
    move, largest first, each to the emptiest shard. `current` may be empty. The lists
    have a row for each slot, whatever the number of records.
    """
    fair = sum(loads.values()) / shards * (1 + slack)
    filled, placed = [0] * shards, dict(current)
    emptiest = [(0, shard) for shard in range(shards)]  # may hold outdated loads, which are passed over
    for slot in sorted(loads, key=lambda s: (-loads[s], s)):
        shard = placed.get(slot, shards)
        if shard >= shards or filled[shard] + loads[slot] > fair:
            while filled[emptiest[0][1]] != emptiest[0][0]:
                heapq.heappop(emptiest)
            shard = placed[slot] = emptiest[0][1]
        filled[shard] += loads[slot]
        heapq.heappush(emptiest, (filled[shard], shard))
    return sorted(placed.items())


def new_version(docs: DataFrame, shards: int, previous: SlotMap | None = None, slots: int = SLOTS) -> SlotMap:
    """The next version of the slot map for `docs` (doc_id, text), stored.

    Without a `previous` map, slots start out dealt in turn. A later version keeps the
    number of slots and every slot of the earlier one; it adds slots for texts that became
    frequent and moves the slots that `rebalanced` picks.
    """
    spark, slots = docs.sparkSession, previous.slots if previous else slots
    frequent = frequent_texts(docs, shards, slots, previous.own if previous else None)
    own = stored(spark.createDataFrame(frequent, OWN_SCHEMA).coalesce(1), "own_slots")
    records = in_slots(docs, slots, own)
    loads = {r.virtual_slot: r.bytes for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}
    before = [(r.slot, r.shard) for r in previous.shards.collect()] if previous else [(s, s % shards) for s in range(slots)]
    version = (previous.version if previous else 0) + 1
    edited = [(version, slot, shard, loads.get(slot, 0)) for slot, shard in rebalanced(before, loads, shards)]
    return SlotMap(version, slots, stored(spark.createDataFrame(edited, MAP_SCHEMA).coalesce(1), "slot_map"), own)


def placed(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """`records` (from `in_slots`) with shard and slot, the record's gapless place in its shard from 0.

    Records stand in order of virtual slot, its parts, doc_id and text; a shard's places are
    counted part by part, so no task sorts a whole shard.
    """
    part = ["virtual_slot", "slot_part"]
    counts = records.groupBy(*part).agg(F.count("*").alias("records"))
    of_map = slot_map.select(F.col("slot").alias("virtual_slot"), "shard")
    before = Window.partitionBy("shard").orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    starts = of_map.join(counts, "virtual_slot").select(*part, "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*part).orderBy("doc_id", "text_crc32"))
    return records.join(F.broadcast(starts), part).withColumn("slot", (F.col("start") + place - 1).cast("long")).drop("start")


def shard(docs: DataFrame, shards: int, slots: int = SLOTS, previous: SlotMap | None = None) -> DataFrame:
    """`docs` (doc_id, text and any others) with size, text_crc32, virtual_slot, shard and slot.

    These replace columns so named. NULL texts count as empty. Every row gets a place,
    repeated rows too. Rows with equal texts share a shard unless they alone exceed one.
    Name a `previous` map to move as little as possible, and some thousand `slots` per
    hundred shards, more for larger inputs.
    """
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    packed = pack(docs, "doc_id", "text").withColumn("text_crc32", crc)
    slot_map = new_version(packed, shards, previous, slots)
    added = ("size", "text_crc32", "virtual_slot", "shard", "slot")
    found = placed(in_slots(packed, slot_map.slots, slot_map.own), slot_map.shards)
    return found.select(*unpack(docs.columns, "doc_id", "text", added=added))
