"""Near-duplicate lines across the corpus, by MinHash over character shingles."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.llm.common import join_counted, pack, stored, unpack
from chartprep.llm.components import components

#: Characters in a shingle.
SHINGLE = 5
SIMILARITY = 0.8
#: Lines of a large band that one task compares with others at a time.
BLOCK = 500
#: At most so many line ids, of 8 bytes each, are broadcast to leave out lines that share no band.
BROADCAST_IDS = 3_000_000
#: Shingles of a line that are hashed in one row.
STEP = 4
#: Numbers of 64 bits in a map of a line's shingles; a power of two.
MAP_WORDS = 32
#: Bands of six of the 36 signature values: the rows, the columns and a set of diagonals
#: of a six by six square. Lines of similarity 0.8 agree on a whole band in 98 % of cases,
#: lines of 0.9 in 99.9 %. Lines that merely share common shingles seldom do, so the lines
#: that meet grow about as the corpus does.
SIDE = 6
BANDS = (
    [[SIDE * row + k for k in range(SIDE)] for row in range(SIDE)]
    + [[SIDE * k + column for k in range(SIDE)] for column in range(SIDE)]
    + [[SIDE * k + (k + shift) % SIDE for k in range(SIDE)] for shift in range(SIDE)]
)


def _orders(n: int, seed: int = 42) -> list[int]:
    """Numbers, evenly spread, that each put hashes in another order when combined by XOR."""
    return random.Random(seed).sample([(k << 64) // n - (1 << 63) for k in range(n)], n)


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line of a text that is not blank: its document, its place and a hash that names it."""
    key = F.xxhash64("doc_id", "text").alias("doc_key")
    lines = docs.select("doc_id", key, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter(F.trim("line") != "").withColumn("line_id", F.xxhash64("line"))


def _shingles(line: str) -> Column:
    """Hashes of the shingles of a line, some repeated; a short line is one shingle.

    They are cut from pieces that hold 16 each, as a search for every single one takes far longer.
    """
    pieces = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE},{SHINGLE + 15}}})).{{1,16}}"), F.lit(1))
    start = lambda piece, k: F.least(F.lit(k), F.char_length(piece) - (SHINGLE - 1))
    cut = lambda piece: F.array(*(F.xxhash64(F.substring(piece, start(piece, k), F.lit(SHINGLE))) for k in range(1, 17)))
    return F.when(F.char_length(line) > SHINGLE, F.flatten(F.transform(pieces, cut))).otherwise(F.array(F.xxhash64(line)))


def _hashed(lines: DataFrame, charset: str, width: int) -> DataFrame:
    """(line_id, last, h0, h1, ...): the hashes of `STEP` successive shingles of a line in each row.

    Characters take `width` bytes in `charset`; `last` is where the last shingle starts,
    which also fills up the last row. A short line is one shingle.
    """
    size = SHINGLE * width
    coded = lines.select("line_id", F.encode("line", charset).alias("codes"))
    coded = coded.withColumn("last", F.greatest(F.length("codes") - size, F.lit(0)))
    each = coded.select("*", F.explode(F.sequence(F.lit(0), "last", F.lit(STEP * width))).alias("at"))
    starts = [f"least(at + {k * width}, last) + 1" for k in range(STEP)]
    return each.select("line_id", "last", *(F.expr(f"xxhash64(substring(codes, {at}, {size})) as h{k}") for k, at in enumerate(starts)))


def _bands(lines: DataFrame) -> DataFrame:
    """(line_id, band): a hash of the smallest shingle hashes in each band's four orders.

    Equal lines may repeat: they have the same shingles, so they merge before the shuffle,
    which carries signatures and no text.
    """
    least = [f"min(least({', '.join(f'h{k} ^ ({c})' for k in range(STEP))})) as m{n}" for n, c in enumerate(_orders(SIDE * SIDE))]
    signed = _hashed(lines, "UTF-16BE", 2).groupBy("line_id").agg(*map(F.expr, least))
    bands = [F.xxhash64(F.lit(n), *(f"m{k}" for k in band)) for n, band in enumerate(BANDS)]
    return signed.select("line_id", F.explode(F.array(*bands)).alias("band"))


def _shared_bands(bands: DataFrame) -> DataFrame:
    """The bands that several lines share: each line but the first there, with the first one and the one before it."""
    order = Window.partitionBy("band").orderBy("line_id")
    first = F.first("line_id").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = bands.select("band", "line_id", first.alias("first"), F.lag("line_id").over(order).alias("before"))
    return near.filter("before is not null")


def _shingle_maps(lines: DataFrame) -> DataFrame:
    """(line_id, n, m0, m1, ..., bits): how many shingles a line has, repeats included, a bit set for each one's hash, and their number.

    A shingle of a line whose bit another line lacks is none of the other's, so the maps
    give an upper bound of the shingles two lines share.
    """
    bit = "if((h{k} & {last}) = {n}, shiftleft(1L, cast(h{k} >> 32 as int)), 0L)"
    words = [" | ".join(bit.format(k=k, n=n, last=MAP_WORDS - 1) for k in range(STEP)) for n in range(MAP_WORDS)]
    maps = [F.expr(f"bit_or({word}) as m{n}") for n, word in enumerate(words)]
    mapped = _hashed(lines, "UTF-32", 4).groupBy("line_id").agg((F.max("last") / 4 + 1).cast("int").alias("n"), *maps)
    return mapped.withColumn("bits", sum(F.bit_count(f"m{n}") for n in range(MAP_WORDS)))


def _may_be_similar(similarity: float) -> Column:
    """Whether the maps of lines `a` and `b` leave room for this Jaccard similarity.

    Each bit that only one line has stands for a shingle that only this line has. With x and
    y such bits, at most n - x shingles of `a` are shared, out of x + y more than that.
    """
    both = " + ".join(f"bit_count(a.m{n} & b.m{n})" for n in range(MAP_WORDS))
    least = [f"{x}.bits + {similarity}D * {y}.bits - {1 - similarity}D * {x}.n" for x, y in ("ab", "ba")]
    return F.expr(f"{1 + similarity}D * ({both}) >= greatest({', '.join(least)}) - 1e-9D")  # what rounding may add


def _late_links(shared: DataFrame, roots: DataFrame, maps: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the roots of all similar lines that share a band but no root.

    Lines outside a band's largest group meet all lines of the band. These are dealt into
    blocks, so that no task gets a whole large band. Lines meet as maps of their shingles
    (see `_shingle_maps`), which rule out most pairs and no similar one; the texts of the
    rest are compared. In a band of up to three lines, each has met the others as the first
    or the one before.
    """
    members = F.when(F.col("before") == F.col("first"), F.array("first", "line_id")).otherwise(F.array("line_id"))
    lines = join_counted(shared.select("band", F.explode(members).alias("line_id")), roots.toDF("line_id", "root"), "line_id")
    lines = stored(lines.withColumn("root", F.coalesce("root", "line_id")), "band_lines")
    parts = lines.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band")
    parts = parts.agg(F.max_by("root", "n").alias("main"), F.sum("n").alias("lines"), F.count("*").alias("parts"))
    mixed = parts.filter("parts > 1 and lines > 3").select("band", "main", F.ceil(F.col("lines") / BLOCK).alias("blocks"))
    lines = stored(join_counted(lines, stored(mixed, "mixed_bands"), "band", "inner"), "mixed_lines")
    lines = stored(lines.join(maps, "line_id"), "mapped_lines")
    every = lines.withColumn("block", F.expr("pmod(xxhash64(line_id), blocks)")).repartition("band", "block").alias("b")
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    others = lines.filter("root <> main").withColumn("block", blocks).repartition("band", "block").alias("a")
    apart = F.expr("a.band = b.band and a.block = b.block and a.root <> b.root and (b.root = b.main or a.line_id < b.line_id)")
    alike = apart & _may_be_similar(similarity)
    ends = [F.least("a.line_id", "b.line_id").alias("a"), F.greatest("a.line_id", "b.line_id").alias("b")]
    pairs = _similar(others.join(every, alike).select(*ends).distinct(), docs, similarity)
    for end in ("a", "b"):
        pairs = join_counted(pairs, roots.toDF(end, "root"), end).withColumn(end, F.coalesce("root", end)).drop("root")
    return pairs


def _similar(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The `pairs` (a, b) of lines of `docs` whose shingle sets have this Jaccard similarity or more."""
    pairs = stored(pairs, "line_pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "paired_lines")
    texts = stored(join_counted(_lines(docs), ids, "line_id", "inner").select("line_id", "line").distinct(), "paired_texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    sets = F.struct(_shingles("text_a").alias("of_a"), _shingles("text_b").alias("of_b"))
    both = both.select("a", "b", F.explode(F.array(sets)).alias("sets"))  # built once, though read twice
    shared, all_ = F.array_intersect("sets.of_a", "sets.of_b"), F.array_union("sets.of_a", "sets.of_b")
    return both.filter(F.size(shared) >= similarity * F.size(all_)).select("a", "b")


def similar_lines(docs: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Groups of distinct lines that links of this Jaccard similarity connect, as two tables (node, root).

    The first leads from lines to roots, the second from some of these, or lines without
    one, to the final roots. Any two lines that share a band are compared unless others
    connect them: first each with the first line of the band and the one before it, which
    connects most, then those still apart.
    """
    shared = stored(_shared_bands(_bands(_lines(docs))), "shared_bands")
    ids = stored(shared.select(F.explode(F.array("first", "line_id")).alias("line_id")).distinct(), "line_ids")
    few = ids.count() <= BROADCAST_IDS  # else maps of all lines cost less than moving their texts
    maps = stored(_shingle_maps(_lines(docs).join(F.broadcast(ids), "line_id", "left_semi") if few else _lines(docs)), "shingle_maps")
    pairs = shared.select(F.explode(F.array("before", "first")).alias("one"), F.col("line_id").alias("other")).distinct()
    pairs = pairs.join(maps.alias("a"), F.col("one") == F.col("a.line_id")).join(maps.alias("b"), F.col("other") == F.col("b.line_id"))
    pairs = pairs.filter(_may_be_similar(similarity)).select(F.col("one").alias("a"), F.col("other").alias("b"))
    roots = components(_similar(pairs, docs, similarity))
    return roots, components(_late_links(shared, roots, maps, docs, similarity))


def dedup_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` (doc_id, text and any others) keeping one line of each group of near-duplicates.

    Equal lines and lines linked by `similar_lines`, directly or through others, form a
    group. Its line in the smallest doc_id, then the earliest there, stays; all others go,
    within a document too. Blank lines stay. Adds n_lines and removed, the numbers from 0
    of the lines taken out, in place of columns so named. A NULL text stays NULL; rows alike in doc_id and text are one
    document. Lines and their shingles are told apart by 64-bit hashes.
    """
    places = _lines(docs).select("doc_id", "doc_key", "line_no", F.col("line_id").alias("group"))
    for roots in similar_lines(docs, similarity):
        places = join_counted(places, roots.withColumnRenamed("node", "group"), "group")
        places = places.withColumn("group", F.coalesce("root", "group")).drop("root")
    places = stored(places, "line_places")
    first = F.min(F.struct("doc_id", "doc_key", "line_no")).alias("first")
    groups = stored(places.groupBy("group").agg(F.count("*").alias("n"), first).filter("n > 1").drop("n"), "line_groups")
    gone = join_counted(places, groups, "group", "inner")
    gone = gone.filter((F.col("first.doc_key") != F.col("doc_key")) | (F.col("first.line_no") != F.col("line_no")))
    gone = gone.groupBy("doc_key").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))
    rows = join_counted(pack(docs, "doc_id", "text").withColumn("doc_key", F.xxhash64("doc_id", "text")), stored(gone, "removed_lines"), "doc_key")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, n: ~F.array_contains("removed", n)), "\n")
    found = rows.select(
        "doc_id",
        "carried",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )
    return found.select(*unpack(docs.columns, "doc_id", "text", added=("n_lines", "removed")))
