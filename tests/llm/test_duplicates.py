import random

import xxhash

from pyspark.sql import functions as F

from chartprep.llm import common, components, fingerprints, fuzzy_lines, simhash


def test_fingerprints_combine_from_any_parts():
    data = random.Random(1).randbytes(200_000)
    for k, (base, prime) in enumerate(zip(fingerprints.BASES, fingerprints.PRIMES)):
        whole = 0
        for byte in data:
            whole = (whole * base + byte) % prime
        assert fingerprints.polynomial(data, k) == whole
        left, right = data[:70_001], data[70_001:]
        assert fingerprints.combine(fingerprints.polynomial(left, k), fingerprints.polynomial(right, k), len(right), k) == whole


def test_exact_duplicates_of_odd_rows_in_small_parts(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    found = fingerprints.exact_duplicates(odd_docs, part_bytes=1000).collect()
    want = []
    for r in rows:
        same = [s for s in rows if (s.text or "") == (r.text or "")]
        keep = max((s.doc_id for s in same if s.doc_id is not None), default=None)
        want.append((r.doc_id, keep, len(same), keep == r.doc_id))
    key = lambda t: (t[0] is None, t)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found), key=key) == sorted(want, key=key)
    assert fingerprints.exact_duplicates(no_docs).count() == 0


def test_equal_fingerprints_of_different_texts_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "combine", lambda left, right, n, k: 0)  # every text collides
    monkeypatch.setattr(fingerprints, "PRIMES", (1, 1))
    docs = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "ba"), (4, "bb")], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size) for r in fingerprints.exact_duplicates(docs).collect()}
    assert found == {1: (2, 2), 2: (2, 2), 3: (3, 1), 4: (4, 1)}


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 50)] + [(7, 7), (None, 3), (300, 300)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    sets = {}
    for r in found:
        sets.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, sets.values())) == [list(range(41)), list(range(100, 150))]


def test_chain_masks_meet_for_every_near_pair():
    draw = random.Random(3)
    for chain in (1, 2, 3, 4):
        masks = simhash.chain_masks(3, chain)
        assert {m.bit_count() for m in masks} == {8 + 8 * chain}
        for _ in range(3000):
            differing = sum(1 << b for b in draw.sample(range(64), 3))
            assert any(differing & m == 0 for m in masks)


def test_fingerprints_that_differ_in_the_top_bit_are_linked(spark):
    draw = random.Random(5)
    pairs = []
    for low in [(k,) for k in range(63)] + [draw.sample(range(63), 2) for _ in range(60)]:
        one = draw.getrandbits(63)
        pairs.append((one, (one ^ sum(1 << b for b in low)) - (1 << 63)))
    distinct = spark.createDataFrame([(x,) for pair in pairs for x in pair], "fingerprint long")
    found = {tuple(sorted(r, reverse=True)) for r in simhash.near_links(distinct, 3).collect()}
    assert found == set(pairs)


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    draw = random.Random(9)
    vocabulary = [f"w{k}É" for k in range(300)]
    docs = []
    for k in range(40):
        words = draw.choices(vocabulary, k=draw.randrange(1, 300))
        for copy in range(4):
            docs.append((10 * k + copy, " ".join(words)))
            words = [*words]
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
    docs += [(1001, None), (1002, " \n"), (1003, "Two Words")]

    def bits(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d: bits(t) for d, t in docs}
    want = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == want
    assert len(set(want.values())) < len(want)
    odd = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert odd == {1: 1, 2: 2, 3: 2, 4: 1, 5: 5, 6: 2, None: None}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_similar_lines_recall_and_precision(spark):
    draw = random.Random(4)
    lines = []
    for _ in range(60):
        line = "".join(draw.choices("abcdefgh ", k=draw.randrange(60, 300))).strip()
        lines.append(line)
        for _ in range(4):
            at = draw.randrange(len(line))
            lines.append(line[:at] + draw.choice("xyz") * draw.randrange(1, 4) + line[at + 1 :])
    sets = [{x[k : k + 5] for k in range(len(x) - 4)} for x in lines]
    want = groups(range(len(lines)), lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = fuzzy_lines.dedup_lines(docs).collect()
    kept = {r.doc_id for r in found if not r.removed}
    first = set(want.values())
    assert first <= kept and len(kept - first) <= 0.02 * len(lines)


def test_similar_lines_that_share_a_band_are_linked_whatever_lies_between(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "BLOCK", 20)
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    template, lines = letters(225), []
    for _ in range(150):  # made-up lines: a common phrase, an own end and a copy with another last part
        own = letters(75)
        lines += [template + own, template + own[:50] + letters(25)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    named = {r.line_id: r.line for r in fuzzy_lines._lines(docs).collect()}
    bands = {}
    for r in fuzzy_lines._bands(fuzzy_lines._lines(docs)).collect():
        bands.setdefault(r.line_id, set()).add(r.band)
    size = fuzzy_lines.SHINGLE
    sets = {n: {x[k : k + size] for k in range(len(x) - size + 1)} for n, x in named.items()}
    alike = lambda a, b: bands[a] & bands[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    want = len(set(groups(sorted(named), alike).values()))
    assert sum(not r.removed for r in fuzzy_lines.dedup_lines(docs).collect()) == want < 0.6 * len(lines)


def test_lines_that_share_some_shingles_seldom_share_a_band(spark):
    draw = random.Random(11)
    letters = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    lines = []
    for same in (172, 268):  # made-up pairs of lines, of similarity 0.4 and of 0.8
        for _ in range(200):
            phrase = letters(same)
            lines += [phrase + letters(300 - same), phrase + letters(300 - same)]
    bands = [set() for _ in lines]
    for r in fuzzy_lines._bands(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")).collect():
        bands[r.line_id].add(r.band)
    meet = [bool(bands[k] & bands[k + 1]) for k in range(0, len(lines), 2)]
    assert sum(meet[:200]) < 0.15 * 200 and sum(meet[200:]) >= 0.95 * 200


def test_only_texts_of_lines_that_may_be_similar_are_fetched(spark, monkeypatch):
    fetched = []

    def stored(df, name, *options):
        rows = common.stored(df, name, *options)
        fetched.extend(r.line for r in rows.collect() if "line" in rows.columns)
        return rows

    monkeypatch.setattr(fuzzy_lines, "stored", stored)
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    phrase = letters(150)
    lines = [phrase + letters(150) for _ in range(100)]  # made-up lines: many share a band, none is similar
    lines.append(lines[0][:-1] + "x")
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.doc_id for r in fuzzy_lines.dedup_lines(docs).collect() if r.removed] == [100]
    assert {lines[0], lines[100]} <= set(fetched) and len(set(fetched)) < 10


def test_shingle_maps_rule_out_no_similar_lines(spark):
    draw = random.Random(10)
    lines = []
    for n in (3, 5, 6, 40, 300, 3000):  # made-up lines, some with repeats and characters outside the basic plane
        for letters in ("ab", "abcdefgh ", "abcdé漢😀😁"):
            line = "".join(draw.choices(letters, k=n))
            lines += [line, line + line[: n // 9], line[: n // 2] + "x" + line[n // 2 + 1 :], line * 2]
    lines = sorted(set(lines))
    sets = [{x[k : k + 5] for k in range(max(len(x) - 4, 1))} for x in lines]
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    want = {(a, b) for a in range(len(lines)) for b in range(a) if alike(a, b)}
    maps = common.stored(fuzzy_lines._shingle_maps(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")), "maps")
    left = maps.alias("a").join(maps.alias("b"), F.expr("a.line_id > b.line_id") & fuzzy_lines._may_be_similar(0.8))
    found = {tuple(r) for r in left.select("a.line_id", "b.line_id").collect()}
    assert want <= found and len(want) > 20 and len(found) < len(lines) * (len(lines) - 1) / 4


def test_short_lines_with_one_changed_character_are_near_duplicates(spark):
    draw = random.Random(7)
    lines = []
    for n in range(50, 90):
        line = "".join(draw.choices("abcdefgh", k=n))
        lines += [line, line[: n // 2] + "x" + line[n // 2 + 1 :]]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    removed = [r.doc_id for r in fuzzy_lines.dedup_lines(docs).collect() if r.removed]
    assert all(d % 2 for d in removed) and len(removed) >= 38


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    found = fuzzy_lines.dedup_lines(odd_docs)
    assert found.columns == [*(c for c in odd_docs.columns if c != "removed"), "n_lines", "removed"]
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == odd_docs.count()
    assert rows[4].removed == [0] and rows[4].text == "" and rows[1].removed == [] and rows[1].score == "own"
    assert rows[2].text is None and rows[2].n_lines == 0 and rows[None].n_lines == 3
    assert fuzzy_lines.dedup_lines(no_docs).count() == 0
