"""SimHash groups against all pairs."""

import random

import xxhash

from fitspark.llm import simhash
from fitspark.llm.graph import components


def brute_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest id reachable over links of two bits or less."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)] + ["É", "ÀB", "Ü\x0bx"]
    texts = [None, "", "  \n", "one", "One", "two words", "a b c"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([30, 300]))]
        for _ in range(rng.choice([1, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts.append(" ".join(words * 1000))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [(i, t, "clash", 1) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(
        rows + rows[:3], "doc_id long, text string, fingerprint string, component_id int"
    )
    want = {i: brute_fingerprint(t) for i, t in zip(ids, texts)}
    groups = brute_groups(want)
    found = simhash.near_duplicates(docs).withColumn("digits", simhash.hex_digits("fingerprint"))
    got = sorted((r.doc_id, r.digits, r.component_id) for r in found.collect())
    expected = [(i, f"{want[i]:016x}", groups[i]) for i in ids]
    assert got == sorted(expected + expected[:3])
    assert len(set(groups.values())) < len(ids) - 5


def test_links_of_two_bits_and_no_more(spark):
    rng = random.Random(1)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = {}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(5):
            prints[signed(value)] = value
            for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
                value ^= 1 << bit
    groups = brute_groups(prints)
    found = simhash.linked_fingerprints(
        spark.createDataFrame([(k,) for k in prints], "fingerprint long")
    )
    got = {r.node: r.root for r in found.collect()}
    assert {k: got.get(k, k) for k in prints} == groups


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame(
        [(i, i + 1) for i in range(60)] + [(5, 5), (100, 99), (100, 99), (None, 3)],
        "a long, b long",
    )
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}
