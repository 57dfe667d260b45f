"""Shards: whole groups, gapless places and close sizes."""

import random
import zlib
from collections import defaultdict

from fitspark.llm import sharding


def test_differencing_by_hand():
    # 8, 7, 6, 5, 4 in two slots: differencing leaves a spread of 2 (16 and 14).
    places = sharding.differencing([[x, 0] for x in (8, 7, 6, 5, 4)])
    sums = [0, 0]
    for load, place in zip((8, 7, 6, 5, 4), places):
        sums[place[0]] += load
    assert sorted(sums) == [14, 16]


def test_partial_partitions_keep_their_slots_apart():
    rng = random.Random(2)
    parts = [[rng.randint(0, 99) for _ in range(4)] for _ in range(50)]
    places = sharding.differencing(parts)
    assert all(sorted(p) == [0, 1, 2, 3] for p in places)
    sums = [sum(p[q.index(s)] for p, q in zip(parts, places)) for s in range(4)]
    assert max(sums) - min(sums) <= 3 and sums == sorted(sums, reverse=True)


def test_shards_of_documents(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPS_IN_TASK", 60)
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", 50)
    rng = random.Random(7)
    texts = ["é" * int(9 * rng.paretovariate(1.2)) + str(i) for i in range(400)]
    rows = [(i, t, 1) for i, t in enumerate(texts + texts[:60] + [None, "", None, ""])]
    rows += rows[:4] + [(None, "no id", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    placed = sharding.shard_documents(docs, 5).collect()
    assert len(placed) == len(rows)
    slots, sizes, shard_of = defaultdict(list), defaultdict(int), defaultdict(set)
    text = {r[0]: r[1] for r in rows}
    for r in placed:
        data = (text[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        shard_of[text[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert set(slots) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 10


def test_large_groups_leave_room_in_every_set(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPS_IN_TASK", 200)
    rng = random.Random(5)
    loads = [rng.randint(50, 5000) for _ in range(4000)]
    # One group has 2% of all bytes, about half a shard, and one has two even shares.
    for large in ([sum(loads) // 49], [sum(loads) // 11]):
        rows = [(str(i), load) for i, load in enumerate(loads + large)]
        groups = spark.createDataFrame(rows, "part string, load long")
        placed = {r.part: r.shard for r in sharding.balanced_shards(groups, 24).collect()}
        assert len(placed) == len(rows)
        sums = [0] * 24
        for part, load in rows:
            sums[placed[part]] += load
        alone = large[0] * 24 > sum(sums)
        others = sorted(sums)[: 24 - alone]
        assert max(others) - min(others) <= 0.001 * max(others)
        assert not alone or max(sums) == large[0]


def test_few_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert len({r.shard for r in sharding.shard_documents(docs).collect()}) == 2
    assert sharding.shard_documents(docs.limit(0)).count() == 0
