"""Benchmark passages in documents against a comparison of all windows."""

import hashlib
import random
import re

from fitspark.llm import decontaminate


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_hits(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == w[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(doc), hit, sorted(found)


def sample(seed, shortest):
    rng = random.Random(seed)
    pick = lambda n: " ".join(rng.choice(["a", "B", "ü", "c3", "d-e", "F."]) for _ in range(n))
    items = [(i, pick(rng.randint(shortest, 9))) for i in range(12)] + [(50, None), (51, "!?")]
    items += [(60, items[3][1])]
    docs = [(i, pick(rng.choice([0, 3, 40])), i) for i in range(60)] + [(90, None, 0), (91, "..", 0)]
    docs += [(i, f"new words {items[i % 12][1].upper()} here", 0) for i in range(100, 120)]
    return items, docs


def test_hits_equal_all_windows(spark, monkeypatch):
    for seed, shortest, block in ((1, 4, 1 << 20), (2, 1, 1 << 20), (3, 5, 60)):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        items, docs = sample(seed, shortest)
        found = decontaminate.find_passages(
            spark.createDataFrame(docs + docs[:2], "doc_id long, text string, spans int"),
            spark.createDataFrame(items, "item_id long, text string"),
            window=6,
        )
        got = sorted(
            (r.doc_id, r.n_words, {i for a, b in r.spans for i in range(a, b)}, r.item_ids)
            for r in found.collect()
        )
        assert got == sorted((d, *brute_hits(t, items, 6)) for d, t, _ in docs + docs[:2])


def test_passages_are_cut_and_clean_texts_kept(spark):
    item = "the quick brown fox jumps over one lazy dog near the old river bank"
    clean = "a clean text\nwith The quick brown fox only"
    docs = [
        (1, f"Before it. {item.upper()}! After it, " + "more text " * 20, 9),
        (2, clean, 3),
        (3, item, 5),
        (4, None, None),
        (5, "", 0),
    ]
    kept = decontaminate.remove_passages(
        spark.createDataFrame(docs, "doc_id long, text string, n_chars long"),
        spark.createDataFrame([(7, item)], "item_id long, text string"),
    )
    got = {r.doc_id: r for r in kept.collect()}
    assert set(got) == {1, 2, 4, 5}
    assert got[1].text == "Before it. ! After it, " + "more text " * 20
    assert got[1].n_chars == len(got[1].text)
    assert (got[2].text, got[2].n_chars) == (clean, 3)
    assert got[4].text is None and got[5].text == ""


def test_blocks_are_judged_together(spark, monkeypatch):
    a, b = (" ".join(f"{c}{i}" for i in range(12)) for c in "ab")
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", len(a + b))
    items = [(2, a), (1, b)]
    table = spark.createDataFrame(items, "item_id long, text string")
    own = " ".join(f"own{i}" for i in range(16))
    docs = [
        (1, f"{a} {own} {b}", 7),  # 30% of the words are in each item, 60% in both
        (2, f"{own} {own} {a[:20]} {b} {a[20:]} end", 7),  # the first cut joins the other item
        (3, own, 7),
        (4, None, None),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string, n_chars long")
    assert sorted(map(len, decontaminate.benchmark_blocks(table))) == [1, 1]
    kept = decontaminate.remove_passages(docs, table, max_coverage=0.55)
    got = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    cut = f"{own} {own}  end"
    assert got == {2: (cut, len(cut)), 3: (own, 7), 4: (None, None)}


def test_blocks_come_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 30)
    items = [(str(i), f"item number {i}") for i in range(9)]
    blocks = decontaminate.benchmark_blocks(spark.createDataFrame(items, "item_id string, text string"))
    first = next(blocks)
    assert len(first) < len(items)
    assert sorted(first + [item for block in blocks for item in block]) == items


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(docs, items).first().spans == []
    assert decontaminate.remove_passages(docs, items).first().text == "a b"
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0


def test_digest_of_items(spark, small):
    rows = decontaminate.document_benchmark_hits(spark, small).collect()
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
    for row in rows:
        assert row.contaminated == (row.n_hit > 0) == (row.n_items > 0)
        if not row.n_items:
            assert row.items_sha256 == hashlib.sha256(b"").hexdigest()
