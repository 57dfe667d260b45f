"""Repeated passages against a scan of all windows."""

import random

from fitspark.llm import arrow, repeats


def brute_kept(rows, window):
    """Words each document keeps; rows are (doc_id, text) with unique ids."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone |= set(range(i, i + window))
            seen.add(key)
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        kept[doc_id] = (left.decode(), len(words), len(gone))
    return kept


def test_kept_words_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(arrow, "ROWS", 7)
    rng = random.Random(11)
    pick = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    shared = [pick(n) for n in (19, 20, 21, 60, 400)]
    texts = [None, "", " \n", "x " * 90, "é\x0bü " * 40]
    for _ in range(150):
        text = pick(rng.choice([0, 5, 50]))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            a = rng.randint(0, 5)
            text += passage[a:] + pick(rng.randint(0, 9))
        texts.append(" ".join(text))
    ids = rng.sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts))
    want = brute_kept(rows, 20)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert sum(x[2] for x in want.values()) > 5000


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text), (None, None), (2, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_removed) for r in repeats.remove_repeats(docs).collect()))
    assert got == [(0, 0, 0), (0, 30, 0), (1, 30, 0), (1, 30, 0), (2, 30, 30)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
