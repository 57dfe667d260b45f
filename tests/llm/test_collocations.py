"""Phrases and their scores against plain counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fitspark.llm import collocations


def brute_phrases(rows, min_count, top):
    lower = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x)
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in kept.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in kept.items()):
                continue
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("held", [50, 400_000])
def test_phrases_equal_plain_counts(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "ROWS", 7)
    rng = random.Random(held)
    words = ["new", "York", "city", "of", "the", "ÉCOLE", "b|c", "état", "x"] + [f"w{i}" for i in range(25)]
    rows = [("en", None), ("en", ""), (None, " \t"), ("", "the x " * 5000)]
    for _ in range(900):
        text = ""
        for _ in range(rng.choice([0, 2, 60])):
            text += rng.choice(["New York City", "of the", "état x b|c the", *words, *words])
            text += rng.choice([" ", " ", "\t ", " ", ", ", ".\n", " "])
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, f int")
    got = sorted(map(tuple, collocations.mine_phrases(docs, 5, 60).collect()))
    want = sorted(brute_phrases(rows, 5, 60))
    assert got == want
    assert len(want) > 100


def test_trie_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 10)
    rng, trie, want, got = random.Random(1), collocations.HatTrie(), Counter(), Counter()
    for _ in range(60):
        phrases = [bytes(rng.choices(b"\0abc", k=4 * rng.randint(2, 4))) for _ in range(50)]
        want.update(phrases)
        trie.add([(phrase, 1) for phrase in phrases])
        for run in trie.spill(900):
            assert run == sorted(run)
            got.update(dict(run))
        assert trie.size <= 900
    assert trie.children and got
    for run in trie.spill(0):
        got.update(dict(run))
    assert got == want and trie.size == 0


def test_scores_are_exact_for_large_counts(spark):
    n = 2**61
    rows = [("en", "a", 1, n), ("en", "b", 1, n + 1), ("en", "a b", 2, n - 1)]
    phrases = spark.createDataFrame(rows, "lang string, phrase string, words int, f long")
    assert collocations.score_phrases(phrases).first().score == 2000000 * (n - 1) // (2 * n + 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_phrases(docs).count() == 0


def test_blocks_hold_no_place_more_often_than_asked():
    places = np.array([70_000, 5, 5, 70_000, 5, 5, 65_535, 5], np.uint32)
    blocks, packed = collocations._blocks(places, 3)
    assert blocks.tolist() == [0, 1]
    assert [np.frombuffer(part, "<u2").tolist() for part in packed] == [[5, 5, 5, 65_535], [4_464, 4_464]]
    assert len(collocations._blocks(places[:0], 3)[1]) == 0


def test_a_word_has_one_place():
    hashes = np.array([0, 1, 2**64 - 1, 0x123456789ABCDEF0], np.uint64)
    assert collocations._places([hashes]).tolist() == [collocations._place(int(h)) for h in hashes]
