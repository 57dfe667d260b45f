"""Spelling variants against all pairs of words."""

import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from fitspark.llm import spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def brute_variants(texts):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    found = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in found.items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if edits(w, v) == 1] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 5 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@given(st.text("abcé", max_size=7), st.text("abcé", max_size=7))
def test_one_edit(a, b):
    assert spelling.one_edit_apart(a, b) == (edits(a, b) == 1)


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SUBTREE", 7)
    rng = random.Random(2)
    letters = "abcdeéÀ"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(6, 8))) for _ in range(60)]
    for _ in range(240):  # misspelt for the test
        w, at = rng.choice(words), rng.randint(0, 6)
        words.append(w[:at] + rng.choice(["", rng.choice(letters), w[at : at + 1] + "b"]) + w[at + 1 :])
    counts = {w: int(5 ** rng.uniform(0.8, 5)) for w in words}
    counts |= {"aaaaaa" * 500: 6, "aaaaaa" * 500 + "b": 40, "short": 900}
    runs = [rng.choice([w, w.upper() if w.isascii() else w]) for w, n in counts.items() for _ in range(n)]
    rng.shuffle(runs)
    texts = [" 1,".join(runs[i : i + 100]) for i in range(0, len(runs), 100)] + [None, "", "?"]
    docs = spark.createDataFrame([(t, "x", 0) for t in texts], "text string, word string, n int")
    got = {r.word: tuple(r[1:]) for r in spelling.group_variants(docs).collect()}
    want = brute_variants(texts)
    assert got == want
    assert sum(form is not None and form != root for form, root, *_ in want.values()) > 5
    assert spelling.group_variants(docs.limit(0)).count() == 0
