"""Shared lines against a count over all documents."""

import random
import re
from collections import defaultdict

from fitspark.llm import lines


def brute_kept(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    kept = {}
    for doc_id, text in rows:
        every = (text or "").split("\n")
        lost = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and doc_id != max(holders[k])
        left = [x for x in every if not lost(key(x))]
        kept[doc_id] = ("\n".join(left), len(every), len(every) - len(left))
    return kept


def test_kept_lines_equal_a_full_count(spark):
    rng = random.Random(8)
    pool = [f"{'Éa' * 8} {i:03}" for i in range(20)] + [f"short {i}" for i in range(9)] + ["", " " * 20]
    dress = lambda x: rng.choice(["", " ", "\t\x0b"]) + rng.choice([x, x.upper(), x]) + rng.choice(["", "\r"])
    texts = ["\n".join(dress(rng.choice(pool)) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    rows = list(enumerate(texts + [None, "", "\n", "\n".join(["one more line of twenty"] * 5000)]))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    found = lines.drop_shared_lines(docs).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == brute_kept(rows)
    assert sum(r.n_dropped for r in found) > 100


def test_odd_rows(spark):
    line = "a line that is long enough"
    rows = [(1, line), (1, line), (2, line), (None, line), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_dropped for r in lines.drop_shared_lines(docs).collect()] == [0] * 5
    more = docs.union(spark.createDataFrame([(3, line)], docs.schema))
    got = sorted((r.doc_id or 0, r.n_dropped) for r in lines.drop_shared_lines(more).collect())
    assert got == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0
