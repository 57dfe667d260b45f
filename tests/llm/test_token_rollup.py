"""Token totals after inserts, deletes and revisions against a recount."""

import base64
import os

import pytest
import regex
from fitspark.llm import token_rollup as rollup

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, source string, lang string, text string, tokens int"


def merged(part, ranks):
    """Tokens left after merging the lowest-ranked neighbours again and again."""
    tokens = [bytes([b]) for b in part]
    while len(tokens) > 1:
        pairs = [ranks.get(a + b, 1 << 30) for a, b in zip(tokens, tokens[1:])]
        at = pairs.index(min(pairs))
        if pairs[at] == 1 << 30:
            break
        tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]
    return len(tokens)


def recount(rows, name):
    with open(os.path.join(FOLDER, f"{name}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    found = {}
    for _, source, lang, text, _ in rows:
        n = sum(merged(part.encode(), ranks) for part in regex.findall(rollup.SPLIT, text or ""))
        docs, tokens = found.get((source, lang, name), (0, 0))
        found[source, lang, name] = (docs + 1, tokens + n)
    return found


def test_totals_follow_changes(spark, tmp_path):
    rows = [
        (1, "a", "en", "some words here", 0),
        (2, "a", "en", "<|endoftext|> as text", 0),
        (3, None, "de", None, 0),
        (4, "b", None, "ü x " * 3_000, 0),
        (5, "b", "fr", "gone soon", 0),
        (5, "b", "fr", "gone soon", 0),
    ]
    store = str(tmp_path / "totals")

    def counts(part, name="byte_bpe_50k"):
        docs = spark.createDataFrame(part, SCHEMA)
        return rollup.count_tokens(docs, os.path.join(FOLDER, f"{name}.tiktoken"), name)

    def current():
        return {tuple(r)[:3]: tuple(r)[3:] for r in rollup.totals(spark, store).collect()}

    assert current() == {}
    assert rollup.commit(rollup.inserts(counts(rows)), store, "day-1")
    assert not rollup.commit(rollup.inserts(counts(rows)), store, "day-1")
    assert current() == recount(rows, "byte_bpe_50k")
    assert rollup.commit(rollup.deletes(counts(rows[4:])), store, "day-2")
    assert current() == recount(rows[:4], "byte_bpe_50k")
    # A revised text under the next tokenizer.
    new = [(1, "a", "en", "other words", 0)]
    changes = rollup.revisions(counts(rows[:1]), counts(new, "byte_bpe_multi_50k"))
    assert rollup.commit(changes, store, "day-3")
    assert current() == recount(rows[1:4], "byte_bpe_50k") | recount(new, "byte_bpe_multi_50k")
    assert rollup.commit(rollup.inserts(counts([])), store, "day-4")
    # An attempt that never finished doesn't count.
    (tmp_path / "totals" / "day-5" / "x").mkdir(parents=True)
    assert len(current()) == 4
    with pytest.raises(ValueError):
        rollup.commit(changes, store, "../day")
