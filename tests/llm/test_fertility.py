"""Quality measures against plain counts, and verdicts on texts made up for the test."""

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from fitspark.llm import arrow, fertility


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(hit),
    )


def brute_measures(text, pieces):
    tokens = [t for w in re.findall(r"[^\x20\x09-\x0D]+", text or "") for t in pieces.encode(w)]
    if not tokens:
        return None, None, None
    size = min(len(tokens), 32)
    windows = [tokens[i : i + size] for i in range(0, len(tokens) - size + 1, size)]
    if len(tokens) % size:
        windows.append(tokens[-size:])
    entropy = [-sum(n / size * math.log2(n / size) for n in Counter(w).values()) for w in windows]
    return (
        sum(len(w) for w in text.split()) / len(tokens),
        sum(map(pieces.is_byte, tokens)) / len(tokens),
        sum(entropy) / len(windows) / math.log2(size) if size > 1 else 1.0,
    )


def test_measures_equal_plain_counts(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(arrow, "ROWS", 9)
    rng = random.Random(3)
    pool = ["the", "Über", "a|b", "x" * 30, "##", "日本語の文章", "\u0001", "é", "🎉", "line", "<b>"]
    texts = [None, "", " \n\t", "a", "the\x0bline\r\n the\x0bline", "\n\n a \n a ", "one two " * 900]
    for _ in range(80):
        words = [rng.choice(pool) for _ in range(rng.choice([3, 8, 12, 60]))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in words * rng.choice([1, 1, 2])))
    docs = spark.createDataFrame(
        [(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int"
    )
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    rows = fertility.judge(docs, vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        counts = brute_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        got = (r.chars_per_token, r.byte_share, r.token_entropy)
        assert got == pytest.approx(brute_measures(text, pieces))
        assert r.kept == (r.reason is None) and not (r.kept and r.base_failed)


def test_long_words_are_tokenized_in_parts(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, "ab" * 100_000)], "doc_id long, lang string, text string")
    row = fertility.measure(docs, vocabulary).first()
    assert (row.language, row.n_words, row.word_chars) == ("latin", 1, 200_000)
    assert 1 < row.chars_per_token < 5


def test_unusual_texts_of_a_language_go(spark, vocabulary):
    rng = random.Random(5)
    words = "time year people way day man thing woman life child world school state family".split()
    prose = lambda: " ".join(rng.choice(words) + rng.choice("sd") for _ in range(120))
    texts = {i: prose() for i in range(200)}
    # Made up for the test: symbols after each word, bytes no vocabulary has, stuttering.
    texts[900] = " ".join(w + "%$#*" for w in prose().split())
    texts[901] = " ".join(rng.choice("𓀀𓀁𓀂𓀃𓀄𓀅") * 3 for _ in range(120))
    texts[902] = " ".join(w for w in prose().split()[:30] for _ in range(6))
    rows = [(i, "en", t) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r.doc_id: r.reason for r in fertility.judge(docs, vocabulary).collect()}
    assert found.pop(900) and found.pop(901) and found.pop(902)
    assert sum(reason is None for reason in found.values()) >= 198


def test_odd_rows(spark, vocabulary):
    text = " ".join(map(str, range(40)))
    rows = [(1, "en", text), (1, "en", text), (None, None, text), (None, None, None), (2, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = fertility.judge(docs, vocabulary).collect()
    assert sorted((r.doc_id or 0, r.language, r.kept) for r in found) == [
        (0, "none", False),
        (0, "none", True),
        (1, "en", True),
        (1, "en", True),
        (2, "none", False),
    ]
    assert fertility.judge(docs.limit(0), vocabulary).count() == 0
