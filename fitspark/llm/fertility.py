"""Quality rules from how well a public tokenizer's vocabulary fits a text."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.llm.arrow import map_batches, to_bytes
from fitspark.session import durable
from fitspark.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
#: Words in a window whose repeats are counted, and tokens in one whose entropy is measured.
REPEAT_WINDOW, ENTROPY_WINDOW = 8, 32
#: Fewest words, and the largest percentage of words in repeated windows.
MIN_WORDS, MAX_REPEATED = 20, 30
#: Characters of a word without spaces that are tokenized together.
CHUNK = 1000
#: Half the width of a band, in quartile distances of its language.
WIDTH = 2.0
#: Parts that a language's documents are judged in.
DEALS = 64
#: Each measure's rejected sides, and what a band widens by for a text of one token. It
#: shrinks with the root of the tokens, as chance does.
MEASURES = {
    "chars_per_token": ("both", 4.5),
    "byte_share": ("high", 0.5),
    "token_entropy": ("low", 0.15),
}

MEASURED = (
    "doc_id long, language string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, "
    "byte_share double, token_entropy double"
)


@lru_cache(maxsize=1)
def _vocabulary(model: Broadcast) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The tokenizer, built once per worker process, and which of its tokens are single bytes."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])


def script(text: str | None) -> str:
    """Script of most letters of a text, as Unicode names it; 'none' without letters."""
    found: Counter[str] = Counter()
    for char, count in Counter(text or "").items():
        if char.isalpha():
            found[unicodedata.name(char, "none").split()[0].lower()] += count
    return max(found, key=lambda name: (found[name], name), default="none")


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words, a power of two, found twice in their text.

    ``words`` numbers the words of all texts and ``text`` the text of each. Windows are
    numbered by their halves, so equal numbers mean equal words.
    """
    repeated, span = np.zeros(len(words), np.int64), 1
    if len(words) < size:
        return repeated > 0
    windows = words
    while span < size:
        halves = windows[:-span] * (windows.max() + 1) + windows[span:]
        windows, span = np.unique(halves, return_inverse=True)[1], 2 * span
    start = np.flatnonzero(text[: len(windows)] == text[size - 1 :])
    _, same, count = np.unique(
        text[start] * (len(windows) + 1) + windows[start], return_inverse=True, return_counts=True
    )
    start = start[count[same] > 1]
    repeated[start] += 1
    repeated[start[start + size < len(words)] + size] -= 1
    return np.cumsum(repeated) > 0


def _starts(sizes: np.ndarray) -> np.ndarray:
    """First position of each of several runs that follow one another."""
    return np.cumsum(sizes) - sizes


def _entropy(tokens: np.ndarray) -> float:
    """Mean entropy of windows of tokens, from 0 (one token) to 1 (all different).

    Windows of equal length make long and short texts comparable. The last one ends with
    the text, and a text shorter than a window is one of its own.
    """
    size = min(len(tokens), ENTROPY_WINDOW)
    if size < 2:
        return 1.0
    whole = len(tokens) // size * size
    windows = tokens[:whole].reshape(-1, size)
    if whole < len(tokens):
        windows = np.vstack((windows, tokens[-size:]))
    windows = np.sort(windows, axis=1)
    new = np.ones(windows.shape, bool)
    new[:, 1:] = windows[:, 1:] != windows[:, :-1]
    runs = np.diff(np.append(np.flatnonzero(new), new.size))
    return 1 - float((runs * np.log2(runs)).sum()) / new.size / np.log2(size)


def measure(docs: DataFrame, model_file: str) -> DataFrame:
    """Counts and tokenizer measures of every row of ``docs``, as in ``MEASURED``.

    ``model_file`` is a SentencePiece vocabulary with byte fallback; it is read here and
    sent to the tasks. Words are split at ASCII white space and tokenized one by one,
    each different one of a batch once. ``language`` is ``lang``, or the text's script where
    that is NULL or empty. The measures are NULL for texts without words.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def measured(doc_ids: list, langs: list, texts: list) -> list:
        pieces, is_byte = _vocabulary(model)
        numbers: dict[bytes, int] = {}
        raw = [to_bytes(text) for text in texts]
        split = [text.split() for text in raw]
        sizes = np.array([len(words) for words in split], np.int64)
        words = np.fromiter(
            (numbers.setdefault(w, len(numbers)) for ws in split for w in ws), np.int64, sizes.sum()
        )
        del split
        chars = [word.decode("utf-8", "replace") for word in numbers]
        symbols = np.array([len(w) - len(w.translate(None, SYMBOLS)) for w in numbers], np.int64)
        length = np.array([len(word) for word in chars], np.int64)
        encoded = pieces.encode([word[:CHUNK] for word in chars], num_threads=1)
        for at in np.flatnonzero(length > CHUNK):
            rest = [chars[at][i : i + CHUNK] for i in range(CHUNK, length[at], CHUNK)]
            encoded[at] += chain.from_iterable(pieces.encode(rest, num_threads=1))
        count = np.array([len(ids) for ids in encoded], np.int64)
        tokens = np.fromiter(chain.from_iterable(encoded), np.int32, count.sum())
        single = np.append(0, np.cumsum(is_byte[tokens]))
        single = single[np.cumsum(count)] - single[_starts(count)]
        n = count[words]
        place = np.arange(n.sum()) - np.repeat(_starts(n) - _starts(count)[words], n)
        tokens = tokens[place]  # of all texts, one after another
        text = np.repeat(np.arange(len(texts)), sizes)
        total = lambda values: np.bincount(text, values, len(texts)).astype(np.int64)
        word_chars, n_tokens = total(length[words]), total(n)
        known = n_tokens > 0
        per_token = lambda values: np.where(known, values / np.maximum(n_tokens, 1), np.nan)
        return [
            doc_ids,
            [lang or script(text) for lang, text in zip(langs, texts, strict=True)],
            sizes,
            word_chars,
            total(symbols[words]),
            [_repeated_lines(text) for text in raw],
            total(_repeated_words(words, text, REPEAT_WINDOW)),
            n_tokens,
            pa.array(per_token(word_chars), from_pandas=True),
            pa.array(per_token(total(single[words])), from_pandas=True),
            [_entropy(own) if len(own) else None for own in np.split(tokens, _starts(n_tokens)[1:])],
        ]

    return map_batches(docs.select(F.col("doc_id").cast("long"), "lang", "text"), measured, MEASURED)


def bands(measured: DataFrame) -> DataFrame:
    """The middle and the quartile distance of each measure, per language.

    They come from all texts that the plain rules keep. Measures are rounded to three
    decimals, so each language has a bounded number of values.
    """
    quartiles = {
        name: F.percentile(F.round(name, 3), F.array(*map(F.lit, (0.25, 0.5, 0.75))))
        for name in MEASURES
    }
    found = measured.groupBy(F.col("language").alias("band")).agg(
        *[values.alias(name) for name, values in quartiles.items()]
    )
    band = lambda q: F.struct(q[1].alias("middle"), (q[2] - q[0]).alias("spread"))
    return found.select("band", *[band(F.col(name)).alias(f"{name}_band") for name in MEASURES])


def _outside(name: str, width: float) -> Column:
    """Whether a measure lies outside its language's band."""
    side, slack = MEASURES[name]
    away = F.col(name) - F.col(f"{name}_band.middle")
    away = {"both": F.abs(away), "high": away, "low": -away}[side]
    return away > width * F.col(f"{name}_band.spread") + slack / F.sqrt("n_tokens")


def judge(docs: DataFrame, model_file: str, width: float = WIDTH) -> DataFrame:
    """Measure every document and say whether to keep it.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; other columns are ignored. A document
    fails the plain rules (``base_failed``) if it has under 20 words or over 30% of them in
    repeated windows. Of the others, those go that lie outside a band of their language:
    too few or too many characters a token, too many single bytes, or too little entropy.
    ``reason`` names what a document failed by and is NULL where it is ``kept``. A NULL text has no
    words. There is one row per row of ``docs``, repeated and NULL ids included.

    Texts are read once. Only the measures are kept for the second look.
    """
    measured = durable(measure(docs, model_file))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    )
    measured = measured.withColumn("base_failed", failed)
    limits = bands(measured.where("not base_failed"))
    reason = F.when(F.col("base_failed"), "plain rules")
    for name in MEASURES:
        reason = reason.when(_outside(name, width), name)
    # A language may hold most documents, so its band goes to several tasks.
    limits = limits.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    dealt = measured.withColumn("dealt", F.pmod(F.xxhash64("doc_id"), F.lit(DEALS)))
    met = (F.col("language") == F.col("band")) & (F.col("dealt") == F.col("deal"))
    judged = dealt.join(limits, met, "left")
    return (
        judged.withColumn("reason", reason)
        .withColumn("kept", F.col("reason").isNull())
        .drop("band", "deal", "dealt", *[f"{name}_band" for name in MEASURES])
    )


def document_quality(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Quality measures and verdict for every document.

    ``tokenizers`` is the folder of vocabularies, by default that in the
    environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return judge(read_table(spark, folder, "documents"), file)
