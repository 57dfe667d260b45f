"""Toxicity of texts by a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.llm.arrow import map_rows
from fitspark.session import durable
from fitspark.sources.tables import read_table

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(
    zip("авеікмнорстухѕјԁɡαβεικνορτυχ", "abeikmhopctyxsjdgabeikvoptux", strict=True)
)
#: Digits and signs that stand for letters.
SUBSTITUTES = dict(zip("0134579@$", "oieastgas", strict=True))
#: Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 10_000
#: Shortest stem that may match the beginning of a longer word.
STEM = 4
#: Words that are added to every text's length, so that short texts don't jump.
SMOOTHING = 10


class _Folding(dict):
    """Character table for ``str.translate``, filled as characters turn up."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        plain = HOMOGLYPHS.get(char) or SUBSTITUTES.get(char)
        if plain is None:
            base = unicodedata.normalize("NFKD", char)
            base = "".join(c for c in base if not unicodedata.combining(c)).lower()
            base = "".join(HOMOGLYPHS.get(c) or SUBSTITUTES.get(c, c) for c in base)
            if unicodedata.category(char) in ("Mn", "Cf"):
                plain = ""  # accents of their own and invisible characters
            else:
                plain = base if base.isalpha() else " "
        # i, l, 1 and | are told apart by no reader of a disguised word.
        self[code] = plain = plain.replace("l", "i")
        return plain


_FOLDING = _Folding({ord("|"): "i"})


def fold(text: str | None) -> list[str]:
    """Words of a text after lower-casing and undoing homoglyphs and digit substitutions."""
    return (text or "").lower().translate(_FOLDING).split()


@dataclass
class Lexicon:
    """Weighted terms, phrases in which a term is harmless, and the even-odds density.

    A term is a space and the beginning of a word, or a whole word between spaces.
    """

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: dict[str, float] = field(default_factory=dict)
    pivot: float = 1.0


@lru_cache(maxsize=2)
def _matcher(lexicon: Broadcast) -> ahocorasick.Automaton:
    """Aho-Corasick automaton of terms and exceptions, built once per worker process."""
    found = ahocorasick.Automaton()
    for term, weight in lexicon.value.terms.items():
        found.add_word(term, (term, weight))
    for phrase, weight in lexicon.value.exceptions.items():
        found.add_word(phrase, (None, -weight))
    found.make_automaton()
    return found


def density(words: list[str], lexicon: Broadcast) -> float:
    """Weight of matched terms less exceptions, by the number of words."""
    if not words or not lexicon.value.terms:
        return 0.0
    text = f" {' '.join(words)} "
    total = sum(weight for _, (_, weight) in _matcher(lexicon).iter(text))
    return max(total, 0.0) / (len(words) + SMOOTHING)


def _signature(words: list[str]) -> int:
    """Smallest hash of three consecutive words; near copies mostly share it."""
    joined = (" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)))
    return min(xxhash.xxh64_intdigest(part) >> 1 for part in joined)


def _terms(words: list[str]) -> set[str]:
    found = set()
    for word in set(words):
        if len(word) < STEM:
            found.add(f" {word} ")
        found.update(f" {word[:size]}" for size in range(STEM, min(len(word), 16) + 1))
    return found


def _weigh(counts: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Add ``weight`` (smoothed log odds) and ``evidence`` (G-squared) to document counts."""
    a, b = F.col("toxic"), F.col("clean")
    both = a + b
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (both * share))).otherwise(0.0)
    rate = toxic / (toxic + clean)
    return counts.withColumn(
        "weight", F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
    ).withColumn("evidence", 2 * (part(a, rate) + part(b, 1 - rate)))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn terms, exceptions and the even-odds density from labelled texts.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1) and at most some ten
    thousand rows; rows without a label are left out. Every stem and short word
    is weighed by how many toxic and clean texts hold it, near copies counted once
    as a rule. It needs evidence that chance would hardly give any of the stems
    that were tried. Of stems that begin one another, the one with most evidence
    stays. A term beside a word with which it stands mostly in clean texts makes
    an exception. Without both labels the lexicon is empty.
    """
    marked = map_rows(
        labelled.select("text", F.col("toxic").cast("int")).where("toxic in (0, 1)"),
        lambda text, toxic: [(text, toxic, _signature(fold(text)))],
        "text string, toxic int, signature long",
    )
    labelled = durable(marked.dropDuplicates(["signature", "toxic"]).drop("signature"))
    seen = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    if len(seen) < 2:
        return Lexicon()

    def counted(found: DataFrame) -> DataFrame:
        counts = found.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
        )
        return _weigh(counts, seen[1], seen[0])

    terms = map_rows(
        labelled,
        lambda text, toxic: [(term, toxic) for term in _terms(fold(text))],
        "term string, toxic int",
    )
    weighed = durable(counted(terms))
    chance = 2 * math.log(max(weighed.count(), 1))
    likely = weighed.where((F.col("weight") > 1) & (F.col("evidence") > chance)).collect()
    lexicon = Lexicon()
    beginnings: set[str] = set()
    for row in sorted(likely, key=lambda r: (-round(r.evidence, 6), -len(r.term), r.term)):
        if row.term not in beginnings and not any(
            row.term[:n] in lexicon.terms for n in range(2, len(row.term))
        ):
            lexicon.terms[row.term] = row.weight
            beginnings.update(row.term[:n] for n in range(2, len(row.term) + 1))
    if not lexicon.terms:
        return lexicon

    shared = labelled.sparkSession.sparkContext.broadcast(lexicon)
    phrases = counted(
        map_rows(
            labelled,
            lambda text, toxic: [(phrase, toxic) for phrase in set(_phrases(fold(text), shared))],
            "term string, toxic int",
        )
    ).where("clean >= 3 and weight < 0")
    for row in phrases.collect():
        term = next(t for _, (t, _) in _matcher(shared).iter(row.term))
        lexicon.exceptions[row.term] = lexicon.terms[term]

    shared = labelled.sparkSession.sparkContext.broadcast(lexicon)
    densities = map_rows(
        labelled,
        lambda text, toxic: [(density(fold(text), shared), toxic)],
        "density double, toxic int",
    )
    lexicon.pivot = _even_odds([tuple(r) for r in densities.collect()])
    return lexicon


def _phrases(words: list[str], lexicon: Broadcast) -> Iterator[str]:
    """Each word that matches a term, with the word before and with the word after."""
    matcher = _matcher(lexicon)
    for at, word in enumerate(words):
        if len(list(matcher.iter(f" {word} "))) == 1:
            if at:
                yield f" {words[at - 1]} {word} "
            if at + 1 < len(words):
                yield f" {word} {words[at + 1]} "


def _even_odds(scored: list[tuple[float, int]]) -> float:
    """The density that parts toxic from clean texts with the fewest errors."""
    positive = sorted(x for x in scored if x[0] > 0)
    if not positive:
        return 1.0
    errors = best = sum(1 for d, toxic in positive if not toxic)
    pivot = positive[0][0] / 2
    for (low, toxic), (high, _) in zip(positive, positive[1:], strict=False):
        errors += 1 if toxic else -1
        if errors < best and high > low:
            best, pivot = errors, math.sqrt(low * high)
    return pivot


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``.

    0.5 is the density at which toxic and clean texts part. NULL, empty and blank
    texts score 0. Repeated rows score alike and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def rows(doc_id: int, text: str) -> list[tuple]:
        found = density(fold(text), shared)
        return [(doc_id, found / (found + lexicon.pivot))]

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), "text"), rows, "doc_id long, score double"
    )


def remove_toxic(docs: DataFrame, lexicon: Lexicon, limit: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(text: str | None) -> float:
        found = density(fold(text), shared)
        return found / (found + lexicon.pivot)

    return docs.where(F.udf(score, "double", useArrow=True)("text") < limit)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by the checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Lexicon learned from labelled documents outside the held-out fifth.

    Of more than ``TRAINING_ROWS`` labels, those with the smallest hash of their id are used.
    """
    labels = (
        read_table(spark, folder, "labels")
        .where(~held_out() & F.col("toxic").isNotNull())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    # The labels are limited above, so this broadcast has a fixed bound.
    return learn_lexicon(docs.join(F.broadcast(labels), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction for every document."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), document_lexicon(spark, folder)
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
