"""Group spelling variants: words one letter apart, each led to a much more frequent form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitspark.llm.arrow import map_batches, map_rows, record_batch
from fitspark.session import durable

#: Latin letters; all of them are single bytes in ISO 8859-1.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Letter groups whose counts lead through the trie, and those that name a subtree.
GROUPS, PREFIX = 12, 5
_GROUP_OF = bytes(letter % GROUPS for letter in range(256))
_GROUP = [bytes([group]) for group in range(GROUPS)]
#: Words that a leaf of the trie holds before their next count tells them apart.
LEAF = 4
#: Words of a subtree that one trie holds.
SUBTREE = 50_000


def _counted(texts: list) -> tuple:
    """Words of a batch, with A-Z lower-cased, and how often each occurs."""
    runs = Counter(chain.from_iterable(map(RUN.findall, filter(None, texts))))
    words: Counter[str] = Counter()
    for run, n in runs.items():
        words[run.encode("latin-1").lower().decode("latin-1")] += n
    return list(words), list(words.values())


def count_words(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least ``min_chars`` letters found ``min_count`` times in all texts: ``word``, ``n``."""
    return (
        map_batches(docs.select("text"), _counted, "word string, n long")
        .where(F.length("word") >= min_chars)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def group_counts(word: str) -> list[int]:
    """How many letters of each group a word has."""
    groups = word.encode("latin-1").translate(_GROUP_OF)
    return [groups.count(group) for group in _GROUP]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


class VectorTrie:
    """Words of one subtree, arranged by their counts of one letter group after another.

    One edit leaves the first or the last half of a word alone. So each word is kept under its
    length and either half, and a search only follows the halves of its own word.
    Few words stay together in a leaf; more are told apart by their next count.
    """

    def __init__(self) -> None:
        self.top: dict = {}

    @staticmethod
    def _halves(word: str, length: int) -> tuple[str, str]:
        """Where words of ``length`` letters are kept that begin or end like ``word``."""
        half = length // 2
        return f"{length}{word[:half]}*", f"{length}*{word[len(word) - half :]}"

    def add(self, word: str, n: int) -> None:
        counts = group_counts(word)
        for key in self._halves(word, len(word)):
            parent, at = self.top, PREFIX
            while isinstance(node := parent.setdefault(key, []), dict):
                parent, key, at = node, counts[at], at + 1
            node.append((word, n))
            if len(node) > LEAF and at < GROUPS:
                parent[key] = {}
                for other, m in node:
                    parent[key].setdefault(group_counts(other)[at], []).append((other, m))

    def near(self, word: str, surplus: int, deficit: int) -> set[tuple[int, str]]:
        """Words one edit from ``word``, as (-n, word).

        An edit leaves ``word`` with at most one letter more than the other in one group
        (``surplus``) and one fewer in one group (``deficit``); what is left of both is
        spent on the way down. With a surplus left, the other word may be longer, with a
        deficit shorter: its subtree then took the opposite change, or none.
        """
        found: set[tuple[int, str]] = set()
        open_nodes = [
            (self.top[half], PREFIX, surplus, deficit)
            for length in range(len(word) - deficit, len(word) + surplus + 1)
            for half in self._halves(word, length)
            if half in self.top
        ]
        counts = group_counts(word) if open_nodes else []
        while open_nodes:
            node, at, more, fewer = open_nodes.pop()
            if isinstance(node, list):
                found.update([(-n, other) for other, n in node if one_edit_apart(word, other)])
                continue
            count = counts[at]
            if count in node:
                open_nodes.append((node[count], at + 1, more, fewer))
            if more and count - 1 in node:
                open_nodes.append((node[count - 1], at + 1, 0, fewer))
            if fewer and count + 1 in node:
                open_nodes.append((node[count + 1], at + 1, more, 0))
        return found


def _subtree(counts: list[int]) -> str:
    return " ".join(map(str, counts))


def _home(word: str, n: int) -> list[tuple]:
    return [(_subtree(group_counts(word)[:PREFIX]), word, n)]


def _visits(word: str) -> Iterator[tuple]:
    """Subtrees that can hold words near ``word``, with the surplus and deficit left there."""
    own = group_counts(word)[:PREFIX]
    for less in [None, *(group for group in range(PREFIX) if own[group])]:
        for more in [None, *range(PREFIX)]:
            if less is None or less != more:
                counts = own.copy()
                if less is not None:
                    counts[less] -= 1
                if more is not None:
                    counts[more] += 1
                yield _subtree(counts), word, int(less is None), int(more is None)


def near_words(words: DataFrame) -> DataFrame:
    """For each word of ``words`` (``word``, ``n``) with near ones: how many, and the most frequent.

    Returns ``word``, ``n_near`` and ``best``, a struct of ``minus_n`` and ``word``; ties go to the
    word first in code-point order. Subtrees of the trie are worked on apart from each other. One with
    very many words is dealt to several tries, which each of its visitors then asks.
    """
    homes = durable(map_rows(words.select("word", "n"), _home, "subtree string, word string, n long"))
    sizes = homes.groupBy("subtree").agg((F.count("*") / SUBTREE).cast("int").alias("last"))
    visits = map_rows(words.select("word"), _visits, "subtree string, word string, more int, fewer int")
    indexed = homes.join(sizes, "subtree").select(
        "subtree",
        F.pmod(F.xxhash64("word"), F.col("last") + 1).cast("int").alias("part"),
        F.lit(0).alias("asks"),
        "word",
        "n",
        F.lit(0).alias("more"),
        F.lit(0).alias("fewer"),
    )
    asking = visits.join(sizes, "subtree").select(
        "subtree",
        F.explode(F.sequence(F.lit(0), "last")).alias("part"),
        F.lit(1).alias("asks"),
        "word",
        F.lit(None).cast("long").alias("n"),
        "more",
        "fewer",
    )
    result = StructType.fromDDL("word string, n_near long, minus_n long, near string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, at, trie = to_arrow_schema(result), None, VectorTrie()
        for batch in batches:
            found = []
            for subtree, part, asks, word, n, more, fewer in zip(*[c.to_pylist() for c in batch.columns]):
                if (subtree, part) != at:
                    at, trie = (subtree, part), VectorTrie()
                if not asks:
                    trie.add(word, n)
                elif near := trie.near(word, more, fewer):
                    found.append((word, len(near), *min(near)))
            yield record_batch(list(zip(*found)) or [[]] * 4, arrow)

    return (
        indexed.union(asking)
        .repartition("subtree", "part")
        .sortWithinPartitions("subtree", "part", "asks")
        .mapInArrow(search, result)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(F.struct("minus_n", F.col("near").alias("word"))).alias("best"),
        )
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms. Chains are followed in steps that double.

    A form is a fixed factor more frequent than its word, so there are no circles and few steps.
    """
    roots = durable(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = durable(roots.join(further, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def group_variants(
    docs: DataFrame, min_chars: int = 6, min_count: int = 5, factor: int = 5
) -> DataFrame:
    """Lead each word of ``docs`` to the more frequent word it is probably a variant of.

    Words are runs of Latin letters in ``text`` with A-Z lower-cased, of at least ``min_chars`` letters
    and found ``min_count`` times. Two are near if one inserted, deleted or replaced letter turns one into
    the other. A word's ``form`` is its most frequent near word (ties: the first in code-point
    order), if that is at least ``factor`` times as frequent, else NULL. Returns one row per word:
    ``word``, ``form``, ``root`` (the form's form and so on; the word itself if it has none), ``n``,
    ``n_near`` (near words) and ``form_n``. NULL and empty texts have no words; repeated rows count
    as often as they occur. Other columns are ignored.
    """
    words = durable(count_words(docs, min_chars, min_count))
    near = near_words(words)
    is_form = F.expr("-best.minus_n") >= factor * F.col("n")
    found = durable(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
