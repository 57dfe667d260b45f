"""Phrases whose words keep company more often than chance, mined from n-gram counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from struct import Struct
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitspark.llm.arrow import ROWS, record_batch, to_bytes
from fitspark.session import durable
from fitspark.sources.tables import read_table

LONGEST = 4
#: Lower-cases A-Z and turns what ends a piece into line breaks.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9
)
#: Stands between two pieces. It can't be a word, because it ends a piece itself.
_END = b"."
#: Phrases that a hash container holds before it bursts, and that a whole trie holds.
BURST, HELD = 4_096, 400_000
#: Words of a phrase that lead through the trie before only containers follow.
DEPTH = 2
#: Bits of the table that tells frequent phrases. More phrases than bits make it useless, not wrong.
BITS = 1 << 28
#: Places that are counted together.
BLOCK = 1 << 16
#: Parts into which the phrases of a language are dealt by their first words, to be merged.
PARTS = 512
#: Reads the word ids of a phrase, by its number of bytes.
_UNPACK = {4 * words: Struct(f">{words}i").unpack for words in range(1, LONGEST + 1)}
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: str) -> list[bytes]:
    """Words of a text, with ``_END`` between its pieces."""
    return to_bytes(text).translate(_PLAIN).replace(b"\n", b" . ").split()


class HatTrie:
    """Counts of phrases, given as bytes of four-byte word ids.

    Phrases lie in hash containers under a shallow trie of their first words. When a
    container grows too large, it bursts: next words with many phrases get their own.
    """

    def __init__(self, depth: int = 0) -> None:
        self.at, self.size, self.limit = 4 * depth, 0, BURST
        self.counts: dict[bytes, int] = {}
        self.children: dict[bytes, HatTrie] = {}

    def add(self, phrases: Iterable[tuple[bytes, int]]) -> None:
        """Add to the counts of phrases."""
        counts, children, at, groups = self.counts, self.children, self.at, defaultdict(list)
        for phrase, n in phrases:
            word = phrase[at : at + 4]
            if word in children:
                groups[word].append((phrase, n))
            else:
                counts[phrase] = counts.get(phrase, 0) + n
        for word, group in groups.items():
            children[word].add(group)
        if len(counts) > self.limit and at < 4 * DEPTH:
            self._burst()
        self.size = len(self.counts) + sum(child.size for child in children.values())

    def _burst(self) -> None:
        after = Counter(phrase[self.at : self.at + 4] for phrase in self.counts)
        after.pop(b"", None)  # a phrase that ends here
        large = {word: [] for word, n in after.items() if n > BURST // 64}
        for phrase in [p for p in self.counts if p[self.at : self.at + 4] in large]:
            large[phrase[self.at : self.at + 4]].append((phrase, self.counts.pop(phrase)))
        for word, phrases in large.items():
            self.children[word] = HatTrie(self.at // 4 + 1)
            self.children[word].add(phrases)
        self.limit = max(BURST, 2 * len(self.counts))

    def items(self) -> Iterator[tuple[bytes, int]]:
        """Phrases and counts, subtree by subtree."""
        yield from self.counts.items()
        for child in self.children.values():
            yield from child.items()

    def spill(self, size: int) -> Iterator[list[tuple[bytes, int]]]:
        """Take out whole subtrees as sorted runs, the largest first, until ``size`` phrases are left."""
        for word in sorted(self.children, key=lambda w: -self.children[w].size):
            if self.size <= size:
                return
            subtree = self.children.pop(word)
            self.size -= subtree.size
            yield sorted(subtree.items())
        if self.size > size:
            yield sorted(self.counts.items())
            self.counts, self.size = {}, 0


class _Ids(dict):
    """Ids of the words of one language; -1 for rare words and for the end of a piece."""

    def __init__(self, lang: str, words: list[tuple[str, bytes]], table: bytes | None) -> None:
        super().__init__({_END: -1})
        self.lang, self.words, self.table = lang, words, table

    def __missing__(self, word: bytes) -> int:
        if self.table is not None:
            place = _place(_hash(self.lang, word))
            if not self.table[place // 8] >> place % 8 & 1:
                return -1  # not kept, so that rare words take no memory
        self[word] = len(self.words)
        self.words.append((self.lang, word))
        return self[word]


def _hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang))


class _Words:
    """The words that a task has seen, numbered, with their hashes.

    With a ``table`` of frequent words, others end a piece.
    """

    def __init__(self, table: bytes | None = None) -> None:
        self.ids: dict[str, _Ids] = {}
        self.words: list[tuple[str, bytes]] = []
        self.hashes = np.zeros(0, np.uint64)
        self.table = table
        #: How many words the texts of each language had.
        self.sizes: Counter[str] = Counter()

    def number(self, langs: list[str], texts: list[str]) -> np.ndarray:
        """Ids of the words of texts one after another, with -1 between their pieces."""
        ids: list[int] = []
        for lang, text in zip(langs, texts, strict=True):
            if lang not in self.ids:
                self.ids[lang] = _Ids(lang, self.words, self.table)
            words = _tokens(text)
            self.sizes[lang] += len(words) - words.count(_END)
            ids += map(self.ids[lang].__getitem__, words)
            ids.append(-1)
        return np.array(ids, np.int32)

    def hashed(self) -> np.ndarray:
        """Hash of every word so far, which tells languages apart."""
        new = self.words[len(self.hashes) :]
        found = (_hash(lang, word) for lang, word in new)
        self.hashes = np.append(self.hashes, np.fromiter(found, np.uint64, len(new)))
        return self.hashes

    def packed(self, phrases: Iterable[tuple[bytes, int]]) -> list[tuple]:
        """Phrases and counts by language and first words: ``lang``, ``part``, ``phrases``, ``counts``."""
        parts: dict[tuple[str, int], tuple[list, list]] = defaultdict(lambda: ([], []))
        for ids, n in phrases:
            words = [self.words[i] for i in _UNPACK[len(ids)](ids)]
            phrase = b" ".join([word for _, word in words])
            first = phrase if len(words) < LONGEST else phrase[: phrase.rindex(b" ")]
            texts, counts = parts[words[0][0], crc32(first) % PARTS]
            texts.append(phrase)
            counts.append(n)
        return [
            (*part, b"\n".join(texts), np.array(counts, "<i8").tobytes())
            for part, (texts, counts) in parts.items()
        ]


def _place(word: int) -> int:
    """What :func:`_places` gives for one word alone."""
    return ((word ^ word >> 29) * int(_FACTOR) & 0xFFFFFFFFFFFFFFFF) >> 65 - BITS.bit_length()


def _places(hashes: list[np.ndarray]) -> np.ndarray:
    """Place in the table of frequent phrases, from the hashes of a phrase's words."""
    total = np.zeros(len(hashes[0]), np.uint64)
    for word in hashes:
        total = (total ^ (total >> np.uint64(31))) * _FACTOR + word
    total = (total ^ (total >> np.uint64(29))) * _FACTOR
    return (total >> np.uint64(65 - BITS.bit_length())).astype(np.uint32)


def _marked(
    ids: np.ndarray, starts: np.ndarray, words: int, hashes: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Which of the positions in ``starts`` begin ``words`` words that are marked in ``table``."""
    places = _places([hashes[ids[starts + k]] for k in range(words)])
    return table[places // 8] >> (places % 8).astype(np.uint8) & 1 == 1


def _longer(starts: np.ndarray) -> np.ndarray:
    """Positions that begin a phrase one word longer, whose first and last words both begin one."""
    return starts[:-1][np.diff(starts) == 1]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield tuple(column.to_pylist() for column in batch.slice(start, ROWS).columns)


def _blocks(places: np.ndarray, most: int) -> tuple[np.ndarray, list[bytes]]:
    """Places block by block, each as two bytes and at most ``most`` times."""
    places = np.sort(places)
    places = places[np.append(np.ones(min(most, len(places)), bool), places[most:] != places[:-most])]
    block = (places // BLOCK).astype(np.int64)
    first = np.flatnonzero(np.diff(block, prepend=-1))
    return block[first], [part.tobytes() for part in np.split(places.astype("<u2"), first)[1:]]


def _frequent_places(texts: DataFrame, min_count: int, words: Broadcast | None = None) -> Broadcast:
    """Table of bits that marks each word found ``min_count`` times, and few others.

    Given such a table of words, longer phrases of them are marked in it too. Both are counted by
    their place in the table. A task reports no place more than ``min_count`` times at once, so
    common phrases make no block of places large.
    """
    placed = StructType.fromDDL("block long, places binary")
    marked = StructType.fromDDL("block long, bits binary")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, table, held = to_arrow_schema(placed), words and words.value, []
        numbered = _Words(table)
        for langs, rows in _batches(batches):
            ids = numbered.number(langs, rows)
            hashes, starts = numbered.hashed(), np.flatnonzero(ids >= 0)
            for length in range(2, LONGEST + 1) if words else [1]:
                starts = _longer(starts) if words else starts
                held.append(_places([hashes[ids[starts + k]] for k in range(length)]))
            if sum(map(len, held)) > 8 * HELD:
                yield record_batch(_blocks(np.concatenate(held), min_count), arrow)
                held = []
            if len(numbered.words) > HELD:
                numbered = _Words(table)
        if held:
            yield record_batch(_blocks(np.concatenate(held), min_count), arrow)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, at, counts = to_arrow_schema(marked), None, np.zeros(BLOCK, np.int64)
        bits = lambda: np.packbits(counts >= min_count, bitorder="little").tobytes()
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns], strict=True)
            for block, parts in groupby(rows, itemgetter(0)):
                if block != at:
                    if at is not None:
                        yield record_batch([[at], [bits()]], arrow)
                    at, counts = block, np.zeros(BLOCK, np.int64)
                places = np.frombuffer(b"".join(part for _, part in parts), "<u2")
                counts += np.bincount(places, minlength=BLOCK)
        if at is not None:
            yield record_batch([[at], [bits()]], arrow)

    blocks = texts.mapInArrow(place, placed).repartition("block").sortWithinPartitions("block")
    # The table has a fixed size, however many phrases there are.
    found = blocks.mapInArrow(mark, marked).toArrow()
    table = np.frombuffer(words.value, np.uint8).copy() if words else np.zeros(BITS // 8, np.uint8)
    bits = np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint8).reshape(-1, BLOCK // 8)
    table.reshape(-1, BLOCK // 8)[found["block"].to_numpy()] |= bits
    return texts.sparkSession.sparkContext.broadcast(table.tobytes())


def count_phrases(texts: DataFrame, frequent: Broadcast) -> DataFrame:
    """How often phrases of up to ``LONGEST`` words occur: ``lang``, ``phrase``, ``words`` and ``f``.

    Those not marked in ``frequent``, or with a part that isn't, are left out. A phrase of no words
    stands for all words of its language. Each task counts in a trie of bounded size and spills
    subtrees as sorted runs, dealt to parts by the first three words of their phrases, so even those
    that begin with the most common pair of words spread over many. The runs of a part are merged
    where they meet. A part with more phrases than a task may hold is merged in pieces, whose
    counts are added up last.
    """
    packed = StructType.fromDDL("lang string, part int, phrases binary, counts binary")
    merged = StructType.fromDDL("lang string, phrase string, f long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, words, trie = to_arrow_schema(packed), _Words(frequent.value), HatTrie()
        table = np.frombuffer(frequent.value, np.uint8)

        def runs(size: int) -> Iterator[pa.RecordBatch]:
            if parts := words.packed(chain.from_iterable(trie.spill(size))):
                yield record_batch(list(zip(*parts, strict=True)), arrow)

        def rest() -> Iterator[pa.RecordBatch]:
            yield from runs(0)
            for lang, n in words.sizes.items():
                yield record_batch([[lang], [0], [b""], [np.array([n], "<i8").tobytes()]], arrow)

        for langs, rows in _batches(batches):
            ids = words.number(langs, rows)
            hashes, starts = words.hashed(), np.flatnonzero(ids >= 0)
            encoded, found = ids.astype(">i4").tobytes(), Counter()
            for length in range(1, LONGEST + 1):
                if length > 1:
                    starts = _longer(starts)
                    starts = starts[_marked(ids, starts, length, hashes, table)]
                found.update([encoded[4 * i : 4 * (i + length)] for i in starts.tolist()])
            trie.add(found.items())
            if len(words.words) > HELD:
                yield from rest()
                words = _Words(frequent.value)
            elif trie.size > HELD:
                yield from runs(HELD // 2)
        yield from rest()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, at, total = to_arrow_schema(merged), None, {}

        def sums() -> pa.RecordBatch:
            phrases = [phrase.decode("utf-8", "replace") for phrase in total]
            return record_batch([[at] * len(total), phrases, list(total.values())], arrow)

        for batch in batches:
            for lang, phrases, counts in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if lang != at or len(total) > HELD:
                    yield sums()
                    at, total = lang, {}
                for phrase, n in zip(phrases.split(b"\n"), np.frombuffer(counts, "<i8").tolist()):
                    total[phrase] = total.get(phrase, 0) + n
        yield sums()

    return (
        texts.mapInArrow(count, packed)
        .repartition("lang", "part")
        .sortWithinPartitions("lang", "part")
        .select("lang", "phrases", "counts")
        .mapInArrow(merge, merged)
        .groupBy("lang", "phrase")
        .agg(F.sum("f").alias("f"))
        .withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))))
    )


def frequent_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``LONGEST`` words found ``min_count`` times, and all words of each language.

    A phrase is never more frequent than its words. So words are first counted by their place in a
    table of fixed size, then phrases of frequent words. Only what may be frequent by its place
    is counted exactly.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    frequent = _frequent_places(texts, min_count, _frequent_places(texts, min_count))
    found = durable(count_phrases(texts, frequent).where((F.col("f") >= min_count) | (F.col("words") == 0)))
    return found.where("words > 0"), found.where("words = 0").select("lang", F.col("f").alias("n"))


def _joined(words: Column, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of two or more words at their weakest cut, with ``l``, ``r`` and ``score``.

    Cut after its first words, a phrase that occurs ``a`` times scores 2,000,000 a / (l + r),
    rounded down, with ``l`` and ``r`` the frequencies of both parts. The lowest score counts.
    """
    words, cut = F.split("phrase", " "), F.col("cut")
    cuts = (
        phrases.where("words > 1")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("left", _joined(words, 1, cut))
        .withColumn("right", _joined(words, cut + 1, F.col("words") - cut))
    )
    part = lambda name, f: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    # Decimals hold the product of the largest counts.
    score = F.expr("cast(2000000 as decimal(18, 0)) * cast(f as decimal(19, 0)) div (l + r)")
    return (
        cuts.join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "words", F.col("f").alias("a"))
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "words", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _inside(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases found inside a longer one that occurs at least ``percent`` % as often."""
    words = F.split("phrase", " ")
    spans = F.array(
        *[F.struct(F.lit(i).alias("first"), F.lit(n).alias("count"))
          for n in range(2, LONGEST) for i in range(1, LONGEST - n + 2)]
    )
    return (
        phrases.where("words > 2")
        .select("lang", "f", "words", words.alias("all"), F.explode(spans).alias("span"))
        .where("span.count < words and span.first + span.count - 1 <= words")
        .groupBy("lang", _joined(F.col("all"), F.col("span.first"), F.col("span.count")).alias("phrase"))
        .agg(F.max("f").alias("longer"))
        .join(phrases, ["lang", "phrase"])
        .where(100 * F.col("longer").cast("decimal(19, 0)") >= percent * F.col("f").cast("decimal(19, 0)"))
        .select("lang", "phrase")
    )


def mine_phrases(docs: DataFrame, min_count: int = 30, top: int = 2000, percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words in each language whose words go together most.

    ``docs`` has ``lang`` (NULL: ``und``) and ``text`` (NULL: empty). Words are lower-cased (A-Z), and
    phrases don't cross punctuation or line ends. All occurrences count, overlapping and
    repeated ones too. Phrases found under ``min_count`` times are left out, and so are those
    inside a longer one at least ``percent`` % as frequent. Returns ``lang``, ``rank``, ``phrase``, ``a`` (its
    occurrences), ``l``, ``r`` and ``score`` as in :func:`score_phrases`, and ``n``, all words of
    the language. Ties go to the more frequent phrase, then to the first by its bytes.
    """
    phrases, totals = frequent_phrases(docs, min_count)
    kept = score_phrases(phrases).join(_inside(phrases, percent), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part come first, so that no task sorts a whole language.
    kept = kept.withColumn("part", F.pmod(F.hash("phrase"), F.lit(64)))
    for part in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
        kept = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return mine_phrases(read_table(spark, folder, "documents"))
