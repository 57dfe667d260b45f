"""Find and remove benchmark passages in documents with a suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.llm.arrow import map_rows, to_bytes
from fitspark.session import durable
from fitspark.sources.tables import read_table

#: A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of benchmark text in one automaton; a larger benchmark is scanned in blocks.
BLOCK_BYTES = 16_000_000


class Passages:
    """Suffix automaton over the words of many texts.

    A state stands for all passages that end at the same places. ``step`` follows
    a document word by word and keeps the longest passage, of at most ``window``
    words, that ends at the current word.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, str, int]] = []
        for item, text in items:
            last = 0
            words = WORD.findall(to_bytes(text).lower())
            for count, word in enumerate(words, 1):
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                if count >= window or count == len(words):
                    ends.append((last, item, min(count, window)))
        #: Per state, the items with a window that ends there, by the window's length.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for state, item, size in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        self.shortest = min((size for _, _, size in ends), default=0)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` to the text that ends in state ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        added = None if known is not None else self._state(self.length[last] + 1, 0, {})
        at = last
        while added is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = added
            at = self.link[at]
        if at < 0:
            return added
        target = self.next[at][word]
        if self.length[target] > self.length[at] + 1:
            copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
            self.link[target] = copy
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = copy
                at = self.link[at]
            target = copy
        if added is None:
            return target
        self.link[added] = target
        return added

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Windows that occur in ``words``: first word, word after the last, item ids."""
        if not self.shortest:
            return
        # Only a run of known words at least as long as the shortest window can match.
        known = bytes(map(self.vocabulary.__contains__, words))
        begin = known.find(b"\1" * self.shortest)
        while begin >= 0:
            end = known.find(b"\0", begin)
            end = len(words) if end < 0 else end
            yield from self._walk(words, begin, end)
            begin = known.find(b"\1" * self.shortest, end)

    def _walk(
        self, words: list[bytes], begin: int, end: int
    ) -> Iterator[tuple[int, int, set[str]]]:
        state = matched = 0
        for at in range(begin, end):
            word = self.vocabulary[words[at]]
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched > self.window:
                matched = self.window
            while matched <= self.length[self.link[state]] and state:
                state = self.link[state]
            if matched < self.shortest:
                continue
            above = state
            while above > 0:
                for size, items in self.windows.get(above, {}).items():
                    if size <= matched:
                        yield at + 1 - size, at + 1, items
                above = self.link[above]


@lru_cache(maxsize=1)
def _passages(block: Broadcast, window: int) -> Passages:
    """The automaton of a block, built once per worker process."""
    return Passages(block.value, window)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def block_count(items: DataFrame) -> int:
    """Blocks that keep each near ``BLOCK_BYTES``."""
    return (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1


def benchmark_blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items as lists of bounded size.

    Items are dealt to blocks by their hash. A block comes to the driver only when
    it is asked for. NULL texts are left out.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "text is not null"
    )
    count = block_count(items)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for k in range(count):
        yield [(r[0] or "", r[1]) for r in items.where(block == k).collect()]


def _written(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Materialise a scan and release its block, which a checkpoint no longer needs."""
    docs = durable(docs)
    if docs.sparkSession.sparkContext.getCheckpointDir():
        shared.destroy()
    return docs


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of ``docs`` that lie in a window of a benchmark item.

    A window is ``window`` consecutive words of an item, or all of a shorter
    one. Adds ``n_words``, ``spans`` (merged word ranges that are hit, as
    ``[first, after last]``) and ``item_ids`` (sorted) to ``doc_id`` and ``text``.
    Texts without words, NULL among them, have no spans, and an empty benchmark
    hits nothing. Repeated rows are judged alike. Other columns are dropped.
    """
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<int>>").alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    several = block_count(items) > 1
    for block in benchmark_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = _scan(found, shared, window)
        found = _written(found, shared) if several else found
    return found


def _scan(docs: DataFrame, shared: Broadcast, window: int) -> DataFrame:
    def rows(doc_id: int, text: str, _: int, spans: list, item_ids: list) -> list[tuple]:
        words = WORD.findall(to_bytes(text).lower())
        spans, hit = [list(span) for span in spans], set(item_ids)
        for start, end, items in _passages(shared, window).matches(words):
            if spans and spans[-1][0] <= start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
            hit |= items
        return [(doc_id, text, len(words), _merged(spans), sorted(hit))]

    return map_rows(docs, rows, docs.schema)


def _without(text: str, spans: list[list[int]]) -> str:
    """The text without some ranges of its words and what lies between these words."""
    data = to_bytes(text)
    places = [m.span() for m in WORD.finditer(data.lower())]
    for a, b in reversed(spans):
        data = data[: places[a][0]] + data[places[b - 1][1] :]
    return data.decode("utf-8", "surrogatepass")


def remove_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """Cut benchmark passages out of documents.

    Every span of hit words is removed from the text with what lies between its
    words; a document whose hit words exceed the share ``max_coverage`` is
    dropped whole. Texts that are not hit stay as they are, NULL included. All
    columns of ``docs`` are kept, and ``n_chars`` is set anew where it exists and
    the text changed. Texts are cut again until no window is left, because the
    words around a cut can form one. The whole benchmark counts at every cut, also
    where it is scanned in blocks.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    packed = docs.select("text", others.alias("row"))

    def cut(text: str, spans: list[list[int]], first: int | None) -> tuple[str, int] | None:
        """The text without ``spans`` and its words before any cut; None if too many are hit."""
        words = len(WORD.findall(to_bytes(text).lower()))
        first = words if first is None else first
        left = words - sum(b - a for a, b in spans)
        return None if first - left > max_coverage * first else (_without(text, spans), first)

    several = block_count(items) > 1
    cleaned = (_cut_by_blocks if several else _cut_by_block)(packed, items, window, cut)
    out = []
    for field in docs.schema.fields:
        old = F.col("text") if field.name == "text" else F.col("row").getField(field.name)
        if field.name == "n_chars":
            old = F.when(F.col("changed"), F.char_length("text").cast(field.dataType)).otherwise(old)
        out.append(old.alias(field.name))
    return cleaned.select(*out)


def _hits(shared: Broadcast, window: int, text: str | None) -> list[list[int]]:
    found = _passages(shared, window).matches(WORD.findall(to_bytes(text).lower()))
    return _merged([[a, b] for a, b, _ in found])


def _cut_by_block(packed: DataFrame, items: DataFrame, window: int, cut: Callable) -> DataFrame:
    """Cut each text to the end at once, as one block holds the whole benchmark."""
    shared = packed.sparkSession.sparkContext.broadcast(next(benchmark_blocks(items)))

    def clean(text: str | None) -> str | None:
        first = None
        while spans := _hits(shared, window, text):
            result = cut(text, spans, first)
            if result is None:
                return None
            text, first = result
        return text

    # Declared nondeterministic so that the filter and the result share one call.
    cleaned = F.udf(clean, "string", useArrow=True).asNondeterministic()
    packed = packed.withColumn("clean", cleaned("text")).where("text is null or clean is not null")
    return packed.select(
        F.col("clean").alias("text"), "row", (~F.col("clean").eqNullSafe(F.col("text"))).alias("changed")
    )


def _cut_by_blocks(packed: DataFrame, items: DataFrame, window: int, cut: Callable) -> DataFrame:
    """Collect the hits of all blocks before each cut; only texts that were cut are scanned again."""
    none = F.array().cast("array<array<int>>").alias("spans")
    cut_once = F.udf(cut, "text string, first long", useArrow=True).asNondeterministic()
    left = packed.select("text", "row", F.lit(None).cast("long").alias("first"), none)
    clean = []
    while not clean or not left.isEmpty():
        for block in benchmark_blocks(items):
            left = _add_hits(left, block, window)
        clean.append(left.where("size(spans) = 0"))
        result = left.where("size(spans) > 0").select("row", cut_once("text", "spans", "first").alias("cut"))
        left = durable(result.where("cut is not null").select("cut.text", "row", "cut.first", none))
    return reduce(DataFrame.union, clean).select(
        "text", "row", F.col("first").isNotNull().alias("changed")
    )


def _add_hits(docs: DataFrame, block: list[tuple[str, str]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def joined(text: str | None, spans: list) -> list[list[int]]:
        return _merged([list(span) for span in spans] + _hits(shared, window, text))

    add = F.udf(joined, "array<array<int>>", useArrow=True)
    return _written(docs.withColumn("spans", add("text", "spans")), shared)


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in benchmark items, with a digest of the items."""
    found = find_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0]
    )
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
