"""Remove passages that repeat earlier text, within and across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitspark.llm.arrow import map_batches, map_rows, record_batch, to_bytes
from fitspark.session import durable
from fitspark.sources.tables import read_table

#: Words in an anchor, the part of a passage that is compared first.
ANCHOR = 6
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _FACTOR
    return values ^ (values >> np.uint64(29))


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    count = max(len(words) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * _FACTOR + words[k : k + count]
    return _mixed(total)


def _stretches(texts: list, window: int) -> tuple[np.ndarray, ...]:
    """Winnow texts: stretches of consecutive windows that share an anchor.

    A window's anchor is its part of ``ANCHOR`` words with the smallest hash, so
    equal windows have equal anchors. Returns the hashes of all words, the first
    word of each text, and per stretch the anchor, the text's number, the first
    window (as a position among all words) and the number of windows.
    """
    split = [to_bytes(text).split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    firsts = np.cumsum(lengths) - lengths
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(word) for words in split for word in words),
        np.uint64,
        int(lengths.sum()),
    )
    count = max(len(hashes) - window + 1, 0)
    anchors = _sequences(hashes, ANCHOR)
    least, at = anchors[:count].copy(), np.zeros(count, np.int64)
    for k in range(1, window - ANCHOR + 1):
        here = anchors[k : k + count]
        smaller = here < least
        least[smaller], at[smaller] = here[smaller], k
    text = np.repeat(np.arange(len(texts)), lengths)
    windows = np.flatnonzero(text[:count] == text[window - 1 : window - 1 + count])
    place = windows + at[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (place[1:] != place[:-1]) | (windows[1:] != windows[:-1] + 1)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(windows)))
    first = windows[begin]
    return hashes, firsts, least[first], text[first], first, size


def _repeated(anchor, window, doc_id, start) -> np.ndarray:
    """Which windows also start earlier, in order of document and place."""
    order = np.lexsort((start, doc_id, window, anchor))
    a, w, d, s = anchor[order], window[order], doc_id[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (w[1:] != w[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    found = np.empty(len(order), bool)
    found[order] = (d != d[first]) | (s != s[first])
    return found


def _each(size: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several runs."""
    return np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)


class _Stretches:
    """Stretches of one or more anchors with the hashes of their windows."""

    def __init__(self, anchor, doc_id, start, windows: list[bytes]):
        self.anchor, self.doc_id, self.start, self.windows = anchor, doc_id, start, windows

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> _Stretches:
        return cls(*[batch.column(i).to_numpy() for i in range(3)], batch.column(3).to_pylist())

    def __add__(self, other: _Stretches) -> _Stretches:
        joined = [
            np.concatenate((getattr(self, x), getattr(other, x)))
            for x in ("anchor", "doc_id", "start")
        ]
        return _Stretches(*joined, self.windows + other.windows)

    def take(self, rows: np.ndarray) -> _Stretches:
        return _Stretches(
            self.anchor[rows],
            self.doc_id[rows],
            self.start[rows],
            [self.windows[i] for i in np.flatnonzero(rows)],
        )

    def compare(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Repeated runs of windows (document, first, number), and the stretches with others."""
        size = np.array([len(w) // 8 for w in self.windows], np.int64)
        row, step = np.repeat(np.arange(len(size)), size), _each(size)
        hashes = np.frombuffer(b"".join(self.windows), np.uint64)
        start = self.start[row] + step
        gone = _repeated(self.anchor[row], hashes, self.doc_id[row], start)
        left = np.bincount(row[~gone], minlength=len(size)) > 0
        row, start = row[gone], start[gone]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
        begin = np.flatnonzero(new)
        number = np.diff(np.append(begin, len(row)))
        return [self.doc_id[row[begin]], start[begin], number], left


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows whose words also start earlier: ``doc_id``, first ``start`` and number ``n``.

    Seed: anchors that occur once are dropped by a count that is summed before
    the shuffle. Extend: the windows to both sides of the other anchors are
    compared among those with the same anchor. What repeats within a batch is
    settled before that shuffle, so a passage in very many documents sends about
    one row per batch, and a task keeps only the first of equal windows.
    """

    def seeds(doc_ids: list, texts: list) -> list:
        _, firsts, anchor, text, first, _ = _stretches(texts, window)
        return [anchor.view(np.int64), np.array(doc_ids, np.int64)[text], first - firsts[text]]

    anchors = map_batches(docs, seeds, "anchor long, doc_id long, start int")
    counts = anchors.groupBy("anchor").agg(F.count("*").alias("n"))
    # Kept as a table, so that the join starts from two plain shuffles and can split a hot anchor.
    common = durable(counts.where("n > 1").select("anchor"))
    places = (
        anchors.join(common, "anchor")
        .groupBy(F.col("doc_id").alias("seeded"))
        .agg(F.collect_set("start").alias("starts"))
    )

    extended = "anchor long, doc_id long, start int, windows binary, n int"

    def extend(doc_ids: list, texts: list, starts: list) -> list:
        hashes, firsts, anchor, text, first, size = _stretches(texts, window)
        seeded = np.concatenate([np.array(s, np.int64) + f for s, f in zip(starts, firsts)])
        chosen = np.isin(first, seeded)
        anchor, text, first, size = anchor[chosen], text[chosen], first[chosen], size[chosen]
        sequences = _sequences(hashes, window)
        found = _Stretches(
            anchor.view(np.int64),
            np.array(doc_ids, np.int64)[text],
            first - firsts[text],
            [sequences[a : a + n].tobytes() for a, n in zip(first.tolist(), size.tolist())],
        )
        (doc_id, start, number), left = found.compare()
        kept = found.take(left)
        return [
            np.concatenate((kept.anchor, doc_id)),
            np.concatenate((kept.doc_id, doc_id)),
            np.concatenate((kept.start, start)),
            kept.windows + [None] * len(doc_id),
            np.concatenate((np.zeros(len(kept.anchor), np.int64), number)),
        ]

    stretches = map_batches(
        docs.join(places, docs["doc_id"] == places["seeded"]).select("doc_id", "text", "starts"),
        extend,
        extended,
    )
    result = StructType.fromDDL("doc_id long, start int, n int")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, pending = to_arrow_schema(result), None
        for batch in batches:
            known = batch.filter(batch.column(3).is_null())
            yield record_batch([known.column(i) for i in (1, 2, 4)], arrow)
            batch = batch.filter(batch.column(3).is_valid())
            if batch.num_rows:
                pending = pending + _Stretches.read(batch) if pending else _Stretches.read(batch)
                repeated, left = pending.compare()
                yield record_batch(repeated, arrow)
                # Rows come in order of their anchors; only the last can go on.
                pending = pending.take(left & (pending.anchor == pending.anchor[-1]))

    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(settle, result)


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a run of ``window`` or more words that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one. Words are split at ASCII white space. Returns ``doc_id``, ``text`` (the
    words left, joined by spaces), ``n_words`` before and ``n_removed``, one row per
    row of ``docs``. A NULL text has no words. Rows that repeat a ``doc_id`` are
    taken for the same document. Rows without one lose nothing and are compared
    with nothing. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null")
    runs = (
        repeated_windows(named, window)
        .groupBy(F.col("doc_id").alias("repeating"))
        .agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    )

    def kept(doc_id: int, text: str | None, runs: list | None) -> list[tuple]:
        words = to_bytes(text).split()
        left = words
        if runs:
            gone = np.zeros(len(words), bool)
            for run in runs:
                gone[run["start"] : run["start"] + run["n"] + window - 1] = True
            left = [words[i] for i in np.flatnonzero(~gone)]
        joined = b" ".join(left).decode("utf-8", "surrogatepass")
        return [(doc_id, joined, len(words), len(words) - len(left))]

    every = named.join(runs, named["doc_id"] == runs["repeating"], "left")
    no_runs = F.lit(None).cast(runs.schema["runs"].dataType)
    without = docs.where("doc_id is null").withColumn("runs", no_runs)
    return map_rows(
        every.select("doc_id", "text", "runs").union(without),
        kept,
        "doc_id long, text string, n_words long, n_removed long",
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words every document loses to earlier passages, with a digest of what it keeps."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
