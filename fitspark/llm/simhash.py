"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.llm.arrow import map_rows, to_bytes
from fitspark.llm.graph import components
from fitspark.session import durable
from fitspark.sources.tables import read_table

#: Seed of the shingle hash (XXH64).
HASH_SEED = 42
#: Bits in a segment of a fingerprint.
SEGMENT = 3


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased and words split at ASCII white space. Every run of
    ``shingle_words`` words is hashed, repeats included; a shorter text is one
    shingle. A bit is 1 if more than half of the hashes have it. A text without
    words has fingerprint 0.
    """
    words = to_bytes(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 100_000):
        stop = min(last, at + 100_000)
        upto = ends[np.minimum(np.arange(at, stop) + shingle_words, len(words)) - 1]
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                for a, b in zip(starts[at:stop].tolist(), upto.tolist(), strict=True)
            ),
            np.uint64,
            stop - at,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (BIGINT) of every document."""
    return map_rows(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda doc_id, text: [(doc_id, fingerprint(text, shingle_words))],
        "doc_id long, fingerprint long",
    )


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Components of distinct fingerprints that differ in at most two bits.

    ``prints`` has one column, ``fingerprint``, without repeats. Returns ``node``
    and ``root`` for fingerprints with a partner.

    A fingerprint is embedded as the bit counts of its 22 segments. One flipped bit
    moves one count by one, so the Manhattan distance of the counts never exceeds
    the bit distance. Each point enters its own grid cell and those next to it:
    points at distance two or less always meet in a cell, and one that is alone in
    all its cells has no partner. The others are verified exactly: two
    fingerprints differ in at most two bits if and only if one flip or none turns
    both into the same value, so all that share such a value are linked to the
    smallest. No pairs within a cell or a group are formed.
    """
    f = F.col("fingerprint")
    firsts = range(0, 64, SEGMENT)
    ones = _long(sum(1 << bit for bit in firsts))
    counts = sum(
        (F.shiftrightunsigned(f, shift).bitwiseAND(ones) for shift in range(1, SEGMENT)),
        f.bitwiseAND(ones),
    )
    # Counts are kept modulo four in two bits each: there, one more and one less are
    # the count with its last or both bits flipped.
    steps = {0} | {(flip << bit) % (1 << 64) for bit in firsts for flip in (1, 3)}
    near = F.array(*[counts.bitwiseXOR(_long(step)) for step in sorted(steps)])
    cells = prints.select(f, F.explode(near).alias("cell"))
    crowded = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    close = cells.join(crowded, "cell").select("fingerprint").distinct()

    values = F.array(f, *[f.bitwiseXOR(_long(1 << bit)) for bit in range(64)])
    shared = close.select(f, F.explode(values).alias("value"))
    least = shared.groupBy("value").agg(
        F.min("fingerprint").alias("least"), F.count("*").alias("n")
    )
    edges = (
        shared.join(least.where("n > 1").drop("n"), "value")
        .where("fingerprint != least")
        .select("fingerprint", "least")
    )
    return components(edges)


def _long(bits: int) -> Column:
    """64 bits as a signed number."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of two bits or less.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (BIGINT) and
    ``component_id``, the smallest ``doc_id`` of its group. Texts that are NULL,
    empty or blank have fingerprint 0 and are linked like any other. Repeated
    rows stay repeated. Rows without a ``doc_id`` get their group's id, which is
    NULL if no member has one. Other columns are ignored.
    """
    prints = durable(fingerprints(docs, shingle_words))
    first = durable(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = linked_fingerprints(first.select("fingerprint"))
    rooted = first.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near-duplicates.

    All columns are kept. Rows that repeat a ``doc_id`` are one document, of which
    one row stays. Rows without a ``doc_id`` can't be told apart and all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle_words)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(others, "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))
