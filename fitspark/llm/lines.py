"""Remove lines that many documents share."""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.llm.arrow import map_rows
from fitspark.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer white space, A-Z lower-cased; None if it is short."""
    line = line.strip(WHITE_SPACE)
    if len(line) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass").lower())


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents from all but one of them.

    Lines are compared without outer white space and with A-Z lower-cased; those
    shorter than ``min_chars`` characters are never dropped. The document with the
    largest ``doc_id`` keeps the line, as often as it has it. Returns ``doc_id``,
    ``text`` (the other lines in their order), ``n_lines`` before and ``n_dropped``,
    one row per row of ``docs``. A NULL text is one empty line. Rows that repeat a
    ``doc_id`` count as one document; rows without one stay as they are and don't
    count. Other columns are ignored.

    Only hashes of lines are shuffled by line, once per document, and counted
    before the shuffle; texts are shuffled once, to meet what they lose.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def keys(doc_id: int, text: str) -> list[tuple]:
        found = {line_key(line, min_chars) for line in text.split("\n")} - {None}
        return [(key, doc_id) for key in found]

    lines = map_rows(
        docs.where("doc_id is not null and text is not null"), keys, "key binary, doc_id long"
    ).distinct()
    shared = (
        lines.groupBy("key")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    lost = (
        lines.join(shared, "key")
        .where("doc_id < keeper")
        .groupBy(F.col("doc_id").alias("loser"))
        .agg(F.collect_list("key").alias("lost"))
    )

    def kept(doc_id: int, text: str | None, lost: list | None) -> list[tuple]:
        lines = (text or "").split("\n")
        gone = set(lost or ())
        left = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
        return [(doc_id, "\n".join(left), len(lines), len(lines) - len(left))]

    return map_rows(
        docs.join(lost, docs["doc_id"] == lost["loser"], "left").select("doc_id", "text", "lost"),
        kept,
        "doc_id long, text string, n_lines long, n_dropped long",
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to shared lines, with a digest of what it keeps."""
    kept = drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
