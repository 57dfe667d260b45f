"""Token totals by source, language and tokenizer, kept up to date by signed changes."""

from __future__ import annotations

import base64
import os
import re
import uuid
from functools import lru_cache

import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.llm.arrow import map_batches
from fitspark.session import shared_folder
from fitspark.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: Broadcast) -> tiktoken.Encoding:
    """The tokenizer, built once per worker process."""
    pairs = (line.split() for line in ranks.value.splitlines())
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def count_tokens(docs: DataFrame, rank_file: str, tokenizer: str) -> DataFrame:
    """Tokens of every document by a byte-level vocabulary, a file of merge ranks.

    Returns ``doc_id``, the keys of the totals and ``tokens``. ``tokenizer`` names
    the tokenizer's version. The file is read here and sent to the tasks. NULL
    and empty texts have no tokens, and special tokens are plain text. Other
    columns are ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(doc_ids: list, sources: list, langs: list, texts: list) -> list:
        encode = _encoding(ranks).encode_ordinary
        tokens = [len(encode(text)) if text else 0 for text in texts]
        return [doc_ids, sources, langs, [tokenizer] * len(texts), tokens]

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "source", "lang", "text"),
        counted,
        "doc_id long, source string, lang string, tokenizer string, tokens long",
    )


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add counted documents to the totals."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take counted documents out of the totals."""
    return counts.select(
        *KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens")
    )


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts ``before`` by those ``after``, under any keys."""
    return deletes(before).union(inserts(after))


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """Folder of each finished batch; of two finished attempts, the first by name counts."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/*/*/_SUCCESS")
    system = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[str, str] = {}
    for status in system.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        batch = attempt.getParent().getName()
        found[batch] = min(found.get(batch, attempt.toString()), attempt.toString())
    return found


def commit(changes: DataFrame, store: str, batch: str) -> bool:
    """Add the changes of ``batch`` to the totals in the folder ``store``, once.

    The changes are summed and written to a folder of their own, which counts
    from the moment Spark marks it finished. A batch that is already there is left
    alone, so a job may repeat a commit after any failure. Says whether it wrote.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch):
        raise ValueError(f"not a batch name: {batch!r}")
    if batch in _committed(changes.sparkSession, store):
        return False
    summed = changes.groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    summed.write.parquet(f"{store}/{batch}/{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches.

    NULL keys are groups of their own. Groups whose documents are all deleted are left out.
    """
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    paths = sorted(_committed(spark, store).values())
    changes = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    summed = changes.groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return summed.where("documents != 0 or tokens != 0")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token totals of all documents, committed as one batch to a new store.

    ``tokenizers`` is the folder of vocabularies, by default that in the
    environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    store = f"{shared_folder(spark)}/token-totals-{uuid.uuid4().hex}"
    counts = count_tokens(read_table(spark, folder, "documents"), file, "byte_bpe_50k")
    commit(inserts(counts), store, "documents")
    return totals(spark, store)
