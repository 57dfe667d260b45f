"""A training corpus from raw documents, stage by stage.

Each stage is a function of (spark, docs, folder of tables) that works on all
documents its predecessor kept. Its result is written as Parquet and read again
before the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fitspark.llm import decontaminate, mixing, sharding, simhash, toxicity
from fitspark.session import shared_folder
from fitspark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text the learned lexicon doesn't find toxic."""
    return toxicity.remove_toxic(docs, toxicity.document_lexicon(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Rows that repeat a ``doc_id`` count as one document, and rows without one are
    kept, because nothing tells them apart.
    """
    return simhash.one_of_each_group(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.remove_passages(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mixing.mix(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in shards of nearly equal bytes."""
    return sharding.with_law(sharding.shard_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmarks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``.

    Stage results go to a new folder under the cluster's shared checkpoint folder.
    """
    shared = shared_folder(spark)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    target = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
