"""Deal documents to shards of nearly equal bytes by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.session import durable
from fitspark.sources.tables import read_table

#: Bytes that a stored document takes besides its text.
ROW_BYTES = 8
#: Groups of documents that are combined in one task, about.
GROUPS_IN_TASK = 5_000
#: A group above this part of an even share is placed before all smaller ones.
LARGE = 1 / 50
#: Documents that are numbered together within a shard, about.
NUMBERED_TOGETHER = 5_000


def differencing(loads: list[list[int]]) -> list[list[int]]:
    """Combine partial partitions into one; returns each part's slots in the result.

    Every part has one load per slot. The two parts with the largest spread are
    added, heaviest slot to lightest, until one is left. Result slots are in
    descending order of load. Equal spreads keep the order of ``loads``.
    """
    slots = len(loads[0])
    nodes: list[tuple] = []
    heap: list[tuple] = []

    def push(sums: list[int], children: tuple) -> None:
        order = sorted(range(slots), key=lambda s: (-sums[s], s))
        place = [0] * slots
        for rank, slot in enumerate(order):
            place[slot] = rank
        ranked = [sums[s] for s in order]
        heapq.heappush(heap, (ranked[-1] - ranked[0], len(nodes), ranked))
        nodes.append((place, children))

    for part in loads:
        push(part, ())
    while len(heap) > 1:
        _, a, heavy = heapq.heappop(heap)
        _, b, light = heapq.heappop(heap)
        push([x + y for x, y in zip(heavy, reversed(light), strict=True)], (a, b))
    final: list = [None] * len(nodes)
    final[-1] = list(range(slots))
    for k in range(len(nodes) - 1, -1, -1):
        place, children = nodes[k]
        final[k] = [final[k][rank] for rank in place]
        if children:
            final[children[0]] = final[k]
            final[children[1]] = final[k][::-1]
    return final[: len(loads)]


def _level(held: list[int], load: int) -> int:
    """Height that ``load`` reaches when poured over slots that already hold ``held``."""
    low, below = sorted(held), 0
    for n, height in enumerate(low, 1):
        below += height
        if n == len(low) or load + below <= n * low[n]:
            break
    return (load + below) // n


def _fill(held: list[int], loads: list[int]) -> list[int]:
    """Slot for each of ``loads``, to level slots that already hold ``held``.

    Slots above the level that can be reached get nothing.
    """
    level = _level(held, sum(loads))
    free = [slot for slot, height in enumerate(held) if height <= level]
    empty = [0] * (len(free) - 1)
    first, *places = differencing([[held[s] for s in free], *([load, *empty] for load in loads)])
    slot = dict(zip(first, free, strict=True))
    return [slot[place[0]] for place in places]


def balanced_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Deal indivisible groups to ``shards`` shards with nearly equal loads.

    ``groups`` has ``part`` (STRING, unique) and ``load`` (BIGINT). Returns ``part``
    and ``shard``. The few large groups are placed first. Then bounded sets of the
    others are dealt in tasks, each so that it fills its part of the room that the
    large ones leave. One set is kept for the end and evens out what differences
    remain; only this set and the large groups come to the driver.
    """
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("load"), F.lit(0))).first()
    sets = count // GROUPS_IN_TASK + 1
    hashed = F.pmod(F.xxhash64("part"), F.lit(sets))
    if sets > 1:
        hashed = F.when(F.col("load") > int(total / shards * LARGE), -1).otherwise(hashed)
    groups = durable(groups.select("part", "load", hashed.cast("long").alias("set")))
    near = sorted(groups.where("set <= 0").select("set", "part", "load").collect())
    rest = total - sum(load for _, _, load in near)
    held, own = [0] * shards, []

    def place(rows: list) -> None:
        for (_, part, load), shard in zip(rows, _fill(held, [r[2] for r in rows]), strict=True):
            held[shard] += load
            own.append((part, shard))

    place([r for r in near if r[0] < 0])
    large = list(held)

    def dealt(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        # Another order of shards in every set, so that remainders don't add up in one shard.
        order = random.Random(int(group["set"].iloc[0])).sample(range(shards), shards)
        load = int(group["load"].sum())
        slots = _fill([large[s] * load // max(rest, 1) for s in order], group["load"].tolist())
        return group.assign(shard=[order[s] for s in slots])[["part", "load", "shard"]]

    placed = groups.where("set > 0").groupBy("set")
    placed = durable(placed.applyInPandas(dealt, "part string, load long, shard int"))
    for shard, load in placed.groupBy("shard").agg(F.sum("load")).collect():
        held[shard] += load
    place([r for r in near if r[0] == 0])
    near_shards = groups.sparkSession.createDataFrame(own, "part string, shard int")
    return placed.select("part", "shard").union(near_shards)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and place within the shard for every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``),
    ``text_crc32``, ``shard`` (from 0) and ``slot``, which numbers the rows of a
    shard from 0 without gaps. Documents with equal texts share a shard, NULL
    texts among themselves; a NULL text has no bytes and checksum 0. Repeated
    rows are stored as often as they occur. A group larger than an even share
    fills its shard alone, as far as the others allow. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = durable(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.coalesce(F.md5("text"), F.lit("")).alias("part"),
        )
    )
    groups = rows.groupBy("part").agg(F.sum("size").alias("load"))
    placed = rows.join(balanced_shards(groups, shards), "part")
    chunks = rows.count() // NUMBERED_TOGETHER + 1
    placed = durable(
        placed.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "part"), F.lit(chunks)))
    )
    before = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = before.select(
        "shard",
        "chunk",
        F.expr(
            "coalesce(sum(n) over (partition by shard order by chunk "
            "rows between unbounded preceding and 1 preceding), 0)"
        ).alias("before"),
    )
    number = F.expr("row_number() over (partition by shard, chunk order by doc_id, part) - 1")
    return (
        placed.withColumn("number", number)
        .join(before, ["shard", "chunk"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot")
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return with_law(shard_documents(read_table(spark, folder, "documents")))


def with_law(placed: DataFrame) -> DataFrame:
    """Name the law that the shards keep: ``bytes``, so a further shard moves rows freely."""
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
