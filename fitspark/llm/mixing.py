"""Mix sources to target weights by entropy balancing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.session import durable
from fitspark.sources.tables import read_table

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose rates are rounded together, about.
ROUNDING_GROUP = 2_000
#: A document with more than this part of its source's words is rounded before the others.
LARGE = 1 / 1000


def weighted_targets(
    sizes: list[tuple[str | None, int]],
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    cap: float = 2.0,
) -> dict[str | None, float]:
    """Words that each source should give to the mix.

    ``sizes`` lists each source with its words. Sources in order of their names'
    code points, NULL last, take ``weights`` in turn and divide ``share`` times
    all words. None gives more than ``cap`` times what it has; the excess goes to
    the others by weight until none is above.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(ordered)}
    left, targets, open_sources = share * sum(n for _, n in sizes), {}, dict(ordered)
    while open_sources:
        unit = left / sum(weight[name] for name in open_sources)
        full = [name for name, size in open_sources.items() if unit * weight[name] > cap * size]
        for name in full:
            targets[name] = cap * open_sources.pop(name)
            left -= targets[name]
        if not full:
            return targets | {name: unit * weight[name] for name in open_sources}
    return targets


def balanced_rates(
    docs: DataFrame,
    targets: dict[str, dict[str | None, float]],
    cap: float = 2.0,
    tolerance: float = 1e-6,
    max_rounds: int = 100,
) -> DataFrame:
    """Add ``rate``, how often each document should be taken, to meet word targets.

    ``docs`` has ``size`` and the columns named in ``targets``, which gives the
    words wanted for each value of each column. Of all rates that meet the
    targets, these stay closest to one in relative entropy over words: the
    exponential of one multiplier for each of the document's values, at most
    ``cap``. The multipliers solve the convex dual by Newton steps, one column
    after another; each step takes its sums and slopes from a Spark aggregation.
    Only the multipliers come to the driver, one for each value with a target.
    Values without a target, or with none wanted, get rate 0.
    """
    spark, columns = docs.sparkSession, list(targets)
    cells = durable(docs.groupBy(*columns).agg(F.sum("size").cast("double").alias("mass")))
    multipliers = {
        c: {value: 0.0 for value, wanted in targets[c].items() if wanted > 0} for c in columns
    }

    def rated(rows: DataFrame) -> DataFrame:
        total = F.lit(0.0)
        for k, c in enumerate(columns):
            kind = rows.schema[c].dataType.simpleString()
            known = spark.createDataFrame(
                list(multipliers[c].items()), f"value{k} {kind}, step{k} double"
            )
            rows = rows.join(known, F.col(c).eqNullSafe(F.col(f"value{k}")), "left").drop(f"value{k}")
            total = total + F.col(f"step{k}")
        rate = F.coalesce(F.least(F.exp(total), F.lit(float(cap))), F.lit(0.0))
        return rows.withColumn("rate", rate).drop(*[f"step{k}" for k in range(len(columns))])

    for _ in range(max_rounds):
        furthest = 0.0
        for c in columns:
            taken = rated(cells).groupBy(c).agg(F.sum(F.col("mass") * F.col("rate")))
            for value, words in taken.collect():
                if words and value in multipliers[c]:
                    gap = (targets[c][value] - words) / words
                    multipliers[c][value] += max(-1.0, min(1.0, gap))
                    furthest = max(furthest, abs(gap))
        if furthest < tolerance:
            break
    return rated(docs)


def _round_rates(rows: Iterable[tuple[int, int, float]]) -> list[int]:
    """Whole copies for documents of (words, repeats, rate), the largest first.

    Each document takes its rate rounded down or up, whichever brings the words
    taken so far closer to those wanted so far; small documents come last and
    leave hardly any difference. Documents without words count as one word.
    """
    copies, behind = [], 0.0
    for size, repeats, rate in rows:
        words = max(size, 1) * repeats
        low = math.floor(rate + 1e-9)
        behind += (rate - low) * words
        up = rate - low > 1e-9 and behind >= words / 2
        behind -= up * words
        copies.append(low + up)
    return copies


def _rounded(rated: DataFrame, *together: str) -> DataFrame:
    """Replace ``rate`` by whole ``copies``, for rows with equal ``together`` at once."""

    columns = ["doc_id", "source", "size", "repeats", "source_size", "target", "copies"]

    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "named", "doc_id"], ascending=[False, False, True])
        rows = zip(group["size"], group["repeats"], group["rate"], strict=True)
        return group.assign(copies=_round_rates(rows))[[*columns, "named"]]

    # A NULL among whole numbers would turn all of a group's ids into floating-point ones.
    whole = rated.withColumns(
        {"named": F.col("doc_id").isNotNull(), "doc_id": F.coalesce("doc_id", F.lit(0)).cast("long")}
    )
    copies = whole.groupBy(*together).applyInPandas(
        rounded,
        "doc_id long, source string, size long, repeats long, source_size long, "
        "target double, copies long, named boolean",
    )
    return copies.withColumn("doc_id", F.when(F.col("named"), F.col("doc_id"))).select(*columns)


def mix_copies(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    cap: float = 2.0,
) -> DataFrame:
    """How often to take each document so that sources meet their target weights.

    Returns ``doc_id``, ``source``, ``size`` (words), ``repeats``, ``source_size``,
    ``target`` and ``copies``: one row for each distinct (doc_id, source, size),
    with the number of input rows that have it. All those rows are taken
    ``copies`` times. NULL texts have no words; documents without words add
    nothing to a target and are taken at their source's rate. NULL sources form
    one source. An empty table gives no rows. Reruns give the same copies.

    A source's large documents are rounded first. What they give too much or too
    little changes the rate of all its other documents alike. These are rounded in
    sets of similar sizes, so that none outweighs its set.
    """
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size")
    )
    sized = durable(sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("repeats")))
    words = F.col("size") * F.col("repeats")
    sized = sized.withColumn("digits", F.length(F.bin(words)))
    found = sized.groupBy("source", "digits").agg(F.sum(words), F.count("*")).collect()
    sizes, rows = Counter(), Counter()
    for source, _, size, count in found:
        sizes[source] += size
        rows[source] += count
    targets = weighted_targets(list(sizes.items()), weights, share, cap)
    rates = balanced_rates(sized.select("source", words.alias("size")), {"source": targets}, cap)
    rates = dict(rates.groupBy("source").agg(F.first("rate")).collect())
    table = docs.sparkSession.createDataFrame(
        [
            (s, n, float(targets[s]), rates[s], n * LARGE if rows[s] >= ROUNDING_GROUP else -1.0)
            for s, n in sizes.items()
        ],
        "name string, source_size long, target double, rate double, limit double",
    )
    rated = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    first = durable(_rounded(rated.where(words > F.col("limit")), "source"))
    taken = first.groupBy("source").agg(F.sum(words), F.sum(words * F.col("copies"))).collect()
    taken = {source: (size, given) for source, size, given in taken}

    def rate_left(source: str | None) -> float:
        size, given = taken.get(source, (0, 0))
        if size in (0, sizes[source]):
            return rates[source]
        return min(max((targets[source] - given) / (sizes[source] - size), 0.0), float(cap))

    sets = docs.sparkSession.createDataFrame(
        [(s, d, rate_left(s), count // ROUNDING_GROUP + 1) for s, d, _, count in found],
        "name string, length int, rate double, sets long",
    )
    same = F.col("source").eqNullSafe(F.col("name")) & (F.col("digits") == F.col("length"))
    others = rated.where(words <= F.col("limit")).drop("rate").join(sets, same)
    others = others.withColumn("set", F.pmod(F.xxhash64("doc_id", "size"), "sets"))
    return first.union(_rounded(others, "source", "digits", "set"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """Rows of ``docs``, with all their columns, as often as the mix takes them."""
    copies = mix_copies(docs, **options).where("copies > 0")
    # Packed, so that no column of the documents can clash with those of the mix.
    packed = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("row_id"),
        F.col("source").alias("row_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("row_size"),
    )
    same = (
        F.col("row_id").eqNullSafe(F.col("doc_id"))
        & F.col("row_source").eqNullSafe(F.col("source"))
        & (F.col("row_size") == F.col("size"))
    )
    taken = packed.join(copies, same)
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return taken.select("row", copy).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    copies = mix_copies(read_table(spark, folder, "documents"))
    every = copies.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
    return every.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
