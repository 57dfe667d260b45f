"""Judge urls by stated rules and by the reputation of their hosts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.session import durable
from fitspark.sources.tables import read_table


class Rule(NamedTuple):
    """Block or allow a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
#: Suffixes of more than one label under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in")


def with_host(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty without ``://``."""
    part = lambda k: F.coalesce(
        F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")
    )
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lower, "path": part(2)})


def with_rule(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``rule`` and ``ruled``, the longest rule that fits ``host`` and ``path`` and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = F.col("host")
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col("path").startswith(
            rule.path
        )
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return pages.withColumns({"rule": name, "ruled": verdict})


def _levels(host: Column) -> dict[str, Column]:
    """Suffix and registered domain of a host, such as ``co.uk`` and ``shop.co.uk``."""
    long = F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES)
    return {
        "suffix": F.when(long, F.substring_index(host, ".", -2)).otherwise(
            F.substring_index(host, ".", -1)
        ),
        "domain": F.when(long, F.substring_index(host, ".", -3)).otherwise(
            F.substring_index(host, ".", -2)
        ),
    }


def host_reputation(outcomes: DataFrame, hosts: DataFrame, spread: float = 1.64) -> DataFrame:
    """Posterior share of bad pages for every host, shrunk towards its domain and suffix.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1) of labelled pages; ``hosts`` has the
    distinct hosts to judge. Bad pages of a group follow a beta-binomial law whose
    prior mean is the posterior mean of the level above: all pages, suffix,
    registered domain, host. Each level's prior strength comes from how much its
    groups differ (method of moments). Returns ``host``, ``n`` (labelled pages),
    ``mean`` and ``bound``, which the share exceeds with the chance of ``spread``
    standard deviations. Without outcomes the prior is uniform.
    """
    counts = outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    found = hosts.join(counts, "host", "left").fillna(0, ["n", "bad"])
    found = found.withColumns(_levels(F.col("host")))
    found = durable(found)
    total = found.agg((F.sum("bad") + 1) / (F.sum("n") + 2)).first()[0]
    found = found.withColumn("mean", F.lit(0.5 if total is None else total))
    for level in ("suffix", "domain", "host"):
        groups = durable(
            found.groupBy(level).agg(
                F.sum("n").alias("level_n"),
                F.sum("bad").alias("level_bad"),
                F.first("mean").alias("prior"),
            )
        )
        n, bad, prior = F.col("level_n"), F.col("level_bad"), F.col("prior")
        # Squared distances from the prior mean exceed those of plain binomial counts
        # by the factor 1 + (n - 1) / (strength + 1).
        noise = prior * (1 - prior)
        excess, room = groups.where("level_n > 1").agg(
            F.sum((bad - n * prior) ** 2 / n - noise), F.sum((n - 1) * noise)
        ).first()
        strength = 1 / min(max(excess / room if room else 0.0, 0.01), 0.9) - 1
        posterior = groups.select(
            level,
            ((bad + strength * prior) / (n + strength)).alias("mean"),
            (n + strength).alias("weight"),
        )
        found = found.drop("mean", "weight").join(posterior, level)
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return found.select("host", "n", "mean", (F.col("mean") - spread * deviation).alias("bound"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES, limit: float = 0.5
) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every page's ``url``.

    A stated rule decides where one fits, the longest first. Other urls are
    blocked if the host's share of bad pages lies above ``limit`` with high
    probability. Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row
    per row of ``pages``. NULL urls and those without ``://`` have an empty host and
    are judged under it. Other columns are ignored.
    """
    ruled = with_rule(with_host(pages.select("page_id", "url")), rules)
    reputation = host_reputation(outcomes, ruled.select("host").distinct())
    # Kept as a table, so that the join starts from two plain shuffles and can split a hot host.
    bad = durable(reputation.where(F.col("bound") > limit).select("host", F.lit(True).alias("bad")))
    verdict = F.coalesce("ruled", F.when(F.col("bad"), "block").otherwise("allow"))
    return ruled.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every page; a page counts as bad for its host where a rule blocks it."""
    pages = read_table(spark, folder, "pages")
    bad = F.coalesce(F.col("ruled") == "block", F.lit(False)).cast("int").alias("bad")
    return judge_urls(pages, with_rule(with_host(pages.select("url"))).select("host", bad))
