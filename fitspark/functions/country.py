"""Coarsening of billing countries into the six groups the trial models use."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Country codes reported under their own name.
KEPT_COUNTRIES = ("GB", "US", "IN", "UNKNOWN")

# Billing codes reported together as EUROPE. EL is the EU code for Greece and EU a
# generic European code; GR is not in the list, so it falls into OTHER.
EUROPEAN_COUNTRIES = (
    "BE", "BG", "CZ", "DK", "DE", "EE", "IE", "EL", "ES", "FR", "HR", "IT", "CY", "LV", "LT",
    "LU", "HU", "MT", "NL", "AT", "PL", "PT", "RO", "SI", "SK", "FI", "SE", "CH", "IS", "NO",
    "LI", "EU",
)

EUROPE = "EUROPE"
OTHER = "OTHER"

# Every value country_group can return.
COUNTRY_GROUPS = (*KEPT_COUNTRIES, EUROPE, OTHER)


def country_group(
    country: str | Column,
    kept: tuple[str, ...] = KEPT_COUNTRIES,
    members: tuple[str, ...] = EUROPEAN_COUNTRIES,
    group: str = EUROPE,
    default: str = OTHER,
) -> Column:
    """Group a country column: kept codes stay, members become ``group``, the rest ``default``.

    Matching is exact and case-sensitive with no trimming, so ``'gb'`` and ``' GB'``
    become ``default``; NULL also becomes ``default``. The rule is a native
    ``CASE ... IN`` expression, so it runs inside whole-stage code generation.
    """
    c = F.col(country) if isinstance(country, str) else country
    return (
        F.when(c.isin(*kept), c)
        .when(c.isin(*members), F.lit(group))
        .otherwise(F.lit(default))
    )


def _sql_list(values: tuple[str, ...]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def register_country_group(
    spark: SparkSession,
    name: str = "country_group",
    kept: tuple[str, ...] = KEPT_COUNTRIES,
    members: tuple[str, ...] = EUROPEAN_COUNTRIES,
    group: str = EUROPE,
    default: str = OTHER,
) -> str:
    """Register the grouping as a temporary SQL function callable by ``name`` in SQL text.

    The function is a SQL function body, which Spark inlines into the plan, so a
    call from SQL is as fast as the column expression of :func:`country_group`.
    Returns the registered name.
    """
    body = (
        f"CASE WHEN country IN ({_sql_list(kept)}) THEN country "
        f"WHEN country IN ({_sql_list(members)}) THEN '{group}' "
        f"ELSE '{default}' END"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(country STRING) "
        f"RETURNS STRING RETURN {body}"
    )
    return name
