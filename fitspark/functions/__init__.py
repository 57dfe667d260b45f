"""Column expressions: country grouping, safe ratios, zero fills and labels."""

from fitspark.functions.columns import (
    as_text,
    at_least,
    fill_zero,
    inactive,
    safe_ratio,
    scaled,
    zero_filled,
)
from fitspark.functions.country import (
    COUNTRY_GROUPS,
    EUROPEAN_COUNTRIES,
    KEPT_COUNTRIES,
    country_group,
    register_country_group,
)

__all__ = [
    "COUNTRY_GROUPS",
    "EUROPEAN_COUNTRIES",
    "KEPT_COUNTRIES",
    "as_text",
    "at_least",
    "country_group",
    "fill_zero",
    "inactive",
    "register_country_group",
    "safe_ratio",
    "scaled",
    "zero_filled",
]
