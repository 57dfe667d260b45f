"""Builders for the DuckDB reference SQL that tests compare the jobs with.

Only the long, regular statements (one block per column or column pair) are
built here; each job module keeps its statements as top-level constants.
"""

from __future__ import annotations

from collections.abc import Sequence


def correlation_sql(
    table: str,
    pairs: Sequence[tuple[str, str]],
    nulls: str = "zero",
    tags: Sequence[str] | None = None,
    tag_column: str = "stage",
    with_rows: bool = False,
) -> str:
    """One SELECT per pair computing Pearson correlation from population moments."""
    blocks = []
    for i, (a, b) in enumerate(pairs):
        if nulls == "zero":
            src = f"SELECT coalesce({a}, 0)::DOUBLE AS x, coalesce({b}, 0)::DOUBLE AS y FROM {table}"
        else:
            src = (
                f"SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM {table} "
                f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
            )
        corr = (
            "CASE WHEN stddev_pop(x) * stddev_pop(y) = 0 THEN NULL "
            "ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END"
        )
        if nulls == "pairwise":
            corr = f"CASE WHEN count(*) < 2 THEN NULL ELSE {corr} END"
        cols = [f"'{tags[i]}' AS {tag_column}"] if tags is not None else []
        cols += [f"'{a}' AS col_a", f"'{b}' AS col_b"]
        if with_rows:
            cols.append("count(*) AS rows")
        cols.append(f"{corr} AS corr")
        blocks.append(f"SELECT {', '.join(cols)} FROM ({src})")
    return "\nUNION ALL\n".join(blocks)


def category_index_sql(table: str, columns: Sequence[str]) -> str:
    """Frequency dictionaries: index by descending count, ties by text ascending."""
    values = "\n  UNION ALL\n  ".join(
        f"SELECT '{c}' AS \"column\", {c}::VARCHAR AS value FROM {table}" for c in columns
    )
    return f"""
WITH v AS (
  {values}
),
c AS (SELECT "column", value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY "column", value)
SELECT "column", value, rows,
       (row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) - 1)::INTEGER AS index
FROM c
"""
