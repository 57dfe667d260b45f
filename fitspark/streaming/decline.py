"""Alerts on subscribers whose monthly views keep falling, from snapshots in any order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Falls from one month to the next that make an alert.
FALLS = 3
#: Groups of subscribers that share a state. A stored checkpoint depends on it.
STATE_GROUPS = 1024

SUBSCRIBER_DECLINE_ALERTS_SQL = """
WITH m AS (
  SELECT DISTINCT subscriber_id, observation_date, coalesce(last_month_views, 0) AS v
  FROM subscriber_views WHERE is_cancelled = false
)
SELECT d.subscriber_id, d.observation_date, [a.v, b.v, c.v, d.v] AS views
FROM m d
JOIN m c ON c.subscriber_id = d.subscriber_id AND c.observation_date = last_day(d.observation_date - INTERVAL 1 MONTH) AND c.v > d.v
JOIN m b ON b.subscriber_id = d.subscriber_id AND b.observation_date = last_day(d.observation_date - INTERVAL 2 MONTH) AND b.v > c.v
JOIN m a ON a.subscriber_id = d.subscriber_id AND a.observation_date = last_day(d.observation_date - INTERVAL 3 MONTH) AND a.v > b.v
"""


def falling_months(known: dict[int, int], new: dict[int, int]) -> list[tuple[int, list[int]]]:
    """Months that end ``FALLS`` falls in a row, if one of ``new`` completes them, with their views."""
    views = known | new
    found = []
    for month in sorted({month + k for month in new for k in range(FALLS + 1)}):
        span = [views.get(month - k) for k in range(FALLS, -1, -1)]
        if None not in span and all(a > b for a, b in zip(span, span[1:])):
            found.append((month, span))
    return found


def _packed(known: dict[int, dict[int, int]]) -> bytes:
    rows = [(subscriber, *month) for subscriber, months in known.items() for month in months.items()]
    return zlib.compress(np.array(rows, np.int64).T.tobytes(), 1)


def _unpacked(state: bytes) -> dict[int, dict[int, int]]:
    known: dict[int, dict[int, int]] = {}
    for subscriber, month, views in zip(*np.frombuffer(zlib.decompress(state), np.int64).reshape(3, -1).tolist()):
        known.setdefault(subscriber, {})[month] = views
    return known


def _update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = _unpacked(bytes(state.get[0])) if state.exists else {}
    new: dict[int, dict[int, int]] = {}
    for part in parts:
        for subscriber, month, views in zip(*(part[c].tolist() for c in ("subscriber_id", "month", "views"))):
            if month not in known.get(subscriber, ()):
                new.setdefault(subscriber, {}).setdefault(month, views)
    if new:
        alerts = []
        for subscriber, months in new.items():
            before = known.setdefault(subscriber, {})
            alerts += [(key[1], subscriber, *alert) for alert in falling_months(before, months)]
            before |= months
        state.update((_packed(known),))
        yield pd.DataFrame(alerts, columns=["named", "subscriber_id", "month", "views"])


def decline_alerts(snapshots: DataFrame) -> DataFrame:
    """``(subscriber_id, observation_date, views)`` for each month that ends three falls in a row.

    ``snapshots`` is a stream of subscriber snapshots in any order. Only those with
    ``is_cancelled = false`` count, and NULL views are 0; a missing month breaks the row of falls.
    ``views`` lists the four months, oldest first. The state keeps each subscriber's
    months, so a snapshot completes its alerts however late it comes, and one that comes again
    changes nothing. State grows with subscribers and months, not with deliveries; many subscribers
    share one, because each state costs a call.
    """
    months = snapshots.where("is_cancelled = false and observation_date is not null").select(
        F.pmod(F.xxhash64("subscriber_id"), F.lit(STATE_GROUPS)).alias("group"),
        F.col("subscriber_id").isNotNull().alias("named"),
        F.coalesce("subscriber_id", F.lit(0)).alias("subscriber_id"),
        (F.year("observation_date") * 12 + F.month("observation_date") - 1).alias("month"),
        F.coalesce("last_month_views", F.lit(0)).alias("views"),
    )
    alerts = months.groupBy("group", "named").applyInPandasWithState(
        _update,
        "named boolean, subscriber_id long, month int, views array<int>",
        "months binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    first_day = F.expr("make_date(month div 12, month % 12 + 1, 1)")
    subscriber = F.when(F.col("named"), F.col("subscriber_id")).alias("subscriber_id")
    return alerts.select(subscriber, F.last_day(first_day).alias("observation_date"), "views")


def start_alerts(snapshots: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append the alerts of all snapshots that wait to the Parquet table ``table``, then stop.

    ``checkpoint`` holds the progress and each subscriber's months. With the same folder, the next
    run goes on where this one stopped, and no alert is lost or written twice.
    """
    return (
        decline_alerts(snapshots)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
