"""A stored snapshot table and decline alerts under late and repeated rows."""

import datetime
import os
import tempfile

from fitspark.sources.snapshots import merge_snapshots, read_snapshots
from fitspark.streaming.decline import STATE_GROUPS, falling_months, start_alerts

SCHEMA = "subscriber_id long, observation_date date, last_month_views int, is_cancelled boolean"


def row(subscriber, month, views, cancelled=False):
    first = datetime.date(2020 + month // 12, month % 12 + 1, 1)
    return subscriber, (first + datetime.timedelta(31)).replace(day=1) - datetime.timedelta(1), views, cancelled


def files(folder):
    found = (os.path.join(at, name) for at, _, names in os.walk(folder) for name in names)
    return {f: os.stat(f).st_mtime_ns for f in found if f.endswith(".parquet")}


def test_merge_replaces_adds_and_leaves_other_months_alone(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="snapshots-"), "table")
    merge = lambda *rows: merge_snapshots(spark.createDataFrame(rows, SCHEMA), table)
    merge(row(1, 0, None), row(2, 0, 5), row(1, 1, 7))
    january = {f: t for f, t in files(table).items() if "2020-01-31" in f}
    late = [row(1, 1, 8), row(3, 1, None), row(3, 1, None), row(1, 13, 1)]
    for _ in range(2):
        merge(*late)
        stored = [tuple(r) for r in read_snapshots(spark, table, SCHEMA).collect()]
        want = {row(1, 0, None), row(2, 0, 5), row(1, 1, 8), row(3, 1, None), row(1, 13, 1)}
        assert len(stored) == 5 and set(stored) == want
        assert january.items() <= files(table).items()
    merge()
    assert read_snapshots(spark, table, SCHEMA).count() == 5


def test_a_late_month_completes_its_alerts():
    known = {1: 9, 2: 8, 4: 6, 5: 5}
    assert falling_months(known, {3: 7}) == [(4, [9, 8, 7, 6]), (5, [8, 7, 6, 5])]
    assert falling_months(known, {3: 8}) == []
    assert falling_months({}, {1: 4, 2: 3, 3: 2, 4: 1}) == [(4, [4, 3, 2, 1])]


def test_alerts_survive_restarts_repeats_and_any_order(spark):
    base = tempfile.mkdtemp(prefix="declines-")
    rows = [row(1, m, 20 - m) for m in range(9, 14)]  # falls over the turn of the year
    rows += [row(2, m, v) for m, v in enumerate([5, 4, 4, 3, 2, None])]  # NULL is 0
    rows += [row(3, m, 9 - m, cancelled=m == 2) for m in range(4)] + [row(4, m, 9 - m, None) for m in range(4)]
    for number, part in enumerate([rows[::3], rows[1::3] + rows[:4], rows[2::3], rows]):
        spark.createDataFrame(part, SCHEMA).repartition(2).write.mode("append").parquet(f"{base}/landing")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{base}/landing")
        start_alerts(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    found = sorted((r.subscriber_id, r.observation_date, r.views) for r in spark.read.parquet(f"{base}/table").collect())
    assert found == [
        (1, row(1, 12, 0)[1], [11, 10, 9, 8]),
        (1, row(1, 13, 0)[1], [10, 9, 8, 7]),
        (2, row(2, 5, 0)[1], [4, 3, 2, 0]),
    ]


def test_subscribers_share_states(spark):
    base = tempfile.mkdtemp(prefix="declines-")
    rows = [row(subscriber, m, 9 - m) for subscriber in range(2 * STATE_GROUPS) for m in range(4)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/landing")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{base}/landing")
    query = start_alerts(stream, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    assert spark.read.parquet(f"{base}/table").count() == 2 * STATE_GROUPS
    states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < max(states) <= STATE_GROUPS
