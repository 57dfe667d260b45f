"""Survival, drift and calibration on snapshots made up for the tests."""

import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fitspark.plans import courses, retention
from fitspark.sources.tables import SUBSCRIBER_VIEWS_SCHEMA, read_table


def snapshot(subscriber, month, cancelled=False, period=1, views=5):
    date = datetime.date(2019 + month // 12, month % 12 + 1, 28)
    return (subscriber, date, "card", "US", period, 0, 30, 10, views, 5, cancelled)


def test_survival_by_hand(spark):
    rows = [
        *[snapshot(1, m) for m in (0, 1, 2)],  # still there after three months
        snapshot(2, 3), snapshot(2, 5, True),  # gone in the third month, with a gap
        snapshot(3, 11, True), snapshot(3, 12),  # gone at once; what follows is ignored
        snapshot(4, 11), snapshot(4, 12, None),  # censored after the turn of the year
        snapshot(5, 0, period=12), snapshot(5, 1, True, period=1),
    ]
    views = spark.createDataFrame(rows + rows[:5], SUBSCRIBER_VIEWS_SCHEMA)
    found = [tuple(r) for r in retention.survival(views).orderBy("rebill_period_in_months", "month").collect()]
    assert found == [
        (1, 1, 4, 1, 0, 0.75),
        (1, 2, 3, 0, 1, 0.75),
        (1, 3, 2, 1, 1, 0.375),
        (12, 1, 1, 0, 0, 1.0),
        (12, 2, 1, 1, 0, 0.0),
    ]


def test_drift_by_hand(spark):
    rows = [snapshot(i, 0, views=i) for i in range(4)] + [snapshot(i, 1, views=2 * i, period=i) for i in (1, 2)]
    found = {
        r.feature: (r.rows, r.earlier_rows, r.drift)
        for r in retention.feature_drift(spark.createDataFrame(rows, SUBSCRIBER_VIEWS_SCHEMA)).collect()
    }
    assert found["last_month_views"] == (2, 4, 0.5)  # shares up to 1: 0 and a half
    assert found["rebill_period_in_months"] == (2, 4, 0.5)
    assert found["country"] == (2, 4, 0.0) and len(found) == 7


def test_calibration_keeps_rows_and_lowers_the_error(spark, medium):
    views = read_table(spark, medium, "subscriber_views")
    rows = retention.calibration(views, reg_params=[0.1], elastic_nets=[0.0]).collect()
    total = lambda risk, value: sum(value(r) for r in rows if r.risk == risk)
    newest = views.where("is_cancelled = false").groupBy("observation_date").count()
    assert total("raw", lambda r: r.rows) == newest.orderBy(F.desc("observation_date")).first()["count"]
    for value in (lambda r: r.rows, lambda r: r.rows * r.inactive_rate):
        assert total("raw", value) == pytest.approx(total("calibrated", value))
    error = lambda r: r.rows * r.squared_error
    assert total("calibrated", error) <= 1.02 * total("raw", error)
    for r in rows:
        assert r.band / 10 <= r.mean_risk <= (r.band + 1) / 10
    assert retention.calibration(views.limit(0)).count() == 0


def test_bundles_equal_all_sets(spark, small):
    views = read_table(spark, small, "course_views")
    users = {}
    for r in views.collect():
        users.setdefault(r.userId, set()).add(r.courseId)
    share = lambda s: sum(s <= watched for watched in users.values())
    alone = {c: share({c}) for c in set().union(*users.values())}
    level, want = [frozenset([c]) for c, n in alone.items() if 20 * n >= len(users)], {}
    common = sorted(set().union(*level))
    while level:
        level = {s | {c} for s in level for c in common if c not in s}
        level = [s for s in level if 20 * share(s) >= len(users)]
        want |= {tuple(sorted(s)): share(s) for s in level}
    got = {tuple(r.courses): r for r in courses.bundles(views, 0.05).collect()}
    assert {s: r.viewers for s, r in got.items()} == want and want
    for s, r in got.items():
        chance = 1.0
        for c in s:
            chance *= alone[c] / len(users)
        assert r.lift == pytest.approx(want[s] / len(users) / chance)
        assert all(len(part) < 2 or part in got for part in combinations(s, len(s) - 1))
