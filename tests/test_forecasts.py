"""Saved models, month-by-month tests, the price index and course links."""

import uuid

import pytest
from pyspark.sql import functions as F

from fitspark.operators.ranking import add_rank
from fitspark.plans import courses, houses, subscribers
from fitspark.session import shared_folder
from fitspark.sources.tables import read_table


def test_rank_counts_through_all_ranges(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 3).alias("value")).repartition(7)
    ranked = add_rank(rows, [F.desc("value"), F.asc("id")]).collect()
    expected = sorted(ranked, key=lambda r: (-r["value"], r["id"]))
    assert [r["rank"] for r in expected] == list(range(1, 5001))


def test_rank_of_no_rows(spark):
    assert add_rank(spark.range(0), [F.asc("id")]).count() == 0


def test_watchlist_ignores_the_newest_outcomes(spark, small):
    views = read_table(spark, small, "subscriber_views")
    newest = subscribers.newest_month(views)
    changed = views.withColumn(
        "next_month_views",
        F.when(F.col("observation_date") == F.lit(newest), 99).otherwise(F.col("next_month_views")),
    )
    lists = []
    for rows in (views, changed):
        path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
        subscribers.train_inactivity(rows, path, reg_params=[0.1], elastic_nets=[0.0])
        lists.append(subscribers.watchlist(rows, path).orderBy("risk_rank").collect())
    first, second = lists
    assert [r["subscriber_id"] for r in first] == [r["subscriber_id"] for r in second]
    assert [r["risk_rank"] for r in first] == list(range(1, len(first) + 1))
    chances = [r["probability"] for r in first]
    assert chances == sorted(chances, reverse=True)
    assert all(0 <= p <= 1 for p in chances)
    active = views.where((F.col("is_cancelled") == F.lit(False)) & (F.col("observation_date") == F.lit(newest)))
    assert len(first) == active.select("subscriber_id").distinct().count()


def test_backtest_adds_each_month_to_the_next_fit(spark, small):
    views = read_table(spark, small, "subscriber_views")
    tested = sorted(subscribers.backtest(views).collect())
    assert len(tested) == 12
    for before, after in zip(tested, tested[1:]):
        assert after["train_rows"] == before["train_rows"] + before["rows"]
    earlier = views.where(F.col("observation_date") <= F.lit(tested[1]["observation_date"]))
    again = sorted(subscribers.backtest(earlier).collect())
    assert [r["rmse"] for r in again] == pytest.approx([r["rmse"] for r in tested[:2]])


def test_price_index_follows_one_month(spark, medium):
    sales = read_table(spark, medium, "house_sales")
    raised = F.when(F.col("date").startswith("202203"), F.col("price") * 1.5).otherwise(F.col("price"))
    before = {r["month"]: r for r in houses.price_index(sales).collect()}
    after = {r["month"]: r for r in houses.price_index(sales.withColumn("price", raised * 2)).collect()}
    assert before["202101"]["price_index"] == 100
    for month, row in before.items():
        factor = 1.5 if month == "202203" else 1
        assert after[month]["price_index"] == pytest.approx(row["price_index"] * factor, rel=1e-6)


def test_recommender_test_counts_the_same_pairs_for_both(spark, small):
    views = read_table(spark, small, "course_views")
    rows = {r["ranking"]: r for r in courses.recommender_test(views).collect()}
    model, popular = rows["model"], rows["popular"]
    assert (model["users"], model["held_out"]) == (popular["users"], popular["held_out"])
    assert 0 < model["users"] <= model["held_out"]
    for row in rows.values():
        assert row["hits"] <= min(row["held_out"], 5 * row["users"])


def test_recommender_test_finds_the_popular_course(spark):
    # Everyone watched course 1, so it leads every list of the users whose pair is held out.
    rows = [(user, course, 0.5) for user in range(200) for course in (1, 2 + user % 3)]
    views = spark.createDataFrame(rows, "userId int, courseId int, proportionWatched double")
    counts = {r["ranking"]: r for r in courses.recommender_test(views).collect()}
    assert counts["popular"]["hits"] == counts["popular"]["held_out"] > 0
    # Four courses fit into a list of five, so both rankings list them all.
    assert counts["model"]["hits"] == counts["popular"]["hits"]
