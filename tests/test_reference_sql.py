"""Deterministic jobs compared with their reference SQL on the sample tables."""

import os

import pytest

from fitspark.plans import courses, gym, houses, market, retention, subscribers, trials
from tests.compare import assert_same

CASES = [
    (gym.gym_gender_one_hot, gym.GYM_GENDER_ONE_HOT_SQL),
    (houses.house_above_ratio, houses.HOUSE_ABOVE_RATIO_SQL),
    (houses.house_price_training_rows, houses.HOUSE_PRICE_TRAINING_ROWS_SQL),
    (houses.house_category_index, houses.HOUSE_CATEGORY_INDEX_SQL),
    (houses.house_correlation_matrix, houses.HOUSE_CORRELATION_MATRIX_SQL),
    (houses.house_correlation_pairwise_nulls, houses.HOUSE_CORRELATION_PAIRWISE_NULLS_SQL),
    (houses.house_sales_describe, houses.HOUSE_SALES_DESCRIBE_SQL),
    (houses.house_feature_screening, houses.HOUSE_FEATURE_SCREENING_SQL),
    (houses.house_latest_sales, houses.HOUSE_LATEST_SALES_SQL),
    (houses.house_encoder_fit_apply, houses.HOUSE_ENCODER_FIT_APPLY_SQL),
    (subscribers.subscriber_monthly_activity, subscribers.SUBSCRIBER_MONTHLY_ACTIVITY_SQL),
    (subscribers.subscriber_cohort_retention, subscribers.SUBSCRIBER_COHORT_RETENTION_SQL),
    (subscribers.subscriber_snapshot_copies, subscribers.SUBSCRIBER_SNAPSHOT_COPIES_SQL),
    (courses.course_pair_ratings, courses.COURSE_PAIR_RATINGS_SQL),
    (subscribers.subscriber_fill_nulls, subscribers.SUBSCRIBER_FILL_NULLS_SQL),
    (subscribers.subscriber_null_counts, subscribers.SUBSCRIBER_NULL_COUNTS_SQL),
    (subscribers.subscriber_training_rows, subscribers.SUBSCRIBER_TRAINING_ROWS_SQL),
    (subscribers.subscriber_category_index, subscribers.SUBSCRIBER_CATEGORY_INDEX_SQL),
    (subscribers.subscriber_target_correlation, subscribers.SUBSCRIBER_TARGET_CORRELATION_SQL),
    (trials.trial_training_rows, trials.TRIAL_TRAINING_ROWS_SQL),
    (trials.trial_country_values, trials.TRIAL_COUNTRY_VALUES_SQL),
    (trials.trial_conversion_by_group, trials.TRIAL_CONVERSION_BY_GROUP_SQL),
    (trials.trial_payments_pivot, trials.TRIAL_PAYMENTS_PIVOT_SQL),
    (trials.trial_country_index_decode, trials.TRIAL_COUNTRY_INDEX_DECODE_SQL),
    (trials.country_group_sql_function, trials.COUNTRY_GROUP_SQL_FUNCTION_SQL),
    (courses.course_rating_scale, courses.COURSE_RATING_SCALE_SQL),
    (courses.course_popularity, courses.COURSE_POPULARITY_SQL),
    (courses.course_also_watched, courses.COURSE_ALSO_WATCHED_SQL),
    (market.house_comparable_sales, market.HOUSE_COMPARABLE_SALES_SQL),
    (retention.subscriber_survival, retention.SUBSCRIBER_SURVIVAL_SQL),
    (retention.subscriber_feature_drift, retention.SUBSCRIBER_FEATURE_DRIFT_SQL),
    (courses.course_watch_history, courses.COURSE_WATCH_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same(job(spark, folder), sql, folder)
