"""How long subscribers stay, how far they drift, and how well their risks hold.

Input ``subscriber_views``, as described in :mod:`fitspark.plans.subscribers`.

Jobs: survival by rebill period, drift of the models' features month by month, and a
calibration test of the inactivity model.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitspark.operators import models
from fitspark.plans.subscribers import CATEGORIES, NUMERIC_FEATURES, active_rows, inactivity_model
from fitspark.session import durable
from fitspark.sources.tables import read_table

SUBSCRIBER_SURVIVAL_SQL = """
WITH s AS (
  SELECT subscriber_id, arg_min(rebill_period_in_months, observation_date) AS period,
         min(observation_date) AS first, max(observation_date) AS last,
         min(observation_date) FILTER (is_cancelled) AS ended
  FROM subscriber_views GROUP BY subscriber_id
),
t AS (SELECT period, ended IS NOT NULL AS gone, 1 + datediff('month', first, coalesce(ended, last)) AS stay FROM s),
m AS (SELECT period, unnest(range(1, max(stay) + 1)) AS month FROM t GROUP BY period),
c AS (
  SELECT m.period, m.month, count(*) AS at_risk,
         count_if(stay = month AND gone) AS cancelled, count_if(stay = month AND NOT gone) AS censored
  FROM m JOIN t ON t.period = m.period AND stay >= month GROUP BY ALL
)
SELECT period AS rebill_period_in_months, month::INTEGER AS month, at_risk, cancelled, censored,
       product(1 - cancelled / at_risk) OVER (PARTITION BY period ORDER BY month) AS survival
FROM c
"""
SUBSCRIBER_FEATURE_DRIFT_SQL = """
WITH a AS (
  SELECT observation_date AS d, unnest([
    {'f': 'firstSub', 'x': coalesce(firstSub, 0)::DOUBLE, 's': ''}, {'f': 'age', 'x': age::DOUBLE, 's': ''},
    {'f': 'all_time_views', 'x': coalesce(all_time_views, 0)::DOUBLE, 's': ''},
    {'f': 'last_month_views', 'x': coalesce(last_month_views, 0)::DOUBLE, 's': ''},
    {'f': 'payment_method_type', 'x': NULL, 's': payment_method_type},
    {'f': 'country', 'x': NULL, 's': coalesce('=' || country, 'NULL')},
    {'f': 'rebill_period_in_months', 'x': NULL, 's': rebill_period_in_months::VARCHAR}]) AS v
  FROM subscriber_views WHERE is_cancelled = false
),
n AS (SELECT v.f AS f, v.x AS x, v.s AS s, d, count(*) AS n FROM a GROUP BY ALL),
dates AS (SELECT f, d, sum(n) AS rows, sum(sum(n)) OVER (PARTITION BY f ORDER BY d) - sum(n) AS earlier FROM n GROUP BY f, d),
g AS (SELECT v.f, v.x, v.s, t.d, t.rows, t.earlier FROM (SELECT DISTINCT f, x, s FROM n) v JOIN dates t USING (f)),
c AS (
  SELECT g.*, coalesce(n.n, 0) AS n
  FROM g LEFT JOIN n ON n.f = g.f AND n.d = g.d AND n.s = g.s AND n.x IS NOT DISTINCT FROM g.x
),
e AS (SELECT *, sum(n) OVER (PARTITION BY f, x, s ORDER BY d) - n AS before FROM c),
r AS (
  SELECT f, d, rows, earlier, x, n / rows - before / earlier AS apart,
         sum(n / rows - before / earlier) OVER (PARTITION BY f, d ORDER BY x) AS ahead
  FROM e WHERE earlier > 0
)
SELECT d AS observation_date, f AS feature, any_value(rows)::BIGINT AS rows, any_value(earlier)::BIGINT AS earlier_rows,
       CASE WHEN any_value(x) IS NULL THEN sum(abs(apart)) / 2 ELSE max(abs(ahead)) END AS drift
FROM r GROUP BY f, d
"""


def survival(views: DataFrame) -> DataFrame:
    """Share of subscribers still there after each month, by the rebill period they began with.

    A subscriber ends with their earliest cancelled snapshot. One without any is censored
    after the latest: still counted among those at risk up to then, but not as lost.
    Returns ``rebill_period_in_months``, ``month`` (1 is the first), ``at_risk``, ``cancelled``,
    ``censored`` and ``survival``, the Kaplan-Meier estimate.

    Snapshots are summed to one row per subscriber; only months and periods remain after that.
    """
    per_subscriber = views.groupBy("subscriber_id").agg(
        F.min(F.struct("observation_date", "rebill_period_in_months")).alias("first"),
        F.min(F.when(F.col("is_cancelled"), F.col("observation_date"))).alias("ended"),
        F.max("observation_date").alias("last"),
    )
    month = lambda date: F.year(date) * 12 + F.month(date)
    end = F.coalesce("ended", "last")
    ends = per_subscriber.groupBy(
        F.col("first.rebill_period_in_months").alias("rebill_period_in_months"),
        (month(end) - month(F.col("first.observation_date")) + 1).alias("month"),
    ).agg(F.count("ended").alias("cancelled"), F.count_if(F.col("ended").isNull()).alias("censored"))
    months = ends.groupBy("rebill_period_in_months").agg(F.max("month").alias("longest")).select(
        "rebill_period_in_months", F.explode(F.sequence(F.lit(1), "longest")).alias("month")
    )
    period = Window.partitionBy("rebill_period_in_months")
    later = period.orderBy(F.desc("month"))
    return (
        months.join(ends, ["rebill_period_in_months", "month"], "left")
        .fillna(0)
        .withColumn("at_risk", F.sum(F.col("cancelled") + F.col("censored")).over(later))
        .withColumn("survival", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(period.orderBy("month")))
        .select("rebill_period_in_months", "month", "at_risk", "cancelled", "censored", "survival")
    )


def feature_drift(views: DataFrame) -> DataFrame:
    """How far each month's active subscribers are from all earlier ones, feature by feature.

    Returns ``observation_date``, ``feature``, ``rows``, ``earlier_rows`` and ``drift`` from 0 (equal
    shares) to 1: for numbers the largest distance between the cumulative shares
    (Kolmogorov-Smirnov), for categories half the summed distance between the shares.

    Rows are summed to counts per value and month, and only those are compared.
    """
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"),
                       F.lit(None).cast("string").alias("category")) for c in NUMERIC_FEATURES]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                        F.col(c).cast("string").alias("category")) for c in CATEGORIES]
    counts = durable(
        active_rows(views)
        .select("observation_date", F.explode(F.array(*values)).alias("value"))
        .groupBy("value", "observation_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dates = counts.groupBy("value.feature", "observation_date").agg(F.sum("n").alias("rows"))
    before = Window.partitionBy("feature").orderBy("observation_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.withColumn("earlier_rows", F.sum("rows").over(before)).where("earlier_rows > 0")
    # Values missing in a month count with 0 there.
    return _distances(counts, dates)


def _distances(counts: DataFrame, dates: DataFrame) -> DataFrame:
    per_value = counts.groupBy("value").agg(
        F.map_from_entries(F.collect_list(F.struct("observation_date", "n"))).alias("months")
    )
    earlier = F.aggregate(
        F.map_values(F.map_filter("months", lambda date, _: date < F.col("observation_date"))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    now = F.coalesce(F.col("months")[F.col("observation_date")], F.lit(0))
    apart = per_value.join(dates, F.col("value.feature") == F.col("feature")).select(
        "observation_date", "feature", "rows", "earlier_rows", "value.number",
        (now / F.col("rows") - earlier / F.col("earlier_rows")).alias("apart"),
    )
    up_to = Window.partitionBy("feature", "observation_date").orderBy("number")
    ahead = apart.withColumn("ahead", F.sum("apart").over(up_to))
    drift = F.when(F.count("number") > 0, F.max(F.abs("ahead"))).otherwise(F.sum(F.abs("apart")) / 2)
    return ahead.groupBy("observation_date", "feature", "rows", "earlier_rows").agg(
        F.least(drift, F.lit(1.0)).alias("drift")
    )


def _band(risk: str) -> Column:
    return F.least(F.floor(F.col(risk) * 10), F.lit(9)).cast("int")


def calibration(views: DataFrame, seed: int = 42, **options) -> DataFrame:
    """Test on the newest month whether inactivity risks hold, before and after a correction.

    The model learns from all months but the last two; ``options`` go to
    :func:`fitspark.plans.subscribers.inactivity_model`. The month before the newest corrects it
    by isotonic regression: the non-decreasing function of the risk with the least squared error.
    Returns one row per ``risk`` (``'raw'``, ``'calibrated'``) and ``band`` of a tenth: ``rows``,
    ``mean_risk``, ``inactive_rate`` and ``squared_error``. There are none with under three months.
    """
    months = [r[0] for r in active_rows(views).select("observation_date").distinct().collect()]
    schema = "risk string, band int, rows long, mean_risk double, inactive_rate double, squared_error double"
    if len(months) < 3:
        return views.sparkSession.createDataFrame([], schema)
    correcting, tested = (F.lit(month) for month in sorted(months)[-2:])
    date = F.col("observation_date")
    run = inactivity_model(views.where(date < correcting), seed, holdout=0.0, **options)
    later = active_rows(views).where(date >= correcting).withColumn("label", F.col("inactive").cast("double"))
    scored = durable(
        run.model.transform(run.features.vectors(later)).select(
            date, "label", models.probability_of_one("_probability").alias("raw")
        )
    )
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated")
    corrected = curve.fit(scored.where(date == correcting)).transform(scored.where(date == tested))
    risks = [F.struct(F.lit(c).alias("risk"), F.col(c).alias("chance")) for c in ("raw", "calibrated")]
    return (
        corrected.select("label", F.explode(F.array(*risks)).alias("_r"))
        .select("label", "_r.*")
        .groupBy("risk", _band("chance").alias("band"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("chance").alias("mean_risk"),
            F.avg("label").alias("inactive_rate"),
            F.avg((F.col("chance") - F.col("label")) ** 2).alias("squared_error"),
        )
    )


# --- jobs over a folder of tables -------------------------------------------


def subscriber_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of subscribers still subscribed after each month, by rebill period."""
    return survival(read_table(spark, folder, "subscriber_views"))


def subscriber_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each month's subscribers from all earlier ones, per model feature."""
    return feature_drift(read_table(spark, folder, "subscriber_views"))


def inactivity_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Inactivity risks against what happened in the newest month, raw and corrected."""
    return calibration(read_table(spark, folder, "subscriber_views"))
