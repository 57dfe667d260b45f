"""House sales: correlation screening, penalised price models and their inputs.

Input ``house_sales`` (one row per recorded sale; resales repeat the house id and
double loads repeat whole rows). Category codes (condition, grade, zipcode) are
treated as text. ``above_ratio = sqft_above / sqft_living`` is a fraction and is
NULL on a zero or NULL divisor instead of failing.

Jobs: derived columns and training rows, category dictionaries and encodings,
correlations (NULL as 0, or pairwise-complete), a typed describe, the latest
sale per house, price summaries per postal code, a monthly price index, ridge and elastic-net fits
with their scores and a review list of likely price slips, a reproducible
holdout split, and the tuned price model with its grid scores and holdout
predictions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.functions.columns import as_text, safe_ratio
from fitspark.operators import models, stats
from fitspark.operators.encode import category_counts, fit_apply_indicators, fit_dictionaries, sparse_features
from fitspark.operators.split import hash_split
from fitspark.operators.tuning import grid_table
from fitspark.plans.oracle_sql import category_index_sql, correlation_sql
from fitspark.plans.tuned import FeatureSpec, TunedRun, fit_report, run_tuned
from fitspark.sources.tables import read_table

# Numeric columns of house_sales other than the id: the correlation universe.
NUMERIC_COLUMNS = (
    "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view",
    "condition", "grade", "sqft_above", "sqft_basement", "yr_built", "yr_renovated", "zipcode",
    "lat", "long", "sqft_living15", "sqft_lot15",
)
CATEGORY_COLUMNS = ("condition", "grade", "zipcode")
PRICE_FEATURES = ("bedrooms", "bathrooms", "sqft_living", "above_ratio", "floors")

# Columns correlated with price in the first screening stage.
SCREEN_TARGET_COLUMNS = (
    "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "sqft_above",
    "sqft_basement", "yr_built", "sqft_living15", "sqft_lot15",
)
# Columns kept for the all-pairs stage.
SCREEN_KEPT_COLUMNS = (
    "price", "bedrooms", "bathrooms", "sqft_living", "floors", "sqft_above", "sqft_basement",
)

PRICE_REG_PARAMS = (0.01, 0.1, 0.5)
ELASTIC_NETS = (0.0, 0.5, 1.0)

# Reference SQL (DuckDB, over a view named house_sales) for the deterministic jobs.
_RATIO_SQL = "CASE WHEN sqft_living = 0 THEN NULL ELSE sqft_above::DOUBLE / sqft_living END"
HOUSE_ABOVE_RATIO_SQL = f"""
SELECT id, date, sqft_above, sqft_living, {_RATIO_SQL} AS above_ratio FROM house_sales
"""
HOUSE_PRICE_TRAINING_ROWS_SQL = f"""
SELECT price AS label, bedrooms, bathrooms, sqft_living, {_RATIO_SQL} AS above_ratio, floors,
       condition::VARCHAR AS condition, grade::VARCHAR AS grade, zipcode::VARCHAR AS zipcode
FROM house_sales
"""
HOUSE_CATEGORY_INDEX_SQL = category_index_sql("house_sales", CATEGORY_COLUMNS)
HOUSE_CORRELATION_MATRIX_SQL = correlation_sql(
    "house_sales", [(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS]
)
HOUSE_CORRELATION_PAIRWISE_NULLS_SQL = correlation_sql(
    "house_sales", [(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS],
    nulls="pairwise", with_rows=True,
)
HOUSE_SALES_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    f"FROM house_sales"
    for c in ("id", *NUMERIC_COLUMNS)
)
_SALE_COLUMNS = (
    "date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view",
    "condition", "grade", "sqft_above", "sqft_basement", "yr_built", "yr_renovated", "zipcode", "lat",
    "long", "sqft_living15", "sqft_lot15",
)
HOUSE_ENCODER_FIT_APPLY_SQL = """
WITH fit AS (SELECT * FROM house_sales WHERE date < '20220701'),
d AS (
  SELECT 'condition' AS col, condition::VARCHAR AS v, count(*) AS n FROM fit WHERE condition IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'grade', grade::VARCHAR, count(*) FROM fit WHERE grade IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'zipcode', zipcode::VARCHAR, count(*) FROM fit WHERE zipcode IS NOT NULL GROUP BY 2
),
i AS (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY n DESC, v) AS idx FROM d),
l AS (SELECT col, list(v ORDER BY idx) AS vals FROM i GROUP BY col)
SELECT h.id, h.date,
  [CASE WHEN x = h.condition::VARCHAR THEN 1.0 ELSE 0.0 END FOR x IN c.vals]::DOUBLE[] AS condition_vec,
  [CASE WHEN x = h.grade::VARCHAR THEN 1.0 ELSE 0.0 END FOR x IN g.vals]::DOUBLE[] AS grade_vec,
  [CASE WHEN x = h.zipcode::VARCHAR THEN 1.0 ELSE 0.0 END FOR x IN z.vals]::DOUBLE[] AS zipcode_vec
FROM house_sales h,
  (SELECT vals FROM l WHERE col = 'condition') c,
  (SELECT vals FROM l WHERE col = 'grade') g,
  (SELECT vals FROM l WHERE col = 'zipcode') z
WHERE h.date >= '20220701'
"""
HOUSE_LATEST_SALES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS sales,
         row_number() OVER (
           PARTITION BY id ORDER BY {", ".join(c + " DESC NULLS LAST" for c in _SALE_COLUMNS)}
         ) AS rn
  FROM house_sales
) WHERE rn = 1
"""
HOUSE_FEATURE_SCREENING_SQL = correlation_sql(
    "house_sales",
    [("price", c) for c in SCREEN_TARGET_COLUMNS]
    + [(a, b) for a in SCREEN_KEPT_COLUMNS for b in SCREEN_KEPT_COLUMNS],
    tags=["target"] * len(SCREEN_TARGET_COLUMNS) + ["pairs"] * len(SCREEN_KEPT_COLUMNS) ** 2,
)


def above_ratio() -> F.Column:
    """``sqft_above / sqft_living`` as a fraction; NULL on a zero or NULL divisor."""
    return safe_ratio("sqft_above", "sqft_living")


def with_above_ratio(sales: DataFrame) -> DataFrame:
    """``(id, date, sqft_above, sqft_living, above_ratio)`` for every sale."""
    return sales.select("id", "date", "sqft_above", "sqft_living", above_ratio().alias("above_ratio"))


def price_training_rows(sales: DataFrame) -> DataFrame:
    """Label, numeric inputs, above_ratio and category codes as text; NULLs stay."""
    return sales.select(
        F.col("price").alias("label"), "bedrooms", "bathrooms", "sqft_living",
        above_ratio().alias("above_ratio"), "floors",
        *[as_text(c).alias(c) for c in CATEGORY_COLUMNS],
    )


def category_dictionary(sales: DataFrame) -> DataFrame:
    """``(column, value, rows, index)`` for condition, grade and zipcode as text."""
    return category_counts(sales, CATEGORY_COLUMNS)


def encoder_fit_apply(sales: DataFrame, cutoff: str = "20220701") -> DataFrame:
    """Encodings learned from sales dated before ``cutoff`` applied to later sales.

    Each vector has one 0/1 entry per category of the fitting rows, in
    dictionary order; a value never seen there gives all zeros. The encoders
    are one fitted MLlib pipeline.
    """
    before = sales.where(F.col("date") < F.lit(cutoff))
    after = sales.where(F.col("date") >= F.lit(cutoff))
    _, applied = fit_apply_indicators(before, after, CATEGORY_COLUMNS, keep=("id", "date"))
    return applied


def correlation_matrix(sales: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, nulls: str = "zero") -> DataFrame:
    """Correlation of every ordered pair of ``columns`` in one aggregation."""
    return stats.correlations(sales, stats.all_pairs(columns), nulls=nulls, with_rows=nulls == "pairwise")


def feature_screening(
    sales: DataFrame,
    target: str = "price",
    target_columns: Sequence[str] = SCREEN_TARGET_COLUMNS,
    kept_columns: Sequence[str] = SCREEN_KEPT_COLUMNS,
) -> DataFrame:
    """``(stage, col_a, col_b, corr)``: target correlations, then all pairs of kept columns.

    Both stages share one aggregation; a pair needed by both is computed once.
    """
    first = [(target, c) for c in target_columns]
    second = stats.all_pairs(kept_columns)
    tags = ["target"] * len(first) + ["pairs"] * len(second)
    return stats.correlations(sales, first + second, tags=tags)


def latest_sales(sales: DataFrame) -> DataFrame:
    """One row per house: its most recent sale, plus ``sales`` = rows recorded for the house.

    Resales repeat the id with a later date; double loads repeat whole rows; a
    late row can arrive after newer ones. The latest sale is the maximum of
    (date, price, other columns) per id, an aggregate that is merged partially
    on every executor, so a house with a huge number of rows does not gather in
    one task.
    """
    others = [c for c in sales.columns if c not in ("id", "date", "price")]
    latest = sales.groupBy("id").agg(
        F.max(F.struct("date", "price", *others)).alias("_s"), F.count(F.lit(1)).alias("sales")
    )
    return latest.select("id", *[F.col(f"_s.{c}").alias(c) for c in sales.columns if c != "id"], "sales")


def price_slips(sales: DataFrame, ratio: float = 5.0, reg_param: float = 0.1) -> DataFrame:
    """Sales priced at least ``ratio`` times the ridge model's estimate: likely keying slips.

    The ridge model on the five numeric features is fitted on all complete
    sales (one pass for the normal equations) and scored in the same plan as
    the filter; only flagged sales are returned, with the estimate and the
    ratio, for review before refitting. An estimate of zero or less fits no price:
    such sales are returned too, with a NULL ratio.
    """
    rows, model = fit_numeric_price_model(sales, reg_param, 0.0)
    scored = models.score_linear(model, rows)
    return scored.where(F.col("label") >= F.lit(float(ratio)) * F.col("prediction")).select(
        "id", "date", F.col("label").alias("price"), "prediction",
        F.when(F.col("prediction") > 0, F.col("label") / F.col("prediction")).alias("ratio"),
    )


def zipcode_prices(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(zipcode, sales, mean_price, median_price)`` per postal code.

    The median is ``percentile_approx`` (a mergeable sketch, so a postal code
    holding a large share of sales is summarised on every executor before the
    shuffle); its rank error is at most 1 / ``accuracy`` of the code's sales.
    """
    return sales.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("price").alias("mean_price"),
        F.percentile_approx("price", 0.5, accuracy).cast("double").alias("median_price"),
    )


def complete_price_rows(sales: DataFrame) -> DataFrame:
    """Sales with price and all five numeric price features present."""
    rows = sales.withColumn("above_ratio", above_ratio())
    return rows.dropna(subset=["price", *PRICE_FEATURES])


def fit_numeric_price_model(sales: DataFrame, reg_param: float, elastic_net: float):
    """A penalised least-squares model of price on the five numeric features."""
    rows = complete_price_rows(sales).select(
        "id", "date", F.col("price").alias("label"),
        F.array(*[F.col(c).cast("double") for c in PRICE_FEATURES]).alias("features"),
    )
    return rows, models.fit(models.linear_regression(reg_param, elastic_net), rows)


def price_model(
    sales: DataFrame,
    seed: int = 42,
    holdout: float = 0.2,
    validation: float = 0.2,
    reg_params: Sequence[float] = PRICE_REG_PARAMS,
    elastic_nets: Sequence[float] = ELASTIC_NETS,
    parallelism: int = 4,
    label: str = "price",
    numeric: Sequence[str] = PRICE_FEATURES,
    categorical: Sequence[str] = CATEGORY_COLUMNS,
) -> TunedRun:
    """The tuned price model: holdout, training-only encodings, grid search and refit.

    ``numeric`` may name ``above_ratio``, which is derived here; ``categorical``
    columns are compared as text. Rows with a NULL label or numeric feature are
    left out. Indicators cover every category seen in training (the penalty
    keeps the fit well posed); unseen holdout values get none.
    """
    rows = sales.withColumn("above_ratio", above_ratio()).dropna(subset=[label, *numeric]).select(
        *[as_text(c).alias(c) if c in categorical else F.col(c) for c in sales.columns],
        "above_ratio", F.col(label).cast("double").alias("label"),
    )
    spec = FeatureSpec(list(numeric), list(categorical), drop_last=False)
    return run_tuned(
        rows, spec, "linear", reg_params, elastic_nets, holdout, validation, seed, parallelism,
        key_columns=sales.columns,
    )


def price_index(sales: DataFrame) -> DataFrame:
    """``(month, sales, mean_price, price_index)``: prices per month, 100 in the earliest.

    Least squares of ln(price) on the price model's features and one indicator per
    later month, so the index moves with prices and not with what is sold. Repeated
    rows count once; sales without a positive price or with a NULL feature are left out.
    """
    rows = (
        sales.distinct()
        .withColumns({"above_ratio": above_ratio(), "month": F.substring("date", 1, 6)})
        .where("price > 0")
        .dropna(subset=["month", *PRICE_FEATURES, *CATEGORY_COLUMNS])
        .select("month", "price", *PRICE_FEATURES, *CATEGORY_COLUMNS, F.log("price").alias("label"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("mean_price"))
    found = sorted(per_month.collect(), reverse=True)
    months = [r.month for r in found]
    index = [100.0] * len(months)
    if len(months) > 1:
        # The last category has no indicator: here the earliest month.
        blocks = fit_dictionaries(rows, CATEGORY_COLUMNS) | {"month": months}
        inputs = sparse_features(rows, PRICE_FEATURES, blocks, [*CATEGORY_COLUMNS, "month"], models.VECTOR)
        effects = models.linear_regression().fit(inputs).coefficients.toArray()[1 - len(months) :]
        index = [100 * math.exp(e) for e in effects] + [100.0]
    rows.unpersist()
    return sales.sparkSession.createDataFrame(
        [(*r, i) for r, i in zip(found, index)],
        "month string, sales long, mean_price double, price_index double",
    )


# --- jobs over a folder of tables -------------------------------------------


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "house_sales")


def house_above_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its above-ground share of interior area."""
    return with_above_ratio(_sales(spark, folder))


def house_price_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale reduced to the price model's label and inputs."""
    return price_training_rows(_sales(spark, folder))


def house_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency dictionaries of condition, grade and zipcode."""
    return category_dictionary(_sales(spark, folder))


def house_encoder_fit_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Encodings learned before mid-2022 applied to later sales."""
    return encoder_fit_apply(_sales(spark, folder))


def house_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every ordered pair of numeric columns, NULL read as 0."""
    return correlation_matrix(_sales(spark, folder))


def house_correlation_pairwise_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every ordered pair over the rows where both are present."""
    return correlation_matrix(_sales(spark, folder), nulls="pairwise")


def house_sales_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column."""
    return stats.describe(_sales(spark, folder), ("id", *NUMERIC_COLUMNS))


def house_feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Price correlations, then all pairs of the kept columns."""
    return feature_screening(_sales(spark, folder))


def house_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge (regParam 0.1) terms of price on the five numeric features."""
    _, model = fit_numeric_price_model(_sales(spark, folder), 0.1, 0.0)
    return models.terms(spark, model, list(PRICE_FEATURES))


def house_ridge_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge price predictions for every complete sale."""
    rows, model = fit_numeric_price_model(_sales(spark, folder), 0.1, 0.0)
    return models.score_linear(model, rows).select("id", "date", "label", "prediction")


def house_elastic_net_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net (regParam 0.1, mixing 0.5) terms of price on the numeric features."""
    _, model = fit_numeric_price_model(_sales(spark, folder), 0.1, 0.5)
    return models.terms(spark, model, list(PRICE_FEATURES))


def house_holdout_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Every sale labelled 'train' or 'holdout' (about 20%), reproducibly for the seed."""
    return hash_split(_sales(spark, folder), holdout=0.2, seed=seed)


def house_latest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent sale of every house with its number of recorded rows."""
    return latest_sales(_sales(spark, folder))


def house_price_slips(spark: SparkSession, folder: str) -> DataFrame:
    """Sales priced five or more times the ridge estimate."""
    return price_slips(_sales(spark, folder))


def house_zipcode_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, mean and median price per postal code."""
    return zipcode_prices(_sales(spark, folder))


def house_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit of the tuned price model on training and holdout rows."""
    return fit_report(price_model(_sales(spark, folder)))


def house_price_grid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Validation R2 of every grid point of the price model search."""
    return grid_table(spark, price_model(_sales(spark, folder)).search, "validation_r2")


def house_price_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted price of every held-out sale."""
    return price_model(_sales(spark, folder)).holdout.select("id", "date", "label", "prediction")


def house_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index with size, grade, condition and location held constant."""
    return price_index(_sales(spark, folder))
