"""Free trials: which trials convert to payment.

Input ``free_trials`` (no key; identical rows are common). The billing country is
coarsened to six groups (see :mod:`fitspark.functions.country`) and the label is
1 when at least one payment was made.

Jobs: training rows, country value counts, conversion by group, a payments
pivot, the group dictionary, the grouping as a SQL function, a depth-3
classification tree, a 20-tree forest, a depth-3 regression tree, their rules,
and the tree-versus-forest comparison on one holdout.
"""

from __future__ import annotations

from collections.abc import Sequence
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.functions.columns import at_least
from fitspark.functions.country import (
    EUROPE,
    EUROPEAN_COUNTRIES,
    KEPT_COUNTRIES,
    OTHER,
    country_group,
    register_country_group,
)
from fitspark.operators import metrics, stats, trees
from fitspark.operators.split import add_row_key, split_parts
from fitspark.session import durable
from fitspark.sources.tables import read_table

NUMERIC = ("rebill_period", "chapter_access_count", "seconds_watched")
OUTPUT = ("country_group", *NUMERIC, "label")
PERIODS = (1, 6, 12)


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


# Reference SQL (DuckDB, over a view named free_trials) for the deterministic jobs.
_GROUP_CASE = (
    f"CASE WHEN country IN ({_sql_list(KEPT_COUNTRIES)}) THEN country "
    f"WHEN country IN ({_sql_list(EUROPEAN_COUNTRIES)}) THEN '{EUROPE}' ELSE '{OTHER}' END"
)
TRIAL_TRAINING_ROWS_SQL = f"""
SELECT {_GROUP_CASE} AS country_group, rebill_period, chapter_access_count, seconds_watched,
       CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label
FROM free_trials
"""
TRIAL_COUNTRY_VALUES_SQL = "SELECT country, count(*) AS rows FROM free_trials GROUP BY country"
TRIAL_CONVERSION_BY_GROUP_SQL = f"""
WITH t AS ({TRIAL_TRAINING_ROWS_SQL})
SELECT country_group, count(*) AS trials, sum(label)::BIGINT AS converted,
       sum(label)::DOUBLE / count(*) AS conversion
FROM t GROUP BY country_group
"""
TRIAL_PAYMENTS_PIVOT_SQL = f"""
SELECT {_GROUP_CASE} AS country_group,
       (sum(payments_made) FILTER (WHERE rebill_period = 1))::BIGINT AS p1,
       (sum(payments_made) FILTER (WHERE rebill_period = 6))::BIGINT AS p6,
       (sum(payments_made) FILTER (WHERE rebill_period = 12))::BIGINT AS p12
FROM free_trials GROUP BY 1
"""
TRIAL_COUNTRY_INDEX_DECODE_SQL = f"""
WITH c AS (SELECT {_GROUP_CASE} AS value, count(*) AS rows FROM free_trials GROUP BY 1)
SELECT (row_number() OVER (ORDER BY rows DESC, value) - 1)::DOUBLE AS country_index, value, rows
FROM c
"""
COUNTRY_GROUP_SQL_FUNCTION_SQL = f"""
SELECT country, {_GROUP_CASE} AS country_group, count(*) AS rows FROM free_trials GROUP BY country
"""


def training_rows(trials: DataFrame) -> DataFrame:
    """``(country_group, rebill_period, chapter_access_count, seconds_watched, label)``."""
    return trials.select(
        country_group("country").alias("country_group"),
        *NUMERIC,
        at_least("payments_made", 1).alias("label"),
    )


def conversion_by_group(trials: DataFrame) -> DataFrame:
    """``(country_group, trials, converted, conversion)`` per group present."""
    return (
        training_rows(trials)
        .groupBy("country_group")
        .agg(F.count(F.lit(1)).alias("trials"), F.sum("label").cast("bigint").alias("converted"))
        .withColumn("conversion", F.col("converted") / F.col("trials"))
    )


def payments_pivot(trials: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Total payments per country group, one column ``p<period>`` per rebill period.

    The period values are given, so the pivot needs no extra pass to find them;
    rows with another period are ignored and empty cells are NULL.
    """
    grouped = trials.select(country_group("country").alias("country_group"), "rebill_period", "payments_made")
    pivot = grouped.groupBy("country_group").pivot("rebill_period", list(periods)).agg(
        F.sum("payments_made")
    )
    return pivot.select(
        "country_group", *[F.col(str(p)).cast("bigint").alias(f"p{p}") for p in periods]
    )


def group_dictionary(trials: DataFrame) -> DataFrame:
    """``(country_index, value, rows)``: each group index decoded back to its name.

    Indexes come from a ``StringIndexer`` (most frequent first, ties by name), and
    decoding uses the index column's metadata, as a model consumer would.
    """
    rows = training_rows(trials)
    indexer = StringIndexer(inputCol="country_group", outputCol="country_index", stringOrderType="frequencyDesc")
    indexed = indexer.fit(rows).transform(rows)
    counts = indexed.groupBy("country_index").agg(F.count(F.lit(1)).alias("rows"))
    # Decoding reads the labels from the index column's metadata.
    labelled = counts.withColumn(
        "country_index", F.col("country_index").alias("country_index", metadata=indexed.schema["country_index"].metadata)
    )
    decoded = IndexToString(inputCol="country_index", outputCol="value").transform(labelled)
    return decoded.select("country_index", "value", "rows")


def sql_function_groups(spark: SparkSession, trials: DataFrame, name: str = "country_group") -> DataFrame:
    """Each raw country value with its group, through the grouping registered for SQL."""
    register_country_group(spark, name)
    view = "fitspark_free_trials"
    trials.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT country, {name}(country) AS country_group, count(*) AS rows "
        f"FROM {view} GROUP BY country"
    )


@dataclass
class TreeFits:
    """A fitted tree and forest with the inputs they were fitted on."""

    inputs: trees.TreeInputs
    tree: object
    forest: object


def fit_tree_and_forest(
    rows: DataFrame, seed: int = 42, max_depth: int = 3, num_trees: int = 20, numeric: Sequence[str] = NUMERIC
) -> TreeFits:
    """A Gini tree and a forest on training rows; country_group is an unordered category."""
    inputs = trees.prepare_tree_inputs(rows, ["country_group"], list(numeric))
    data = inputs.data.persist()
    bins = inputs.bins()
    tree = trees.decision_tree(max_depth=max_depth, max_bins=bins, seed=seed).fit(data)
    forest = trees.random_forest(num_trees=num_trees, max_depth=max_depth, max_bins=bins, seed=seed).fit(data)
    inputs.data = data
    return TreeFits(inputs, tree, forest)


def scored(model, data: DataFrame) -> DataFrame:
    """Features, label, prediction and probability of label 1 for assembled rows."""
    return trees.classify(model, data).select(*OUTPUT, "prediction", "probability")


def tree_rule_table(spark: SparkSession, fits: TreeFits) -> DataFrame:
    """One row per leaf of the tree and of every forest tree."""
    names = fits.inputs.feature_names
    cats = fits.inputs.categories
    return trees.tree_rules(spark, fits.tree, fits.inputs.data, names, cats, "tree").unionByName(
        trees.tree_rules(spark, fits.forest, fits.inputs.data, names, cats, "forest")
    )


def fitted_dictionary(spark: SparkSession, fits: TreeFits) -> DataFrame:
    """``(country_index, value, rows)``: the group dictionary the fitted models use.

    ``rows`` counts the fitting rows of each group.
    """
    labels = fits.inputs.categories.get(0, [])
    names = spark.createDataFrame([(float(i), v) for i, v in enumerate(labels)], "country_index double, value string")
    counts = fits.inputs.data.groupBy(F.col("country_group_index").alias("country_index")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return names.join(counts, "country_index", "left").select(
        "country_index", "value", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


@dataclass
class HoldoutRun:
    """Models fitted on the training part and the assembled held-out rows."""

    fits: TreeFits
    holdout: DataFrame  # assembled holdout rows


def conversion_holdout(
    trials: DataFrame,
    seed: int = 42,
    holdout: float = 0.2,
    numeric: Sequence[str] = NUMERIC,
    max_depth: int = 3,
    num_trees: int = 20,
) -> HoldoutRun:
    """Tree and forest fitted on about 80% of trials and applied to the held-out rest.

    ``numeric`` names the features beside the country group.
    """
    keyed = durable(add_row_key(training_rows(trials)))
    train, hold = split_parts(keyed, holdout, seed)
    fits = fit_tree_and_forest(train.drop("_row_key"), seed, max_depth, num_trees, numeric)
    return HoldoutRun(fits, fits.inputs.transform(hold.drop("_row_key")))


def holdout_predictions(run: HoldoutRun) -> DataFrame:
    """Per held-out row and model: features, label, prediction and probability."""
    parts = [
        scored(model, run.holdout).select(F.lit(name).alias("model"), "*")
        for name, model in (("tree", run.fits.tree), ("forest", run.fits.forest))
    ]
    return parts[0].unionByName(parts[1])


def holdout_accuracy(run: HoldoutRun) -> DataFrame:
    """``(model, holdout_rows, correct, accuracy)`` for the tree and the forest."""
    parts = [
        metrics.accuracy(scored(model, run.holdout)).select(
            F.lit(name).alias("model"), F.col("rows").alias("holdout_rows"), "correct", "accuracy"
        )
        for name, model in (("tree", run.fits.tree), ("forest", run.fits.forest))
    ]
    return parts[0].unionByName(parts[1])


# --- jobs over a folder of tables -------------------------------------------


def _trials(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "free_trials")


def trial_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every trial with its country group and conversion label."""
    return training_rows(_trials(spark, folder))


def trial_country_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw country value, exactly as stored."""
    return stats.value_counts(_trials(spark, folder), "country")


def trial_conversion_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Trials, conversions and conversion rate per country group."""
    return conversion_by_group(_trials(spark, folder))


def trial_payments_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Total payments by country group and rebill period."""
    return payments_pivot(_trials(spark, folder))


def trial_country_index_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The country group dictionary decoded from the index."""
    return group_dictionary(_trials(spark, folder))


def country_group_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw country with its group, computed by the SQL function."""
    return sql_function_groups(spark, _trials(spark, folder))


def trial_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-3 Gini tree fitted on all trials, scoring every trial."""
    inputs = trees.prepare_tree_inputs(training_rows(_trials(spark, folder)), ["country_group"], list(NUMERIC))
    tree = trees.decision_tree(max_bins=inputs.bins()).fit(inputs.data)
    return scored(tree, inputs.data)


def trial_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Forest of 20 depth-3 trees fitted on all trials, scoring every trial."""
    inputs = trees.prepare_tree_inputs(training_rows(_trials(spark, folder)), ["country_group"], list(NUMERIC))
    forest = trees.random_forest(max_bins=inputs.bins()).fit(inputs.data)
    return scored(forest, inputs.data)


def trial_regression_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-3 regression tree of the conversion flag, scoring every trial."""
    inputs = trees.prepare_tree_inputs(training_rows(_trials(spark, folder)), ["country_group"], list(NUMERIC))
    model = trees.regression_tree(max_bins=inputs.bins()).fit(inputs.data.withColumn("label", F.col("label").cast("double")))
    return model.transform(inputs.data).select(*OUTPUT, "prediction")


def trial_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules, predictions and covered rows of every leaf of the tree and the forest."""
    return tree_rule_table(spark, fit_tree_and_forest(training_rows(_trials(spark, folder))))


def trial_conversion_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of the tree and the forest."""
    return holdout_accuracy(conversion_holdout(_trials(spark, folder)))


def trial_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Tree and forest predictions for every held-out trial."""
    return holdout_predictions(conversion_holdout(_trials(spark, folder)))
