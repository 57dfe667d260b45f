"""Decision trees and random forests, and their explanation as rule tables.

Trees are MLlib's (``DecisionTreeClassifier``, ``RandomForestClassifier``,
``DecisionTreeRegressor``). A categorical feature is passed as a ``StringIndexer``
index, whose column metadata marks it nominal, so trees split it by category
subsets rather than by thresholds.

:func:`tree_rules` turns a fitted model into one row per leaf: the conditions on
the path from the root (read from the model's debug description, which lists
nodes in pre-order), the leaf's prediction, and the number of rows reaching it.
Rows per leaf are counted with the model's ``leafCol`` output (leaves numbered
in pre-order) in one aggregation over the data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.session import spread

TREE_FEATURES = "_tree_features"


@dataclass
class TreeInputs:
    """Indexed categorical columns plus the assembled feature vector, and their names."""

    data: DataFrame
    feature_names: list[str]
    categories: dict[int, list[str]]
    indexer: StringIndexerModel | None
    categorical: list[str]
    numeric: list[str]

    def bins(self, at_least: int = 32) -> int:
        """``maxBins`` that fits every categorical feature (trees need one bin per category)."""
        return max([at_least, *[len(v) for v in self.categories.values()]])

    def transform(self, df: DataFrame) -> DataFrame:
        """Index and assemble new rows; a category unseen at fit gets a spare index."""
        data = df
        if self.indexer is not None:
            data = self.indexer.copy().setHandleInvalid("keep").transform(df)
        assembler = VectorAssembler(
            inputCols=[f"{c}_index" for c in self.categorical] + self.numeric,
            outputCol=TREE_FEATURES,
            handleInvalid="error",
        )
        return assembler.transform(data)


def prepare_tree_inputs(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
) -> TreeInputs:
    """Index ``categorical`` columns (most frequent first) and assemble them with ``numeric``.

    The indexes keep their nominal metadata in the vector, so trees treat them
    as unordered categories. NULL categories must be mapped to a value first.
    """
    indexer = None
    data = df = spread(df)
    index_cols = [f"{c}_index" for c in categorical]
    categories: dict[int, list[str]] = {}
    if categorical:
        indexer = StringIndexer(
            inputCols=list(categorical),
            outputCols=index_cols,
            stringOrderType="frequencyDesc",
            handleInvalid="error",
        ).fit(df)
        data = indexer.transform(df)
        for i, labels in enumerate(indexer.labelsArray):
            categories[i] = list(labels)
    assembler = VectorAssembler(
        inputCols=index_cols + list(numeric), outputCol=TREE_FEATURES, handleInvalid="error"
    )
    return TreeInputs(
        assembler.transform(data), list(categorical) + list(numeric), categories, indexer,
        list(categorical), list(numeric),
    )


def decision_tree(label: str = "label", max_depth: int = 3, max_bins: int = 32, seed: int = 42) -> DecisionTreeClassifier:
    """A Gini classification tree on the assembled features."""
    return DecisionTreeClassifier(
        featuresCol=TREE_FEATURES, labelCol=label, maxDepth=max_depth, maxBins=max_bins,
        impurity="gini", seed=seed, probabilityCol="_probability", rawPredictionCol="_raw",
    )


def random_forest(
    label: str = "label", num_trees: int = 20, max_depth: int = 3, max_bins: int = 32, seed: int = 42
) -> RandomForestClassifier:
    """A forest of Gini trees, each on a seeded bootstrap sample with random feature subsets."""
    return RandomForestClassifier(
        featuresCol=TREE_FEATURES, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, impurity="gini", seed=seed, bootstrap=True,
        probabilityCol="_probability", rawPredictionCol="_raw",
    )


def regression_tree(label: str = "label", max_depth: int = 3, max_bins: int = 32, seed: int = 42) -> DecisionTreeRegressor:
    """A variance-reduction regression tree on the assembled features."""
    return DecisionTreeRegressor(
        featuresCol=TREE_FEATURES, labelCol=label, maxDepth=max_depth, maxBins=max_bins,
        impurity="variance", seed=seed,
    )


def classify(model, data: DataFrame) -> DataFrame:
    """Append ``prediction`` and ``probability`` (of label 1) to assembled rows."""
    return model.transform(data).withColumn(
        "probability", vector_to_array(F.col("_probability"))[1]
    ).drop("_probability", "_raw")


# --- rules -----------------------------------------------------------------

_HEADER = re.compile(r"^\s*Tree (\d+) \(weight")
_IF = re.compile(r"^(\s*)(If|Else) \((.*)\)\s*$")
_PREDICT = re.compile(r"^(\s*)Predict: (\S+)\s*$")
_CATEGORY = re.compile(r"^feature (\d+) (in|not in) \{(.*)\}$")
_THRESHOLD = re.compile(r"^feature (\d+) (<=|>) (\S+)$")


def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _condition(text: str, names: Sequence[str], categories: dict[int, list[str]]) -> str:
    m = _CATEGORY.match(text)
    if m:
        feature = int(m.group(1))
        labels = categories.get(feature)
        idx = [int(float(x)) for x in m.group(3).split(",") if x.strip()]
        values = sorted(labels[i] if labels else str(i) for i in idx)
        op = "IN" if m.group(2) == "in" else "NOT IN"
        return f"{names[feature]} {op} ({', '.join(_sql_text(v) for v in values)})"
    m = _THRESHOLD.match(text)
    if m:
        return f"{names[int(m.group(1))]} {m.group(2)} {float(m.group(3))!r}"
    raise ValueError(f"unrecognised split condition: {text}")


def leaf_rules(
    model, names: Sequence[str], categories: dict[int, list[str]]
) -> list[tuple[int, int, str, float]]:
    """``(tree, leaf, rule, prediction)`` for every leaf, leaves numbered in pre-order.

    Conditions are joined by ``' AND '`` and written as SQL over the original
    columns (categories by name, ascending), so a rule can be applied with
    ``DataFrame.where``. A single-leaf tree has the rule ``'TRUE'``.
    """
    out: list[tuple[int, int, str, float]] = []
    tree = 0
    leaf = 0
    path: list[tuple[int, str]] = []
    for line in model.toDebugString.splitlines()[1:]:
        h = _HEADER.match(line)
        if h:
            tree, leaf, path = int(h.group(1)), 0, []
            continue
        m = _IF.match(line)
        if m:
            depth = len(m.group(1))
            path = [p for p in path if p[0] < depth] + [(depth, _condition(m.group(3), names, categories))]
            continue
        m = _PREDICT.match(line)
        if m:
            depth = len(m.group(1))
            conds = [c for d, c in path if d < depth]
            out.append((tree, leaf, " AND ".join(conds) if conds else "TRUE", float(m.group(2))))
            leaf += 1
    return out


def tree_rules(
    spark: SparkSession,
    model,
    data: DataFrame,
    names: Sequence[str],
    categories: dict[int, list[str]],
    label: str,
) -> DataFrame:
    """``(model, tree, leaf, rule, prediction, rows)`` with rows counted over ``data``.

    ``data`` holds the assembled features the model was fitted on. For a forest
    the leaf of every tree is read from one ``leafCol`` vector per row, exploded
    and counted in a single aggregation.
    """
    rules = spark.createDataFrame(
        leaf_rules(model, names, categories), "tree int, leaf int, rule string, prediction double"
    )
    leaves = model.copy().setLeafCol("_leaf").transform(data).select("_leaf")
    leaf_type = dict(leaves.dtypes)["_leaf"]
    if leaf_type == "double":
        ids = leaves.select(F.lit(0).alias("tree"), F.col("_leaf").cast("int").alias("leaf"))
    else:
        ids = leaves.select(
            F.posexplode(vector_to_array(F.col("_leaf"))).alias("tree", "leaf")
        ).select(F.col("tree").cast("int"), F.col("leaf").cast("int"))
    counts = ids.groupBy("tree", "leaf").agg(F.count(F.lit(1)).alias("rows"))
    return (
        rules.join(counts, ["tree", "leaf"], "left")
        .select(
            F.lit(label).alias("model"), "tree", "leaf", "rule", "prediction",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )
