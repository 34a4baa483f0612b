"""Random forest that predicts AQI from pollutant, calendar and station features."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.errors import (
    mean_absolute_error,
    r_squared,
    root_mean_squared_error,
)
from hazeline.operators.features import FEATURES
from hazeline.session import run_concurrently, new_scratch_path

METRIC_DECIMALS = 4
IMPORTANCE_DECIMALS = 6

_FEATURE_VECTOR_COLUMN = "feature_vector"
# The child ID fields of a saved tree node, and the sentinel for a missing child.
_CHILDREN = ("leftChild", "rightChild")
_NO_CHILD = -1


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``seed`` also determines the train/test split.

    ``max_bins`` is large because the rare high pollutant values, which matter most, would otherwise share a bin.
    """

    trees: int = 20
    max_depth: int = 9
    max_bins: int = 256
    min_rows_per_leaf: int = 3
    feature_share: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """A fitted random forest."""

    model: RandomForestRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame, settings: ForestSettings) -> "Forest":
        """Train a forest to predict ``label`` from the feature columns of ``examples``."""
        regressor = RandomForestRegressor(
            featuresCol=_FEATURE_VECTOR_COLUMN,
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_rows_per_leaf,
            featureSubsetStrategy=str(float(settings.feature_share)),
            seed=settings.seed,
        )
        return cls(regressor.fit(_assemble_features(examples)))

    @classmethod
    def fit_depths(
        cls, examples: DataFrame, settings: ForestSettings, depths: Collection[int]
    ) -> dict[int, "Forest"]:
        """Return a forest for each maximum depth by training only the deepest and truncating it.

        Trees are built top-down, and no split depends on those below it. Truncating a deep forest therefore
        gives a shallower forest for the same examples and settings.
        """
        spark = examples.sparkSession
        *shallower_depths, max_depth = sorted(set(depths))
        forest = cls.fit(examples, replace(settings, max_depth=max_depth))
        path = new_scratch_path(spark)
        forest.model.save(path)
        truncated = run_concurrently(
            spark,
            lambda depth: cls(_load_truncated_forest(spark, path, depth)),
            shallower_depths,
        )
        return dict(zip(shallower_depths, truncated)) | {max_depth: forest}

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. ``df`` must contain the feature columns."""
        return self.model.transform(_assemble_features(df)).drop(_FEATURE_VECTOR_COLUMN)

    def importances(self) -> dict[str, float]:
        """Return feature importances (each feature's share of the squared error reduction) in descending order."""
        importances = zip(
            FEATURES, self.model.featureImportances.toArray().tolist(), strict=True
        )
        ranked = sorted(importances, key=lambda item: -item[1])
        return {
            feature: round(importance, IMPORTANCE_DECIMALS)
            for feature, importance in ranked
        }


def predict_with_forests(forests: Mapping[str, Forest], df: DataFrame) -> DataFrame:
    """Add a prediction column per forest, named by its key, in one pass. ``df`` must contain the feature columns."""
    df = _assemble_features(df)
    for name, forest in forests.items():
        df = forest.model.transform(df).withColumnRenamed("prediction", name)
    return df.drop(_FEATURE_VECTOR_COLUMN)


def assign_fold(n_folds: int, seed: int) -> Column:
    """Deterministically assign archive rows to folds of roughly equal size.

    Rows for the same station and day share a fold, to prevent label leakage between a row and its revisions.
    """
    return F.pmod(F.xxhash64(F.lit(seed), "station_hist", "obs_date"), n_folds)


def evaluate(scored_df: DataFrame, training_samples: int) -> dict[str, Any]:
    """Compute evaluation metrics from the ``label`` and ``prediction`` columns of a held-out set."""
    error = F.col("prediction") - F.col("label")
    mae, rmse, r2, test_samples = scored_df.agg(
        F.round(mean_absolute_error(error), METRIC_DECIMALS),
        F.round(root_mean_squared_error(error), METRIC_DECIMALS),
        F.round(r_squared(error, F.col("label")), METRIC_DECIMALS),
        F.count("*"),
    ).first()
    return {
        "mae": mae,
        "rmse": rmse,
        "r2": r2,
        "training_samples": training_samples,
        "test_samples": test_samples,
        "features": list(FEATURES),
    }


def _load_truncated_forest(
    spark: SparkSession, model_path: str, depth: int
) -> RandomForestRegressionModel:
    """Load a saved forest truncated to ``depth``. Every node stores its mean label, so any can become a leaf."""

    def truncate_tree(tree: pa.Table) -> pa.Table:
        rows = tree.to_pylist()
        nodes = {row["nodeData"]["id"]: row["nodeData"] for row in rows}
        level = [nodes[0]]
        for _ in range(depth):
            level = [
                nodes[node[side]]
                for node in level
                for side in _CHILDREN
                if node[side] != _NO_CHILD
            ]
        for node in level:
            node.update(dict.fromkeys(_CHILDREN, _NO_CHILD))
        return pa.Table.from_pylist(rows, tree.schema)

    output_path = new_scratch_path(spark)
    nodes_df = spark.read.parquet(f"{model_path}/data")
    nodes_df.groupBy("treeID").applyInArrow(
        truncate_tree, nodes_df.schema
    ).write.parquet(f"{output_path}/data")
    spark.read.parquet(f"{model_path}/treesMetadata").write.parquet(
        f"{output_path}/treesMetadata"
    )
    spark.read.text(f"{model_path}/metadata").write.text(f"{output_path}/metadata")
    return RandomForestRegressionModel.load(output_path)


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(FEATURES), outputCol=_FEATURE_VECTOR_COLUMN
    ).transform(df)
