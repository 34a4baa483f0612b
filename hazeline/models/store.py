"""Versioned persistence of models and their scoring artifacts on shared storage."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.models.forest import Forest
from hazeline.operators.runs import with_ml_category
from hazeline.sources import files

# Artifact paths within a model version's directory.
FOREST_DIR = "forest"
ENCODER_DIR = "station_encoder"
IMPORTANCES_FILE = "feature_importance.json"
METRICS_FILE = "model_metrics.json"

AQI_DECIMALS = 2


class Regressor(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. ``df`` must contain the ten feature columns."""


@dataclass(frozen=True)
class AqiModel:
    """A regressor with the station encoder used in training, its evaluation metrics and its feature importances."""

    regressor: Regressor
    encoder: DataFrame
    metrics: Mapping[str, Any]
    importances: Mapping[str, float]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the rounded ``ml_predicted_aqi`` and its ``ml_category``."""
        scored_df = self.regressor.predict(features_df)
        rounded_df = scored_df.withColumn(
            "ml_predicted_aqi", F.bround("prediction", AQI_DECIMALS)
        )
        return with_ml_category(rounded_df).drop("prediction")


def save_model(
    folder: str, forest: Forest, encoder: DataFrame, metrics: Mapping[str, Any]
) -> None:
    """Save a model as the next version in ``folder``. Earlier versions are kept, as scoring may be using them."""
    spark = encoder.sparkSession
    version_path = (
        f"{folder}/version={max(_list_versions(spark, folder), default=0) + 1}"
    )
    forest.model.save(f"{version_path}/{FOREST_DIR}")
    encoder.write.parquet(f"{version_path}/{ENCODER_DIR}")
    files.write_document(
        spark, f"{version_path}/{IMPORTANCES_FILE}", forest.importances()
    )
    # Write the metrics file last, because it marks the version as complete.
    files.write_document(spark, f"{version_path}/{METRICS_FILE}", metrics)


def load_model(spark: SparkSession, folder: str) -> AqiModel:
    """Load the latest model written by ``save_model``."""
    version_path = get_latest_version_path(spark, folder)
    return AqiModel(
        regressor=Forest(
            RandomForestRegressionModel.load(f"{version_path}/{FOREST_DIR}")
        ),
        encoder=spark.read.schema("station_hist string, stasiun_enc int").parquet(
            f"{version_path}/{ENCODER_DIR}"
        ),
        metrics=files.read_json(spark, f"{version_path}/{METRICS_FILE}"),
        importances=files.read_json(spark, f"{version_path}/{IMPORTANCES_FILE}"),
    )


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest fully written version."""
    for version in sorted(_list_versions(spark, folder), reverse=True):
        if files.exists(spark, f"{folder}/version={version}/{METRICS_FILE}"):
            return f"{folder}/version={version}"
    raise FileNotFoundError(f"There is no trained model in {folder}")


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(version)
        for version in files.list_partition_values(spark, folder, "version")
    ]
