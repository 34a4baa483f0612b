"""Storage for scoring output: a prediction log with one snapshot per run, and the current metadata document."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources import files

LOG_SCHEMA = (
    "station string, current_aqi double, ml_predicted_aqi double, ml_category string, lat double, lon double,"
    " timestamp string, run_id string"
)


@dataclass(frozen=True)
class PredictionStore:
    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def write_runs(self, predictions: DataFrame) -> None:
        """Overwrite the entire partition for each run in ``predictions``, leaving other runs unchanged."""
        files.replace_partitions(
            predictions, self._log_folder, ["run_id"], self.file_format
        )

    def read_log(self) -> DataFrame:
        """Read the predictions from all runs, or return an empty DataFrame if there are no runs yet."""
        return _reorder_log_columns(
            files.read_or_empty(
                self.spark, self._log_folder, LOG_SCHEMA, self.file_format
            )
        )

    def read_latest_run(self) -> DataFrame:
        """Read the latest run's predictions without listing files in the other partitions."""
        run_ids = files.list_partition_values(self.spark, self._log_folder, "run_id")
        if not run_ids:
            return self.read_log()
        reader = self.spark.read.schema(LOG_SCHEMA).option("basePath", self._log_folder)
        return _reorder_log_columns(
            reader.load(f"{self._log_folder}/run_id={run_ids[-1]}", self.file_format)
        )

    def write_metadata(self, metadata: Mapping[str, Any]) -> None:
        files.write_document(self.spark, self._metadata_path, metadata)

    def read_metadata(self) -> DataFrame:
        """Read the multiline metadata file as a single ``document`` row, or return an empty DataFrame if missing."""
        if not files.exists(self.spark, self._metadata_path):
            return files.empty_dataframe(self.spark, "document string")
        return self.spark.read.text(self._metadata_path, wholetext=True).toDF(
            "document"
        )

    @property
    def _log_folder(self) -> str:
        return f"{self.root}/ml_predictions"

    @property
    def _metadata_path(self) -> str:
        return f"{self.root}/ml_metadata/metadata.json"


def _reorder_log_columns(log_df: DataFrame) -> DataFrame:
    return log_df.select("station", "run_id", *log_df.drop("station", "run_id").columns)
