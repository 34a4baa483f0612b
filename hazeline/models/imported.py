"""Scoring with a regressor that was trained outside Spark and exported to ONNX.

ONNX is used instead of pickle because loading it does not execute arbitrary code or require a specific version
of the training library. The executors need the ``onnxruntime`` package.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.models.store import IMPORTANCES_FILE, METRICS_FILE, AqiModel
from hazeline.operators.features import FEATURES, station_encoder
from hazeline.sources import files

# Paths within an imported model's directory. The metrics and feature importance files are optional.
REGRESSOR = "regressor.onnx"
STATION_NAMES = "station_names.jsonl"

MAX_REGRESSOR_BYTES = 512 * 1024 * 1024


@dataclass(frozen=True)
class OnnxRegressor:
    """An ONNX model that maps a single ``float[rows, 10]`` input, in ``FEATURES`` order, to one value per row."""

    graph: Broadcast

    def predict(self, df: DataFrame) -> DataFrame:
        graph = self.graph

        @F.pandas_udf("double")
        def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            import onnxruntime

            # Use a single thread, since Spark already runs one task per core.
            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(
                graph.value, options, providers=["CPUExecutionProvider"]
            )
            input_name = session.get_inputs()[0].name
            for batch in batches:
                outputs = session.run(None, {input_name: batch.to_numpy("float32")})
                yield pd.Series(outputs[0].reshape(len(batch)), dtype="float64")

        return df.withColumn("prediction", predict_batches(F.struct(*FEATURES)))


def is_imported_model(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{REGRESSOR}")


def unpack_model(regressors: DataFrame, station_names: DataFrame, folder: str) -> None:
    """Write a model directory from a single row of ONNX bytes in ``regressor`` and the ``station_hist`` names."""
    rows = regressors.select(
        F.when(F.length("regressor") <= MAX_REGRESSOR_BYTES, F.col("regressor"))
    ).take(2)
    if len(rows) != 1 or rows[0][0] is None:
        raise ValueError(
            f"There must be exactly one regressor, of at most {MAX_REGRESSOR_BYTES} bytes"
        )
    files.write_bytes(
        regressors.sparkSession, f"{folder}/{REGRESSOR}", bytes(rows[0][0])
    )
    station_names.select("station_hist").write.json(f"{folder}/{STATION_NAMES}")


def import_model(spark: SparkSession, folder: str) -> AqiModel:
    """Load an ONNX regressor and its label encoder's station names, stored as ``{"station_hist": ...}`` lines.

    As in a label encoder, each name is encoded as its index in sorted order.
    """
    graph = files.read_bytes(spark, f"{folder}/{REGRESSOR}", MAX_REGRESSOR_BYTES)
    station_names = spark.read.schema("station_hist string").json(
        f"{folder}/{STATION_NAMES}", mode="FAILFAST"
    )

    def read_optional_json(name: str) -> dict[str, Any]:
        path = f"{folder}/{name}"
        return files.read_json(spark, path) if files.exists(spark, path) else {}

    return AqiModel(
        regressor=OnnxRegressor(spark.sparkContext.broadcast(graph)),
        encoder=station_encoder(station_names.dropna()),
        metrics=read_optional_json(METRICS_FILE),
        importances=read_optional_json(IMPORTANCES_FILE),
    )
