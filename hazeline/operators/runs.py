"""Select the latest scoring run and parse run metadata documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.bands import HEALTH_SCALE
from hazeline.functions.json_fields import JsonFields, is_json_number
from hazeline.functions.numbers import exact_percent
from hazeline.operators.json_parsing import with_json_variant
from hazeline.operators.ordering import with_position

METADATA = JsonFields("metadata")

PREDICTION_COLUMNS = (
    "station",
    "run_id",
    "current_aqi",
    "ml_predicted_aqi",
    "lat",
    "lon",
    "timestamp",
)


def is_latest_run(df: DataFrame) -> Column:
    """Return a predicate matching rows with the maximum ``run_id`` in ``df``."""
    return F.col("run_id") == df.agg(F.max("run_id")).scalar()


def get_latest_run(df: DataFrame) -> DataFrame:
    """Return all rows of the latest run. Stations missing from it do not fall back to an older run."""
    return df.filter(is_latest_run(df))


def with_ml_category(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn(
        "ml_category", HEALTH_SCALE.label(F.col("ml_predicted_aqi"))
    )


def with_metadata(documents: DataFrame) -> DataFrame:
    """Add ``metadata``: the parsed ``document``, or null if it is not a single JSON object."""
    return with_json_variant(documents, METADATA.column, F.col("document"))


def get_latest_predictions_with_metadata(
    prediction_log: DataFrame, document: DataFrame
) -> DataFrame:
    """Return the latest run with the metrics from a single-row ``document``, or no rows if it cannot be parsed."""
    parsed_df = with_metadata(document).filter(F.isnotnull(METADATA.column))
    metrics = parsed_df.select(
        F.struct(*_metric_columns(), _extract_count("total_predictions"))
    ).scalar()
    return (
        get_latest_run(prediction_log)
        .select(*PREDICTION_COLUMNS, metrics.alias("figures"))
        .filter(F.isnotnull("figures"))
        .select(*PREDICTION_COLUMNS, "figures.*")
    )


def build_metadata_history(
    documents: DataFrame, prediction_log: DataFrame
) -> DataFrame:
    """Return the logged prediction count and parsed metadata for every run in either table."""
    # Negate the importance so that array_min picks the most important feature, breaking ties by name.
    sort_keys = F.transform(
        _feature_importances(),
        lambda entry: F.struct(-entry.importance, entry.feature.alias("name")),
    )
    metadata_df = with_metadata(documents).select(
        "run_id",
        F.isnotnull(METADATA.column).alias("readable"),
        *_metric_columns(),
        METADATA.get("model_metrics.features", "array<string>").alias("features"),
        _extract_count("total_predictions"),
        F.array_min(sort_keys)["name"].alias("top_feature"),
    )
    prediction_counts = prediction_log.groupBy("run_id").agg(
        F.count("*").alias("logged_predictions")
    )
    return prediction_counts.join(metadata_df, "run_id", "full").fillna(
        {"logged_predictions": 0, "readable": False}
    )


def importance_ranking(document: DataFrame) -> DataFrame:
    """Rank the features of a single-row ``document`` by descending importance, also given as a percentage."""
    importances_df = with_metadata(document).select(F.inline(_feature_importances()))
    percentages_df = importances_df.withColumn(
        "pct", exact_percent(F.col("importance"), 2)
    )
    return with_position(percentages_df, F.desc("importance"), "feature")


def _metric_columns() -> list[Column]:
    return [
        METADATA.text("timestamp").alias("metadata_time"),
        *(
            METADATA.number(f"model_metrics.{name}").alias(name)
            for name in ("mae", "rmse", "r2")
        ),
        _extract_count("model_metrics.training_samples"),
        _extract_count("model_metrics.test_samples"),
    ]


def _extract_count(path: str) -> Column:
    return METADATA.number(path).try_cast("bigint").alias(path.rpartition(".")[2])


def _feature_importances() -> Column:
    """Return an array of ``(feature, importance)`` structs, skipping non-numeric values."""
    entries = F.map_entries(METADATA.get("feature_importance", "map<string, variant>"))
    return F.transform(
        F.filter(entries, lambda entry: is_json_number(entry.value)),
        lambda entry: F.struct(
            entry.key.alias("feature"), entry.value.cast("double").alias("importance")
        ),
    )
