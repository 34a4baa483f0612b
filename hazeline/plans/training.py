"""Train the AQI random forest on the daily archive and save it for scoring."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.city import DEFAULT_CITY, City
from hazeline.functions.errors import mean_absolute_error, root_mean_squared_error
from hazeline.models.forest import (
    Forest,
    ForestSettings,
    evaluate,
    assign_fold,
    predict_with_forests,
)
from hazeline.models.repeatable import repartition_deterministically
from hazeline.models.store import save_model
from hazeline.operators.features import (
    FEATURES,
    fit_station_encoder,
    build_training_features,
)
from hazeline.operators.frames import union_all
from hazeline.session import materialize, run_concurrently

# One fold in five is held out for testing.
SPLIT_FOLDS = 5
TUNING_FOLDS = 3
CANDIDATE_DEPTHS = (4, 7, 10)
BUSY_TASKS_PER_CORE = 2


def train_model(
    archive: DataFrame,
    folder: str,
    settings: ForestSettings = ForestSettings(),
    city: City = DEFAULT_CITY,
) -> DataFrame:
    """Train on about 80% of the archive and save the model with its metrics on the held-out test set.

    Returns the examples with ``record_id``, the features, ``label`` and ``split`` (train or test).
    """
    examples_df, encoder = _build_training_examples(
        archive, SPLIT_FOLDS, settings.seed, city
    )
    is_test = F.col("fold") == 0
    train_df = examples_df.filter(~is_test)
    forest = Forest.fit(train_df, settings)
    save_model(
        folder,
        forest,
        encoder,
        evaluate(forest.predict(examples_df.filter(is_test)), train_df.count()),
    )
    return examples_df.withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    ).drop("fold")


def tune_model(
    archive: DataFrame,
    folder: str,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    settings: ForestSettings = ForestSettings(),
    city: City = DEFAULT_CITY,
) -> DataFrame:
    """Select the maximum depth by cross-validation, then refit on all rows and save that model.

    Returns ``max_depth, validated_rows, mae, rmse, chosen`` per candidate. The saved metrics come from the
    selected depth's out-of-fold predictions, since the refit leaves no held-out data.
    """
    examples_df, encoder = _build_training_examples(
        archive, TUNING_FOLDS, settings.seed, city
    )
    spark = archive.sparkSession
    prediction_columns = {depth: f"prediction_{depth}" for depth in depths}

    def predict_fold(fold: int) -> DataFrame:
        forests = Forest.fit_depths(
            examples_df.filter(F.col("fold") != fold), settings, depths
        )
        forests_by_column = {
            prediction_columns[depth]: forest for depth, forest in forests.items()
        }
        predictions_df = predict_with_forests(
            forests_by_column, examples_df.filter(F.col("fold") == fold)
        )
        return materialize(predictions_df.select("label", *prediction_columns.values()))

    # Each fit caches its training data in executor memory, so run folds sequentially if one fit saturates all cores.
    saturates_cores = (
        examples_df.rdd.getNumPartitions()
        > BUSY_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    fold_dfs = run_concurrently(
        spark,
        predict_fold,
        range(TUNING_FOLDS),
        at_once=1 if saturates_cores else TUNING_FOLDS,
    )
    predictions_by_depth = F.map_from_arrays(
        F.lit(list(prediction_columns)), F.array(*prediction_columns.values())
    )
    out_of_fold_df = union_all(fold_dfs).select(
        "label", F.explode(predictions_by_depth).alias("max_depth", "prediction")
    )
    error = F.col("prediction") - F.col("label")
    metrics_df = materialize(
        out_of_fold_df.groupBy("max_depth").agg(
            F.count("*").alias("validated_rows"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
        )
    )
    best_depth = metrics_df.orderBy("rmse", "max_depth").first().max_depth
    is_best_depth = F.col("max_depth") == best_depth

    best_forest = Forest.fit(examples_df, replace(settings, max_depth=best_depth))
    save_model(
        folder,
        best_forest,
        encoder,
        evaluate(out_of_fold_df.filter(is_best_depth), examples_df.count()),
    )
    return metrics_df.withColumn("chosen", is_best_depth)


def _build_training_examples(
    archive: DataFrame, num_folds: int, seed: int, city: City
) -> tuple[DataFrame, DataFrame]:
    """Return the training examples with their assigned ``fold``, and the fitted station encoder."""
    encoder = fit_station_encoder(archive)
    if encoder.isEmpty():
        raise ValueError(
            "The archive has no row with a date, a station and a label to learn from."
        )
    examples_df = build_training_features(archive, encoder, city).select(
        "record_id", *FEATURES, "label", assign_fold(num_folds, seed).alias("fold")
    )
    return repartition_deterministically(examples_df, "record_id"), encoder
