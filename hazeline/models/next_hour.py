"""A regression model for each station's next-hour AQI, as an alternative to the rule-based forecast.

The model is linear in a few hourly features. It is solved with the normal equations, which takes a single
pass over the training data regardless of its size.
"""

import math
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    hour_bucket,
    hour_of_day,
    timestamp_literal,
)
from hazeline.operators.forecast_checks import with_hourly_conditions
from hazeline.operators.totals import Tally, mean, mean_over, station_hour_window
from hazeline.session import materialize

WEATHER_MEASURES = ("humidity", "wind_speed", "rain_1h")
RECENT_HOURS = 6
RIDGE_PENALTY = 0.0001


def forecast_next_hour(
    readings: DataFrame, weather: DataFrame, traffic: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on the target hours before ``train_before``, and forecast the remaining hours.

    Expects validated readings. ``baseline`` is the station's running mean, on which the rule-based forecast is
    built. It is also the fallback prediction when there is no training data.
    """
    examples = materialize(build_hourly_examples(readings, weather, traffic))
    features = _build_features()
    examples = examples.withColumns({**features, "label": _safe_log1p(F.col("actual"))})
    is_training = F.col("target") * SECONDS_PER_HOUR < F.unix_seconds(
        timestamp_literal(train_before)
    )
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)

    if train_df.isEmpty():
        forecast = test_df.withColumn("predicted", F.col("baseline"))
    else:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = Pipeline(
            stages=[
                assembler,
                LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
            ]
        ).fit(train_df)
        forecast = model.transform(test_df).withColumn(
            "predicted", F.expm1("prediction")
        )
    return forecast.select(
        "station",
        hour_bucket("target").alias("target_hour"),
        "actual",
        "baseline",
        "predicted",
    )


def build_hourly_examples(
    readings: DataFrame, weather: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Return one row per station and ``target`` hour whose previous hour has readings.

    Except for ``actual``, the target hour's mean AQI, each row uses only data available before that hour.
    """
    hour = F.col("epoch_hour")
    station_window = station_hour_window()
    hour_of_day_window = Window.partitionBy("station", hour_of_day(hour)).orderBy(
        "epoch_hour"
    )
    targets = (
        Tally(means=("aqi",))
        .hourly(readings, "station")
        .select(
            "station",
            hour.alias("target"),
            (hour - 1).alias("known_hour"),
            mean("aqi").alias("actual"),
            mean_over("aqi", station_window.rangeBetween(-1, -1)).alias("last_hour"),
            mean_over("aqi", station_window.rangeBetween(-RECENT_HOURS, -1)).alias(
                "recent"
            ),
            mean_over("aqi", station_window.rangeBetween(-HOURS_PER_DAY, -1)).alias(
                "last_day"
            ),
            mean_over(
                "aqi", station_window.rangeBetween(Window.unboundedPreceding, -1)
            ).alias("baseline"),
            mean_over(
                "aqi", hour_of_day_window.rangeBetween(Window.unboundedPreceding, -1)
            ).alias("usual"),
        )
    )
    examples = targets.filter(F.isnotnull("last_hour")).withColumnRenamed(
        "known_hour", "epoch_hour"
    )
    return with_hourly_conditions(examples, weather, traffic, WEATHER_MEASURES)


def _build_features() -> dict[str, Column]:
    # Weather and traffic have a multiplicative effect on pollution, so values are log-transformed.
    features = {
        f"log_{name}": _safe_log1p(F.col(name))
        for name in ("last_hour", "recent", "last_day", "baseline")
    }
    features["log_usual"] = _safe_log1p(F.coalesce("usual", "last_hour"))
    angle = hour_of_day("target") * (math.tau / HOURS_PER_DAY)
    features |= {"day_sine": F.sin(angle), "day_cosine": F.cos(angle)}
    for name in (*WEATHER_MEASURES, "congestion"):
        features[f"log_{name}"] = _safe_log1p(F.col(name))
        features[f"lacks_{name}"] = F.isnull(name).cast("double")
    return features


def _safe_log1p(value: Column) -> Column:
    """Return log(1 + value), treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0.0)))
