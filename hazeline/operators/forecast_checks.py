"""Evaluate forecast accuracy and assumptions. Inputs are valid readings unless otherwise noted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.bands import FORECAST_SCALE
from hazeline.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_hour,
    hour_bucket,
    parse_run_id,
    seconds_between,
)
from hazeline.functions.errors import mean_absolute_error, root_mean_squared_error
from hazeline.operators.forecast import CONGESTION_AGG_SPEC, predict_next_hour_aqi
from hazeline.operators.frames import union_all
from hazeline.operators.lookup import LookupTable
from hazeline.operators.ordering import with_running_sums
from hazeline.operators.totals import (
    Tally,
    merge_totals,
    mean,
    mean_over,
    station_hour_window,
)
from hazeline.session import materialize

# Minimum sample size, and minimum range (max - min) of both variables, required for a correlation.
MIN_PAIRS = 3
MIN_SPREAD = 0.000001


def backtest_rule_forecast(readings: DataFrame, traffic: DataFrame) -> DataFrame:
    """Backtest the rule-based forecast at the end of each hour against the next hour's mean AQI.

    Measures must already be downcast as for the marts. Each forecast uses all rows with an earlier
    timestamp, via running sums over hourly aggregates.
    """
    hourly_totals = materialize(
        Tally(means=("aqi", "humidity", "wind")).hourly(readings, "station")
    )
    # Hours without traffic readings still need a cumulative congestion value.
    all_hours = merge_totals(
        union_all(
            [CONGESTION_AGG_SPEC.hourly(traffic), hourly_totals.select("epoch_hour")]
        ),
        "epoch_hour",
    )
    congestion = with_running_sums(
        all_hours, "epoch_hour", ["sum_congestion_pct", "n_congestion_pct"]
    ).select(
        "epoch_hour", F.coalesce(mean("congestion_pct"), F.lit(0.0)).alias("congestion")
    )

    cumulative_window = station_hour_window()
    has_next_hour = (
        F.lead("epoch_hour").over(cumulative_window) == F.col("epoch_hour") + 1
    )
    backtest_inputs = hourly_totals.select(
        "station",
        "epoch_hour",
        *(
            mean_over(name, cumulative_window).alias(name)
            for name in ("aqi", "humidity", "wind")
        ),
        F.when(has_next_hour, F.lead(mean("aqi")).over(cumulative_window)).alias(
            "actual"
        ),
    ).filter(F.isnotnull("actual"))

    predicted = predict_next_hour_aqi(
        *map(F.col, ("aqi", "humidity", "wind", "congestion"))
    )
    return (
        LookupTable(congestion, "epoch_hour")
        .attach_to(backtest_inputs)
        .select(
            "station",
            hour_bucket("epoch_hour").alias("hour_bucket"),
            predicted.alias("predicted"),
            "actual",
            (predicted - F.col("actual")).alias("error"),
        )
    )


def evaluate_logged_predictions(
    prediction_log: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute error metrics per scoring run against each station's mean AQI in the following hour.

    ``baseline_mae`` is the MAE of a persistence baseline, which predicts that the current AQI is unchanged.
    """
    # The hour after a run spans two hour buckets, so joining on the bucket matches readings to nearby runs only.
    first_hour = epoch_hour("run_time")
    runs = (
        prediction_log.select("run_id")
        .distinct()
        .withColumn("run_time", parse_run_id(F.col("run_id")))
        .withColumn("epoch_hour", F.explode(F.sequence(first_hour, first_hour + 1)))
    )
    elapsed = seconds_between("run_time", "timestamp")
    readings_with_hour = readings.select(
        "station", "timestamp", "aqi", epoch_hour("timestamp").alias("epoch_hour")
    )
    actuals = (
        LookupTable(runs, "epoch_hour")
        .attach_to(readings_with_hour, "inner")
        .filter((elapsed > 0) & (elapsed <= SECONDS_PER_HOUR))
        .groupBy("run_id", "station")
        .agg(F.avg("aqi").alias("outcome"))
    )
    error = F.col("ml_predicted_aqi") - F.col("outcome")
    return (
        prediction_log.join(actuals, ["run_id", "station"], "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("predictions"),
            F.count("outcome").alias("matched"),
            F.avg(error).alias("bias"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
            mean_absolute_error(F.col("current_aqi") - F.col("outcome")).alias(
                "baseline_mae"
            ),
        )
    )


def compare_rule_and_model(forecast: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare the rule-based forecast with one run's model predictions, for every station in either input."""
    rule_aqi = F.col("predicted_aqi_next_hour")
    model_aqi = F.col("ml_predicted_aqi")
    return forecast.join(predictions, "station", "full").select(
        "station",
        rule_aqi.alias("rule_aqi"),
        model_aqi.alias("model_aqi"),
        (model_aqi - rule_aqi).alias("gap"),
        (FORECAST_SCALE.label(rule_aqi) == FORECAST_SCALE.label(model_aqi)).alias(
            "same_band"
        ),
    )


def compute_next_hour_correlations(
    readings: DataFrame, weather: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Correlate hourly humidity, wind speed and citywide congestion with next-hour AQI for each station."""
    next_hour_aqi = (
        Tally(means=("aqi",))
        .hourly(readings, "station")
        .select(
            "station",
            (F.col("epoch_hour") - 1).alias("epoch_hour"),
            mean("aqi").alias("aqi"),
        )
    )
    correlations = [
        _correlation(name, "aqi") for name in ("humidity", "wind_speed", "congestion")
    ]
    return (
        with_hourly_conditions(
            next_hour_aqi, weather, traffic, ("humidity", "wind_speed")
        )
        .groupBy("station")
        .agg(F.array(*correlations).alias("results"))
        .select("station", F.inline("results"))
    )


def with_hourly_conditions(
    hourly_df: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    weather_measures: tuple[str, ...],
) -> DataFrame:
    """Add weather means and citywide ``congestion`` to each ``station, epoch_hour``, or null if unavailable."""
    hourly_weather = (
        Tally(means=weather_measures)
        .hourly(weather, "station")
        .select(
            "station",
            "epoch_hour",
            *(mean(name).alias(name) for name in weather_measures),
        )
    )
    hourly_congestion = CONGESTION_AGG_SPEC.hourly(traffic).select(
        "epoch_hour", mean("congestion_pct").alias("congestion")
    )
    return LookupTable(hourly_congestion, "epoch_hour").attach_to(
        hourly_df.join(hourly_weather, ["station", "epoch_hour"], "left")
    )


def _correlation(feature_col: str, target_col: str) -> Column:
    def has_min_spread(name: str) -> Column:
        paired_values = F.when(F.isnotnull(feature_col), F.col(name))
        return F.max(paired_values) - F.min(paired_values) >= MIN_SPREAD

    # Use the regression aggregates because ``corr`` raises an error on a constant series in ANSI mode.
    pearson = F.try_divide(
        F.regr_sxy(target_col, feature_col),
        F.sqrt(
            F.regr_sxx(target_col, feature_col) * F.regr_syy(target_col, feature_col)
        ),
    )
    is_defined = (
        (F.count(feature_col) >= MIN_PAIRS)
        & has_min_spread(feature_col)
        & has_min_spread(target_col)
    )
    return F.struct(
        F.lit(feature_col).alias("driver"),
        F.count(feature_col).alias("hours"),
        F.when(is_defined, F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))).alias(
            "correlation"
        ),
    )
