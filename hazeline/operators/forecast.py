"""Rule-based forecast of each station's AQI for the next hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.bands import FORECAST_SCALE
from hazeline.functions.numbers import truncate
from hazeline.operators.totals import Tally, merge_totals, mean

# Air is stagnant when humidity (percent) is high and wind is calm; strong wind disperses pollution.
HIGH_HUMIDITY_THRESHOLD = 70
CALM_WIND_THRESHOLD = 2
STRONG_WIND_THRESHOLD = 5

# Weights for (station mean AQI, citywide congestion) under each weather condition.
STAGNANT_WEIGHTS = (1.1, 0.1)
DISPERSING_WEIGHTS = (0.9, 0.0)
ORDINARY_WEIGHTS = (1.0, 0.05)

FORECAST_AGG_SPEC = Tally(means=("aqi", "humidity", "wind"), latest=("lat", "lon"))
CONGESTION_AGG_SPEC = Tally(means=("congestion_pct",))


def predict_next_hour_aqi(
    aqi: Column, humidity: Column, wind: Column, congestion: Column
) -> Column:
    """Return the forecast AQI truncated to an int. Conditions on null humidity or wind are treated as false."""

    def apply_weights(weights: tuple[float, float]) -> Column:
        return aqi * weights[0] + congestion * weights[1]

    is_stagnant = (humidity > HIGH_HUMIDITY_THRESHOLD) & (wind < CALM_WIND_THRESHOLD)
    return truncate(
        F.when(is_stagnant, apply_weights(STAGNANT_WEIGHTS))
        .when(wind > STRONG_WIND_THRESHOLD, apply_weights(DISPERSING_WEIGHTS))
        .otherwise(apply_weights(ORDINARY_WEIGHTS))
    )


def build_rule_forecast(
    readings: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Forecast AQI per station from cleaned AQI and traffic records. Congestion is 0 without traffic data."""
    traffic_totals = None if traffic is None else CONGESTION_AGG_SPEC.of(traffic)
    return build_rule_forecast_from_totals(
        FORECAST_AGG_SPEC.of(readings, "station"), traffic_totals
    )


def build_rule_forecast_from_totals(
    station_totals: DataFrame, traffic_totals: DataFrame | None
) -> DataFrame:
    """Build the forecast from per-station aggregates and traffic aggregates at any grain."""
    inputs = station_totals.select(
        "station",
        mean("aqi").alias("current_avg_aqi"),
        mean("humidity").alias("avg_humidity"),
        mean("wind").alias("avg_wind"),
        "latest.lat",
        "latest.lon",
        city_congestion(traffic_totals).alias("city_congestion"),
    )
    predicted = predict_next_hour_aqi(
        *map(F.col, ("current_avg_aqi", "avg_humidity", "avg_wind", "city_congestion"))
    )
    return inputs.withColumn("predicted_aqi_next_hour", predicted).withColumn(
        "prediction_category", FORECAST_SCALE.label(F.col("predicted_aqi_next_hour"))
    )


def city_congestion(traffic_totals: DataFrame | None) -> Column:
    """Return mean congestion over all readings (not corridors) as a scalar subquery, or 0 if there are none."""
    if traffic_totals is None:
        return F.lit(0.0)
    return (
        merge_totals(traffic_totals)
        .select(F.coalesce(mean("congestion_pct"), F.lit(0.0)))
        .scalar()
    )
