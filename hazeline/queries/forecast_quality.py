"""Evaluation queries for the rule-based forecast and the model predictions."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.feeds import AQI, TRAFFIC, WEATHER
from hazeline.operators import forecast_checks
from hazeline.operators.cleaning import downcast_measures
from hazeline.operators.drift import feature_drift
from hazeline.operators.forecast import build_rule_forecast
from hazeline.operators.runs import get_latest_run
from hazeline.queries.common import (
    VALID_ARCHIVE,
    VALID_AQI,
    VALID_TRAFFIC,
    VALID_WEATHER,
    load_clean_records,
    sql_hour_bucket,
    sql_forecast_category,
    sql_latest_run,
    sql_rule_forecast,
    load_valid_records,
)
from hazeline.queries.summaries import RULE_FORECAST_SQL
from hazeline.sources.tables import Tables


def rule_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the rule-based forecast at the end of each hour against the next hour's observed AQI."""
    readings, traffic = (
        downcast_measures(load_valid_records(spark, folder, feed), feed)
        for feed in (AQI, TRAFFIC)
    )
    return forecast_checks.backtest_rule_forecast(readings, traffic)


def logged_prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each logged scoring run against the AQI observed in the following hour."""
    prediction_log = Tables(spark, folder).read("prediction_log")
    return forecast_checks.evaluate_logged_predictions(
        prediction_log, load_valid_records(spark, folder, AQI)
    )


def rule_versus_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the rule-based forecast with the latest model prediction for each station."""
    forecast = build_rule_forecast(
        load_clean_records(spark, folder, AQI),
        load_clean_records(spark, folder, TRAFFIC),
    )
    return forecast_checks.compare_rule_and_model(
        forecast, get_latest_run(Tables(spark, folder).read("prediction_log"))
    )


def aqi_driver_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate humidity, wind and congestion with next-hour AQI to check the rule-based forecast's assumptions."""
    return forecast_checks.compute_next_hour_correlations(
        *(load_valid_records(spark, folder, feed) for feed in (AQI, WEATHER, TRAFFIC))
    )


def serving_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare pollutant features in the training data with live readings and the proxy values used for scoring."""
    return feature_drift(
        Tables(spark, folder).read("pollutant_history"),
        load_clean_records(spark, folder, AQI),
    )


_AQI_HOURS = f"(SELECT station, date_trunc('hour', ts) AS hour, avg(aqi) AS aqi FROM {VALID_AQI} GROUP BY ALL)"

RULE_FORECAST_BACKTEST_SQL = f"""
WITH so_far AS (
    SELECT DISTINCT station, date_trunc('hour', ts) AS hour, avg(aqi) OVER earlier AS mean_aqi,
        avg(humidity::FLOAT) OVER earlier AS mean_humidity, avg(wind::FLOAT) OVER earlier AS mean_wind
    FROM {VALID_AQI} WINDOW earlier AS (PARTITION BY station ORDER BY date_trunc('hour', ts))
), city AS (
    SELECT hour, (SELECT coalesce(avg(congestion_pct::FLOAT), 0) FROM {VALID_TRAFFIC}
        WHERE ts < hour + INTERVAL 1 HOUR) AS congestion
    FROM (SELECT DISTINCT hour FROM so_far)
)
SELECT so_far.station, {sql_hour_bucket('so_far.hour')} AS hour_bucket,
    {sql_rule_forecast('mean_aqi', 'mean_humidity', 'mean_wind', 'congestion')} AS predicted, later.aqi AS actual,
    predicted - actual AS error
FROM so_far JOIN city USING (hour)
JOIN {_AQI_HOURS} AS later ON later.station = so_far.station AND later.hour = so_far.hour + INTERVAL 1 HOUR
"""

LOGGED_PREDICTION_ACCURACY_SQL = f"""
WITH outcomes AS (
    SELECT *, (SELECT avg(aqi) FROM {VALID_AQI} AS air
        WHERE air.station = logged.station AND ts > run_time AND ts <= run_time + INTERVAL 1 HOUR) AS outcome
    FROM (SELECT *, try_strptime(run_id, '%Y%m%d_%H%M%S') AS run_time FROM prediction_log) AS logged
)
SELECT run_id, count(*) AS predictions, count(outcome) AS matched, avg(ml_predicted_aqi - outcome) AS bias,
    avg(abs(ml_predicted_aqi - outcome)) AS mae, sqrt(avg((ml_predicted_aqi - outcome) ^ 2)) AS rmse,
    avg(abs(current_aqi - outcome)) AS baseline_mae
FROM outcomes GROUP BY run_id
"""

RULE_VERSUS_MODEL_SQL = f"""
SELECT station, predicted_aqi_next_hour AS rule_aqi, ml_predicted_aqi AS model_aqi, model_aqi - rule_aqi AS gap,
    prediction_category = {sql_forecast_category('ml_predicted_aqi')} AS same_band
FROM ({RULE_FORECAST_SQL}) FULL JOIN {sql_latest_run('prediction_log')} USING (station)
"""

AQI_DRIVER_CORRELATION_SQL = f"""
WITH sky AS (
    SELECT station, date_trunc('hour', ts) + INTERVAL 1 HOUR AS hour, avg(humidity) AS humidity,
        avg(wind_speed) AS wind_speed
    FROM {VALID_WEATHER} GROUP BY 1, 2
), roads AS (
    SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS hour, avg(congestion_pct) AS congestion
    FROM {VALID_TRAFFIC} GROUP BY 1
), pairs AS (
    SELECT station, aqi, unnest(['humidity', 'wind_speed', 'congestion']) AS driver,
        unnest([humidity, wind_speed, congestion]) AS cause
    FROM {_AQI_HOURS} LEFT JOIN sky USING (station, hour) LEFT JOIN roads USING (hour)
)
SELECT station, driver, count(cause) AS hours,
    CASE WHEN count(cause) >= 3 AND max(cause) - min(cause) >= 1e-6
        AND max(aqi) FILTER (cause IS NOT NULL) - min(aqi) FILTER (cause IS NOT NULL) >= 1e-6
    THEN corr(aqi, cause) END AS correlation
FROM pairs GROUP BY station, driver
"""

SERVING_FEATURE_DRIFT_SQL = f"""
WITH inputs AS (
    SELECT source, unnest(['pm10', 'so2', 'co', 'o3', 'no2']) AS feature, unnest(pollutants) AS value FROM (
        SELECT 'history' AS source, [pm10, so2, co, o3, no2] AS pollutants FROM {VALID_ARCHIVE}
        UNION ALL SELECT 'readings', [pm10, so2, co, o3, no2] FROM {VALID_AQI}
        UNION ALL SELECT 'serving', [coalesce(avg(pm25::FLOAT), 0), 0, 0, avg(aqi) * 0.01::DOUBLE, 0]
            FROM {VALID_AQI} GROUP BY station
    )
), trained AS (
    SELECT feature, min(value) AS low, max(value) AS high FROM inputs WHERE source = 'history' GROUP BY feature
)
SELECT feature, source, count(value) AS samples, count(inputs.source) - samples AS missing, avg(value) AS mean_value,
    min(value) AS min_value, max(value) AS max_value, avg((value < low OR value > high)::INT) AS out_of_range_share
FROM (SELECT unnest(['history', 'readings', 'serving']) AS source, feature
    FROM unnest(['pm10', 'so2', 'co', 'o3', 'no2']) AS features(feature))
LEFT JOIN inputs USING (feature, source) LEFT JOIN trained USING (feature) GROUP BY feature, source
"""
