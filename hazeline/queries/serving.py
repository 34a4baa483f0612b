"""Dashboard serving queries: cards, panels, charts and published snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.city import DEFAULT_CITY, City
from hazeline.feeds import AQI, TRAFFIC, UV, WEATHER
from hazeline.marts import TIMESERIES
from hazeline.operators import dashboard, runs, summaries
from hazeline.plans import snapshots
from hazeline.plans.refresh import rebuild_marts
from hazeline.queries.common import (
    DEFAULT_RUN_TIME,
    VALID_UV,
    load_clean_records,
    open_json_tables,
    create_mart_store,
    sql_hour_bucket,
    sql_health_category,
    sql_latest_run,
    sql_json_object,
    load_valid_records,
)
from hazeline.queries.summaries import (
    HOURLY_TIMESERIES_SQL,
    STATION_SUMMARY_SQL,
    TRAFFIC_SUMMARY_SQL,
    UV_SUMMARY_SQL,
    WEATHER_SUMMARY_SQL,
)
from hazeline.session import work_folder
from hazeline.sources.tables import Tables


def station_cards(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Return each station's short name, rounded AQI, category and key measures."""
    return dashboard.station_cards(
        summaries.station_summary(load_clean_records(spark, folder, AQI)), city
    )


def weather_cards(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Return each station's latest weather description and rounded weather averages."""
    return dashboard.weather_cards(
        summaries.weather_summary(load_clean_records(spark, folder, WEATHER)), city
    )


def traffic_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each corridor's speed, status, colour and congestion bar values."""
    return dashboard.traffic_panel(
        summaries.traffic_summary(load_clean_records(spark, folder, TRAFFIC))
    )


def uv_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean UV index, its category, the maximum forecast UV, ozone and a night flag."""
    return dashboard.uv_panel(
        summaries.uv_summary(load_clean_records(spark, folder, UV))
    )


def uv_daily_panel(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Return the peak UV index, category and safe exposure time per location and local date."""
    return dashboard.uv_daily_panel(load_valid_records(spark, folder, UV), city)


def trend_view(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Materialize the hourly AQI time series and return it with local times and categories."""
    mart_store = create_mart_store(spark)
    mart_store.replace(
        TIMESERIES, summaries.hourly_timeseries(load_clean_records(spark, folder, AQI))
    )
    return dashboard.trend_view(mart_store.read(TIMESERIES), city)


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest scoring run's predictions with health categories, even if the run has no metadata."""
    return runs.with_ml_category(
        runs.get_latest_run(Tables(spark, folder).read("prediction_log"))
    )


def prediction_comparison(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Compare actual and predicted AQI in the latest scoring run, including categories and trend."""
    return dashboard.prediction_comparison(latest_predictions(spark, folder), city)


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return a colour-coded map marker for each station with coordinates in the latest scoring run."""
    return dashboard.map_points(latest_predictions(spark, folder))


def importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the current model's features by importance, expressed as a percentage."""
    return runs.importance_ranking(
        runs.get_latest_run(open_json_tables(spark, folder).read("model_documents"))
    )


def model_metadata_history(spark: SparkSession, folder: str) -> DataFrame:
    """Join each scoring run's metadata with its logged prediction count."""
    reader = open_json_tables(spark, folder)
    return runs.build_metadata_history(
        reader.read("model_documents"), reader.read("prediction_log")
    )


def dashboard_snapshot(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the marts, publish the four summaries as one snapshot, and return its entries."""
    mart_store = create_mart_store(spark)
    snapshot_folder = work_folder(spark, "dashboard-snapshot")
    rebuild_marts(
        Tables(spark, folder).present_records(), mart_store, snapshots.SECTIONS.values()
    )
    snapshots.publish_dashboard_snapshot(mart_store, snapshot_folder, run_time)
    return snapshots.read_dashboard_snapshot(spark, snapshot_folder)


def publish_dashboard(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    city: City = DEFAULT_CITY,
) -> DataFrame:
    """Build the marts, then publish and read back the hourly series and all mart and prediction log views."""
    reader = open_json_tables(spark, folder)
    mart_store = create_mart_store(spark)
    views_folder = work_folder(spark, "dashboard-views")
    rebuild_marts(
        reader.present_records(), mart_store, [TIMESERIES, *snapshots.SECTIONS.values()]
    )
    prediction_log = reader.read_or_empty("prediction_log")
    model_metadata = reader.read_or_empty("model_documents")
    snapshots.publish_views(
        mart_store,
        prediction_log,
        runs.get_latest_run(model_metadata),
        views_folder,
        run_time,
        city,
    )
    return snapshots.read_views(spark, views_folder)


def ml_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest scoring run with the current model metadata, and return its rows."""
    reader = open_json_tables(spark, folder)
    prediction_log = reader.read_or_empty("prediction_log")
    model_metadata = reader.read_or_empty("model_documents")
    return snapshots.publish_ml_snapshot(
        prediction_log,
        runs.get_latest_run(model_metadata),
        work_folder(spark, "ml-snapshot"),
    )


def _sql_bucketize(value: str, thresholds: str, labels: str) -> str:
    return f"CASE WHEN {value} IS NOT NULL THEN {labels}[1 + len([edge FOR edge IN {thresholds} IF {value} > edge])] END"


def _sql_aqi_label(aqi: str) -> str:
    return _sql_bucketize(
        aqi,
        "[50, 100, 150, 200]",
        "['Good', 'Moderate', 'Sensitive', 'Unhealthy', 'Very Unhealthy']",
    )


def _sql_uv_label(uv: str) -> str:
    return _sql_bucketize(
        uv, "[2, 5, 7, 10]", "['Low', 'Moderate', 'High', 'Very High', 'Extreme']"
    )


def _sql_color(value: str, thresholds: str = "[50, 100, 150, 200]") -> str:
    return _sql_bucketize(
        value, thresholds, "['#4ade80', '#facc15', '#fb923c', '#f87171', '#c084fc']"
    )


STATION_CARDS_SQL = f"""
SELECT station, regexp_replace(station, 'velmora-', '') AS short_name, floor(avg_aqi + 0.5)::INT AS aqi,
    {_sql_aqi_label('avg_aqi')} AS label, {_sql_color('avg_aqi')} AS color, round(avg_pm25, 1) AS pm25,
    round(avg_temp, 1) AS temp, total_records
FROM ({STATION_SUMMARY_SQL})
"""

WEATHER_CARDS_SQL = f"""
SELECT station, coalesce(regexp_replace(nullif(station, ''), 'velmora-', ''), 'Velmora') AS short_name,
    coalesce(nullif(weather_desc, ''), 'N/A') AS description, round(avg_temp, 1) AS temp,
    round(avg_humidity, 1) AS humidity, round(avg_wind_speed, 1) AS wind_speed,
    round(avg_feels_like, 1) AS feels_like, round(avg_clouds) AS clouds
FROM ({WEATHER_SUMMARY_SQL})
"""

TRAFFIC_PANEL_SQL = f"""
SELECT point, round(avg_speed, 1) AS speed, traffic_status AS status,
    CASE traffic_status WHEN 'Heavy' THEN '#f87171' WHEN 'Moderate' THEN '#fb923c' ELSE '#4ade80' END AS color,
    floor(avg_congestion + 0.5)::INT AS "percent",
    CASE WHEN "percent" > 100 THEN 100 ELSE "percent" END AS bar_width
FROM ({TRAFFIC_SUMMARY_SQL})
"""

UV_PANEL_SQL = f"""
SELECT round(avg_uv, 1) AS uv, {_sql_uv_label('avg_uv')} AS label, {_sql_color('avg_uv', '[2, 5, 7, 10]')} AS color,
    round(max_uv::DOUBLE, 2) AS max_uv, round(avg_ozone, 1) AS ozone, avg_uv = 0 AS is_night
FROM ({UV_SUMMARY_SQL})
"""

UV_DAILY_PANEL_SQL = f"""
WITH days AS (
    SELECT lat, lon, (ts + INTERVAL 7 HOUR)::DATE AS local_date, max(uv) AS peak_uv, max(uv_max) AS max_uv,
        avg(ozone) AS avg_ozone, min(safe_exposure) FILTER (safe_exposure > 0) AS safe_exposure, count(*) AS records
    FROM {VALID_UV} WHERE lat IS NOT NULL AND lon IS NOT NULL AND uv_time <> '' GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (records), {_sql_uv_label('peak_uv')} AS label, records AS total_records FROM days
"""

TREND_VIEW_SQL = f"""
SELECT hour_bucket, {sql_hour_bucket('hour_bucket::TIMESTAMP + INTERVAL 7 HOUR')} AS local_hour, min_aqi,
    whole AS avg_aqi, max_aqi, {_sql_aqi_label('whole')} AS label, {_sql_color('whole')} AS color, position
FROM (SELECT *, floor(avg_aqi + 0.5)::INT AS whole FROM ({HOURLY_TIMESERIES_SQL}))
"""

LATEST_PREDICTIONS_SQL = f"""
SELECT *, {sql_health_category('ml_predicted_aqi')} AS ml_category FROM {sql_latest_run('prediction_log')}
"""

_ROUNDED_RUN = f"""(
SELECT *, floor(current_aqi + 0.5)::INT AS actual, floor(ml_predicted_aqi + 0.5)::INT AS predicted,
    round(ml_predicted_aqi::DECIMAL(18, 2) - current_aqi::DECIMAL(18, 2), 1)::DOUBLE AS delta
FROM {sql_latest_run('prediction_log')})"""

PREDICTION_COMPARISON_SQL = f"""
SELECT station, upper(regexp_replace(station, 'velmora-', '')) AS chart_label, actual, predicted,
    {_sql_aqi_label('current_aqi')} AS actual_label, {_sql_aqi_label('ml_predicted_aqi')} AS predicted_label, delta,
    CASE WHEN delta > 0 THEN 'up' ELSE 'down' END AS trend
FROM {_ROUNDED_RUN}
"""

MAP_POINTS_SQL = f"""
SELECT station, lat, lon, actual, predicted, {_sql_aqi_label('predicted')} AS label, {_sql_color('predicted')} AS color, delta
FROM {_ROUNDED_RUN} WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

_DOCUMENTS = (
    f"(SELECT run_id, {sql_json_object('document')} AS doc FROM model_documents)"
)
_IMPORTANCES = f"""(
SELECT run_id, key AS feature, value::DOUBLE AS importance,
    row_number() OVER (PARTITION BY run_id ORDER BY value::DOUBLE DESC, key) AS position
FROM {_DOCUMENTS}, json_each(doc, '$.feature_importance') WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"""
_METRICS = """doc ->> 'timestamp' AS metadata_time, (doc ->> '$.model_metrics.mae')::DOUBLE AS mae,
    (doc ->> '$.model_metrics.rmse')::DOUBLE AS rmse, (doc ->> '$.model_metrics.r2')::DOUBLE AS r2,
    (doc ->> '$.model_metrics.training_samples')::BIGINT AS training_samples,
    (doc ->> '$.model_metrics.test_samples')::BIGINT AS test_samples"""

IMPORTANCE_RANKING_SQL = f"""
SELECT feature, importance, round(importance::VARCHAR::DECIMAL(30, 18) * 100, 2)::DOUBLE AS pct, position
FROM {_IMPORTANCES} WHERE run_id = (SELECT max(run_id) FROM model_documents)
"""

MODEL_METADATA_HISTORY_SQL = f"""
SELECT run_id, coalesce(logged, 0) AS logged_predictions, doc IS NOT NULL AS readable, {_METRICS},
    (doc -> '$.model_metrics.features')::VARCHAR[] AS features,
    (doc ->> 'total_predictions')::BIGINT AS total_predictions, feature AS top_feature
FROM (SELECT run_id, count(*) AS logged FROM prediction_log GROUP BY run_id)
FULL JOIN {_DOCUMENTS} USING (run_id)
LEFT JOIN (SELECT run_id, feature FROM {_IMPORTANCES} WHERE position = 1) USING (run_id)
"""

ML_SNAPSHOT_SQL = f"""
SELECT station, run_id, current_aqi, ml_predicted_aqi, lat, lon, timestamp, {_METRICS},
    (doc ->> 'total_predictions')::BIGINT AS total_predictions
FROM (SELECT *, (SELECT doc FROM {sql_latest_run(_DOCUMENTS)}) AS doc FROM {sql_latest_run('prediction_log')})
WHERE doc IS NOT NULL
"""
