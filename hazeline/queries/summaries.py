"""Batch queries that clean the feeds and build the six marts from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline import marts
from hazeline.feeds import AQI, TRAFFIC, UV, WEATHER
from hazeline.operators import forecast, summaries
from hazeline.operators.frames import union_all
from hazeline.plans import refresh
from hazeline.plans.daily_loads import IncrementalTimeseries
from hazeline.queries.common import (
    VALID_AQI,
    load_clean_records,
    create_mart_store,
    sql_hour_bucket,
    sql_forecast_category,
    sql_health_category,
    sql_rule_forecast,
    sql_with_timestamp,
)
from hazeline.session import work_folder
from hazeline.sources.raw_history import RawHistory
from hazeline.sources.tables import Tables


def clean_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AQI records with a station, a valid timestamp and a numeric AQI, adding their health category."""
    return load_clean_records(spark, data_dir, AQI).drop("landed_at")


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed weather records with a non-null temperature."""
    return load_clean_records(spark, data_dir, WEATHER).drop("landed_at")


def clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed traffic records with a non-null corridor."""
    return load_clean_records(spark, data_dir, TRAFFIC).drop("landed_at")


def clean_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed UV records without filtering any rows."""
    return load_clean_records(spark, data_dir, UV).drop("landed_at")


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI statistics per station over the full history, ranked by descending average AQI."""
    return _publish_and_read(
        marts.STATION_SUMMARY,
        summaries.station_summary(load_clean_records(spark, data_dir, AQI)),
    )


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion and status per corridor over the full history, ranked by descending average congestion."""
    return _publish_and_read(
        marts.TRAFFIC_SUMMARY,
        summaries.traffic_summary(load_clean_records(spark, data_dir, TRAFFIC)),
    )


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's weather averages over the full history and its latest weather description."""
    return _publish_and_read(
        marts.WEATHER_SUMMARY,
        summaries.weather_summary(load_clean_records(spark, data_dir, WEATHER)),
    )


def uv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full UV history into a single row."""
    return _publish_and_read(
        marts.UV_SUMMARY, summaries.uv_summary(load_clean_records(spark, data_dir, UV))
    )


def hourly_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI by hour across all stations, numbering the rows chronologically."""
    return _publish_and_read(
        marts.TIMESERIES,
        summaries.hourly_timeseries(load_clean_records(spark, data_dir, AQI)),
    )


def rule_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next-hour AQI using its humidity and wind and the citywide congestion."""
    predictions = forecast.build_rule_forecast(
        load_clean_records(spark, data_dir, AQI),
        load_clean_records(spark, data_dir, TRAFFIC),
    )
    return _publish_and_read(marts.PREDICTIONS, predictions)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw history, refresh all six marts from it and return the union of their entries."""
    history = RawHistory(spark, work_folder(spark, "raw"))
    store = create_mart_store(spark)
    history.append(Tables(spark, data_dir).present_records(), load="backfill")
    refresh.refresh_marts(history, store)
    entries = union_all(
        store.read_entries(mart).withColumn("mart", F.lit(mart.name))
        for mart in marts.MARTS
    )
    return entries.select("mart", "entry", "headline", "total_records")


def upsert_hourly_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily loads into the hourly time series. Late readings update their event-time hour."""
    timeseries = IncrementalTimeseries(spark, work_folder(spark, "timeseries"))
    timeseries.merge(Tables(spark, data_dir).records(AQI))
    return timeseries.read()


def _publish_and_read(mart: marts.Mart, df: DataFrame) -> DataFrame:
    store = create_mart_store(df.sparkSession)
    store.replace(mart, df)
    return store.read(mart)


CLEAN_AQI_SQL = f"""
SELECT station, ts AS timestamp, aqi, pm25::FLOAT AS pm25, pm10, no2, so2, co, o3, temp::FLOAT AS temp,
    humidity::FLOAT AS humidity, wind::FLOAT AS wind, lat, lon, {sql_health_category('aqi')} AS aqi_category
FROM {VALID_AQI}
"""

CLEAN_WEATHER_SQL = f"""
SELECT station, ts AS timestamp, lat, lon, temp::FLOAT AS temp, feels_like::FLOAT AS feels_like,
    humidity::FLOAT AS humidity, pressure, wind_speed::FLOAT AS wind_speed, wind_deg, wind_gust,
    clouds::FLOAT AS clouds, visibility, rain_1h::FLOAT AS rain_1h, weather_main, weather_desc
FROM {sql_with_timestamp('weather_readings')} WHERE temp IS NOT NULL
"""

CLEAN_TRAFFIC_SQL = """
SELECT point, timestamp, lat, lon, current_speed::FLOAT AS current_speed,
    free_flow_speed::FLOAT AS free_flow_speed, current_travel_time, free_flow_travel_time,
    congestion_pct::FLOAT AS congestion_pct, confidence
FROM traffic_readings WHERE point IS NOT NULL
"""

CLEAN_UV_SQL = """
SELECT timestamp, lat, lon, uv::FLOAT AS uv, uv_max::FLOAT AS uv_max, uv_time, ozone::FLOAT AS ozone,
    safe_exposure
FROM uv_readings
"""


def sql_station_metrics(relation: str) -> str:
    return f"""
SELECT station, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi, avg(pm25::FLOAT) AS avg_pm25,
    avg(temp::FLOAT) AS avg_temp, avg(humidity::FLOAT) AS avg_humidity, count(*) AS total_records
FROM {relation} GROUP BY station
"""


STATION_SUMMARY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY avg_aqi DESC, station) AS position FROM ({sql_station_metrics(VALID_AQI)})
"""

TRAFFIC_SUMMARY_SQL = f"""
SELECT point, avg(congestion_pct) AS avg_congestion, max(congestion_pct) AS max_congestion,
    avg(current_speed) AS avg_speed, avg(free_flow_speed) AS free_flow_speed, count(*) AS total_records,
    CASE WHEN avg_congestion >= 60 THEN 'Heavy' WHEN avg_congestion >= 30 THEN 'Moderate' ELSE 'Light'
        END AS traffic_status,
    row_number() OVER (ORDER BY avg_congestion DESC NULLS LAST, point) AS position
FROM ({CLEAN_TRAFFIC_SQL}) GROUP BY point
"""

WEATHER_SUMMARY_SQL = f"""
SELECT station, avg(temp) AS avg_temp, avg(feels_like) AS avg_feels_like, avg(humidity) AS avg_humidity,
    avg(wind_speed) AS avg_wind_speed, avg(clouds) AS avg_clouds, avg(rain_1h) AS avg_rain,
    first(weather_desc ORDER BY timestamp DESC NULLS LAST, weather_desc DESC NULLS LAST) AS weather_desc,
    count(*) AS total_records
FROM ({CLEAN_WEATHER_SQL}) GROUP BY station
"""

UV_SUMMARY_SQL = f"""
SELECT avg(uv) AS avg_uv, max(uv_max) AS max_uv, avg(ozone) AS avg_ozone, count(*) AS total_records
FROM ({CLEAN_UV_SQL})
"""

HOURLY_TIMESERIES_SQL = f"""
SELECT {sql_hour_bucket('ts')} AS hour_bucket, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
    avg(pm25::FLOAT) AS avg_pm25, count(*) AS total_records, row_number() OVER (ORDER BY hour_bucket) AS position
FROM {VALID_AQI} GROUP BY hour_bucket
"""

UPSERT_HOURLY_TIMESERIES_SQL = f"""
SELECT {sql_hour_bucket('ts')} AS hour_bucket, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
    avg(pm25::FLOAT) AS avg_pm25, count(*) AS total_records,
    count(DISTINCT timezone('UTC', landed_at)::DATE) AS loads
FROM {VALID_AQI} GROUP BY hour_bucket
"""

RULE_FORECAST_SQL = f"""
WITH inputs AS (
    SELECT station, avg(aqi) AS current_avg_aqi, avg(humidity::FLOAT) AS avg_humidity,
        avg(wind::FLOAT) AS avg_wind,
        first(lat ORDER BY ts DESC, lat DESC NULLS LAST, lon DESC NULLS LAST) AS lat,
        first(lon ORDER BY ts DESC, lat DESC NULLS LAST, lon DESC NULLS LAST) AS lon,
        (SELECT coalesce(avg(congestion_pct), 0) FROM ({CLEAN_TRAFFIC_SQL})) AS city_congestion
    FROM {VALID_AQI} GROUP BY station
)
SELECT *, {sql_rule_forecast('current_avg_aqi', 'avg_humidity', 'avg_wind', 'city_congestion')} AS predicted_aqi_next_hour,
    {sql_forecast_category('predicted_aqi_next_hour')} AS prediction_category
FROM inputs
"""

REFRESH_MARTS_SQL = f"""
SELECT 'station_summary' AS mart, station AS entry, avg_aqi AS headline, total_records FROM ({STATION_SUMMARY_SQL})
UNION ALL SELECT 'predictions', station, current_avg_aqi, NULL FROM ({RULE_FORECAST_SQL})
UNION ALL SELECT 'timeseries', hour_bucket, avg_aqi, total_records FROM ({HOURLY_TIMESERIES_SQL})
UNION ALL SELECT 'traffic_summary', point, avg_congestion, total_records FROM ({TRAFFIC_SUMMARY_SQL})
UNION ALL SELECT 'weather_summary', station, avg_temp, total_records FROM ({WEATHER_SUMMARY_SQL})
UNION ALL SELECT 'uv_summary', NULL, avg_uv, total_records FROM ({UV_SUMMARY_SQL})
"""
