"""Shared input loaders for the queries, and the equivalent reference SQL fragments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.feeds import Feed
from hazeline.operators.cleaning import clean, get_valid_readings
from hazeline.session import DUPLICATE_KEYS_SETTING, apply_default_setting, work_folder
from hazeline.sources.mart_store import MartStore
from hazeline.sources.tables import Tables

# Queries default to this fixed run time and never read the system clock, so their results are deterministic.
DEFAULT_RUN_TIME = datetime(2026, 6, 4, 6)


def load_clean_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Load a feed's records with the same cleaning rules as the marts."""
    return clean(Tables(spark, data_dir).records(feed), feed)


def load_valid_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Load a feed's valid records that have a parseable timestamp, at full precision."""
    return get_valid_readings(Tables(spark, data_dir).records(feed), feed)


def open_json_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Configure the session to parse JSON that may contain duplicate keys, and return a table reader."""
    apply_default_setting(spark, DUPLICATE_KEYS_SETTING)
    return Tables(spark, data_dir)


def create_mart_store(spark: SparkSession) -> MartStore:
    return MartStore(spark, work_folder(spark, "marts"))


def sql_parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    return f"""CASE
        WHEN regexp_full_match(trim({expr}), '{pattern}') THEN TRY_CAST(trim({expr}) AS TIMESTAMP)
        WHEN regexp_full_match(trim({expr}), '{pattern}(Z|[+-][0-9:]+)')
            THEN timezone('UTC', TRY_CAST(trim({expr}) AS TIMESTAMPTZ)) END"""


def sql_parse_number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '[-+.0-9eE]+') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def sql_json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def sql_hour_bucket(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:00')"


def sql_health_category(aqi: str) -> str:
    return (
        f"CASE WHEN {aqi} > 300 THEN 'Hazardous' ELSE {sql_forecast_category(aqi)} END"
    )


def sql_forecast_category(aqi: str) -> str:
    return f"""CASE WHEN {aqi} <= 50 THEN 'Good' WHEN {aqi} <= 100 THEN 'Moderate'
        WHEN {aqi} <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN {aqi} <= 200 THEN 'Unhealthy'
        WHEN {aqi} > 200 THEN 'Very Unhealthy' END"""


def sql_rule_forecast(aqi: str, humidity: str, wind: str, congestion: str) -> str:
    return f"""trunc(CASE
        WHEN {humidity} > 70 AND {wind} < 2 THEN {aqi} * 1.1::DOUBLE + {congestion} * 0.1::DOUBLE
        WHEN {wind} > 5 THEN {aqi} * 0.9::DOUBLE
        ELSE {aqi} + {congestion} * 0.05::DOUBLE END)::INT"""


def sql_with_timestamp(table: str) -> str:
    """Return a subquery that adds the parsed timestamp to a readings table as ``ts``."""
    return f"(SELECT *, {sql_parse_timestamp('timestamp')} AS ts FROM {table})"


def sql_latest_run(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE run_id = (SELECT max(run_id) FROM {table}))"


TYPED_AQI = f"(SELECT * REPLACE (TRY_CAST(trunc({sql_parse_number('aqi')}) AS INT) AS aqi) FROM {sql_with_timestamp('aqi_readings')})"
VALID_AQI = f"(SELECT * FROM {TYPED_AQI} WHERE station IS NOT NULL AND ts IS NOT NULL AND aqi IS NOT NULL)"
VALID_WEATHER = f"(SELECT * FROM {sql_with_timestamp('weather_readings')} WHERE temp IS NOT NULL AND ts IS NOT NULL)"
VALID_TRAFFIC = f"(SELECT * FROM {sql_with_timestamp('traffic_readings')} WHERE point IS NOT NULL AND ts IS NOT NULL)"
VALID_UV = f"(SELECT * FROM {sql_with_timestamp('uv_readings')} WHERE ts IS NOT NULL)"
VALID_ARCHIVE = """(SELECT * FROM pollutant_history
    WHERE obs_date IS NOT NULL AND station_hist IS NOT NULL AND label IS NOT NULL)"""
HAVERSINE_KM = """2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))"""
