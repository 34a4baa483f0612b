"""Streaming queries that each process their source tables from the beginning and stop once caught up."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline import marts
from hazeline.city import DEFAULT_CITY, City
from hazeline.feeds import AQI, TRAFFIC, WEATHER
from hazeline.queries import summaries
from hazeline.queries.common import (
    VALID_AQI,
    VALID_WEATHER,
    open_json_tables,
    create_mart_store,
    sql_hour_bucket,
    sql_health_category,
    sql_parse_number,
)
from hazeline.queries.ingest import NORMALIZE_AQI_SQL
from hazeline.queries.learning import train_and_load_scorer
from hazeline.session import work_folder
from hazeline.sources.raw_history import RawHistory
from hazeline.sources.tables import Tables
from hazeline.streaming.category_changes import CategoryChanges
from hazeline.streaming.closed_hours import FinalizedHours
from hazeline.streaming.current_conditions import CurrentConditions
from hazeline.streaming.landing import (
    land_deduplicated_records,
    land_payloads_and_refresh,
)
from hazeline.streaming.live_marts import (
    SUMMARY_SOURCES,
    maintain_forecast,
    maintain_summary,
)
from hazeline.streaming.runner import Runner
from hazeline.streaming.scoring import read_scored_messages, score_messages


def stream_payloads_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream provider payloads into the raw history, refresh all six marts and return the station summary."""
    history = RawHistory(spark, work_folder(spark, "raw"))
    store = create_mart_store(spark)
    payloads = open_json_tables(spark, data_dir).stream("payloads", in_batches=True)
    land_payloads_and_refresh(
        payloads, history, store, _create_runner(spark)
    ).awaitTermination()
    return store.read(marts.STATION_SUMMARY).drop("position")


def stream_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the station summary from the AQI stream."""
    return _run_streaming_mart(spark, data_dir, marts.STATION_SUMMARY)


def stream_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each corridor's congestion and status from the traffic stream."""
    return _run_streaming_mart(spark, data_dir, marts.TRAFFIC_SUMMARY)


def stream_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each station's weather averages and latest description from the weather stream."""
    return _run_streaming_mart(spark, data_dir, marts.WEATHER_SUMMARY)


def stream_uv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the single-row UV summary from the UV stream."""
    return _run_streaming_mart(spark, data_dir, marts.UV_SUMMARY)


def stream_hourly_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly AQI time series. Late readings update their event-time hour."""
    return _run_streaming_mart(spark, data_dir, marts.TIMESERIES)


def stream_closed_hours(
    spark: SparkSession, data_dir: str, lateness: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return finalized hourly AQI windows, using readings that landed before the window end plus ``lateness``."""
    finalized_hours = FinalizedHours(
        spark, work_folder(spark, "closed-hours"), lateness
    )
    finalized_hours.follow(
        Tables(spark, data_dir).record_stream(AQI), _create_runner(spark)
    ).awaitTermination()
    return finalized_hours.read()


def stream_rule_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the rule-based forecast from the AQI and traffic streams."""
    reader = Tables(spark, data_dir)
    store = create_mart_store(spark)
    streams = reader.record_stream(AQI, in_batches=True), reader.record_stream(
        TRAFFIC, in_batches=True
    )
    maintain_forecast(*streams, store, _create_runner(spark)).awaitTermination()
    return store.read(marts.PREDICTIONS).select(
        "station",
        "current_avg_aqi",
        "city_congestion",
        "predicted_aqi_next_hour",
        "prediction_category",
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each station's latest readings from the AQI and weather streams."""
    reader = Tables(spark, data_dir)
    conditions = CurrentConditions(spark, work_folder(spark, "conditions"))
    streams = reader.record_stream(AQI, in_batches=True), reader.record_stream(
        WEATHER, in_batches=True
    )
    conditions.follow(*streams, _create_runner(spark)).awaitTermination()
    return conditions.read()


def stream_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which each station's AQI health category changed."""
    changes = CategoryChanges(spark, work_folder(spark, "category-changes"))
    changes.follow(
        Tables(spark, data_dir).record_stream(AQI, in_batches=True),
        _create_runner(spark),
    ).awaitTermination()
    return changes.read()


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records in the AQI stream."""
    output_path = work_folder(spark, "distinct-records")
    records = Tables(spark, data_dir).record_stream(AQI, in_batches=True)
    land_deduplicated_records(
        records, AQI, output_path, _create_runner(spark)
    ).awaitTermination()
    return spark.read.schema(AQI.schema).parquet(output_path)


def stream_score_messages(
    spark: SparkSession, data_dir: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Score each incoming AQI message with the saved random forest model."""
    output_path = work_folder(spark, "scored-messages")
    messages = Tables(spark, data_dir).stream("feed_messages", in_batches=True)
    score_messages(
        messages,
        train_and_load_scorer(spark, data_dir, city),
        output_path,
        _create_runner(spark),
    ).awaitTermination()
    return read_scored_messages(spark, output_path)


def _create_runner(spark: SparkSession) -> Runner:
    return Runner(work_folder(spark, "progress"))


def _run_streaming_mart(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> DataFrame:
    feed, _ = SUMMARY_SOURCES[mart]
    store = create_mart_store(spark)
    records = Tables(spark, data_dir).record_stream(feed, in_batches=True)
    maintain_summary(records, mart, store, _create_runner(spark)).awaitTermination()
    return store.read(mart).drop("position")


STREAM_PAYLOADS_TO_MARTS_SQL = summaries.sql_station_metrics(f"""(SELECT * FROM (
        SELECT * REPLACE (TRY_CAST(trunc({sql_parse_number('aqi')}) AS INT) AS aqi) FROM ({NORMALIZE_AQI_SQL})
    ) WHERE aqi IS NOT NULL)""")
STREAM_STATION_SUMMARY_SQL = summaries.sql_station_metrics(VALID_AQI)
STREAM_TRAFFIC_SUMMARY_SQL = (
    f"SELECT * EXCLUDE (position) FROM ({summaries.TRAFFIC_SUMMARY_SQL})"
)
STREAM_WEATHER_SUMMARY_SQL = summaries.WEATHER_SUMMARY_SQL
STREAM_UV_SUMMARY_SQL = summaries.UV_SUMMARY_SQL
STREAM_HOURLY_TIMESERIES_SQL = (
    f"SELECT * EXCLUDE (position) FROM ({summaries.HOURLY_TIMESERIES_SQL})"
)
STREAM_DROP_REDELIVERED_SQL = "SELECT DISTINCT * EXCLUDE (landed_at) FROM aqi_readings"

STREAM_CLOSED_HOURS_SQL = f"""
SELECT {sql_hour_bucket('ts')} AS hour_bucket, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
    avg(pm25::FLOAT) AS avg_pm25, count(*) AS total_records
FROM (SELECT *, date_trunc('hour', ts) + INTERVAL 3 HOUR AS closes FROM {VALID_AQI})
WHERE timezone('UTC', landed_at) < closes AND closes <= (SELECT timezone('UTC', max(landed_at)) FROM {VALID_AQI})
GROUP BY hour_bucket
"""

STREAM_RULE_FORECAST_SQL = f"""
SELECT station, current_avg_aqi, city_congestion, predicted_aqi_next_hour, prediction_category
FROM ({summaries.RULE_FORECAST_SQL})
"""

STREAM_CURRENT_CONDITIONS_SQL = f"""
WITH air AS (
    SELECT station, ts AS aqi_time, aqi, {sql_health_category('aqi')} AS aqi_category FROM {VALID_AQI}
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, aqi DESC) = 1
), sky AS (
    SELECT station, ts AS weather_time, temp, weather_desc FROM {VALID_WEATHER} WHERE station IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, temp DESC, weather_desc DESC NULLS LAST) = 1
)
SELECT * FROM air FULL JOIN sky USING (station)
"""

STREAM_CATEGORY_CHANGES_SQL = f"""
WITH hours AS (
    SELECT station, {sql_hour_bucket('ts')} AS hour_bucket, avg(aqi) AS avg_aqi, {sql_health_category('avg(aqi)')} AS category
    FROM {VALID_AQI} GROUP BY station, hour_bucket
)
SELECT station, hour_bucket, avg_aqi,
    lag(category) OVER (PARTITION BY station ORDER BY hour_bucket) AS previous_category, category AS aqi_category
FROM hours QUALIFY previous_category <> category
"""
