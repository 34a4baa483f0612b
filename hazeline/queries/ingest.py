"""Ingestion of provider responses and topic messages into flat records and the raw history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.feeds import AQI, FEEDS, TRAFFIC, UV, WEATHER
from hazeline.functions.clock import parse_iso_time
from hazeline.operators.frames import union_all
from hazeline.operators.messages import (
    decode_messages,
    filter_feed_topics,
    with_common_fields,
)
from hazeline.operators.payloads import normalize
from hazeline.plans.publishing import Quarantine, publish_feeds
from hazeline.queries.common import (
    open_json_tables,
    sql_parse_number,
    sql_json_object,
    sql_parse_timestamp,
)
from hazeline.session import work_folder
from hazeline.sources.raw_history import PARTITION_COLUMNS, RawHistory
from hazeline.sources.tables import MESSAGE_SCHEMA, Tables
from hazeline.sources.topics import FileTopics, Topics
from hazeline.streaming.landing import land_messages
from hazeline.streaming.runner import Runner


def normalize_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten air quality responses with status ``ok`` into AQI records."""
    return normalize(open_json_tables(spark, folder).read("payloads"), AQI)


def normalize_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten weather responses that contain all required fields."""
    return normalize(open_json_tables(spark, folder).read("payloads"), WEATHER)


def normalize_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten traffic responses and derive congestion from their speeds."""
    return normalize(open_json_tables(spark, folder).read("payloads"), TRAFFIC)


def normalize_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten UV responses. Missing numeric fields default to 0, while explicit nulls are preserved."""
    return normalize(open_json_tables(spark, folder).read("payloads"), UV)


def quarantine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine responses that fail strict validation and return them with their rejection reason."""
    quarantine = Quarantine(spark, work_folder(spark, "quarantine"))
    quarantine.sort(open_json_tables(spark, folder).read("payloads"), load="all")
    return quarantine.rejected().select("fetch_id", "feed", "site", "reason")


def publish_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish accepted responses to their topics and return the decoded messages."""
    topics = FileTopics(spark, work_folder(spark, "topics"))
    publish_feeds(open_json_tables(spark, folder).read("payloads"), topics)
    return decode_messages(
        topics.read(), only=("station", "point", "timestamp")
    ).select(
        F.col("message_id").alias("fetch_id"),
        "topic",
        F.coalesce("station", "point").alias("site"),
        parse_iso_time("timestamp").alias("record_time"),
        F.col("value").cast("string"),
    )


def route_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route, site, event time and primary reading of every message."""
    routed_messages = with_common_fields(
        decode_messages(Tables(spark, folder).read("feed_messages"))
    )
    return routed_messages.select(
        "message_id", F.col("feed").alias("route"), "site", "record_time", "reading"
    )


def land_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log into the raw history and count records per feed and hourly partition."""
    work_dir = work_folder(spark, "landing")
    history = RawHistory(spark, f"{work_dir}/raw")
    messages = Tables(spark, folder).stream("feed_messages", in_batches=True)
    land_messages(messages, history, Runner(f"{work_dir}/progress")).awaitTermination()
    landed_records = union_all(
        history.read(feed).select(F.lit(feed.name).alias("feed"), *PARTITION_COLUMNS)
        for feed in FEEDS
    )
    return landed_records.groupBy("feed", *PARTITION_COLUMNS).agg(
        F.count("*").alias("records")
    )


def broker_feed_transport(
    spark: SparkSession, folder: str, topics: Topics | None = None
) -> DataFrame:
    """Publish the four feeds, read them with a new consumer group, and count messages and bytes per topic.

    Pass ``KafkaTopics`` to use a broker. By default, topics are directories on shared storage.
    """
    work_dir = work_folder(spark, "transport")
    topics = topics or FileTopics(spark, f"{work_dir}/topics")
    topics.publish(filter_feed_topics(Tables(spark, folder).read("feed_messages")))
    Runner(f"{work_dir}/group").append_to(
        topics.subscribe(), f"{work_dir}/consumed"
    ).awaitTermination()
    consumed_messages = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{work_dir}/consumed"
    )
    return consumed_messages.groupBy("topic").agg(
        F.count("*").alias("messages"), F.sum(F.length("value")).alias("bytes")
    )


def _sql_json_type(path: str) -> str:
    return f"coalesce(json_type(doc, '$.{path}'), 'ABSENT')"


def _sql_objects_or_absent(*paths: str) -> str:
    return " AND ".join(
        f"{_sql_json_type(path)} IN ('OBJECT', 'ABSENT')" for path in paths
    )


def _sql_number_or_absent(path: str) -> str:
    return f"{_sql_json_type(path)} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'ABSENT')"


def _sql_json_string(path: str) -> str:
    return f"json_extract_string(doc, '$.{path}')"


def _sql_json_number(path: str, default: int | str = "NULL") -> str:
    return f"CASE WHEN {_sql_json_type(path)} = 'ABSENT' THEN {default} ELSE {sql_parse_number(_sql_json_string(path))} END"


_AQI_FIELD_PATHS = [
    f"data.iaqi.{field}" for field in "pm25 pm10 no2 so2 co o3 t h w".split()
]
_WEATHER_REQUIRED_PATHS = (
    "main.temp main.feels_like main.humidity main.pressure wind.speed clouds.all"
    " weather[0].main weather[0].description"
).split()

VALIDATED_RESPONSES = f"""(
SELECT *,
    replace(strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp,
    doc IS NOT NULL AND CASE feed
        WHEN 'aqi' THEN {_sql_json_string('status')} IS DISTINCT FROM 'ok'
        WHEN 'weather' THEN {_sql_json_type('main')} = 'ABSENT'
        WHEN 'traffic' THEN {_sql_json_type('flowSegmentData')} = 'ABSENT'
        WHEN 'uv' THEN {_sql_json_type('result')} = 'ABSENT'
        ELSE false END AS is_error,
    doc IS NOT NULL AND CASE feed
        WHEN 'aqi' THEN {_sql_json_string('status')} IS NOT DISTINCT FROM 'ok' AND {_sql_json_type('data')} = 'OBJECT'
            AND {_sql_objects_or_absent('data.iaqi', *_AQI_FIELD_PATHS)}
        WHEN 'weather' THEN 'ABSENT' NOT IN ({', '.join(map(_sql_json_type, _WEATHER_REQUIRED_PATHS))})
            AND {_sql_objects_or_absent('rain')}
        WHEN 'traffic' THEN {_sql_objects_or_absent('flowSegmentData')}
            AND {_sql_number_or_absent('flowSegmentData.freeFlowSpeed')}
            AND ({_sql_json_number('flowSegmentData.freeFlowSpeed', 1)} <= 0
                OR {_sql_number_or_absent('flowSegmentData.currentSpeed')})
        WHEN 'uv' THEN {_sql_objects_or_absent('result', 'result.safe_exposure_time')}
        ELSE false END AS is_accepted
FROM (SELECT *, {sql_json_object('body')} AS doc FROM payloads))"""

NORMALIZE_AQI_SQL = f"""
SELECT fetch_id, site AS station, timestamp, {_sql_json_string('data.aqi')} AS aqi,
    {_sql_json_number('data.iaqi.pm25.v')} AS pm25, {_sql_json_number('data.iaqi.pm10.v')} AS pm10,
    {_sql_json_number('data.iaqi.no2.v')} AS no2, {_sql_json_number('data.iaqi.so2.v')} AS so2,
    {_sql_json_number('data.iaqi.co.v')} AS co, {_sql_json_number('data.iaqi.o3.v')} AS o3,
    {_sql_json_number('data.iaqi.t.v')} AS temp, {_sql_json_number('data.iaqi.h.v')} AS humidity,
    {_sql_json_number('data.iaqi.w.v')} AS wind, lat, lon
FROM {VALIDATED_RESPONSES} WHERE feed = 'aqi' AND is_accepted
"""

NORMALIZE_WEATHER_SQL = f"""
SELECT fetch_id, site AS station, timestamp, lat, lon,
    {_sql_json_number('main.temp')} AS temp, {_sql_json_number('main.feels_like')} AS feels_like,
    {_sql_json_number('main.humidity')} AS humidity, {_sql_json_number('main.pressure')} AS pressure,
    {_sql_json_number('wind.speed')} AS wind_speed, {_sql_json_number('wind.deg', 0)} AS wind_deg,
    {_sql_json_number('wind.gust', 0)} AS wind_gust, {_sql_json_number('clouds.all')} AS clouds,
    {_sql_json_number('visibility', 0)} AS visibility, {_sql_json_number('rain.1h', 0)} AS rain_1h,
    {_sql_json_string('weather[0].main')} AS weather_main, {_sql_json_string('weather[0].description')} AS weather_desc
FROM {VALIDATED_RESPONSES} WHERE feed = 'weather' AND is_accepted
"""

NORMALIZE_TRAFFIC_SQL = f"""
SELECT fetch_id, site AS point, timestamp, lat, lon,
    {_sql_json_number('flowSegmentData.currentSpeed', 0)} AS current_speed,
    {_sql_json_number('flowSegmentData.freeFlowSpeed', 1)} AS free_flow_speed,
    {_sql_json_number('flowSegmentData.currentTravelTime', 0)} AS current_travel_time,
    {_sql_json_number('flowSegmentData.freeFlowTravelTime', 0)} AS free_flow_travel_time,
    CASE WHEN free_flow_speed > 0 THEN greatest(0, printf('%.1f', (1 - current_speed / free_flow_speed) * 100)::DOUBLE)
        ELSE 0 END AS congestion_pct,
    {_sql_json_number('flowSegmentData.confidence', 0)} AS confidence
FROM {VALIDATED_RESPONSES} WHERE feed = 'traffic' AND is_accepted
"""

NORMALIZE_UV_SQL = f"""
SELECT fetch_id, timestamp, lat, lon, {_sql_json_number('result.uv', 0)} AS uv, {_sql_json_number('result.uv_max', 0)} AS uv_max,
    CASE WHEN {_sql_json_type('result.uv_time')} = 'ABSENT' THEN '' ELSE {_sql_json_string('result.uv_time')} END AS uv_time,
    {_sql_json_number('result.ozone', 0)} AS ozone, {_sql_json_number('result.safe_exposure_time.st3', 0)} AS safe_exposure
FROM {VALIDATED_RESPONSES} WHERE feed = 'uv' AND is_accepted
"""

QUARANTINE_PAYLOADS_SQL = f"""
SELECT fetch_id, feed, site, CASE
    WHEN feed NOT IN ('aqi', 'weather', 'traffic', 'uv') THEN 'unknown_feed'
    WHEN doc IS NULL THEN 'not_json'
    WHEN is_error THEN 'provider_error'
    ELSE 'bad_shape' END AS reason
FROM {VALIDATED_RESPONSES} WHERE is_error OR NOT is_accepted
"""

_FEED_TOPICS = "('aqi-raw', 'weather-raw', 'traffic-raw', 'uv-raw')"
_ROUTED_MESSAGES = f"""(
SELECT *, CASE WHEN topic NOT IN {_FEED_TOPICS} THEN 'ignored' WHEN doc IS NULL THEN 'undecodable'
    ELSE replace(topic, '-raw', '') END AS route
FROM (SELECT *, {sql_json_object('text')} AS doc FROM (SELECT *, try(decode(value)) AS text FROM feed_messages)))"""

ROUTE_FEED_MESSAGES_SQL = f"""
SELECT message_id, route,
    CASE WHEN route IN ('aqi', 'weather') THEN {_sql_json_string('station')} WHEN route = 'traffic' THEN {_sql_json_string('point')}
        END AS site,
    CASE WHEN route NOT IN ('ignored', 'undecodable') THEN {sql_parse_timestamp(_sql_json_string('timestamp'))} END AS record_time,
    CASE route WHEN 'aqi' THEN {_sql_json_number('aqi')} WHEN 'weather' THEN {_sql_json_number('temp')}
        WHEN 'traffic' THEN {_sql_json_number('congestion_pct')} WHEN 'uv' THEN {_sql_json_number('uv')} END AS reading
FROM {_ROUTED_MESSAGES}
"""

LAND_RAW_FEEDS_SQL = f"""
SELECT route AS feed, strftime(utc, '%Y') AS year, strftime(utc, '%m') AS month, strftime(utc, '%d') AS day,
    strftime(utc, '%H') AS hour, count(*) AS records
FROM (SELECT *, timezone('UTC', received_at) AS utc FROM {_ROUTED_MESSAGES})
WHERE route NOT IN ('ignored', 'undecodable') GROUP BY ALL
"""

BROKER_FEED_TRANSPORT_SQL = f"""
SELECT topic, count(*) AS messages, sum(octet_length(value))::BIGINT AS bytes
FROM feed_messages WHERE topic IN {_FEED_TOPICS} GROUP BY topic
"""
