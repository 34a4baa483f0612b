"""Feed monitoring: record counts, data quality, latency, provider failures, coverage, outages and sensor faults."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.feeds import AQI
from hazeline.operators import quality, sensor_faults
from hazeline.queries.common import (
    HAVERSINE_KM,
    TYPED_AQI,
    VALID_AQI,
    open_json_tables,
    sql_hour_bucket,
    sql_parse_number,
    sql_with_timestamp,
    load_valid_records,
)
from hazeline.queries.ingest import VALIDATED_RESPONSES
from hazeline.sources.tables import Tables


def feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per feed before and after cleaning."""
    return quality.count_feed_records(Tables(spark, folder).all_records())


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing sites and measures, invalid timestamps, late rows and duplicates per feed and ingestion date."""
    return quality.build_quality_report(Tables(spark, folder).all_records())


def landing_delay_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion latency to help tune refresh intervals and late data thresholds."""
    return quality.compute_landing_delays(Tables(spark, folder).all_records())


def provider_failures_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the poll failure rate per feed and hour to reveal outages and exhausted API quotas."""
    return quality.count_provider_failures(
        open_json_tables(spark, folder).read("payloads")
    )


def site_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the sites table with the feeds and classify each site as live, stale, silent or unlisted."""
    reader = Tables(spark, folder)
    return quality.compute_site_coverage(reader.read("sites"), reader.all_records())


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than two hours between a station's valid AQI readings."""
    return quality.find_station_outages(Tables(spark, folder).records(AQI))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find measures that are constant for at least twelve hours, which skews averages and forecast rule selection."""
    return sensor_faults.find_stuck_sensors(load_valid_records(spark, folder, AQI))


def displaced_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations reporting a location over 100 m from their reference coordinates, which the map still uses."""
    return sensor_faults.find_displaced_stations(
        load_valid_records(spark, folder, AQI), Tables(spark, folder).read("sites")
    )


def _sql_feed_quality(feed: str, site_expr: str, measure_expr: str) -> str:
    return f"""
SELECT '{feed}' AS feed, timezone('UTC', landed_at)::DATE AS landed_date, count(*) AS records,
    count(*) - count({site_expr}) AS missing_site, count(*) - count(ts) AS bad_timestamp,
    count(*) - count({measure_expr}) AS missing_measure,
    count(*) FILTER (timezone('UTC', landed_at) > ts + INTERVAL 5 MINUTE) AS late,
    count(*) - count(DISTINCT record) AS repeats
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (landed_at))) AS record FROM {sql_with_timestamp(f'{feed}_readings')})
GROUP BY landed_date
"""


FEED_COUNTS_SQL = f"""
SELECT 'aqi' AS feed, count(*) AS records, (SELECT count(*) FROM {VALID_AQI}) AS clean_records FROM aqi_readings
UNION ALL SELECT 'weather', count(*), count(temp) FROM weather_readings
UNION ALL SELECT 'traffic', count(*), count(point) FROM traffic_readings
UNION ALL SELECT 'uv', count(*), count(*) FROM uv_readings
"""

FEED_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        _sql_feed_quality("aqi", "station", sql_parse_number("aqi")),
        _sql_feed_quality("weather", "station", "temp"),
        _sql_feed_quality("traffic", "point", "congestion_pct"),
        _sql_feed_quality("uv", "*", "uv"),
    ]
)

PROVIDER_FAILURES_HOURLY_SQL = f"""
SELECT feed, {sql_hour_bucket("timezone('UTC', fetched_at)")} AS hour_bucket, count(*) AS polls,
    count(*) FILTER (doc IS NULL) AS unreadable, count(*) FILTER (is_error) AS provider_errors,
    count(DISTINCT site) FILTER (doc IS NULL OR is_error) AS failed_sites,
    (unreadable + provider_errors) / polls AS failure_share
FROM {VALIDATED_RESPONSES} GROUP BY feed, hour_bucket
"""

SITE_COVERAGE_SQL = f"""
WITH expected AS (
    SELECT unnest(['aqi', 'weather']) AS feed, site, true AS listed FROM sites WHERE kind = 'station'
    UNION ALL SELECT 'traffic', site, true FROM sites WHERE kind = 'corridor'
), seen AS (
    SELECT feed, site, count(*) AS sent, max(ts) AS last_seen FROM (
        SELECT 'aqi' AS feed, station AS site, ts FROM {sql_with_timestamp('aqi_readings')}
        UNION ALL SELECT 'weather', station, ts FROM {sql_with_timestamp('weather_readings')}
        UNION ALL SELECT 'traffic', point, ts FROM {sql_with_timestamp('traffic_readings')}
    ) WHERE site IS NOT NULL GROUP BY feed, site
)
SELECT feed, site, coalesce(sent, 0) AS records, last_seen, CASE
    WHEN listed IS NULL THEN 'unlisted'
    WHEN sent IS NULL THEN 'silent'
    WHEN last_seen IS NULL OR last_seen < max(last_seen) OVER (PARTITION BY feed) - INTERVAL 3 HOUR THEN 'stale'
    ELSE 'live' END AS status
FROM expected FULL JOIN seen USING (feed, site)
"""

STATION_OUTAGES_SQL = f"""
WITH gaps AS (
    SELECT station, lag(ts) OVER (PARTITION BY station ORDER BY ts) AS last_before, ts AS first_after
    FROM (SELECT DISTINCT station, ts FROM {VALID_AQI}) QUALIFY first_after > last_before + INTERVAL 2 HOUR
)
SELECT *, (epoch_us(first_after) - epoch_us(last_before)) / 60e6 AS gap_minutes,
    (SELECT count(*) FROM {TYPED_AQI} AS sent
        WHERE sent.station = gaps.station AND ts > last_before AND ts < first_after) AS invalid_records
FROM gaps
"""

STUCK_SENSORS_SQL = f"""
WITH hours AS (
    SELECT station, measure, date_trunc('hour', ts) AS hour, count(*) AS readings,
        CASE WHEN count(DISTINCT measured) = 1 THEN min(measured) END AS value
    FROM (SELECT station, ts, unnest(['aqi', 'pm25', 'temp', 'humidity', 'wind']) AS measure,
        unnest([aqi, pm25, temp, humidity, wind]) AS measured FROM {VALID_AQI})
    WHERE measured IS NOT NULL GROUP BY station, measure, hour
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY station, measure ORDER BY hour)
        - row_number() OVER (PARTITION BY station, measure, value ORDER BY hour) AS stretch
    FROM hours
)
SELECT station, measure, value, {sql_hour_bucket('min(hour)')} AS first_hour, {sql_hour_bucket('max(hour)')} AS last_hour,
    count(*) AS hours, sum(readings)::BIGINT AS total_records
FROM stretches WHERE value IS NOT NULL GROUP BY station, measure, value, stretch HAVING count(*) >= 12
"""

DISPLACED_STATIONS_SQL = f"""
SELECT station, a.lat AS listed_lat, a.lon AS listed_lon, b.lat AS reported_lat, b.lon AS reported_lon,
    ts AS reported_at, {HAVERSINE_KM} AS distance_km
FROM sites AS a JOIN {VALID_AQI} AS b ON site = station AND kind = 'station' AND b.lat + b.lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, b.lat DESC, b.lon DESC) = 1 AND distance_km > 0.1
"""
