"""Queries for air quality trends and cross-feed analysis."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.city import DEFAULT_CITY, City
from hazeline.feeds import AQI, FEEDS, TRAFFIC, WEATHER
from hazeline.operators import as_of, trends
from hazeline.queries.common import (
    VALID_ARCHIVE,
    VALID_AQI,
    VALID_TRAFFIC,
    VALID_UV,
    VALID_WEATHER,
    sql_hour_bucket,
    sql_health_category,
    load_valid_records,
)
from hazeline.sources.tables import Tables


def city_hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine air quality, weather, traffic and UV into one network-wide hourly series."""
    return trends.build_city_hourly_conditions(
        {feed: load_valid_records(spark, data_dir, feed) for feed in FEEDS}
    )


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each valid AQI reading to its station's latest weather observation, looking back at most an hour."""
    reader = Tables(spark, data_dir)
    return as_of.join_weather_as_of(reader.records(AQI), reader.records(WEATHER))


def aqi_category_shares(
    spark: SparkSession, data_dir: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Return the share of readings in each of the six health categories per station and local date."""
    return trends.compute_category_shares(
        load_valid_records(spark, data_dir, AQI), city
    )


def unhealthy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of consecutive hours in which a station's mean AQI was Unhealthy or worse."""
    return trends.unhealthy_episodes(load_valid_records(spark, data_dir, AQI))


def station_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly series with trailing 24-hour averages of AQI and PM2.5."""
    return trends.compute_station_hourly_trend(load_valid_records(spark, data_dir, AQI))


def worst_stations_daily(
    spark: SparkSession, data_dir: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Return the ten stations with the highest mean AQI for each local date."""
    return trends.rank_worst_stations_daily(
        load_valid_records(spark, data_dir, AQI), city=city
    )


def congestion_by_local_hour(
    spark: SparkSession, data_dir: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Return each corridor's mean congestion and traffic status by local hour of day."""
    return trends.compute_congestion_by_local_hour(
        load_valid_records(spark, data_dir, TRAFFIC), city
    )


def history_season_rollup(
    spark: SparkSession, data_dir: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Roll up historical air quality from the daily archive by year, season and station, with subtotals."""
    return trends.build_season_rollup(
        Tables(spark, data_dir).read("pollutant_history"), city
    )


def aqi_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper AQI percentiles per station and network-wide, to complement means and maxima."""
    return trends.estimate_aqi_percentiles(load_valid_records(spark, data_dir, AQI))


def reporting_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations reporting AQI per hour, per day and overall."""
    return trends.estimate_distinct_stations(load_valid_records(spark, data_dir, AQI))


CITY_HOURLY_CONDITIONS_SQL = f"""
SELECT {sql_hour_bucket('ts')} AS hour_bucket, avg(aqi) AS avg_aqi, avg(temp) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed, avg(rain_1h) AS avg_rain, avg(congestion_pct) AS avg_congestion,
    avg(uv) AS avg_uv, count(*) FILTER (feed = 'aqi') AS aqi_records,
    count(*) FILTER (feed = 'weather') AS weather_records, count(*) FILTER (feed = 'traffic') AS traffic_records,
    count(*) FILTER (feed = 'uv') AS uv_records
FROM (
    SELECT 'aqi' AS feed, ts, aqi FROM {VALID_AQI}
    UNION ALL BY NAME SELECT 'weather' AS feed, ts, temp, wind_speed, rain_1h FROM {VALID_WEATHER}
    UNION ALL BY NAME SELECT 'traffic' AS feed, ts, congestion_pct FROM {VALID_TRAFFIC}
    UNION ALL BY NAME SELECT 'uv' AS feed, ts, uv FROM {VALID_UV}
) GROUP BY hour_bucket
"""

READINGS_WITH_WEATHER_SQL = f"""
SELECT air.station, air.ts AS timestamp, aqi, sky.ts AS weather_time, sky.temp, sky.humidity, wind_speed, rain_1h
FROM (SELECT *, row_number() OVER () AS reading FROM {VALID_AQI}) AS air
LEFT JOIN {VALID_WEATHER} AS sky
    ON sky.station = air.station AND sky.ts BETWEEN air.ts - INTERVAL 60 MINUTE AND air.ts
QUALIFY row_number() OVER (PARTITION BY reading ORDER BY sky.ts DESC, sky.temp DESC,
    sky.humidity DESC NULLS LAST, wind_speed DESC NULLS LAST, rain_1h DESC NULLS LAST) = 1
"""

AQI_CATEGORY_SHARES_SQL = f"""
SELECT station, (ts + INTERVAL 7 HOUR)::DATE AS local_date, count(*) AS total_records,
    avg((aqi <= 50)::INT) AS good, avg((aqi BETWEEN 51 AND 100)::INT) AS moderate,
    avg((aqi BETWEEN 101 AND 150)::INT) AS sensitive, avg((aqi BETWEEN 151 AND 200)::INT) AS unhealthy,
    avg((aqi BETWEEN 201 AND 300)::INT) AS very_unhealthy, avg((aqi > 300)::INT) AS hazardous
FROM {VALID_AQI} GROUP BY station, local_date
"""

UNHEALTHY_EPISODES_SQL = f"""
WITH bad_hours AS (
    SELECT station, date_trunc('hour', ts) AS hour, max(aqi) AS peak, sum(aqi) AS total, count(*) AS records
    FROM {VALID_AQI} GROUP BY station, hour HAVING avg(aqi) > 150
), starts AS (
    SELECT *, lag(hour) OVER (PARTITION BY station ORDER BY hour) IS DISTINCT FROM hour - INTERVAL 1 HOUR AS is_start
    FROM bad_hours
)
SELECT station, {sql_hour_bucket('min(hour)')} AS first_hour, {sql_hour_bucket('max(hour)')} AS last_hour,
    count(*) AS hours, max(peak) AS peak_aqi, sum(total) / sum(records) AS avg_aqi,
    sum(records)::BIGINT AS total_records
FROM (SELECT *, count_if(is_start) OVER (PARTITION BY station ORDER BY hour) AS episode FROM starts)
GROUP BY station, episode
"""

STATION_HOURLY_TREND_SQL = f"""
SELECT DISTINCT station, {sql_hour_bucket('hour')} AS hour_bucket, avg(aqi) OVER own AS avg_aqi,
    max(aqi) OVER own AS max_aqi, min(aqi) OVER own AS min_aqi, count(*) OVER own AS total_records,
    avg(aqi) OVER trailing_day AS aqi_24h, avg(pm25) OVER trailing_day AS pm25_24h,
    count(DISTINCT hour) OVER trailing_day AS hours_covered
FROM (SELECT *, date_trunc('hour', ts) AS hour FROM {VALID_AQI})
WINDOW own AS (PARTITION BY station, hour),
    trailing_day AS (PARTITION BY station ORDER BY hour RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
"""

WORST_STATIONS_DAILY_SQL = f"""
SELECT (ts + INTERVAL 7 HOUR)::DATE AS local_date,
    row_number() OVER (PARTITION BY local_date ORDER BY avg(aqi) DESC, station) AS position, station,
    avg(aqi) AS avg_aqi, {sql_health_category('avg(aqi)')} AS aqi_category, count(*) AS total_records
FROM {VALID_AQI} GROUP BY local_date, station QUALIFY position <= 10
"""

CONGESTION_BY_LOCAL_HOUR_SQL = f"""
SELECT point, hour(ts + INTERVAL 7 HOUR)::INT AS local_hour, avg(congestion_pct::FLOAT) AS avg_congestion,
    count(*) AS total_records,
    CASE WHEN avg_congestion >= 60 THEN 'Heavy' WHEN avg_congestion >= 30 THEN 'Moderate' ELSE 'Light'
        END AS traffic_status,
    row_number() OVER (PARTITION BY point ORDER BY avg_congestion DESC, local_hour) = 1 AS is_peak
FROM {VALID_TRAFFIC} WHERE congestion_pct IS NOT NULL GROUP BY point, local_hour
"""

HISTORY_SEASON_ROLLUP_SQL = f"""
SELECT CASE WHEN station_hist IS NOT NULL THEN 'station' WHEN is_dry_season IS NOT NULL THEN 'season'
        WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS level,
    year, is_dry_season, station_hist, count(*) AS total_records, avg(label) AS avg_aqi, max(label) AS max_aqi,
    count(*) FILTER (label > 150) AS unhealthy_records
FROM (SELECT *, year(obs_date)::INT AS year, (month(obs_date) BETWEEN 6 AND 10)::INT AS is_dry_season
    FROM {VALID_ARCHIVE})
GROUP BY ROLLUP (year, is_dry_season, station_hist) HAVING count(*) > 0
"""
