"""Geospatial air quality queries."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.feeds import AQI, TRAFFIC
from hazeline.operators import maps
from hazeline.operators.runs import get_latest_run
from hazeline.queries.common import (
    HAVERSINE_KM,
    VALID_AQI,
    sql_latest_run,
    load_valid_records,
)
from hazeline.sources.tables import Tables


def pollution_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate the latest predictions onto a grid for the pollution heatmap."""
    return maps.build_pollution_heatmap(
        get_latest_run(Tables(spark, folder).read("prediction_log"))
    )


def station_nearest_corridor(spark: SparkSession, folder: str) -> DataFrame:
    """Join each station's mean AQI with the congestion of its nearest traffic corridor within 5 km."""
    reader = Tables(spark, folder)
    return maps.find_nearest_corridors(
        reader.read("sites"),
        load_valid_records(spark, folder, AQI),
        reader.records(TRAFFIC),
    )


def pollution_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Group polluted stations into hotspots, the connected components of neighbours within 5 km."""
    return maps.find_pollution_hotspots(
        Tables(spark, folder).read("sites"), load_valid_records(spark, folder, AQI)
    )


_STATIONS = f"""(
SELECT site AS station, lat, lon, (SELECT avg(aqi) FROM {VALID_AQI} WHERE station = site) AS avg_aqi
FROM sites WHERE kind = 'station')"""

POLLUTION_HEATMAP_SQL = f"""
WITH nearby AS (
    SELECT grid_y, grid_x, ml_predicted_aqi, {HAVERSINE_KM} AS km
    FROM {sql_latest_run('prediction_log')} AS a, LATERAL (
        SELECT (round(a.lat / 0.02) + step // 41 - 4)::INT AS grid_y, grid_y * 0.02::DOUBLE AS lat,
            (round(a.lon / 0.02) + step % 41 - 20)::INT AS grid_x, grid_x * 0.02::DOUBLE AS lon
        FROM range(9 * 41) AS steps(step)
    ) AS b
)
SELECT grid_y, grid_x, count(*) AS stations, weighted_avg(ml_predicted_aqi, greatest(km, 0.1) ^ -2) AS aqi
FROM nearby WHERE km <= 5 GROUP BY grid_y, grid_x
"""

STATION_NEAREST_CORRIDOR_SQL = f"""
SELECT station, avg_aqi, b.site AS point, round({HAVERSINE_KM}, 9) AS distance_km,
    (SELECT avg(congestion_pct) FROM traffic_readings AS roads WHERE roads.point = b.site) AS avg_congestion
FROM {_STATIONS} AS a LEFT JOIN sites AS b ON b.kind = 'corridor' AND {HAVERSINE_KM} <= 5
QUALIFY row_number() OVER (PARTITION BY station ORDER BY distance_km, b.site) = 1
"""

POLLUTION_HOTSPOTS_SQL = f"""
WITH RECURSIVE polluted AS MATERIALIZED (
    SELECT * FROM {_STATIONS} WHERE avg_aqi > 100
), neighbours AS MATERIALIZED (
    SELECT a.station AS near, b.station AS far FROM polluted AS a JOIN polluted AS b ON {HAVERSINE_KM} <= 5
), reachable AS (
    SELECT station, station AS near FROM polluted
    UNION SELECT station, far FROM reachable JOIN neighbours USING (near)
)
SELECT station, avg_aqi, hotspot, count(*) OVER (PARTITION BY hotspot) AS hotspot_stations,
    avg(avg_aqi) OVER (PARTITION BY hotspot) AS hotspot_aqi
FROM polluted JOIN (SELECT station, min(near) AS hotspot FROM reachable GROUP BY station) USING (station)
"""
