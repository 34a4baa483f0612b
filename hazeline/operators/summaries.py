"""Full-history summaries of the cleaned feeds.

Each summary has two forms. ``<name>(readings)`` aggregates cleaned records from a batch or streaming DataFrame.
``build_<name>(totals)`` derives the summary from precomputed totals, such as a stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.bands import traffic_status
from hazeline.functions.clock import hour_bucket
from hazeline.operators.totals import Tally, mean

STATION_AGG_SPEC = Tally(means=("aqi", "pm25", "temp", "humidity"), ranges=("aqi",))
HOURLY_AGG_SPEC = Tally(means=("aqi", "pm25"), ranges=("aqi",))
TRAFFIC_AGG_SPEC = Tally(
    means=("congestion_pct", "current_speed", "free_flow_speed"),
    ranges=("congestion_pct",),
)
WEATHER_AGG_SPEC = Tally(
    means=("temp", "feels_like", "humidity", "wind_speed", "clouds", "rain_1h"),
    latest=("weather_desc",),
)
UV_AGG_SPEC = Tally(means=("uv", "ozone"), ranges=("uv_max",))


def station_summary(readings: DataFrame) -> DataFrame:
    """Compute AQI statistics and average conditions per station."""
    return build_station_summary(STATION_AGG_SPEC.of(readings, "station"))


def build_station_summary(totals: DataFrame, *extra_columns: str) -> DataFrame:
    return totals.select(
        "station",
        mean("aqi").alias("avg_aqi"),
        "max_aqi",
        "min_aqi",
        mean("pm25").alias("avg_pm25"),
        mean("temp").alias("avg_temp"),
        mean("humidity").alias("avg_humidity"),
        "total_records",
        *extra_columns,
    )


def hourly_timeseries(readings: DataFrame) -> DataFrame:
    """Compute AQI statistics across all stations for each UTC hour that has readings."""
    return build_hourly_timeseries(HOURLY_AGG_SPEC.hourly(readings))


def build_hourly_timeseries(totals: DataFrame, *extra_columns: str) -> DataFrame:
    return totals.select(
        hour_bucket("epoch_hour").alias("hour_bucket"),
        mean("aqi").alias("avg_aqi"),
        "max_aqi",
        "min_aqi",
        mean("pm25").alias("avg_pm25"),
        "total_records",
        *extra_columns,
    )


def traffic_summary(readings: DataFrame) -> DataFrame:
    """Compute congestion, speeds and traffic status per road corridor."""
    return build_traffic_summary(TRAFFIC_AGG_SPEC.of(readings, "point"))


def build_traffic_summary(totals: DataFrame) -> DataFrame:
    return totals.select(
        "point",
        mean("congestion_pct").alias("avg_congestion"),
        F.col("max_congestion_pct").alias("max_congestion"),
        mean("current_speed").alias("avg_speed"),
        mean("free_flow_speed").alias("free_flow_speed"),
        "total_records",
        traffic_status(mean("congestion_pct")).alias("traffic_status"),
    )


def weather_summary(readings: DataFrame) -> DataFrame:
    """Compute weather averages and the latest weather description per station."""
    return build_weather_summary(WEATHER_AGG_SPEC.of(readings, "station"))


def build_weather_summary(totals: DataFrame) -> DataFrame:
    return totals.select(
        "station",
        mean("temp").alias("avg_temp"),
        mean("feels_like").alias("avg_feels_like"),
        mean("humidity").alias("avg_humidity"),
        mean("wind_speed").alias("avg_wind_speed"),
        mean("clouds").alias("avg_clouds"),
        mean("rain_1h").alias("avg_rain"),
        "latest.weather_desc",
        "total_records",
    )


def uv_summary(readings: DataFrame) -> DataFrame:
    """Summarize all UV readings in one row. ``max_uv`` is the highest forecast daily peak, not the highest reading."""
    return build_uv_summary(UV_AGG_SPEC.of(readings))


def build_uv_summary(totals: DataFrame) -> DataFrame:
    return totals.select(
        mean("uv").alias("avg_uv"),
        F.col("max_uv_max").alias("max_uv"),
        mean("ozone").alias("avg_ozone"),
        F.coalesce("total_records", F.lit(0)).alias("total_records"),
    )
