"""As-of join of AQI readings with the most recent weather observation at their station.

Readings and observations are unioned into one timeline and a window forward-fills the latest observation,
which avoids a range join. The timeline is partitioned by station and time slice, and each slice is seeded
with the last observations of the preceding slices. Data skew is handled in two ways:

- hot stations use much shorter slices, and
- slices that are still hot, for example because of duplicate readings, are salted using the ``lane`` column.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.feeds import AQI, WEATHER
from hazeline.functions.clock import seconds_between
from hazeline.operators.cleaning import get_valid_readings
from hazeline.operators.frames import union_all
from hazeline.operators.skew import MIN_HOT_ROWS, build_hot_key_predicate

# All taken from the same observation. Timestamp ties are broken by the highest values, compared in this order.
WEATHER_MEASURES = ("temp", "humidity", "wind_speed", "rain_1h")

HOT_STATION_SPLIT_FACTOR = 60
HOT_SLICE_SALT_BUCKETS = 256

_PARTITION_COLUMNS = ("station", "slice", "lane")


def join_weather_as_of(
    aqi_records: DataFrame,
    weather_records: DataFrame,
    tolerance: timedelta = timedelta(minutes=60),
    min_heavy_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Join each valid AQI reading to the latest weather within ``tolerance`` before it, or nulls if there is none.

    ``min_heavy_rows`` is the minimum row count for a key to be treated as hot. It never changes the result. Hot
    stations are detected in one pass over the station names, and only their readings, if any, are counted again.
    """
    stations = aqi_records.select("station").union(weather_records.select("station"))
    is_hot_station = build_hot_key_predicate(
        stations, "station", min_rows=min_heavy_rows
    )
    slices_per_tolerance = _skew_split_factor(is_hot_station, HOT_STATION_SPLIT_FACTOR)
    slice_id = F.floor(
        F.unix_seconds("timestamp") * slices_per_tolerance / tolerance.total_seconds()
    )

    readings = get_valid_readings(aqi_records, AQI).select(
        "station", "timestamp", "aqi", slice_id.alias("slice")
    )
    is_hot_slice = None
    if is_hot_station is not None:
        is_hot_slice = build_hot_key_predicate(
            readings.filter(is_hot_station), "station", "slice", min_rows=min_heavy_rows
        )
    n_salt_buckets = _skew_split_factor(is_hot_slice, HOT_SLICE_SALT_BUCKETS)

    weather = get_valid_readings(weather_records, WEATHER).withColumn("slice", slice_id)
    observations = _assign_observations_to_slices(weather, slices_per_tolerance)
    timeline = union_all(
        [
            readings.withColumn("lane", F.spark_partition_id() % n_salt_buckets),
            observations.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), n_salt_buckets - 1))
            ),
        ]
    )

    # Observations have a null aqi, so they sort before readings with the same timestamp.
    window = (
        Window.partitionBy(*_PARTITION_COLUMNS)
        .orderBy("timestamp", "aqi")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_tolerance = (
        seconds_between("weather.weather_time", "timestamp")
        <= tolerance.total_seconds()
    )
    return (
        timeline.withColumn("weather", F.last("weather", ignorenulls=True).over(window))
        .filter(F.isnotnull("aqi"))
        .withColumn("weather", F.when(is_within_tolerance, F.col("weather")))
        .select("station", "timestamp", "aqi", "weather.*")
    )


def _assign_observations_to_slices(
    weather: DataFrame, slices_per_tolerance: Column
) -> DataFrame:
    """Deduplicate by station and timestamp, and copy each slice's last observation to later slices within tolerance."""
    grouped = weather.groupBy(
        "station", "slice", F.col("timestamp").alias("weather_time")
    )
    deduplicated_df = grouped.agg(F.max(F.struct(*WEATHER_MEASURES)).alias("measures"))
    observations = deduplicated_df.select(
        "station", "slice", F.struct("weather_time", "measures.*").alias("weather")
    )
    later_slices = F.sequence(F.col("slice") + 1, F.col("slice") + slices_per_tolerance)
    latest_df = observations.groupBy("station", "slice").agg(
        F.max("weather").alias("weather")
    )
    replicated_df = observations.union(
        latest_df.withColumn("slice", F.explode(later_slices))
    )
    return replicated_df.withColumn("timestamp", F.col("weather.weather_time"))


def _skew_split_factor(is_hot: Column | None, n_splits: int) -> Column:
    return F.lit(1) if is_hot is None else F.when(is_hot, n_splits).otherwise(1)
