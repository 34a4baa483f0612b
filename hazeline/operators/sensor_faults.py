"""Detect sensor faults that row-level validation cannot catch. Inputs are valid AQI readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import hour_bucket
from hazeline.functions.geo import distance_km
from hazeline.operators.sites import (
    STATION,
    select_sites_by_kind,
    drop_missing_coordinates,
)
from hazeline.operators.totals import Tally

# The measures used by the marts and the rule-based forecast.
MONITORED_MEASURES = ("aqi", "pm25", "temp", "humidity", "wind")


def find_stuck_sensors(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find streaks in which a measure stayed constant for at least ``min_hours`` hours with readings.

    Hours in which the station did not report the measure neither extend nor break a streak.
    """
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"n_{name}").alias("readings"),
            F.when(
                F.col(f"min_{name}") == F.col(f"max_{name}"),
                F.col(f"min_{name}").cast("double"),
            ).alias("value"),
        )
        for name in MONITORED_MEASURES
    ]
    hourly_df = (
        Tally(means=MONITORED_MEASURES, ranges=MONITORED_MEASURES)
        .hourly(readings, "station")
        .select("station", "epoch_hour", F.inline(F.array(*measure_structs)))
        .filter(F.col("readings") > 0)
    )
    window = Window.partitionBy("station", "measure").orderBy("epoch_hour")
    is_streak_start = ~F.col("value").eqNullSafe(F.lag("value").over(window))
    return (
        hourly_df.withColumn("starts", is_streak_start)
        .withColumn("stretch", F.count_if("starts").over(window))
        .filter(F.isnotnull("value"))
        .groupBy("station", "measure", "stretch", "value")
        .agg(
            hour_bucket(F.min("epoch_hour")).alias("first_hour"),
            hour_bucket(F.max("epoch_hour")).alias("last_hour"),
            F.count("*").alias("hours"),
            F.sum("readings").alias("total_records"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("stretch")
    )


def find_displaced_stations(
    readings: DataFrame, sites: DataFrame, tolerance_km: float = 0.1
) -> DataFrame:
    """Find stations whose latest reported location is more than ``tolerance_km`` from their location in ``sites``."""
    latest_locations = Tally(latest=("lat", "lon")).of(
        drop_missing_coordinates(readings), "station"
    )
    displacement_km = distance_km(
        *map(F.col, ("lat", "lon", "latest.lat", "latest.lon"))
    )
    return (
        latest_locations.join(
            select_sites_by_kind(sites, STATION, "station"), "station"
        )
        .select(
            "station",
            F.col("lat").alias("listed_lat"),
            F.col("lon").alias("listed_lon"),
            F.col("latest.lat").alias("reported_lat"),
            F.col("latest.lon").alias("reported_lon"),
            F.col("latest.timestamp").alias("reported_at"),
            displacement_km.alias("distance_km"),
        )
        .filter(F.col("distance_km") > tolerance_km)
    )
