"""Air quality and traffic trends. Inputs are valid readings unless stated otherwise.

Readings are aggregated by hour or day before any window function runs, so window size depends on the time range
rather than on the number of readings from a high-volume site.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.city import DEFAULT_CITY, City
from hazeline.feeds import AQI, TRAFFIC, UV, WEATHER, Feed
from hazeline.functions.bands import HEALTH_SCALE, traffic_status
from hazeline.functions.clock import (
    HOURS_PER_DAY,
    epoch_hour_to_date,
    epoch_hour,
    hour_bucket,
    local_date,
    local_hour_of_day,
)
from hazeline.functions.quantiles import approximate_percentiles
from hazeline.operators.features import calendar_features, filter_usable_archive
from hazeline.operators.frames import union_all
from hazeline.operators.totals import (
    Tally,
    merge_totals,
    mean,
    mean_over,
    station_hour_window,
)

UNHEALTHY_ABOVE = HEALTH_SCALE.limits[HEALTH_SCALE.labels.index("Unhealthy") - 1]

# Output column for each health category's share, in HEALTH_SCALE order.
SHARE_COLUMNS = (
    "good",
    "moderate",
    "sensitive",
    "unhealthy",
    "very_unhealthy",
    "hazardous",
)

# Output column -> source column to average, per feed.
CITY_MEANS = {
    AQI: {"avg_aqi": "aqi"},
    WEATHER: {
        "avg_temp": "temp",
        "avg_wind_speed": "wind_speed",
        "avg_rain": "rain_1h",
    },
    TRAFFIC: {"avg_congestion": "congestion_pct"},
    UV: {"avg_uv": "uv"},
}

# 2**14 registers per HyperLogLog sketch of distinct stations, for a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def build_city_hourly_conditions(
    readings_by_feed: Mapping[Feed, DataFrame],
) -> DataFrame:
    """Aggregate all four feeds into one row for every hour in which any feed has a reading."""
    hourly_df = union_all(
        readings_by_feed[feed]
        .groupBy(epoch_hour("timestamp").alias("epoch_hour"))
        .agg(
            *(F.avg(measure).alias(name) for name, measure in avg_columns.items()),
            F.count("*").alias(f"{feed.name}_records"),
        )
        for feed, avg_columns in CITY_MEANS.items()
    )
    return hourly_df.groupBy(hour_bucket("epoch_hour").alias("hour_bucket")).agg(
        *(
            F.max(name).alias(name)
            for avg_columns in CITY_MEANS.values()
            for name in avg_columns
        ),
        *(
            F.zeroifnull(F.max(f"{feed.name}_records")).alias(f"{feed.name}_records")
            for feed in CITY_MEANS
        ),
    )


def compute_station_hourly_trend(readings: DataFrame) -> DataFrame:
    """Compute hourly statistics per station, with rolling averages of the readings in the trailing 24 clock hours."""
    hourly_df = Tally(means=("aqi", "pm25"), ranges=("aqi",)).hourly(
        readings, "station"
    )
    rolling_window = station_hour_window().rangeBetween(
        1 - HOURS_PER_DAY, Window.currentRow
    )
    return hourly_df.select(
        "station",
        hour_bucket("epoch_hour").alias("hour_bucket"),
        mean("aqi").alias("avg_aqi"),
        "max_aqi",
        "min_aqi",
        "total_records",
        mean_over("aqi", rolling_window).alias("aqi_24h"),
        mean_over("pm25", rolling_window).alias("pm25_24h"),
        F.count("*").over(rolling_window).alias("hours_covered"),
    )


def unhealthy_episodes(
    readings: DataFrame, threshold: float = UNHEALTHY_ABOVE
) -> DataFrame:
    """Group consecutive hours with mean AQI above ``threshold`` into episodes. A missing hour ends an episode."""
    unhealthy_df = (
        Tally(means=("aqi",), ranges=("aqi",))
        .hourly(readings, "station")
        .filter(mean("aqi") > threshold)
    )
    hour = F.col("epoch_hour")
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    episode_hours_df = unhealthy_df.withColumns(
        {
            "episode": hour - F.row_number().over(station_hour_window()),
            "min_hour": hour,
            "max_hour": hour,
        }
    )
    return merge_totals(episode_hours_df, "station", "episode").select(
        "station",
        hour_bucket("min_hour").alias("first_hour"),
        hour_bucket("max_hour").alias("last_hour"),
        (F.col("max_hour") - F.col("min_hour") + 1).alias("hours"),
        F.col("max_aqi").alias("peak_aqi"),
        mean("aqi").alias("avg_aqi"),
        "total_records",
    )


def compute_category_shares(
    readings: DataFrame, city: City = DEFAULT_CITY
) -> DataFrame:
    """Compute the share of readings in each health category per station and local date."""
    share_exprs = [
        (F.count_if(F.col("category") == label) / F.count("*")).alias(name)
        for name, label in zip(SHARE_COLUMNS, HEALTH_SCALE.labels, strict=True)
    ]
    return (
        readings.withColumn("category", HEALTH_SCALE.label(F.col("aqi")))
        .groupBy("station", local_date("timestamp", city.time_zone).alias("local_date"))
        .agg(F.count("*").alias("total_records"), *share_exprs)
    )


def rank_worst_stations_daily(
    readings: DataFrame, top_n: int = 10, city: City = DEFAULT_CITY
) -> DataFrame:
    """Return the ``top_n`` stations by mean AQI per local date. Each task shuffles only its own top-ranked rows."""
    daily_df = readings.groupBy(
        local_date("timestamp", city.time_zone).alias("local_date"), "station"
    ).agg(F.avg("aqi").alias("avg_aqi"), F.count("*").alias("total_records"))
    rank_window = Window.partitionBy("local_date").orderBy(F.desc("avg_aqi"), "station")
    return (
        daily_df.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "local_date",
            F.col("position").cast("bigint"),
            "station",
            "avg_aqi",
            HEALTH_SCALE.label(F.col("avg_aqi")).alias("aqi_category"),
            "total_records",
        )
    )


def compute_congestion_by_local_hour(
    traffic: DataFrame, city: City = DEFAULT_CITY
) -> DataFrame:
    """Compute each corridor's mean congestion by local hour of day and flag its single peak hour."""
    hourly_df = (
        traffic.filter(F.isnotnull("congestion_pct"))
        .groupBy(
            "point", local_hour_of_day("timestamp", city.time_zone).alias("local_hour")
        )
        .agg(
            F.avg(F.col("congestion_pct").cast("float")).alias("avg_congestion"),
            F.count("*").alias("total_records"),
        )
    )
    rank_window = Window.partitionBy("point").orderBy(
        F.desc("avg_congestion"), "local_hour"
    )
    return hourly_df.withColumns(
        {
            "traffic_status": traffic_status(F.col("avg_congestion")),
            "is_peak": F.row_number().over(rank_window) == 1,
        }
    )


def build_season_rollup(archive: DataFrame, city: City = DEFAULT_CITY) -> DataFrame:
    """Roll up the daily archive by year, season and station, with subtotals and a grand total."""
    group_keys = ("year", "is_dry_season", "station_hist")
    levels_rolled_up = F.bit_count(F.grouping_id())
    return (
        filter_usable_archive(archive)
        .withColumns(calendar_features(F.col("obs_date"), city))
        .rollup(*group_keys)
        .agg(
            F.get(F.lit(["station", "season", "year", "all"]), levels_rolled_up).alias(
                "level"
            ),
            F.count("*").alias("total_records"),
            F.avg("label").alias("avg_aqi"),
            F.max("label").alias("max_aqi"),
            F.count_if(F.col("label") > UNHEALTHY_ABOVE).alias("unhealthy_records"),
        )
        .select(
            "level",
            *group_keys,
            "total_records",
            "avg_aqi",
            "max_aqi",
            "unhealthy_records",
        )
    )


def estimate_aqi_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 98th AQI percentiles per station and for the whole network."""
    percentiles_df = readings.rollup("station").agg(
        F.when(F.grouping("station") == 1, "network")
        .otherwise("station")
        .alias("scope"),
        F.count("*").alias("total_records"),
        *approximate_percentiles("aqi", (50, 90, 98)),
    )
    return percentiles_df.select(
        "scope", "station", "total_records", "p50", "p90", "p98"
    )


def estimate_distinct_stations(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations per hour, per day and overall by merging hourly HyperLogLog sketches."""
    # Hash the names first: sketches ignore empty strings, but an empty name still counts as a station.
    hourly_df = readings.groupBy(epoch_hour("timestamp").alias("epoch_hour")).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(F.xxhash64("station"), SKETCH_PRECISION).alias("sketch"),
    )
    rollup_df = (
        hourly_df.withColumns(
            {
                "day": epoch_hour_to_date("epoch_hour").cast("string"),
                "hour": hour_bucket("epoch_hour"),
            }
        )
        .rollup("day", "hour")
        .agg(
            F.sum("records").alias("total_records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stations"),
        )
    )
    return rollup_df.select(
        F.when(F.isnotnull("hour"), "hour")
        .when(F.isnotnull("day"), "day")
        .otherwise("all")
        .alias("level"),
        F.coalesce("hour", "day", F.lit("all")).alias("period"),
        "total_records",
        "stations",
    )
