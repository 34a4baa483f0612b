"""Frontend-agnostic dashboard views with short names, rounded values, bands and colours.

Only null is treated as missing; zero is a valid value. Some metrics are banded before rounding and some after,
so 50.4 can show as Moderate on a card and as Good on the map. Each function documents which applies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.city import DEFAULT_CITY, City
from hazeline.functions.bands import DISPLAY_SCALE, UV_INDEX_SCALE, traffic_color
from hazeline.functions.clock import local_date, local_hour_bucket
from hazeline.functions.labels import fill_null_or_empty, remove_first
from hazeline.functions.numbers import exact_difference, round_whole
from hazeline.operators.sites import drop_missing_coordinates

FULL_BAR_PERCENT = 100


def station_cards(station_summary: DataFrame, city: City = DEFAULT_CITY) -> DataFrame:
    """Build one AQI card per station, banded by the unrounded mean."""
    aqi = F.col("avg_aqi")
    return station_summary.select(
        "station",
        _short_station_name(city).alias("short_name"),
        round_whole(aqi).alias("aqi"),
        *_badge_columns(aqi),
        F.round("avg_pm25", 1).alias("pm25"),
        F.round("avg_temp", 1).alias("temp"),
        "total_records",
    )


def weather_cards(weather_summary: DataFrame, city: City = DEFAULT_CITY) -> DataFrame:
    """Build one weather card per station, falling back to the city name if the station name is missing."""
    return weather_summary.select(
        "station",
        F.when(F.col("station") != "", _short_station_name(city))
        .otherwise(city.name)
        .alias("short_name"),
        fill_null_or_empty(F.col("weather_desc"), "N/A").alias("description"),
        *(
            F.round(f"avg_{name}", 1).alias(name)
            for name in ("temp", "humidity", "wind_speed", "feels_like")
        ),
        F.round("avg_clouds").alias("clouds"),
    )


def traffic_panel(traffic_summary: DataFrame) -> DataFrame:
    """Build one row per corridor, coloured by the unrounded mean congestion."""
    congestion = F.col("avg_congestion")
    percent = round_whole(congestion)
    return traffic_summary.select(
        "point",
        F.round("avg_speed", 1).alias("speed"),
        F.col("traffic_status").alias("status"),
        traffic_color(congestion).alias("color"),
        percent.alias("percent"),
        F.when(percent > FULL_BAR_PERCENT, FULL_BAR_PERCENT)
        .otherwise(percent)
        .alias("bar_width"),
    )


def uv_panel(uv_summary: DataFrame) -> DataFrame:
    """Build the single-row UV panel, banded by the unrounded mean."""
    uv = F.col("avg_uv")
    return uv_summary.select(
        F.round(uv, 1).alias("uv"),
        UV_INDEX_SCALE.label(uv).alias("label"),
        UV_INDEX_SCALE.color(uv).alias("color"),
        F.round(F.col("max_uv").cast("double"), 2).alias("max_uv"),
        F.round("avg_ozone", 1).alias("ozone"),
        (uv == 0).alias("is_night"),
    )


def uv_daily_panel(uv_readings: DataFrame, city: City = DEFAULT_CITY) -> DataFrame:
    """Aggregate valid UV readings into peak, band and minimum safe exposure per location and local date.

    Readings without a provider timestamp are excluded because they are zero values from error responses.
    """
    valid_df = uv_readings.filter(
        F.isnotnull("lat") & F.isnotnull("lon") & (F.col("uv_time") != "")
    )
    return valid_df.groupBy(
        "lat", "lon", local_date("timestamp", city.time_zone).alias("local_date")
    ).agg(
        F.max("uv").alias("peak_uv"),
        F.max("uv_max").alias("max_uv"),
        F.avg("ozone").alias("avg_ozone"),
        F.min(F.when(F.col("safe_exposure") > 0, F.col("safe_exposure"))).alias(
            "safe_exposure"
        ),
        UV_INDEX_SCALE.label(F.max("uv")).alias("label"),
        F.count("*").alias("total_records"),
    )


def trend_view(timeseries: DataFrame, city: City = DEFAULT_CITY) -> DataFrame:
    """Return the stored hourly series in local time, sorted chronologically and banded by the rounded mean."""
    rounded_df = timeseries.withColumn("avg_aqi", round_whole(F.col("avg_aqi")))
    return rounded_df.select(
        "hour_bucket",
        local_hour_bucket("hour_bucket", city.time_zone).alias("local_hour"),
        "min_aqi",
        "avg_aqi",
        "max_aqi",
        *_badge_columns(F.col("avg_aqi")),
        "position",
    ).orderBy("position")


def prediction_comparison(
    predictions: DataFrame, city: City = DEFAULT_CITY
) -> DataFrame:
    """Compare actual and predicted AQI, banded before rounding. The trend is up only if the rounded delta is > 0."""
    return predictions.select(
        "station",
        F.upper(_short_station_name(city)).alias("chart_label"),
        *_actual_and_predicted_columns(),
        DISPLAY_SCALE.label(F.col("current_aqi")).alias("actual_label"),
        DISPLAY_SCALE.label(F.col("ml_predicted_aqi")).alias("predicted_label"),
        _prediction_delta().alias("delta"),
        F.when(_prediction_delta() > 0, "up").otherwise("down").alias("trend"),
    )


def map_points(predictions: DataFrame) -> DataFrame:
    """Build one map marker per station with coordinates, banded by the rounded prediction."""
    return drop_missing_coordinates(predictions).select(
        "station",
        "lat",
        "lon",
        *_actual_and_predicted_columns(),
        *_badge_columns(round_whole(F.col("ml_predicted_aqi"))),
        _prediction_delta().alias("delta"),
    )


def to_dashboard_entries(
    df: DataFrame, entry_col: str | None, headline_col: str
) -> DataFrame:
    """Project a mart or view to a common schema: ``entry``, ``headline`` and the full row as ``item``."""
    return df.select(
        (F.col(entry_col) if entry_col else F.lit(None).cast("string")).alias("entry"),
        F.col(headline_col).cast("double").alias("headline"),
        F.to_variant_object(F.struct(*df.columns)).alias("item"),
        *(name for name in ("position", "total_records") if name in df.columns),
    )


def _short_station_name(city: City) -> Column:
    return remove_first(F.col("station"), city.station_prefix)


def _badge_columns(aqi: Column) -> list[Column]:
    return [
        DISPLAY_SCALE.label(aqi).alias("label"),
        DISPLAY_SCALE.color(aqi).alias("color"),
    ]


def _actual_and_predicted_columns() -> list[Column]:
    return [
        round_whole(F.col("current_aqi")).alias("actual"),
        round_whole(F.col("ml_predicted_aqi")).alias("predicted"),
    ]


def _prediction_delta() -> Column:
    return exact_difference(F.col("ml_predicted_aqi"), F.col("current_aqi"), 1)
