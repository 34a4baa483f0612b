"""Cast raw records and drop invalid ones. Records are not deduplicated, and names are not normalized."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.feeds import AQI, TRAFFIC, UV, WEATHER, Feed
from hazeline.functions.bands import HEALTH_SCALE
from hazeline.functions.clock import parse_iso_time
from hazeline.functions.numbers import parse_number, truncate
from hazeline.operators.frames import with_columns_no_pushdown

# Columns that must be non-null after casting for a record to be usable.
REQUIRED_COLUMNS = {
    AQI: ("station", "timestamp", "aqi"),
    WEATHER: ("temp",),
    TRAFFIC: ("point",),
    UV: (),
}

# Measures that the marts downcast to 32-bit floats before averaging.
FLOAT_COLUMNS = {
    AQI: ("pm25", "temp", "humidity", "wind"),
    WEATHER: ("temp", "feels_like", "humidity", "wind_speed", "clouds", "rain_1h"),
    TRAFFIC: ("congestion_pct", "current_speed", "free_flow_speed"),
    UV: ("uv", "uv_max", "ozone"),
}


def clean(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast records to the mart types and drop invalid ones. Add ``aqi_category`` to AQI readings."""
    valid_df = cast_for_marts(records, feed).filter(is_usable(feed))
    return (
        valid_df.withColumn("aqi_category", HEALTH_SCALE.label(F.col("aqi")))
        if feed == AQI
        else valid_df
    )


def cast_for_marts(records: DataFrame, feed: Feed) -> DataFrame:
    """Downcast measures without filtering. Only the AQI and weather marts need ``timestamp`` parsed."""
    if feed in (AQI, WEATHER):
        records = parse_record_fields(records, feed)
    return downcast_measures(records, feed)


def downcast_measures(records: DataFrame, feed: Feed) -> DataFrame:
    return records.withColumns(
        {name: F.col(name).cast("float") for name in FLOAT_COLUMNS[feed]}
    )


def parse_record_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``timestamp`` as a timestamp and ``aqi`` as an int. Unparseable values become null."""
    columns = {"timestamp": parse_iso_time("timestamp")}
    if feed == AQI:
        columns["aqi"] = aqi_value()
    return with_columns_no_pushdown(records, **columns)


def aqi_value() -> Column:
    """Parse the raw ``aqi`` string as an int: ``57.9`` becomes 57, and ``-`` becomes null."""
    return truncate(parse_number(F.col("aqi")))


def is_usable(feed: Feed) -> Column:
    """Return a predicate that checks all required columns of a cast or parsed record are non-null."""
    return reduce(operator.and_, map(F.isnotnull, REQUIRED_COLUMNS[feed]), F.lit(True))


def get_valid_readings(records: DataFrame, feed: Feed) -> DataFrame:
    """Return usable records with a valid timestamp, at full precision, for time series analysis."""
    return parse_record_fields(records, feed).filter(
        is_usable(feed) & F.isnotnull("timestamp")
    )
