"""Validate provider responses and flatten them into feed records.

A payload is one fetched response with its envelope: ``fetch_id, feed, site, lat, lon, fetched_at, body``.
A record's site, coordinates and timestamp always come from the envelope, never from the body.
"""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.feeds import (
    AQI,
    FEEDS,
    TRAFFIC,
    UV,
    WEATHER,
    Feed,
    dispatch_by_feed,
    build_multi_feed_columns,
)
from hazeline.functions.clock import iso_text
from hazeline.functions.json_fields import JsonFields
from hazeline.functions.numbers import congestion_pct
from hazeline.operators.json_parsing import with_json_variant

# Rejection reasons, in the order they are checked.
UNKNOWN_FEED = "unknown_feed"
NOT_JSON = "not_json"
PROVIDER_ERROR = "provider_error"
BAD_SHAPE = "bad_shape"

RESPONSE = JsonFields("reply")

# Record column -> its key under ``data.iaqi`` in an AQI response.
AQI_FIELD_KEYS = {
    "pm25": "pm25",
    "pm10": "pm10",
    "no2": "no2",
    "so2": "so2",
    "co": "co",
    "o3": "o3",
    "temp": "t",
    "humidity": "h",
    "wind": "w",
}
# Record column -> its JSON path in a response. Optional numbers default to 0 when their key is absent.
WEATHER_REQUIRED_NUMBERS = {
    "temp": "main.temp",
    "feels_like": "main.feels_like",
    "humidity": "main.humidity",
    "pressure": "main.pressure",
    "wind_speed": "wind.speed",
    "clouds": "clouds.all",
}
WEATHER_REQUIRED_STRINGS = {
    "weather_main": "weather[0].main",
    "weather_desc": "weather[0].description",
}
WEATHER_OPTIONAL_NUMBERS = {
    "wind_deg": "wind.deg",
    "wind_gust": "wind.gust",
    "visibility": "visibility",
    "rain_1h": "rain.1h",
}
TRAFFIC_SPEED = "flowSegmentData.currentSpeed"
TRAFFIC_FREE_FLOW_SPEED = "flowSegmentData.freeFlowSpeed"
TRAFFIC_OPTIONAL_NUMBERS = {
    "current_speed": TRAFFIC_SPEED,
    "current_travel_time": "flowSegmentData.currentTravelTime",
    "free_flow_travel_time": "flowSegmentData.freeFlowTravelTime",
    "confidence": "flowSegmentData.confidence",
}
UV_OPTIONAL_NUMBERS = {
    "uv": "result.uv",
    "uv_max": "result.uv_max",
    "ozone": "result.ozone",
    "safe_exposure": "result.safe_exposure_time.st3",
}


def normalize(payloads: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """Flatten each accepted response of ``feed`` into one record, including its ``fetch_id``.

    Traffic and UV error responses only lack optional keys, so they pass schema validation and read as
    full congestion or zero UV. ``strict`` rejects those too.
    """
    parsed_df = _parse_payloads(payloads.filter(F.col("feed") == feed.name))
    return (
        parsed_df.filter(_is_accepted(feed, strict))
        .withColumn("timestamp", iso_text("fetched_at"))
        .select(
            "fetch_id",
            *(value.alias(name) for name, value in _record_columns(feed).items()),
        )
    )


def normalize_all(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Normalize all feeds in one pass, returning ``fetch_id, feed, fetched_at`` and every feed's columns."""
    return (
        _parse_payloads(payloads)
        .filter(dispatch_by_feed(lambda feed: _is_accepted(feed, strict)))
        .withColumn("timestamp", iso_text("fetched_at"))
        .select(
            "fetch_id", "feed", "fetched_at", *build_multi_feed_columns(_record_columns)
        )
    )


def with_rejection_reason(payloads: DataFrame) -> DataFrame:
    """Add ``reason``: why strict validation rejects the response, or null if it is accepted."""
    reason = (
        F.when(~F.col("feed").isin([feed.name for feed in FEEDS]), UNKNOWN_FEED)
        .when(F.isnull(RESPONSE.column), NOT_JSON)
        .when(
            dispatch_by_feed(lambda feed: PROVIDER_PARSERS[feed].is_error()),
            PROVIDER_ERROR,
        )
        .when(
            ~dispatch_by_feed(lambda feed: PROVIDER_PARSERS[feed].is_well_shaped()),
            BAD_SHAPE,
        )
    )
    return _parse_payloads(payloads).select(*payloads.columns, reason.alias("reason"))


def with_failure_reason(payloads: DataFrame) -> DataFrame:
    """Add ``failure``: ``NOT_JSON`` for an unparseable body, ``PROVIDER_ERROR`` for an error response, else null."""
    is_error = dispatch_by_feed(lambda feed: PROVIDER_PARSERS[feed].is_error())
    failure = F.when(F.isnull(RESPONSE.column), NOT_JSON).when(is_error, PROVIDER_ERROR)
    return _parse_payloads(payloads).select(*payloads.columns, failure.alias("failure"))


def _parse_payloads(payloads: DataFrame) -> DataFrame:
    return with_json_variant(payloads, RESPONSE.column, F.col("body"))


def _is_accepted(feed: Feed, strict: bool) -> Column:
    parser = PROVIDER_PARSERS[feed]
    is_valid = F.isnotnull(RESPONSE.column) & parser.is_well_shaped()
    return is_valid & ~parser.is_error() if strict else is_valid


def _record_columns(feed: Feed) -> dict[str, Column]:
    """Return the feed's columns in schema order: measures from the response body, the rest from the envelope."""
    envelope_columns = {
        name: F.col("site" if name == feed.site else name) for name in feed.columns
    }
    return envelope_columns | PROVIDER_PARSERS[feed].measures()


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def _are_objects_or_absent(*paths: str) -> Column:
    return _all_of(RESPONSE.is_object(path) | RESPONSE.lacks(path) for path in paths)


def _is_number_or_absent(path: str) -> Column:
    return RESPONSE.is_number(path) | RESPONSE.lacks(path)


def _extract_numbers(
    paths: dict[str, str], default: float | None = None
) -> dict[str, Column]:
    return {name: RESPONSE.number(path, default) for name, path in paths.items()}


def _aqi_is_error() -> Column:
    return ~RESPONSE.text("status").eqNullSafe("ok")


def _aqi_has_valid_schema() -> Column:
    field_paths = [f"data.iaqi.{key}" for key in AQI_FIELD_KEYS.values()]
    return (
        ~_aqi_is_error()
        & RESPONSE.is_object("data")
        & _are_objects_or_absent("data.iaqi", *field_paths)
    )


def _aqi_measures() -> dict[str, Column]:
    paths = {name: f"data.iaqi.{key}.v" for name, key in AQI_FIELD_KEYS.items()}
    return {"aqi": RESPONSE.text("data.aqi"), **_extract_numbers(paths)}


def _weather_has_valid_schema() -> Column:
    required_paths = WEATHER_REQUIRED_NUMBERS | WEATHER_REQUIRED_STRINGS
    return _all_of(
        RESPONSE.has(path) for path in required_paths.values()
    ) & _are_objects_or_absent("rain")


def _weather_measures() -> dict[str, Column]:
    strings = {
        name: RESPONSE.text(path) for name, path in WEATHER_REQUIRED_STRINGS.items()
    }
    return (
        _extract_numbers(WEATHER_REQUIRED_NUMBERS)
        | _extract_numbers(WEATHER_OPTIONAL_NUMBERS, default=0.0)
        | strings
    )


def _free_flow_speed() -> Column:
    return RESPONSE.number(TRAFFIC_FREE_FLOW_SPEED, default=1.0)


def _traffic_has_valid_schema() -> Column:
    speed_is_valid = _is_number_or_absent(TRAFFIC_SPEED) | (_free_flow_speed() <= 0)
    free_flow_is_valid = _is_number_or_absent(TRAFFIC_FREE_FLOW_SPEED)
    return (
        _are_objects_or_absent("flowSegmentData") & free_flow_is_valid & speed_is_valid
    )


def _traffic_measures() -> dict[str, Column]:
    measures = _extract_numbers(TRAFFIC_OPTIONAL_NUMBERS, default=0.0)
    free_flow_speed = _free_flow_speed()
    congestion = congestion_pct(measures["current_speed"], free_flow_speed)
    return {
        **measures,
        "free_flow_speed": free_flow_speed,
        "congestion_pct": congestion,
    }


def _uv_has_valid_schema() -> Column:
    return _are_objects_or_absent("result", "result.safe_exposure_time")


def _uv_measures() -> dict[str, Column]:
    return {
        **_extract_numbers(UV_OPTIONAL_NUMBERS, default=0.0),
        "uv_time": RESPONSE.text("result.uv_time", default=""),
    }


@dataclass(frozen=True)
class ProviderParser:
    """Column builders that validate and extract one provider's responses from the parsed ``reply`` column."""

    is_error: Callable[[], Column]
    is_well_shaped: Callable[[], Column]
    measures: Callable[[], dict[str, Column]]


PROVIDER_PARSERS = {
    AQI: ProviderParser(_aqi_is_error, _aqi_has_valid_schema, _aqi_measures),
    WEATHER: ProviderParser(
        lambda: RESPONSE.lacks("main"), _weather_has_valid_schema, _weather_measures
    ),
    TRAFFIC: ProviderParser(
        lambda: RESPONSE.lacks("flowSegmentData"),
        _traffic_has_valid_schema,
        _traffic_measures,
    ),
    UV: ProviderParser(
        lambda: RESPONSE.lacks("result"), _uv_has_valid_schema, _uv_measures
    ),
}
