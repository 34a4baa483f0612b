"""Definitions and flattened record schemas for the four feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Record columns stored as raw strings. All others are doubles.
TEXT_COLUMNS = frozenset(
    {"station", "point", "timestamp", "aqi", "weather_main", "weather_desc", "uv_time"}
)


@dataclass(frozen=True)
class Feed:
    """A polled data source.

    Attributes:
        name: Identifies the feed in payloads, topics and the raw history.
        site: Site identifier column, if the feed has one.
        measure: Primary measurement column.
        columns: All record columns, in schema order.
    """

    name: str
    site: str | None
    measure: str
    columns: tuple[str, ...]

    @property
    def topic(self) -> str:
        return f"{self.name}-raw"

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(c, StringType() if c in TEXT_COLUMNS else DoubleType())
                for c in self.columns
            ]
        )


AQI = Feed(
    name="aqi",
    site="station",
    measure="aqi",
    columns=(
        "station",
        "timestamp",
        "aqi",
        "pm25",
        "pm10",
        "no2",
        "so2",
        "co",
        "o3",
        "temp",
        "humidity",
        "wind",
        "lat",
        "lon",
    ),
)
WEATHER = Feed(
    name="weather",
    site="station",
    measure="temp",
    columns=(
        "station",
        "timestamp",
        "lat",
        "lon",
        "temp",
        "feels_like",
        "humidity",
        "pressure",
        "wind_speed",
        "wind_deg",
        "wind_gust",
        "clouds",
        "visibility",
        "rain_1h",
        "weather_main",
        "weather_desc",
    ),
)
TRAFFIC = Feed(
    name="traffic",
    site="point",
    measure="congestion_pct",
    columns=(
        "point",
        "timestamp",
        "lat",
        "lon",
        "current_speed",
        "free_flow_speed",
        "current_travel_time",
        "free_flow_travel_time",
        "congestion_pct",
        "confidence",
    ),
)
UV = Feed(
    name="uv",
    site=None,
    measure="uv",
    columns=(
        "timestamp",
        "lat",
        "lon",
        "uv",
        "uv_max",
        "uv_time",
        "ozone",
        "safe_exposure",
    ),
)
FEEDS = (AQI, WEATHER, TRAFFIC, UV)


def dispatch_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Evaluate ``build_expr(feed)`` for the feed named in each row's ``feed`` column; null for unknown feeds."""
    return _case_when_feed({feed: build_expr(feed) for feed in FEEDS})


def build_multi_feed_columns(
    build_columns: Callable[[Feed], Mapping[str, Column]],
) -> list[Column]:
    """Build the union of all feeds' record columns, populating only those that belong to each row's feed.

    This allows a multi-feed source to be decoded in a single pass instead of one pass per feed.
    """
    exprs_by_column: dict[str, dict[Feed, Column]] = {}
    for feed in FEEDS:
        for name, expr in build_columns(feed).items():
            exprs_by_column.setdefault(name, {})[feed] = expr
    return [
        _case_when_feed(exprs_by_feed).alias(name)
        for name, exprs_by_feed in exprs_by_column.items()
    ]


def _case_when_feed(exprs_by_feed: Mapping[Feed, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.expr(f"feed = '{feed.name}'"), expr)
            for feed, expr in exprs_by_feed.items()
        )
    )
