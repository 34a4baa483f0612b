"""Definitions of the six data marts read by the dashboard and the scoring job."""

from dataclasses import dataclass
from enum import Enum


class Ranking(Enum):
    """The sort order used to compute a mart's ``position`` column."""

    NONE = "no position column"
    BY_ENTRY = "by entry"
    WORST_FIRST = "by headline, greatest first and nulls last, then by entry"


@dataclass(frozen=True)
class Mart:
    """A published result table.

    Attributes:
        name: Directory name under the mart root.
        columns: DDL schema string, excluding ``position``.
        entry: Primary key column, or None for a single-row table.
        headline: Primary metric column.
    """

    name: str
    columns: str
    entry: str | None
    headline: str
    ranking: Ranking = Ranking.NONE

    @property
    def is_ranked(self) -> bool:
        return self.ranking is not Ranking.NONE

    @property
    def schema(self) -> str:
        return f"{self.columns}, position bigint" if self.is_ranked else self.columns


STATION_SUMMARY = Mart(
    "station_summary",
    "station string, avg_aqi double, max_aqi int, min_aqi int, avg_pm25 double, avg_temp double,"
    " avg_humidity double, total_records bigint",
    entry="station",
    headline="avg_aqi",
    ranking=Ranking.WORST_FIRST,
)
TRAFFIC_SUMMARY = Mart(
    "traffic_summary",
    "point string, avg_congestion double, max_congestion float, avg_speed double, free_flow_speed double,"
    " total_records bigint, traffic_status string",
    entry="point",
    headline="avg_congestion",
    ranking=Ranking.WORST_FIRST,
)
WEATHER_SUMMARY = Mart(
    "weather_summary",
    "station string, avg_temp double, avg_feels_like double, avg_humidity double, avg_wind_speed double,"
    " avg_clouds double, avg_rain double, weather_desc string, total_records bigint",
    entry="station",
    headline="avg_temp",
)
UV_SUMMARY = Mart(
    "uv_summary",
    "avg_uv double, max_uv float, avg_ozone double, total_records bigint",
    entry=None,
    headline="avg_uv",
)
TIMESERIES = Mart(
    "timeseries",
    "hour_bucket string, avg_aqi double, max_aqi int, min_aqi int, avg_pm25 double, total_records bigint",
    entry="hour_bucket",
    headline="avg_aqi",
    ranking=Ranking.BY_ENTRY,
)
PREDICTIONS = Mart(
    "predictions",
    "station string, current_avg_aqi double, avg_humidity double, avg_wind double, lat double, lon double,"
    " city_congestion double, predicted_aqi_next_hour int, prediction_category string",
    entry="station",
    headline="current_avg_aqi",
)
MARTS = (
    STATION_SUMMARY,
    TRAFFIC_SUMMARY,
    WEATHER_SUMMARY,
    UV_SUMMARY,
    TIMESERIES,
    PREDICTIONS,
)
