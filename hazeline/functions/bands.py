"""Health, UV and traffic bands with their labels and colours."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard colours, in order of increasing severity.
GREEN, YELLOW, ORANGE, RED, PURPLE = (
    "#4ade80",
    "#facc15",
    "#fb923c",
    "#f87171",
    "#c084fc",
)


@dataclass(frozen=True)
class BandScale:
    """Contiguous bands with inclusive upper bounds. The last band is unbounded, and null maps to null."""

    limits: tuple[int, ...]
    labels: tuple[str, ...]
    colors: tuple[str, ...] = ()

    def label(self, value: Column) -> Column:
        return self._pick(value, self.labels)

    def color(self, value: Column) -> Column:
        return self._pick(value, self.colors)

    def _pick(self, value: Column, band_values: Sequence[str]) -> Column:
        case_expr = F.when(value > self.limits[-1], band_values[-1])
        for upper_bound, band_value in zip(self.limits, band_values[:-1], strict=True):
            case_expr = case_expr.when(value <= upper_bound, band_value)
        return case_expr


# The six health categories for readings and model predictions.
HEALTH_SCALE = BandScale(
    limits=(50, 100, 150, 200, 300),
    labels=(
        "Good",
        "Moderate",
        "Unhealthy for Sensitive Groups",
        "Unhealthy",
        "Very Unhealthy",
        "Hazardous",
    ),
)
# The rule-based forecast has no "Hazardous" category.
FORECAST_SCALE = BandScale(
    limits=HEALTH_SCALE.limits[:-1], labels=HEALTH_SCALE.labels[:-1]
)
# The dashboard's AQI badges.
DISPLAY_SCALE = BandScale(
    limits=FORECAST_SCALE.limits,
    labels=("Good", "Moderate", "Sensitive", "Unhealthy", "Very Unhealthy"),
    colors=(GREEN, YELLOW, ORANGE, RED, PURPLE),
)
# UV index exposure categories.
UV_INDEX_SCALE = BandScale(
    limits=(2, 5, 7, 10),
    labels=("Low", "Moderate", "High", "Very High", "Extreme"),
    colors=(GREEN, YELLOW, ORANGE, RED, PURPLE),
)

# Minimum congestion percentages (inclusive) for moderate and heavy traffic.
MODERATE_TRAFFIC, HEAVY_TRAFFIC = 30, 60


def traffic_status(congestion: Column) -> Column:
    """Classify congestion as Light, Moderate or Heavy. Null defaults to Light."""
    return _traffic_band(congestion, "Light", "Moderate", "Heavy")


def traffic_color(congestion: Column) -> Column:
    return _traffic_band(congestion, GREEN, ORANGE, RED)


def _traffic_band(congestion: Column, light: str, moderate: str, heavy: str) -> Column:
    case_expr = F.when(congestion >= HEAVY_TRAFFIC, heavy).when(
        congestion >= MODERATE_TRAFFIC, moderate
    )
    return case_expr.otherwise(light)
