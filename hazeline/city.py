"""Configuration for the monitored city."""

from dataclasses import dataclass


@dataclass(frozen=True)
class City:
    """Settings specific to a city's monitoring network.

    Attributes:
        name: City name, displayed as the fallback for a missing station name.
        station_prefix: Prefix stripped from station names on the dashboard.
        time_zone: Zone name or UTC offset that defines local days and hours.
        default_station_hist: Fallback archive name for stations that have none in the site list.
        dry_months: First and last month of the dry season.
    """

    name: str
    station_prefix: str
    time_zone: str
    default_station_hist: str
    dry_months: tuple[int, int]


DEFAULT_CITY = City(
    name="Velmora",
    station_prefix="velmora-",
    time_zone="+07:00",
    default_station_hist="Abbet Circle",
    dry_months=(6, 10),
)
