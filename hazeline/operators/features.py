"""Build the AQI model's ten features consistently for training and scoring."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.city import DEFAULT_CITY, City
from hazeline.functions.clock import as_naive_utc, utc_date
from hazeline.operators.lookup import LookupTable
from hazeline.operators.ordering import with_position
from hazeline.operators.sites import STATION, select_sites_by_kind

# Model inputs in feature vector order. ``stasiun_enc`` is the label-encoded station.
POLLUTANTS = ("pm10", "so2", "co", "o3", "no2")
FEATURES = (*POLLUTANTS, "month", "dayofweek", "year", "is_dry_season", "stasiun_enc")

# The station summary has none of the pollutant features, so these SQL expressions over it serve as proxies.
SUMMARY_POLLUTANT_PROXIES = {
    "pm10": "avg_pm25",
    "so2": "0",
    "co": "0",
    "o3": "avg_aqi * 0.01",
    "no2": "0",
}

UNKNOWN_STATION_CODE = 0


def filter_usable_archive(archive: DataFrame) -> DataFrame:
    """Return daily archive rows that have the date, station and label needed for training. Duplicates are kept."""
    return archive.filter(
        F.isnotnull("obs_date") & F.isnotnull("station_hist") & F.isnotnull("label")
    )


def fit_station_encoder(archive: DataFrame) -> DataFrame:
    """Fit the station label encoder on the usable archive rows."""
    return station_encoder(filter_usable_archive(archive))


def station_encoder(station_names: DataFrame) -> DataFrame:
    """Return ``station_hist, stasiun_enc``: distinct station names indexed from 0 in code point order.

    The encoder is a DataFrame rather than a list so that it scales with the archive.
    """
    indexed_df = with_position(
        station_names.select("station_hist").distinct(), "station_hist"
    )
    return indexed_df.select(
        "station_hist", (F.col("position") - 1).cast("int").alias("stasiun_enc")
    )


class StationDirectory:
    """Resolves live station names to fixed coordinates, archive names and encoded values."""

    def __init__(
        self, sites: DataFrame, encoder: DataFrame, city: City = DEFAULT_CITY
    ) -> None:
        self.city = city
        listed_stations = (
            select_sites_by_kind(sites, STATION, "station")
            .fillna({"station_hist": city.default_station_hist})
            .join(encoder, "station_hist", "left")
            .fillna({"stasiun_enc": UNKNOWN_STATION_CODE})
            .select(
                "station",
                F.lit(True).alias("listed"),
                "lat",
                "lon",
                "station_hist",
                "stasiun_enc",
            )
        )
        self._listed = LookupTable(listed_stations, "station")
        default_station = encoder.filter(
            F.col("station_hist") == city.default_station_hist
        ).first()
        self._unlisted = {
            "listed": False,
            "station_hist": city.default_station_hist,
            "stasiun_enc": (
                default_station.stasiun_enc if default_station else UNKNOWN_STATION_CODE
            ),
        }

    def resolve(self, df: DataFrame, may_be_skewed: bool = False) -> DataFrame:
        """Add ``listed, lat, lon, station_hist, stasiun_enc``. Unlisted stations get null coordinates.

        Pass ``may_be_skewed=True`` unless ``df`` has one row per station.
        """
        return self._listed.attach_to(
            df.drop("lat", "lon"), may_be_skewed=may_be_skewed
        ).fillna(self._unlisted)


def calendar_features(date: Column, city: City = DEFAULT_CITY) -> dict[str, Column]:
    """Return the calendar feature expressions. ``dayofweek`` ranges from 0 (Monday) to 6 (Sunday)."""
    return {
        "month": F.month(date),
        "dayofweek": F.weekday(date),
        "year": F.year(date),
        "is_dry_season": F.month(date).between(*city.dry_months).cast("int"),
    }


def build_training_features(
    archive: DataFrame, encoder: DataFrame, city: City = DEFAULT_CITY
) -> DataFrame:
    """Return the usable archive rows with all ten features."""
    encoded_df = LookupTable(encoder, "station_hist").attach_to(
        filter_usable_archive(archive)
    )
    return _impute_and_add_calendar_features(
        encoded_df, F.col("obs_date"), city
    ).fillna({"stasiun_enc": UNKNOWN_STATION_CODE})


def serving_features(
    summary: DataFrame,
    directory: StationDirectory,
    run_time: datetime,
    proxy_exprs: Mapping[str, str] = SUMMARY_POLLUTANT_PROXIES,
) -> DataFrame:
    """Add all ten features to the station summary, deriving calendar features from ``run_time``."""
    date = F.lit(as_naive_utc(run_time).date().isoformat()).cast("date")
    stations = directory.resolve(summary).withColumns(
        proxy_pollutant_features(proxy_exprs)
    )
    return _impute_and_add_calendar_features(stations, date, directory.city)


def proxy_pollutant_features(
    proxy_exprs: Mapping[str, str] = SUMMARY_POLLUTANT_PROXIES,
) -> dict[str, Column]:
    """Return proxy pollutant expressions over the station summary, replacing nulls with 0."""
    return {
        name: F.zeroifnull(F.expr(proxy_exprs[name]).cast("double"))
        for name in POLLUTANTS
    }


def build_reading_features(
    readings: DataFrame, directory: StationDirectory
) -> DataFrame:
    """Build all ten features for valid AQI readings, using each reading's own pollutants and timestamp."""
    return _impute_and_add_calendar_features(
        directory.resolve(readings, may_be_skewed=True),
        utc_date("timestamp"),
        directory.city,
    )


def _impute_and_add_calendar_features(
    df: DataFrame, date: Column, city: City
) -> DataFrame:
    return df.fillna(0.0, subset=list(POLLUTANTS)).withColumns(
        calendar_features(date, city)
    )
