"""Helpers for the sites table: ``site, kind, lat, lon, station_hist``, with one row per polled site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION, CORRIDOR = "station", "corridor"


def select_sites_by_kind(sites: DataFrame, kind: str, site_column: str) -> DataFrame:
    """Return the sites of the given kind, with ``site`` renamed to ``site_column``."""
    return (
        sites.filter(F.col("kind") == kind)
        .withColumnRenamed("site", site_column)
        .drop("kind")
    )


def drop_missing_coordinates(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``lat`` or ``lon``. Zero is a valid coordinate."""
    return df.filter(F.isnotnull("lat") & F.isnotnull("lon"))
