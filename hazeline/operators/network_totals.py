"""A single aggregate table from which all six marts and the per-feed row counts are derived.

It is computed in one pass over each feed and has about one row per site plus one per hour. The aggregates are
mergeable, so an incremental load can be combined with the stored table.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline import marts
from hazeline.feeds import AQI, TRAFFIC, UV, WEATHER, Feed
from hazeline.functions.clock import epoch_hour
from hazeline.operators import summaries
from hazeline.operators.cleaning import is_usable, cast_for_marts
from hazeline.operators.forecast import (
    FORECAST_AGG_SPEC,
    build_rule_forecast_from_totals,
)
from hazeline.operators.frames import union_all
from hazeline.operators.totals import merge_totals

# ``usable`` flags records that pass cleaning; ``hourly`` distinguishes per-hour rows from per-site rows.
GROUP_KEYS = ("feed", "usable", "hourly", "station", "point", "epoch_hour")

_AQI_AGG_SPEC = (
    summaries.STATION_AGG_SPEC | summaries.HOURLY_AGG_SPEC | FORECAST_AGG_SPEC
)
_SITE_AGG_SPECS = {
    WEATHER: summaries.WEATHER_AGG_SPEC,
    TRAFFIC: summaries.TRAFFIC_AGG_SPEC,
    UV: summaries.UV_AGG_SPEC,
}


def compute_network_totals(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Aggregate the raw records of the given feeds into one totals table."""
    return union_all(
        _compute_feed_totals(df, feed) for feed, df in records_by_feed.items()
    )


def get_raw_counts(totals: DataFrame) -> dict[str, int]:
    """Return the record count before cleaning for each non-empty feed, keyed by feed name."""
    return dict(
        totals.filter(~F.col("hourly"))
        .groupBy("feed")
        .agg(F.sum("total_records"))
        .collect()
    )


def build_marts(
    totals: DataFrame, feeds: Collection[Feed]
) -> dict[marts.Mart, DataFrame]:
    """Build every mart that can be derived from ``feeds``. Traffic is optional for the forecast."""

    def filter_totals(feed: Feed, hourly: bool = False) -> DataFrame:
        return totals.filter(
            (F.col("feed") == feed.name) & F.col("usable") & (F.col("hourly") == hourly)
        )

    mart_dfs = {}
    if AQI in feeds:
        mart_dfs[marts.STATION_SUMMARY] = summaries.build_station_summary(
            filter_totals(AQI)
        )
        mart_dfs[marts.TIMESERIES] = summaries.build_hourly_timeseries(
            filter_totals(AQI, hourly=True)
        )
        mart_dfs[marts.PREDICTIONS] = build_rule_forecast_from_totals(
            filter_totals(AQI), filter_totals(TRAFFIC) if TRAFFIC in feeds else None
        )
    if WEATHER in feeds:
        mart_dfs[marts.WEATHER_SUMMARY] = summaries.build_weather_summary(
            filter_totals(WEATHER)
        )
    if TRAFFIC in feeds:
        mart_dfs[marts.TRAFFIC_SUMMARY] = summaries.build_traffic_summary(
            filter_totals(TRAFFIC)
        )
    if UV in feeds:
        mart_dfs[marts.UV_SUMMARY] = summaries.build_uv_summary(
            merge_totals(filter_totals(UV))
        )
    return mart_dfs


def _compute_feed_totals(records: DataFrame, feed: Feed) -> DataFrame:
    typed_df = cast_for_marts(records, feed).withColumn("usable", is_usable(feed))
    if feed == AQI:
        totals = _aggregate_by_station_and_by_hour(typed_df)
    else:
        site_keys = [feed.site] if feed.site else []
        totals = (
            _SITE_AGG_SPECS[feed]
            .of(typed_df, "usable", *site_keys)
            .withColumn("hourly", F.lit(False))
        )
    return totals.withColumn("feed", F.lit(feed.name))


def _aggregate_by_station_and_by_hour(df: DataFrame) -> DataFrame:
    station_keys = ["usable", "station", *_AQI_AGG_SPEC.latest]
    grouped_df = (
        df.withColumn("epoch_hour", epoch_hour("timestamp"))
        .groupingSets(
            [station_keys, ["usable", "epoch_hour"]], *station_keys, "epoch_hour"
        )
        .agg(*_AQI_AGG_SPEC.aggregates(), (F.grouping("station") == 1).alias("hourly"))
    )
    return _AQI_AGG_SPEC.settle(grouped_df, "usable", "hourly", "station", "epoch_hour")
