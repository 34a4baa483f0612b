"""Incrementally maintain individual marts from streams of raw records, without rescanning history.

These queries run the batch aggregations on a stream. Their state is one row per site or hour, stored in RocksDB.
There is no watermark, so late records are always included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline import marts
from hazeline.feeds import AQI, TRAFFIC, UV, WEATHER
from hazeline.operators import summaries
from hazeline.operators.cleaning import clean
from hazeline.operators.forecast import (
    CONGESTION_AGG_SPEC,
    FORECAST_AGG_SPEC,
    build_rule_forecast_from_totals,
)
from hazeline.operators.frames import union_all
from hazeline.sources.files import empty_dataframe
from hazeline.sources.mart_store import MartStore
from hazeline.streaming.runner import MicroBatch, Runner

# Maps each single-feed mart to its source feed and the function that aggregates the cleaned records.
SUMMARY_SOURCES = {
    marts.STATION_SUMMARY: (AQI, summaries.station_summary),
    marts.TIMESERIES: (AQI, summaries.hourly_timeseries),
    marts.TRAFFIC_SUMMARY: (TRAFFIC, summaries.traffic_summary),
    marts.WEATHER_SUMMARY: (WEATHER, summaries.weather_summary),
    marts.UV_SUMMARY: (UV, summaries.uv_summary),
}


def maintain_summary(
    records: DataFrame, mart: marts.Mart, store: MartStore, runner: Runner
) -> StreamingQuery:
    """Overwrite one of the ``SUMMARY_SOURCES`` marts whenever its source feed has new records."""
    feed, summarize = SUMMARY_SOURCES[mart]

    def write_batch(batch: MicroBatch) -> None:
        store.replace(mart, batch.rows)

    if mart.entry is None and not store.has(mart):
        # Initialize a single-row mart so that its row exists even if no file ever arrives to trigger a batch.
        store.replace(
            mart, summarize(clean(empty_dataframe(store.spark, records.schema), feed))
        )
    return runner.for_each_batch(
        summarize(clean(records, feed)),
        write_batch,
        "complete",
        reads_once=not mart.is_ranked,
    )


def maintain_forecast(
    aqi_records: DataFrame, traffic_records: DataFrame, store: MartStore, runner: Runner
) -> StreamingQuery:
    """Overwrite the predictions mart whenever either feed has new records.

    Both feeds share one aggregation and one checkpoint, so their arrival order does not matter. Traffic records
    have no station, so they are aggregated under the null station key.
    """
    readings = union_all(
        [
            clean(aqi_records, AQI),
            clean(traffic_records, TRAFFIC).select("congestion_pct"),
        ]
    )

    def write_batch(batch: MicroBatch) -> None:
        stations_df = batch.rows.filter(F.isnotnull("station"))
        traffic_df = batch.rows.filter(F.isnull("station"))
        store.replace(
            marts.PREDICTIONS, build_rule_forecast_from_totals(stations_df, traffic_df)
        )

    agg_spec = FORECAST_AGG_SPEC | CONGESTION_AGG_SPEC
    return runner.for_each_batch(
        agg_spec.of(readings, "station"), write_batch, mode="complete"
    )
