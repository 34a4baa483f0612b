"""The hourly AQI time series as an append-only table. Only totals for open hourly windows are kept as state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.feeds import AQI
from hazeline.functions.clock import SECONDS_PER_HOUR, epoch_hour
from hazeline.marts import TIMESERIES
from hazeline.operators.cleaning import clean
from hazeline.operators.summaries import HOURLY_AGG_SPEC, build_hourly_timeseries
from hazeline.operators.totals import merge_totals
from hazeline.session import cached, materialize
from hazeline.sources.batch_log import BatchLog
from hazeline.sources.versioned import VersionedFolder
from hazeline.streaming.runner import MicroBatch, Runner

LANDED_LATE = "landed_late"
DELIVERED_LATE = "delivered_late"

_QUARANTINE_SCHEMA = "station string, timestamp timestamp, aqi int, pm25 float, landed_at timestamp, reason string"


class FinalizedHours:
    """Finalized hourly aggregates under ``<root>/hours``, with late readings quarantined under ``<root>/set_aside``.

    The watermark uses only ``landed_at``, so station clock skew cannot close a window. An hour closes once a reading
    has landed ``allowed_lateness`` after its end, and includes exactly those of its readings that landed before then.
    Process the backlog in one micro-batch, as the readers do by default, so results don't depend on file order or size.
    A reading that landed on time but is delivered after its hour has closed is also quarantined, with its own reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_lateness: timedelta = timedelta(hours=2),
    ) -> None:
        self._hours = BatchLog(spark, f"{root}/hours", TIMESERIES.columns)
        self._set_aside = BatchLog(spark, f"{root}/set_aside", _QUARANTINE_SCHEMA)
        self._open_hours = VersionedFolder(spark, f"{root}/open")
        self._lateness = allowed_lateness

    def read(self) -> DataFrame:
        return self._hours.read()

    def set_aside(self) -> DataFrame:
        """Return the valid readings that were quarantined as late, with their ``reason``."""
        return self._set_aside.read()

    def follow(self, aqi_df: DataFrame, runner: Runner) -> StreamingQuery:
        readings_df = clean(aqi_df, AQI).select(
            "station", "timestamp", "aqi", "pm25", "landed_at"
        )
        return runner.for_each_batch(readings_df, self._apply)

    def _apply(self, batch: MicroBatch) -> None:
        state = self._open_hours.current()
        if state.get("batch") == batch.name:
            return
        event_hour = epoch_hour("timestamp")
        previous_watermark = F.lit(state.get("first_open_hour")).cast("long")
        landing_watermark = F.floor(
            (F.unix_seconds("landed_at") - self._lateness.total_seconds())
            / SECONDS_PER_HOUR
        )
        reason = F.when(event_hour < landing_watermark, LANDED_LATE).when(
            event_hour < previous_watermark, DELIVERED_LATE
        )

        with cached(batch.rows.withColumn("reason", reason)) as readings_df:
            (first_open_hour,) = readings_df.agg(
                F.greatest(F.max(landing_watermark), previous_watermark)
            ).first()
            updates_df = HOURLY_AGG_SPEC.hourly(readings_df.filter(F.isnull("reason")))
            totals_df = materialize(
                merge_totals(
                    updates_df.union(
                        self._open_hours.read(updates_df.schema, "parquet")
                    ),
                    "epoch_hour",
                )
            )
            self._set_aside.append_if_any(
                batch.name, readings_df.filter(F.isnotnull("reason"))
            )
        is_closed = F.coalesce(
            F.col("epoch_hour") < F.lit(first_open_hour), F.lit(False)
        )
        self._hours.append_if_any(
            batch.name, build_hourly_timeseries(totals_df.filter(is_closed))
        )
        with self._open_hours.next_version() as version:
            version.write(totals_df.filter(~is_closed), "parquet")
            version.details.update(batch=batch.name, first_open_hour=first_open_hour)
