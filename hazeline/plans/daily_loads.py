"""Update summaries incrementally from newly landed readings instead of rescanning the full history.

There are two ways to update a summary: ``catch_up`` consumes new loads from a raw history, and ``merge`` takes
DataFrames containing complete landing days.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.feeds import AQI
from hazeline.functions.clock import epoch_hour_to_date, utc_date
from hazeline.operators.cleaning import clean
from hazeline.operators.summaries import (
    HOURLY_AGG_SPEC,
    STATION_AGG_SPEC,
    build_hourly_timeseries,
    build_station_summary,
)
from hazeline.operators.totals import merge_totals
from hazeline.session import materialize, work_folder
from hazeline.sources.raw_history import RawHistory
from hazeline.sources.upsert_table import UpsertTable

_AQI_TOTALS_SCHEMA = "total_records bigint, sum_aqi bigint, n_aqi bigint, min_aqi int, max_aqi int, sum_pm25 double, n_pm25 bigint"


class IncrementalSummary(ABC):
    """Base class for AQI aggregates maintained in an upsert table."""

    table: UpsertTable

    def catch_up(self, history: RawHistory) -> bool:
        """Merge all loads added since the last call, regardless of date, and return whether there were any."""
        loads = history.since(self.table.progress())
        if self.table.includes(loads.progress):
            return False
        return self.table.add_totals(
            loads.progress, materialize(self._totals_by_day(loads.records(AQI)))
        )

    def merge(self, aqi_records: DataFrame) -> list[str]:
        """Merge each landing day as one load, oldest first, and return the newly merged dates.

        Previously merged days are skipped. Raises ``ValueError`` if such a day's reading count has changed, since
        skipping it would lose data. The records are scanned once, regardless of the number of days.
        """
        spark = self.table.spark
        staging_path = work_folder(self.table.spark, "load-totals")
        totals_df = self._totals_by_day(aqi_records)
        totals_df.write.partitionBy("load").parquet(staging_path)
        staged_df = spark.read.schema(totals_df.schema).parquet(staging_path)
        daily_counts = dict(
            staged_df.groupBy(F.col("load").cast("string"))
            .agg(F.sum("total_records"))
            .collect()
        )

        merged_counts = self.table.progress() or {}
        if changed_days := sorted(
            day
            for day, count in daily_counts.items()
            if merged_counts.get(day, count) != count
        ):
            raise ValueError(
                f"Other readings were merged for {', '.join(changed_days)}. Follow growing days with catch_up."
            )
        new_days = sorted(daily_counts.keys() - merged_counts.keys())
        for day in new_days:
            self.table.add_totals(
                {day: daily_counts[day]}, staged_df.filter(F.col("load") == day)
            )
        return new_days

    def _totals_by_day(self, aqi_records: DataFrame) -> DataFrame:
        return self._totals(
            clean(aqi_records.withColumn("load", utc_date("landed_at")), AQI)
        )

    @abstractmethod
    def _totals(self, readings: DataFrame) -> DataFrame:
        """Compute the table's partial aggregates for each ``load`` date in the readings."""


class IncrementalStationSummary(IncrementalSummary):
    """The station summary, stored as partial aggregates under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = (
            f"station string, {_AQI_TOTALS_SCHEMA}, sum_temp double, n_temp bigint, sum_humidity double,"
            " n_humidity bigint, max_load date"
        )
        self.table = UpsertTable(spark, root, schema, keys=("station",))

    def read(self) -> DataFrame:
        """Return the summary with ``last_load``, the latest landing date of each station's valid readings."""
        return build_station_summary(
            self.table.read().withColumnRenamed("max_load", "last_load"), "last_load"
        )

    def _totals(self, readings: DataFrame) -> DataFrame:
        return STATION_AGG_SPEC.of(readings, "load", "station").withColumn(
            "max_load", F.col("load")
        )


class IncrementalTimeseries(IncrementalSummary):
    """The hourly series, stored as partial aggregates under ``root``. Late readings update their event-time hour."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = f"epoch_hour bigint, load date, {_AQI_TOTALS_SCHEMA}, day date"
        self.table = UpsertTable(
            spark, root, schema, keys=("epoch_hour", "load"), day="day"
        )

    def read(self) -> DataFrame:
        """Return the series with ``loads``, the number of distinct landing dates of each hour's valid readings."""
        hourly_df = merge_totals(
            self.table.read().withColumn("n_loads", F.lit(1)), "epoch_hour"
        )
        return build_hourly_timeseries(
            hourly_df.withColumnRenamed("n_loads", "loads"), "loads"
        )

    def _totals(self, readings: DataFrame) -> DataFrame:
        return HOURLY_AGG_SPEC.hourly(readings, "load").withColumn(
            "day", epoch_hour_to_date("epoch_hour")
        )
