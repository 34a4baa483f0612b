"""Track hourly changes in each station's AQI health category.

Lateness is unbounded, so totals must be retained for every station-hour. They are stored in a table partitioned
by day rather than in streaming state, and each row also stores the preceding hour's category. A second, small
table tracks each station's latest hour. A micro-batch therefore reads only the partitions that it has readings
for and, for late readings, the partition containing the station's next hour.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.feeds import AQI
from hazeline.functions.bands import HEALTH_SCALE
from hazeline.functions.clock import epoch_hour_to_date, hour_bucket
from hazeline.operators.cleaning import get_valid_readings
from hazeline.operators.frames import union_all
from hazeline.operators.totals import Tally, mean, station_hour_window
from hazeline.session import materialize
from hazeline.sources.upsert_table import UpsertTable
from hazeline.streaming.runner import MicroBatch, Runner

_TOTAL_COLUMNS = ("total_records", "sum_aqi", "n_aqi")
_HOUR_SCHEMA = (
    "station string, epoch_hour bigint, total_records bigint, sum_aqi bigint, n_aqi bigint,"
    " aqi_category string, previous_category string, day date"
)
_LAST_HOUR_SCHEMA = "station string, last_day date, last_category string"


class CategoryChanges:
    """Hourly station aggregates and their category changes, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._hours = UpsertTable(
            spark,
            f"{root}/hours",
            _HOUR_SCHEMA,
            keys=("station", "epoch_hour"),
            day="day",
        )
        self._last_hours = UpsertTable(
            spark, f"{root}/last_hours", _LAST_HOUR_SCHEMA, keys=("station",)
        )

    def read(self) -> DataFrame:
        """Return the hours whose category differs from that of the station's previous hour with readings."""
        changes_df = self._hours.read().filter(
            F.col("aqi_category") != F.col("previous_category")
        )
        return changes_df.select(
            "station",
            hour_bucket("epoch_hour").alias("hour_bucket"),
            mean("aqi").alias("avg_aqi"),
            "previous_category",
            "aqi_category",
        )

    def follow(self, aqi_df: DataFrame, runner: Runner) -> StreamingQuery:
        """Start a query that updates the table. A late reading can add, update or retract a category change."""
        readings_df = get_valid_readings(aqi_df, AQI).select(
            "station", "timestamp", "aqi"
        )
        return runner.for_each_batch(readings_df, self._apply)

    def _apply(self, batch: MicroBatch) -> None:
        hourly_df = Tally(means=("aqi",)).hourly(batch.rows, "station")
        updates_df = materialize(
            hourly_df.withColumn("day", epoch_hour_to_date("epoch_hour"))
        )
        updates_df = materialize(
            updates_df.join(self._last_hours.read_near(updates_df), "station", "left")
        )
        if not self._hours.includes(batch.load):
            self._hours.upsert(
                batch.load,
                materialize(
                    _recompute_affected_hours(
                        self._surrounding_hours(updates_df), updates_df
                    )
                ),
            )

        # Read back the committed hours, so a retry after a failure between the two upserts gives the same result.
        recent_df = updates_df.filter(
            F.isnull("last_day") | (F.col("day") >= F.col("last_day"))
        )
        last_days_df = recent_df.groupBy("station").agg(F.max("day").alias("day"))
        last_hours = self._hours_on(last_days_df).groupBy("station")
        last_hours = last_hours.agg(
            F.max("day").alias("last_day"),
            F.max_by("aqi_category", "epoch_hour").alias("last_category"),
        )
        self._last_hours.upsert(batch.load, materialize(last_hours))

    def _surrounding_hours(self, updates_df: DataFrame) -> DataFrame:
        """Read existing rows covering each updated hour, if already stored, and the station's next stored hour."""
        days_df = updates_df.select("station", "day", "last_day").distinct()
        next_days_df = days_df.filter(F.col("day") < F.col("last_day")).withColumn(
            "day", F.date_add("day", 1)
        )
        adjacent_df = materialize(self._hours_on(days_df.union(next_days_df)))
        # Scan later partitions for a station's next hour only if it has no readings on the following day.
        missing_days_df = next_days_df.join(
            adjacent_df, ["station", "day"], "left_anti"
        )
        later_days_df = missing_days_df.select(
            "station", F.explode(F.sequence("day", "last_day")).alias("day")
        )
        return adjacent_df.unionByName(
            self._hours_on(
                later_days_df.join(adjacent_df, ["station", "day"], "left_anti")
            )
        )

    def _hours_on(self, station_days_df: DataFrame) -> DataFrame:
        return self._hours.read_near(station_days_df).join(
            station_days_df, ["station", "day"], "left_semi"
        )


def _recompute_affected_hours(
    existing_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return each updated hour and its successor, with merged totals and a recomputed ``previous_category``."""
    merged_df = (
        union_all(
            [
                existing_df.withColumn("stored", F.struct("previous_category")),
                updates_df.withColumn("new", F.lit(True)),
            ]
        )
        .groupBy("station", "epoch_hour", "day")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            *(F.max(name).alias(name) for name in ("stored", "new", "last_category")),
        )
        .withColumn("aqi_category", HEALTH_SCALE.label(mean("aqi")))
    )
    # If the preceding hour was not updated, take its category from the next stored row's previous_category,
    # or from the station's last_category if there is no such row.
    descending_window = Window.partitionBy("station").orderBy(F.desc("epoch_hour"))
    next_stored = F.last("stored", ignorenulls=True).over(descending_window)
    stored_previous = F.when(F.isnull(next_stored), F.col("last_category")).otherwise(
        next_stored["previous_category"]
    )
    updated_previous = F.lag(F.when(F.col("new"), F.col("aqi_category"))).over(
        station_hour_window()
    )
    result_df = merged_df.withColumns(
        {
            "changed": updated_previous,
            "previous_category": F.coalesce(updated_previous, stored_previous),
        }
    )
    return result_df.filter(F.col("new") | F.isnotnull("changed")).select(
        *existing_df.columns
    )
