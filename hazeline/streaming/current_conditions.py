"""A continuously updated table of each station's latest air-quality and weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.feeds import AQI, WEATHER
from hazeline.functions.bands import HEALTH_SCALE
from hazeline.operators.cleaning import get_valid_readings
from hazeline.operators.frames import union_all
from hazeline.sources.upsert_table import UpsertTable
from hazeline.streaming.runner import Runner

_SCHEMA = (
    "station string, aqi_time timestamp, aqi int, aqi_category string, weather_time timestamp, temp double,"
    " weather_desc string"
)


class CurrentConditions:
    """One row per station, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = UpsertTable(spark, root, _SCHEMA, keys=("station",))

    def read(self) -> DataFrame:
        return self._table.read()

    def follow(
        self, aqi_df: DataFrame, weather_df: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Start a query that upserts the latest readings for each station in either stream.

        Readings are ordered by event time, with ties broken by the greater values. An older reading that
        arrives late therefore never overwrites a newer one.
        """
        valid_aqi_df = get_valid_readings(aqi_df, AQI).select(
            "station",
            F.struct(F.col("timestamp").alias("aqi_time"), "aqi").alias("air"),
        )
        valid_weather_df = get_valid_readings(
            weather_df.filter(F.isnotnull("station")), WEATHER
        ).select(
            "station",
            F.struct(
                F.col("timestamp").alias("weather_time"), "temp", "weather_desc"
            ).alias("sky"),
        )
        latest_df = (
            union_all([valid_aqi_df, valid_weather_df])
            .groupBy("station")
            .agg(F.max("air").alias("air"), F.max("sky").alias("sky"))
            .select(
                "station",
                "air.*",
                HEALTH_SCALE.label(F.col("air.aqi")).alias("aqi_category"),
                "sky.*",
            )
        )
        return runner.for_each_batch(
            latest_df,
            lambda batch: self._table.upsert(batch.load, batch.rows),
            "update",
        )
