"""Schemas and readers for the network's Parquet tables, stored in one directory as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from hazeline.feeds import FEEDS, Feed
from hazeline.sources import files

PAYLOAD_SCHEMA = "fetch_id bigint, feed string, site string, lat double, lon double, fetched_at timestamp, body string"
MESSAGE_SCHEMA = "message_id bigint, topic string, received_at timestamp, value binary"
SITE_SCHEMA = "site string, kind string, lat double, lon double, station_hist string"
ARCHIVE_SCHEMA = (
    "record_id bigint, obs_date date, station_hist string, pm10 double, so2 double, co double, o3 double,"
    " no2 double, label double"
)
DOCUMENT_SCHEMA = "run_id string, document string"

SCHEMAS: dict[str, str | StructType] = {
    "payloads": PAYLOAD_SCHEMA,
    "feed_messages": MESSAGE_SCHEMA,
    "sites": SITE_SCHEMA,
    "pollutant_history": ARCHIVE_SCHEMA,
    "model_documents": DOCUMENT_SCHEMA,
    "imported_model": "file_name string, regressor binary",
    "imported_stations": "station_hist string",
    "prediction_log": (
        "run_id string, station string, current_aqi double, ml_predicted_aqi double, lat double, lon double,"
        " timestamp string"
    ),
    **{
        f"{feed.name}_readings": feed.schema.add("landed_at", TimestampType())
        for feed in FEEDS
    },
}


@dataclass(frozen=True)
class Tables:
    """Reads tables with their declared schemas. A table may be a single file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def read_or_empty(self, table: str) -> DataFrame:
        return files.read_or_empty(
            self.spark, self._path(table), SCHEMAS[table], "parquet"
        )

    def stream(self, table: str, in_batches: bool = False) -> DataFrame:
        return read_parquet_stream(
            self.spark, self._path(table), SCHEMAS[table], in_batches
        )

    def records(self, feed: Feed) -> DataFrame:
        """Read a feed's raw records, including ``landed_at``."""
        return self.read(f"{feed.name}_readings")

    def record_stream(self, feed: Feed, in_batches: bool = False) -> DataFrame:
        return self.stream(f"{feed.name}_readings", in_batches)

    def present_records(self) -> dict[Feed, DataFrame]:
        """Read the raw records of each feed whose table exists."""
        return {
            feed: self.records(feed)
            for feed in FEEDS
            if files.exists(self.spark, self._path(f"{feed.name}_readings"))
        }

    def all_records(self) -> dict[Feed, DataFrame]:
        """Read the raw records of all four feeds, treating missing tables as empty."""
        return {feed: self.read_or_empty(f"{feed.name}_readings") for feed in FEEDS}

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str | StructType, in_batches: bool = False
) -> DataFrame:
    """Stream a Parquet file or directory from the beginning, using ``files.stream_reader``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source accepts only directories and globs; the braces turn a single file name into a glob.
    return files.stream_reader(spark, schema, in_batches).parquet(
        f"{parent}{separator}{{{name}}}"
    )
