"""Kafka and file-based transports for feed messages (``message_id, topic, received_at, value``).

A streaming checkpoint acts as a consumer group and stores its offsets. A new checkpoint starts from the
earliest message.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.feeds import FEEDS
from hazeline.sources import files
from hazeline.sources.tables import MESSAGE_SCHEMA

# A Kafka message ID packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48


class Topics(Protocol):
    def publish(self, messages_df: DataFrame) -> None:
        """Publish each message to its topic with at-least-once delivery."""

    def subscribe(self) -> DataFrame:
        """Stream messages from all four feed topics."""


@dataclass(frozen=True)
class FileTopics:
    """Messages stored as Parquet and partitioned by topic, for deployments without a broker."""

    spark: SparkSession
    root: str

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.write.mode("append").partitionBy("topic").parquet(self.root)

    def subscribe(self) -> DataFrame:
        topics = ",".join(feed.topic for feed in FEEDS)
        reader = files.stream_reader(self.spark, MESSAGE_SCHEMA, in_batches=True)
        messages_df = reader.parquet(f"{self.root}/topic={{{topics}}}")
        # Parse the topic from the path: Spark discovers no partition column if it starts before the first message.
        return messages_df.withColumn(
            "topic", F.regexp_extract("_metadata.file_path", "/topic=([^/]+)/[^/]+$", 1)
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return files.read_or_empty(self.spark, self.root, MESSAGE_SCHEMA, "parquet")


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    bootstrap_servers: str
    max_messages_per_batch: int = 50_000_000

    def publish(self, messages_df: DataFrame) -> None:
        # Omit the key so the producer spreads a high-volume site's messages across all partitions.
        writer = messages_df.select("topic", "value").write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.bootstrap_servers).save()

    def subscribe(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(feed.topic for feed in FEEDS),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
        }


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, using the broker timestamp so replays partition identically."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return kafka_df.select(
        message_id.alias("message_id"),
        "topic",
        F.col("timestamp").alias("received_at"),
        "value",
    )
