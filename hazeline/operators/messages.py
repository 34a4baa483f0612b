"""Serialize records to topic messages (``message_id, topic, received_at, value``) and deserialize them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.feeds import FEEDS, TEXT_COLUMNS, Feed, dispatch_by_feed
from hazeline.functions.clock import parse_iso_time
from hazeline.functions.numbers import parse_number
from hazeline.operators.json_parsing import with_json_string_fields

# Routes for messages that match no feed: an unknown topic, or a value that is not a JSON object.
IGNORED, UNDECODABLE = "ignored", "undecodable"


def encode_messages(records: DataFrame) -> DataFrame:
    """Serialize each row from ``normalize_all`` as a UTF-8 JSON message, including null fields."""
    payload = dispatch_by_feed(
        lambda feed: F.to_json(F.struct(*feed.columns), {"ignoreNullFields": "false"})
    )
    return records.select(
        F.col("fetch_id").alias("message_id"),
        dispatch_by_feed(lambda feed: F.lit(feed.topic)).alias("topic"),
        F.col("fetched_at").alias("received_at"),
        payload.cast("binary").alias("value"),
    )


def filter_feed_topics(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("topic").isin([feed.topic for feed in FEEDS]))


def decode_messages(
    messages: DataFrame, feeds: Sequence[Feed] = FEEDS, only: Sequence[str] = ()
) -> DataFrame:
    """Route and decode a multi-topic log in one pass, keeping every message.

    Adds ``feed`` (a feed name, ``IGNORED`` or ``UNDECODABLE``) and the columns of all ``feeds``. Each row
    populates only its own feed's columns. Missing or mistyped fields become null without affecting other
    fields, and extra fields are dropped. Pass ``only`` to parse a subset of the columns.
    """
    columns = only or dict.fromkeys(name for feed in feeds for name in feed.columns)
    topic_feed = F.coalesce(
        *(F.when(F.col("topic") == feed.topic, feed.name) for feed in feeds)
    )
    json_text = F.when(
        F.isnotnull(topic_feed), F.try_validate_utf8(F.col("value").cast("string"))
    )
    route = (
        F.when(F.isnull(topic_feed), IGNORED)
        .when(F.isnull("record"), UNDECODABLE)
        .otherwise(topic_feed)
    )

    def decode_field(name: str) -> Column:
        raw_value = F.col(f"record.{name}")
        is_in_schema = F.col("feed").isin(
            [feed.name for feed in feeds if name in feed.columns]
        )
        return F.when(
            is_in_schema, raw_value if name in TEXT_COLUMNS else parse_number(raw_value)
        ).alias(name)

    routed_df = with_json_string_fields(
        messages, "record", json_text, columns
    ).withColumn("feed", route)
    return routed_df.select(*messages.columns, "feed", *map(decode_field, columns))


def extract_feed_records(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return one feed's decoded records: ``message_id``, ``received_at``, then all the feed's columns."""
    decoded_df = decode_messages(messages.filter(F.col("topic") == feed.topic), [feed])
    return decoded_df.filter(F.col("feed") == feed.name).select(
        "message_id", "received_at", *feed.columns
    )


def with_common_fields(decoded_df: DataFrame) -> DataFrame:
    """Add the columns shared by all feeds: ``site``, ``record_time`` and the primary ``reading``."""
    return decoded_df.withColumns(
        {
            "site": dispatch_by_feed(
                lambda feed: F.col(feed.site) if feed.site else F.lit(None)
            ),
            "record_time": parse_iso_time("timestamp"),
            "reading": dispatch_by_feed(main_reading),
        }
    )


def main_reading(feed: Feed) -> Column:
    """Return a raw record's primary measure as a double, or null if it is not numeric."""
    measure = F.col(feed.measure)
    return parse_number(measure) if feed.measure in TEXT_COLUMNS else measure
