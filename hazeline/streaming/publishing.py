"""Publish provider responses as they are fetched."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.plans.publishing import publish_feeds
from hazeline.sources.topics import Topics
from hazeline.streaming.runner import Runner


def publish_payload_stream(
    payloads: DataFrame, topics: Topics, runner: Runner, strict: bool = False
) -> StreamingQuery:
    """Publish each accepted payload in a stream to its feed's topic.

    Topic writes are not transactional, so the last micro-batch may be published twice after a crash.
    ``landing.land_deduplicated_records`` removes these duplicates.
    """
    return runner.for_each_batch(
        payloads, lambda batch: publish_feeds(batch.rows, topics, strict)
    )
