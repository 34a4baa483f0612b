"""Score AQI messages as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.feeds import AQI
from hazeline.operators.cleaning import get_valid_readings
from hazeline.operators.messages import extract_feed_records
from hazeline.plans.scoring import Scorer
from hazeline.sources.batch_log import BatchLog
from hazeline.streaming.runner import Runner

_SCHEMA = "message_id bigint, station string, timestamp timestamp, aqi int, ml_predicted_aqi double, ml_category string"


def score_messages(
    messages: DataFrame, scorer: Scorer, path: str, runner: Runner
) -> StreamingQuery:
    """Append one prediction per message with a valid AQI reading to a Parquet table. The query is stateless.

    Each micro-batch is scored as a static DataFrame, so that when the site list is too large to broadcast, the join
    salts only the hot station keys in that batch.
    """
    log = BatchLog(messages.sparkSession, path, _SCHEMA)
    readings = get_valid_readings(extract_feed_records(messages, AQI), AQI)
    return runner.for_each_batch(
        readings,
        lambda batch: log.append(batch.name, scorer.readings(batch.rows, "message_id")),
    )


def read_scored_messages(spark: SparkSession, path: str) -> DataFrame:
    return BatchLog(spark, path, _SCHEMA).read()
