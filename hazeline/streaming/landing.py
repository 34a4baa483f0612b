"""Streaming ingestion of messages, provider responses and redelivered records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.feeds import FEEDS, TEXT_COLUMNS, Feed
from hazeline.operators.messages import UNDECODABLE, decode_messages, filter_feed_topics
from hazeline.operators.network_totals import (
    GROUP_KEYS,
    build_marts,
    compute_network_totals,
)
from hazeline.operators.payloads import normalize_all
from hazeline.session import materialize
from hazeline.sources.mart_store import MartStore
from hazeline.sources.raw_history import RawHistory
from hazeline.sources.upsert_table import UpsertTable
from hazeline.streaming.runner import MicroBatch, Runner


def land_messages(
    messages_df: DataFrame, history: RawHistory, runner: Runner
) -> StreamingQuery:
    """Decode messages and append them to each feed's history, partitioned by the hour they were received.

    Non-feed topics are ignored. Undecodable messages are quarantined with their original bytes in the same write.
    """
    is_undecodable = F.col("feed") == UNDECODABLE
    quarantine_cols = {
        name: F.when(is_undecodable, F.col(name))
        for name in ("message_id", "topic", "value")
    }
    records_df = decode_messages(filter_feed_topics(messages_df)).withColumns(
        quarantine_cols
    )
    return runner.for_each_batch(
        records_df.withColumnRenamed("received_at", "landed_at"),
        lambda batch: history.append_mixed(batch.rows, batch.stream_id, batch.number),
    )


def land_payloads_and_refresh(
    payloads_df: DataFrame,
    history: RawHistory,
    marts: MartStore,
    runner: Runner,
    strict: bool = False,
) -> StreamingQuery:
    """Flatten provider responses into the raw history, and overwrite all six marts after each micro-batch.

    The marts are built from running totals stored with the checkpoint. At startup and after each micro-batch,
    new loads from all writers are merged into the totals. Backfills are therefore included, and no file is read twice.
    """
    empty_dfs = {feed: history.read(feed, hours=[]) for feed in FEEDS}
    totals_table = UpsertTable(
        history.spark,
        f"{runner.checkpoint}/totals",
        compute_network_totals(empty_dfs).schema,
        GROUP_KEYS,
    )

    def refresh_marts() -> None:
        new_loads = history.since(totals_table.progress())
        if not totals_table.includes(new_loads.progress):
            updates_df = compute_network_totals(
                {feed: new_loads.records(feed) for feed in FEEDS}
            )
            totals_table.add_totals(new_loads.progress, materialize(updates_df))
        marts.replace_all(build_marts(totals_table.read(), FEEDS))

    def land_and_refresh(batch: MicroBatch) -> None:
        history.append_mixed(batch.rows, batch.stream_id, batch.number)
        refresh_marts()

    if any(map(history.has, FEEDS)):
        refresh_marts()
    records_df = (
        normalize_all(payloads_df, strict)
        .drop("fetch_id")
        .withColumnRenamed("fetched_at", "landed_at")
    )
    return runner.for_each_batch(records_df, land_and_refresh)


def land_deduplicated_records(
    df: DataFrame,
    feed: Feed,
    output_path: str,
    runner: Runner,
    state_ttl: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream of records and append them to a Parquet table.

    Records are duplicates if all their feed columns match; no cleaning is applied. By default, deduplication state
    is kept indefinitely. ``state_ttl``, such as ``"7 days"``, bounds the state but lets later duplicates through.
    The TTL is measured from the micro-batch that first saw a record, so no record is ever dropped as late.
    """
    df = df.withColumn("digest", _record_hash(feed))
    if state_ttl:
        watermarked_df = df.withColumn("seen_at", F.current_timestamp()).withWatermark(
            "seen_at", state_ttl
        )
        deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(["digest"])
    else:
        deduplicated_df = df.dropDuplicates(["digest"])
    return runner.append_to(deduplicated_df.select(*feed.columns), output_path)


def _record_hash(feed: Feed) -> Column:
    """Hash a record with SHA-256 to keep deduplication state small. Adding zero normalizes -0.0 to 0.0."""
    fields = [
        name if name in TEXT_COLUMNS else (F.col(name) + 0.0).alias(name)
        for name in feed.columns
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
