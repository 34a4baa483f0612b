"""Compact the raw history's small files into a copy with fewer, larger files to keep full scans cheap."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.feeds import FEEDS, Feed
from hazeline.operators.frames import union_all
from hazeline.operators.lookup import LookupTable
from hazeline.session import materialize, run_concurrently
from hazeline.sources import files
from hazeline.sources.raw_history import PARTITION_COLUMNS, RawHistory, partition_hour

# Sizes refer to uncompressed JSON Lines: gzip is not splittable, so a single task reads the whole file.
TARGET_FILE_BYTES = 1024**3
MAX_UNCOMPRESSED_BYTES = 1024**2
# Average input per task, small enough to avoid spilling when the task sorts its rows by output partition.
TASK_BYTES = 128 * 1024**2

_PARTITION_KEYS = ("feed", *PARTITION_COLUMNS)


@dataclass(frozen=True)
class _CompactionSizes:
    """Size statistics for the partitions to rewrite, collected from a single file listing.

    Attributes:
        file_bytes: Target size of each output file.
        feed_bytes: Stored and uncompressed bytes by feed name, for feeds that have files.
        large_folders: Output file count (``new_files``) for each partition that needs more than one file.
    """

    file_bytes: int
    feed_bytes: Mapping[str, tuple[int, int]]
    large_folders: LookupTable


def compact_history(
    source: RawHistory,
    destination_root: str,
    file_bytes: int = TARGET_FILE_BYTES,
    everything: bool = False,
) -> RawHistory:
    """Incrementally update the compacted copy at ``destination_root`` and return it.

    The source is never modified, so ingestion can continue concurrently. Only hourly partitions with new ledger
    entries since the last run are listed and rewritten. Each is overwritten in full, so an interrupted or repeated
    run neither loses nor duplicates rows. Set ``everything`` to force a full refresh after an external writer has
    added files. The source remains the system of record and must be retained in full. JSON Lines output is gzipped
    unless the input is small and uncompressed.
    """
    if files.paths_overlap(source.spark, source.root, destination_root):
        raise ValueError("The compacted history must be kept apart from its source.")
    spark = source.spark
    checkpoint_path = f"{destination_root}/_compacted.json"
    destination = RawHistory(spark, destination_root, source.file_format)
    # Capture progress before reading rows, so that a load landing in between is reprocessed on the next run.
    loads = source.since(
        None
        if everything
        else files.read_json_or_empty(spark, checkpoint_path).get("progress")
    )
    feeds = [feed for feed in FEEDS if source.has(feed)]
    for feed in feeds:
        files.make_folder(spark, destination.folder(feed))
    if changed_hours := {
        feed: hours for feed in feeds if (hours := loads.hours(feed)) != []
    }:
        sizes = _compute_sizes(source, changed_hours, file_bytes)
        run_concurrently(
            spark,
            lambda feed: _compact_feed(
                source, destination, feed, changed_hours[feed], sizes
            ),
            changed_hours,
        )
    files.write_document(spark, checkpoint_path, {"progress": loads.progress})
    return destination


def build_compaction_report(source: RawHistory, compacted: RawHistory) -> DataFrame:
    """Report the compacted row count, timestamp range and before/after file counts per feed and hourly partition."""

    def read_timestamps(feed: Feed) -> DataFrame:
        df = compacted.read(feed).withColumn("feed", F.lit(feed.name))
        return df.select(*_PARTITION_KEYS, "timestamp", F.lit(1).alias("record"))

    all_hours = dict.fromkeys(FEEDS)
    input_dfs = [
        *run_concurrently(source.spark, read_timestamps, FEEDS),
        source.folder_sizes(all_hours).select(
            *_PARTITION_KEYS, F.col("files").alias("before")
        ),
        compacted.folder_sizes(all_hours).select(
            *_PARTITION_KEYS, F.col("files").alias("after")
        ),
    ]
    agg_exprs = {
        "records": F.count("record"),
        "first_stamp": F.min("timestamp"),
        "last_stamp": F.max("timestamp"),
        "files_before": F.sum("before"),
        "files_after": F.sum("after"),
    }
    return (
        union_all(input_dfs)
        .groupBy(*_PARTITION_KEYS)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select("feed", partition_hour().alias("landed_hour"), *agg_exprs)
    )


def _compute_sizes(
    source: RawHistory, hours_by_feed: Mapping[Feed, list[str] | None], file_bytes: int
) -> _CompactionSizes:
    sizes_df = materialize(source.folder_sizes(hours_by_feed))
    feed_totals = (
        sizes_df.groupBy("feed").agg(F.sum("bytes"), F.sum("unzipped_bytes")).collect()
    )
    file_counts_df = sizes_df.select(
        *_PARTITION_KEYS,
        F.ceil(F.col("unzipped_bytes") / file_bytes).alias("new_files"),
    )
    return _CompactionSizes(
        file_bytes,
        {
            feed: (stored_bytes, uncompressed_bytes)
            for feed, stored_bytes, uncompressed_bytes in feed_totals
        },
        LookupTable(file_counts_df.filter(F.col("new_files") > 1), *_PARTITION_KEYS),
    )


def _compact_feed(
    source: RawHistory,
    destination: RawHistory,
    feed: Feed,
    hours: list[str] | None,
    sizes: _CompactionSizes,
) -> None:
    if feed.name not in sizes.feed_bytes:
        return
    stored_bytes, uncompressed_bytes = sizes.feed_bytes[feed.name]
    has_gzipped_files = stored_bytes < uncompressed_bytes

    # Hash each source file to a single output file, so that a partition's file count never increases.
    df, file_format = _read_for_copy(source, feed, hours)
    df = df.withColumns(
        {"feed": F.lit(feed.name), "origin": F.hash("_metadata.file_name")}
    )
    df = sizes.large_folders.attach_to(df)
    file_bucket = F.pmod("origin", F.coalesce("new_files", F.lit(1)))
    num_tasks = max(
        source.spark.sparkContext.defaultParallelism,
        math.ceil(uncompressed_bytes / min(sizes.file_bytes, TASK_BYTES)),
    )
    output_df = df.repartition(num_tasks, *PARTITION_COLUMNS, file_bucket).drop(
        "feed", "origin", "new_files"
    )
    options = (
        files.GZIP
        if file_format == "text"
        and (has_gzipped_files or uncompressed_bytes > MAX_UNCOMPRESSED_BYTES)
        else {}
    )
    files.replace_partitions(
        output_df, destination.folder(feed), PARTITION_COLUMNS, file_format, **options
    )


def _read_for_copy(
    source: RawHistory, feed: Feed, hours: list[str] | None
) -> tuple[DataFrame, str]:
    """Return the rows to copy and their output format. JSON is read as raw text, so nothing is parsed or dropped."""
    if source.file_format == "json":
        return source.read_lines(feed, hours), "text"
    return source.read(feed, hours), source.file_format
