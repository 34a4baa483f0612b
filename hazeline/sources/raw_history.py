"""Append-only storage for raw records, partitioned as ``<root>/<feed>/year=/month=/day=/hour=``.

Records are partitioned by UTC ingestion hour, not by event time. Late records therefore never modify old
partitions, and event-time queries must not prune on these partition columns.

Each file name includes its writer tag and load number, and a commit log tracks the partitions that each writer
has appended to. Incremental jobs can therefore find new data without listing the entire history.

JSON Lines files are gzipped except in small loads. Readers infer the codec from the file name, so a partition
may contain both compressed and uncompressed files.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hazeline.feeds import Feed
from hazeline.functions.clock import (
    epoch_hour_to_date,
    epoch_hour,
    hour_of_day,
    zero_pad,
)
from hazeline.operators.frames import row_count_exceeds, union_all
from hazeline.operators.messages import UNDECODABLE
from hazeline.session import run_concurrently, session_settings
from hazeline.sources import files, staging
from hazeline.sources.ledger import (
    NO_LOAD,
    WriterState,
    LoadCommitLog,
    Progress,
    writer_tag,
)

PARTITION_COLUMNS = ("year", "month", "day", "hour")

# Loads with at most this many records are not compressed, as the savings would be small.
MAX_UNCOMPRESSED_RECORDS = 10_000

# Approximate gzip compression ratio, used only to size files and tasks.
_GZIP_RATIO = 6
_QUARANTINE_SCHEMA = "message_id bigint, topic string, value binary"
_LOADED_FILE_PATTERN = r"^part-([0-9a-f]{16})-(\d+)-"
# Also matches year/month/day/hour paths, which unfinished loads staged by earlier releases still use.
_STAGED_FILE_PATTERN = r"/feed=([^/]+)/(epoch_hour=[^/]+|year=[^/]+/month=[^/]+/day=[^/]+/hour=[^/]+)/part-([^/]+)$"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REBALANCE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # File creation dominates the cost of a small load spanning many hours, so spread it across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}


@dataclass(frozen=True)
class RawHistory:
    """Raw records stored as JSON Lines or Parquet. Batch and streaming jobs can append to the same history.

    The ``hours`` argument restricts file listing to the given existing partitions, such as
    ``year=2026/month=06/day=01/hour=03``.
    """

    spark: SparkSession
    root: str
    file_format: str = "json"

    @property
    def ledger(self) -> LoadCommitLog:
        return LoadCommitLog(self.spark, f"{self.root}/_loads")

    def folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def has(self, feed: Feed) -> bool:
        return files.exists(self.spark, self.folder(feed))

    def read(self, feed: Feed, hours: Sequence[str] | None = None) -> DataFrame:
        """Read the feed with its declared schema and partition columns. A missing feed yields an empty DataFrame."""
        return self._scan(feed, hours, feed.schema, self.file_format)

    def records(self, feed: Feed) -> DataFrame:
        """Read the feed's records with the partition hour as ``landed_at``, which supports partition pruning."""
        return _to_records(self.read(feed), feed)

    def read_lines(self, feed: Feed, hours: Sequence[str] | None = None) -> DataFrame:
        """Read a JSON history as unparsed lines in ``value``, plus the partition columns."""
        return self._scan(feed, hours, StructType.fromDDL("value string"), "text")

    def stream(self, feed: Feed, in_batches: bool = False) -> DataFrame:
        """Stream existing and newly ingested records, with the same columns as ``records``."""
        files.make_folder(self.spark, self.folder(feed))
        raw_df = files.stream_reader(self.spark, feed.schema, in_batches).load(
            self.folder(feed), self.file_format
        )
        return _to_records(
            raw_df.withColumns(_extract_partition_values("_metadata.file_path")), feed
        )

    def since(self, progress: Progress | None) -> "NewLoads":
        """Return the loads published after ``progress``, or the entire history if it is None."""
        return NewLoads(self, progress, self.ledger.accounts())

    def undecodable(self) -> DataFrame:
        """Read the quarantined messages with their original bytes."""
        schema = _with_partition_columns(StructType.fromDDL(_QUARANTINE_SCHEMA))
        return files.read_or_empty(
            self.spark, f"{self.root}/{UNDECODABLE}", schema, self.file_format
        )

    def folder_sizes(self, hours: Mapping[Feed, Sequence[str] | None]) -> DataFrame:
        """Return ``files``, ``bytes`` and estimated ``unzipped_bytes`` per ``feed`` and hourly partition.

        Uses only file metadata, in one pass over the ``hours`` of all given feeds. None selects every partition.
        """

        def list_feed_files(feed: Feed) -> DataFrame:
            feed_files_df = _list_files(self.spark, self._paths(feed, hours[feed]))
            return feed_files_df.select(
                F.lit(feed.name).alias("feed"), "path", "length"
            )

        files_df = union_all(
            run_concurrently(self.spark, list_feed_files, hours)
        ).withColumns(_extract_partition_values("path"))
        unzipped_bytes = F.col("length") * F.when(
            F.col("path").endswith(".gz"), _GZIP_RATIO
        ).otherwise(1)
        return files_df.groupBy("feed", *PARTITION_COLUMNS).agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.sum(unzipped_bytes).alias("unzipped_bytes"),
        )

    def append(self, feed_dfs: Mapping[Feed, DataFrame], load: str) -> bool:
        """Append each feed's records as a single named batch load, partitioned by ``landed_at`` hour."""
        if not feed_dfs:
            raise ValueError("There is no feed to append.")

        # Write each feed separately to avoid shuffling the other feeds' columns.
        def stage(staging_dir: str) -> None:
            def stage_feed(feed: Feed) -> None:
                self._write_by_hour(
                    feed_dfs[feed].select(*feed.columns, "landed_at"),
                    f"{staging_dir}/feed={feed.name}",
                )

            with session_settings(self.spark, _REBALANCE_SETTINGS):
                run_concurrently(self.spark, stage_feed, feed_dfs)

        is_new = self._load(f"batch-{load}", 0, stage, [feed.name for feed in feed_dfs])
        for feed in feed_dfs:
            files.make_folder(self.spark, self.folder(feed))
        return is_new

    def append_mixed(self, df: DataFrame, writer_id: str, load_number: int = 0) -> bool:
        """Append rows with ``feed`` and ``landed_at`` columns as one load, and return whether the load was new.

        The load is staged, logged, moved into place and committed. A failure during staging leaves the history
        unchanged, and a later failure is recovered by the writer's next call. Replayed loads are skipped.
        Different writers may append concurrently.
        """

        def stage(staging_dir: str) -> None:
            with session_settings(df.sparkSession, _REBALANCE_SETTINGS):
                self._write_by_hour(df, staging_dir, "feed")

        return self._load(writer_id, load_number, stage)

    def _load(
        self,
        writer_id: str,
        load_number: int,
        stage: Callable[[str], None],
        feeds: list[str] | None = None,
    ) -> bool:
        """Publish the files written by ``stage``.

        If ``stage`` overwrites only some ``feeds``, other staged feeds are left from a failed attempt and ignored.
        """
        tag = writer_tag(writer_id)
        state = self.ledger.account(tag)
        if state.staged > state.published:
            self._publish(tag, state, self._staged_files(tag, list(state.hours)))
        if load_number <= state.published:
            return False

        stage(self.ledger.staging(tag))
        for feed, hour in self._staged_hours(tag, feeds):
            state.hours.setdefault(feed, {})[hour] = load_number
        state.staged = load_number
        self.ledger.save(tag, state)
        self._publish(tag, state, self._staged_files(tag, feeds))
        return True

    def _write_by_hour(
        self, df: DataFrame, path: str, *leading_partition_cols: str
    ) -> None:
        # Shuffle and sort by epoch hour. The year/month/day/hour path is derived per file when publishing.
        partition_cols = [*leading_partition_cols, "epoch_hour"]
        # Rebalancing writes one file for a low-volume hour and splits skewed hours across tasks.
        rebalanced_df = (
            df.withColumn("epoch_hour", epoch_hour("landed_at"))
            .drop("landed_at")
            .hint("rebalance", *partition_cols)
        )
        writer = rebalanced_df.write.options(
            partitionOverwriteMode="static", **self._compression(df)
        )
        writer.save(path, self.file_format, "overwrite", partition_cols)

    def _compression(self, df: DataFrame) -> dict[str, str]:
        should_compress = self.file_format == "json" and row_count_exceeds(
            df, MAX_UNCOMPRESSED_RECORDS
        )
        return files.GZIP if should_compress else {}

    def _staged_hours(self, tag: str, feeds: list[str] | None) -> list[Row]:
        """Return the staged load's (feed, target partition) pairs from directory names, without scanning files."""
        staging_dir = self.ledger.staging(tag)
        partitions = [
            {"feed": feed, "folder": f"epoch_hour={hour}"}
            for feed in feeds
            or files.list_partition_values(self.spark, staging_dir, "feed")
            for hour in files.list_partition_values(
                self.spark, f"{staging_dir}/feed={feed}", "epoch_hour"
            )
        ]
        if not partitions:
            return []
        # Spark evaluates a small Arrow table on the driver, whereas a Python list would trigger a job.
        partitions_df = self.spark.createDataFrame(pa.Table.from_pylist(partitions))
        return partitions_df.select(
            "feed", _target_partition_path(F.col("folder"))
        ).collect()

    def _staged_files(self, tag: str, feeds: list[str] | None) -> DataFrame:
        path_parts = (
            F.regexp_extract("path", _STAGED_FILE_PATTERN, group) for group in (1, 2, 3)
        )
        staged_df = (
            _list_files(self.spark, [self.ledger.staging(tag)])
            .select(*path_parts)
            .toDF("feed", "folder", "name")
        )
        staged_df = staged_df.withColumn(
            "hour", _target_partition_path(F.col("folder"))
        )
        return (
            staged_df if feeds is None else staged_df.filter(F.col("feed").isin(feeds))
        )

    def _publish(self, tag: str, state: WriterState, staged_df: DataFrame) -> None:
        moves_df = staged_df.select(
            F.format_string("feed=%s/%s/part-%s", "feed", "folder", "name").alias(
                "source"
            ),
            F.format_string(
                f"%s/%s/part-{tag}-{state.staged}-%s", "feed", "hour", "name"
            ).alias("destination"),
        )
        staging.move_files(moves_df, self.ledger.staging(tag), self.root)
        state.published = state.staged
        self.ledger.save(tag, state)

    def _paths(self, feed: Feed, hours: Sequence[str] | None) -> list[str]:
        if hours is None:
            return [self.folder(feed)] if self.has(feed) else []
        return [f"{self.folder(feed)}/{hour}" for hour in hours]

    def _scan(
        self,
        feed: Feed,
        hours: Sequence[str] | None,
        schema: StructType,
        file_format: str,
    ) -> DataFrame:
        if paths := self._paths(feed, hours):
            return self.spark.read.load(
                paths,
                file_format,
                _with_partition_columns(schema),
                basePath=self.folder(feed),
            )
        return files.empty_dataframe(self.spark, _with_partition_columns(schema))


@dataclass(frozen=True)
class NewLoads:
    """Loads published between the ``earlier`` progress and a commit log snapshot.

    Later loads are left for the next run. Files from writers missing from the commit log, such as external
    programs, are included only in the initial run, when there is no earlier progress.
    """

    history: RawHistory
    earlier: Progress | None
    accounts: Mapping[str, WriterState]

    @property
    def progress(self) -> dict[str, int]:
        """The per-writer high-water marks that the next run resumes from. Persist them together with the result."""
        return {tag: state.published for tag, state in self.accounts.items()}

    def hours(self, feed: Feed) -> list[str] | None:
        """Return the hourly partitions these loads appended to, or None if a full scan is needed."""
        if self.earlier is None:
            return None
        updated_hours = set()
        for tag, state in self.accounts.items():
            for hour, load_number in state.hours.get(feed.name, {}).items():
                # The partition may not exist yet if the load is still being published.
                if load_number > self.earlier.get(tag, NO_LOAD) and (
                    load_number <= state.published or self._exists(feed, hour)
                ):
                    updated_hours.add(hour)
        return sorted(updated_hours)

    def records(self, feed: Feed) -> DataFrame:
        """Read these loads as in ``RawHistory.records``, without opening other files in the same partitions."""
        hours = self.hours(feed)
        df = self.history.read(feed, hours)
        if hours == [] or not self.history.has(feed):
            return _to_records(df, feed)
        tag, load_number = (
            F.regexp_extract("_metadata.file_name", _LOADED_FILE_PATTERN, group)
            for group in (1, 2)
        )

        def is_included_in(progress: Progress) -> Column:
            last_load = F.map_from_arrays(
                F.lit(["", *progress]), F.lit([NO_LOAD, *progress.values()])
            )[tag]
            return F.coalesce(load_number.try_cast("long") <= last_load, F.lit(False))

        if self.earlier is None:
            # Fetch tags after listing files, so a newly started writer is not mistaken for an external one.
            is_external = ~tag.isin(self.history.ledger.tags())
            return _to_records(
                df.filter(is_included_in(self.progress) | is_external), feed
            )
        return _to_records(
            df.filter(is_included_in(self.progress) & ~is_included_in(self.earlier)),
            feed,
        )

    def _exists(self, feed: Feed, hour: str) -> bool:
        return files.exists(self.history.spark, f"{self.history.folder(feed)}/{hour}")


def partition_hour() -> Column:
    """Format a row's partition columns as ``yyyy-MM-dd HH:00``."""
    return F.concat(
        F.concat_ws("-", "year", "month", "day"), F.lit(" "), "hour", F.lit(":00")
    )


def _to_records(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select(
        *feed.columns,
        F.concat(partition_hour(), F.lit(":00Z"))
        .try_cast("timestamp")
        .alias("landed_at"),
    )


def _list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    if paths:
        return spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.empty_dataframe(spark, "path string, length bigint")


def _extract_partition_values(path_col: str) -> dict[str, Column]:
    return {
        name: F.regexp_extract(path_col, rf".*/{name}=(\d+)/", 1)
        for name in PARTITION_COLUMNS
    }


def _target_partition_path(staged_path: Column) -> Column:
    """Map a staged partition path to its ``year=/month=/day=/hour=`` destination."""
    hour = F.substring_index(staged_path, "=", -1).try_cast("long")
    date = epoch_hour_to_date(hour)
    values = {
        "year": zero_pad(F.year(date), 4),
        "month": zero_pad(F.month(date), 2),
        "day": zero_pad(F.day(date), 2),
        "hour": zero_pad(hour_of_day(hour), 2),
    }
    path_parts = (
        F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit(_NULL_PARTITION)))
        for name, value in values.items()
    )
    return F.when(
        staged_path.startswith("epoch_hour="), F.concat_ws("/", *path_parts)
    ).otherwise(staged_path)


def _with_partition_columns(schema: StructType) -> StructType:
    # Declare partition columns as strings, or Spark would infer ``hour=03`` as the integer 3.
    return StructType(
        [*schema, *(StructField(name, StringType()) for name in PARTITION_COLUMNS)]
    )
