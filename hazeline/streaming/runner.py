"""Start streaming queries with a checkpoint location and a trigger."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeline.session import is_local, materialize, session_settings

# Store state on executor disks, backed by the checkpoint, so that its size is not limited by memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. After a failure, the same rows are replayed with the same identifiers."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number}"

    @property
    def load(self) -> dict[str, int]:
        """The progress marker (stream ID to batch ID) for a table that includes this batch."""
        return {self.stream_id: self.number}


@dataclass(frozen=True)
class Runner:
    """Starts a single streaming query.

    Attributes:
        checkpoint: Directory on shared storage for the query's offsets and state. A query restarted with
            the same directory resumes; with a new one it reads its source from the beginning.
        every: Trigger interval, such as ``"5 minutes"``. If omitted, the query processes all available data
            and then stops.
    """

    checkpoint: str
    every: str | None = None

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet table with no other writers. Spark readers see each row exactly once."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", path),
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], object],
        mode: str = "append",
        reads_once: bool = False,
    ) -> StreamingQuery:
        """Pass each micro-batch to ``handler``, which must be idempotent.

        Aggregation output (mode ``update`` or ``complete``) is materialized first, so that state is updated
        exactly once whether ``handler`` reads the rows several times or not at all. Set ``reads_once`` to skip
        materialization if the handler always reads the rows exactly once.
        """

        def process_batch(df: DataFrame, batch_id: int) -> None:
            stream_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(
                MicroBatch(
                    df if mode == "append" or reads_once else materialize(df),
                    stream_id,
                    batch_id,
                )
            )

        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with session_settings(spark, STATE_SETTINGS | _state_partition_settings(spark)):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def _state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Default to one state partition per core in local mode; Spark's 200 are too many and are never coalesced."""
    if is_local(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        return {_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
    return {}
