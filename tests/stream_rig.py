"""Test harness that feeds a streaming query in batches and simulates restarts and crashes."""

import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.sources.tables import Tables
from hazeline.streaming.runner import Runner
from tests.builders import Row, add_file

NUM_INPUT_BATCHES = 2


class StreamHarness:
    """Manage the input tables, checkpoint and output directory of a streaming query under test."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.inbox = Tables(spark, str(folder / "inbox"))
        self.runner = Runner(str(folder / "checkpoint"))
        self.output = str(folder / "output")

    def deliver(self, table: str, rows: Iterable[Row] | pa.Table) -> Path:
        return add_file(Path(self.inbox.folder), table, rows)

    def replay(
        self,
        source_dir: str,
        tables: Sequence[str],
        start_query: Callable[[], StreamingQuery],
    ) -> None:
        """Replay the tables' rows in random order, one batch at a time, restarting the query after each batch.

        Finally, simulate a crash between writing the output and committing it, so the last batch is reprocessed.
        """
        for table in tables:
            self.deliver(table, [])
        for batch_index in range(NUM_INPUT_BATCHES):
            for table in tables:
                rows = pq.read_table(f"{source_dir}/{table}.parquet")
                shuffled_indices = random.Random(table).sample(
                    range(len(rows)), len(rows)
                )
                self.deliver(
                    table, rows.take(shuffled_indices[batch_index::NUM_INPUT_BATCHES])
                )
                start_query().awaitTermination()
        self.forget_last_commit()
        restarted_query = start_query()
        restarted_query.awaitTermination()
        assert (
            restarted_query.lastProgress.batchId == NUM_INPUT_BATCHES * len(tables) - 1
        )

    def forget_last_commit(self) -> None:
        commits_dir = Path(self.runner.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
