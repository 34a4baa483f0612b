"""An append-only Parquet table partitioned by micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources import files


@dataclass(frozen=True)
class BatchLog:
    """A log with idempotent appends: a retried batch overwrites its own partition instead of adding duplicates."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, batch_id: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def append_if_any(self, batch_id: str, df: DataFrame) -> None:
        """Append ``df`` unless it is empty. Use when it is cheap to evaluate twice and empty for most batches."""
        if not df.isEmpty():
            self.append(batch_id, df)

    def read(self) -> DataFrame:
        return files.read_or_empty(
            self.spark, self.folder, self.schema, "parquet"
        ).drop("batch")
