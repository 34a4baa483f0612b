"""Producer jobs that publish fetched provider responses to topics or quarantine them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.messages import encode_messages
from hazeline.operators.payloads import normalize_all, with_rejection_reason
from hazeline.sources import files
from hazeline.sources.tables import PAYLOAD_SCHEMA
from hazeline.sources.topics import Topics


def publish_feeds(payloads: DataFrame, topics: Topics, strict: bool = False) -> None:
    """Publish one JSON message per accepted payload to its feed's topic. Invalid payloads are skipped."""
    topics.publish(encode_messages(normalize_all(payloads, strict)))


@dataclass(frozen=True)
class Quarantine:
    """The two outputs of strict validation: ``<root>/verdict=accepted`` and ``<root>/verdict=rejected``."""

    spark: SparkSession
    root: str

    def sort(self, payloads: DataFrame, load: str) -> None:
        """Validate payloads and write them idempotently under the load ID ``load``.

        A single write produces both outputs, so each payload is parsed once and routed to exactly one of them.
        """
        status = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
        validated_df = with_rejection_reason(payloads).withColumns(
            {"verdict": status, "load": F.lit(load)}
        )
        files.replace_partitions(validated_df, self.root, ["verdict", "load"])

    def accepted(self) -> DataFrame:
        """Return the payloads that passed validation and are safe to publish."""
        return self._read("accepted").drop("reason")

    def rejected(self) -> DataFrame:
        """Return the payloads that failed validation, with their body and rejection ``reason``."""
        return self._read("rejected")

    def _read(self, status: str) -> DataFrame:
        schema = f"{PAYLOAD_SCHEMA}, reason string, load string"
        return files.read_or_empty(
            self.spark, f"{self.root}/verdict={status}", schema, "parquet"
        )
