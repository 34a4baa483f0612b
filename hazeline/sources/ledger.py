"""Commit log for raw history loads, with one small state document per writer regardless of the number of loads."""

import hashlib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from hazeline.session import run_concurrently
from hazeline.sources import files

NO_LOAD = -1

# High-water marks for a reader or table: the last load number processed from each writer.
Progress = Mapping[str, int]


@dataclass
class WriterState:
    """Commit state for one writer, whose load numbers increase monotonically.

    Attributes:
        published: The latest load whose files have all been moved to their final location.
        staged: The latest fully written load. If greater than ``published``, its files still need to be moved.
        hours: The latest load that appended to each hourly partition, keyed by feed and then by hour.
    """

    published: int = NO_LOAD
    staged: int = NO_LOAD
    hours: dict[str, dict[str, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class LoadCommitLog:
    """Stores each writer's commit state, keyed by ``writer_tag``."""

    spark: SparkSession
    folder: str

    def account(self, tag: str) -> WriterState:
        return WriterState(
            **files.read_json_or_empty(self.spark, f"{self.folder}/{tag}/account.json")
        )

    def tags(self) -> list[str]:
        return files.list_names(self.spark, self.folder)

    def accounts(self) -> dict[str, WriterState]:
        tags = self.tags()
        return dict(zip(tags, run_concurrently(self.spark, self.account, tags)))

    def save(self, tag: str, state: WriterState) -> None:
        files.write_document(
            self.spark, f"{self.folder}/{tag}/account.json", asdict(state)
        )

    def staging(self, tag: str) -> str:
        return f"{self.folder}/{tag}/staging"


def writer_tag(writer_id: str) -> str:
    """Hash a writer ID into the fixed-length tag that identifies its files."""
    return hashlib.sha256(writer_id.encode()).hexdigest()[:16]
