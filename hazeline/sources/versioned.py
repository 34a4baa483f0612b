"""A versioned directory that is replaced atomically, so readers never see partial writes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazeline.sources import files

SLOTS = 3


@dataclass(frozen=True)
class Version:
    """An uncommitted version. Its ``details`` are saved in the pointer file on commit."""

    root: str
    slot: str
    details: dict[str, Any] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.slot}"

    def write(
        self,
        df: DataFrame,
        file_format: str,
        partition_cols: Sequence[str] = (),
        **options: str,
    ) -> None:
        df.write.save(
            self.path,
            file_format,
            "overwrite",
            list(partition_cols),
            partitionOverwriteMode="static",
            **options,
        )


@dataclass(frozen=True)
class VersionedFolder:
    """Rotates versions through ``SLOTS`` subdirectories, tracking the current one in a pointer file's ``path``.

    The pointer is replaced last, so failed writes are invisible to readers. A resolved version stays readable
    during the next two writes, and at most three versions are retained. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    pointer: str = "current.json"

    def current(self) -> dict[str, Any]:
        """Return the pointer file's contents, or an empty dict before the first commit."""
        return files.read_json_or_empty(self.spark, f"{self.root}/{self.pointer}")

    def current_path(self) -> str | None:
        slot = self.current().get("path")
        return slot and f"{self.root}/{slot}"

    def read(self, schema: str | StructType, file_format: str) -> DataFrame:
        path = self.current_path()
        return (
            self.spark.read.load(path, file_format, schema)
            if path
            else files.empty_dataframe(self.spark, schema)
        )

    @contextmanager
    def next_version(self) -> Iterator[Version]:
        """Yield the next version and commit it if the block exits without an exception."""
        version_number = self.current().get("version", 0) + 1
        version = Version(self.root, f"slot-{version_number % SLOTS}")
        yield version
        pointer = {"version": version_number, "path": version.slot, **version.details}
        files.write_document(self.spark, f"{self.root}/{self.pointer}", pointer)
