"""A keyed Parquet table that supports incremental upserts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.operators.frames import union_all
from hazeline.operators.totals import merge_totals
from hazeline.sources import files
from hazeline.sources.ledger import NO_LOAD, Progress


@dataclass(frozen=True)
class UpsertTable:
    """A partitioned, single-writer table. Each load reads and rewrites only the affected partitions, once.

    Each partition alternates between two directories, ``<root>/rows/<partition>/slot=<0 or 1>``. The manifest
    ``table.json`` records the active slots and committed loads, and is replaced last. Loads are therefore atomic
    and idempotent: an interrupted load has no effect, and a replayed load is skipped.

    Attributes:
        keys: Primary key columns.
        day: An optional date column to partition by. It must be derivable from the keys.
        buckets: Number of hash buckets for the keys when ``day`` is not set. Fixed by the first load.
    """

    spark: SparkSession
    root: str
    schema: str | StructType
    keys: tuple[str, ...]
    day: str | None = None
    buckets: int = 16

    def progress(self) -> Progress | None:
        """Return the last committed load for each writer, or None before the first commit."""
        return self._manifest().get("progress")

    def read(self) -> DataFrame:
        slots = self._manifest()["slots"]
        return self._read_parts(slots, slots)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that ``keys_df`` maps to. It needs just the key columns or the day column."""
        manifest = self._manifest()
        return self._read_parts(
            self._parts_of(keys_df, manifest) if manifest["slots"] else [],
            manifest["slots"],
        )

    def upsert(self, loads: Progress, updates_df: DataFrame) -> bool:
        """Insert ``updates_df``, replacing existing rows with matching keys. Keys must not be null."""
        keys = list(self.keys)
        return self._revise(
            loads,
            updates_df,
            lambda df: df.join(updates_df, keys, "left_anti").unionByName(updates_df),
        )

    def add_totals(self, loads: Progress, totals_df: DataFrame) -> bool:
        """Add ``totals_df`` to the existing totals with matching keys."""
        group_cols = [*self.keys, self.day] if self.day else self.keys
        return self._revise(
            loads,
            totals_df,
            lambda df: merge_totals(union_all([df, totals_df]), *group_cols),
        )

    def includes(self, loads: Progress) -> bool:
        progress = self.progress()
        return progress is not None and all(
            last_load <= progress.get(writer, NO_LOAD)
            for writer, last_load in loads.items()
        )

    def _revise(
        self,
        loads: Progress,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Rewrite the partitions affected by ``updates_df`` using ``merge_fn``, and return whether the loads were new.

        ``updates_df`` is evaluated twice, so it should be materialized or cached.
        """
        if self.includes(loads):
            return False
        manifest = self._manifest()
        slots = manifest["slots"]
        partition_col = self._part_column
        new_slots = {
            name: 1 - slots.get(name, 1)
            for name in self._parts_of(updates_df, manifest)
        }
        if new_slots:
            uses_slot_one = F.col(partition_col).isin(
                [name for name, slot in new_slots.items() if slot]
            )
            merged_df = merge_fn(self._read_parts(new_slots, slots)).withColumn(
                partition_col, self._part(manifest)
            )
            output_df = merged_df.withColumn("slot", uses_slot_one.cast("int")).hint(
                "rebalance", partition_col
            )
            files.replace_partitions(
                output_df, f"{self.root}/rows", [partition_col, "slot"]
            )
        manifest |= {
            "slots": slots | new_slots,
            "progress": {**manifest.get("progress", {}), **loads},
        }
        files.write_document(self.spark, f"{self.root}/table.json", manifest)
        return True

    def _manifest(self) -> dict[str, Any]:
        stored_manifest = files.read_json_or_empty(
            self.spark, f"{self.root}/table.json"
        )
        return {"buckets": self.buckets, "slots": {}} | stored_manifest

    @property
    def _part_column(self) -> str:
        return self.day or "bucket"

    def _part(self, manifest: dict[str, Any]) -> Column:
        partition_value = (
            F.col(self.day)
            if self.day
            else F.pmod(F.xxhash64(*self.keys), F.lit(manifest["buckets"]))
        )
        return partition_value.cast("string")

    def _parts_of(self, df: DataFrame, manifest: dict[str, Any]) -> list[str]:
        return [
            name for (name,) in df.select(self._part(manifest)).distinct().collect()
        ]

    def _read_parts(
        self, partitions: Iterable[str], slots: dict[str, int]
    ) -> DataFrame:
        base_path = f"{self.root}/rows"
        empty_df = files.empty_dataframe(self.spark, self.schema)
        paths = [
            f"{base_path}/{self._part_column}={name}/slot={slots[name]}"
            for name in partitions
            if name in slots
        ]
        if not paths:
            return empty_df
        return self.spark.read.load(
            paths, "parquet", self.schema, basePath=base_path
        ).select(*empty_df.columns)
