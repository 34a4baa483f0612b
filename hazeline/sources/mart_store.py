"""Storage for published marts, with one versioned directory per mart."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.marts import Mart, Ranking
from hazeline.operators.dashboard import to_dashboard_entries
from hazeline.operators.ordering import with_position
from hazeline.session import run_concurrently
from hazeline.sources.versioned import VersionedFolder


@dataclass(frozen=True)
class MartStore:
    """Stores marts as Parquet or JSON Lines. Commits are per mart, so readers may see marts from two refreshes."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def has(self, mart: Mart) -> bool:
        return self._folder(mart).current_path() is not None

    def read(self, mart: Mart) -> DataFrame:
        """Read the mart's latest committed version, or return an empty DataFrame if it has never been written."""
        return self._folder(mart).read(mart.schema, self.file_format)

    def read_entries(self, mart: Mart) -> DataFrame:
        """Read the mart in the dashboard entry schema shared by all marts."""
        return to_dashboard_entries(self.read(mart), mart.entry, mart.headline)

    def replace(self, mart: Mart, df: DataFrame) -> None:
        """Overwrite the mart, leaving it unchanged on failure. Ranked marts are sorted and numbered first."""
        if mart.ranking is Ranking.WORST_FIRST:
            df = with_position(df, F.desc_nulls_last(mart.headline), mart.entry)
        elif mart.ranking is Ranking.BY_ENTRY:
            df = with_position(df, mart.entry)
        with self._folder(mart).next_version() as version:
            version.write(df, self.file_format)

    def replace_all(self, dfs_by_mart: Mapping[Mart, DataFrame]) -> None:
        run_concurrently(
            self.spark, lambda mart: self.replace(mart, dfs_by_mart[mart]), dfs_by_mart
        )

    def _folder(self, mart: Mart) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{mart.name}")
