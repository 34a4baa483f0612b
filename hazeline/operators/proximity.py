"""Exact nearest-neighbour search on a grid, avoiding all-pairs comparisons in dense areas.

Targets are indexed in a tree of grid cells, with all levels counted in one pass. A sparse cell is a leaf that lists
its targets. A dense cell lists its child cells, each with one sample target. A probe (query point) searches every
top-level cell within its radius and prunes the child cells that cannot contain its nearest target.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.geo import (
    cell_diagonal_km,
    distance_km,
    grid_columns_within,
    grid_index,
    grid_rows_within,
)
from hazeline.operators.lookup import LookupTable
from hazeline.session import materialize_as_parquet, materialize

SPARSE_CELL_TARGETS = 32
# A dense cell is split into this many rows and columns. A power of two keeps floating-point division exact.
SPLIT_FACTOR = 4
# This many splits shrink a cell of a few kilometres below a millimetre; remaining targets are compared by brute force.
MAX_SPLITS = 12
# Distances are rounded to micrometres so that floating-point error does not break ties.
_MICROMETRES_PER_KM = 1e9

_CELL_KEYS = ("level", "cell_y", "cell_x")


def cell_size_degrees(radius_km: float) -> float:
    """Return the side length, in degrees, of the largest cell in which any two points are within the radius."""
    return radius_km / cell_diagonal_km(1.0)


def explode_search_cells(probes: DataFrame, radius_km: float) -> DataFrame:
    """Explode each ``probe, lat, lon`` into one row per cell ``search_y, search_x`` that its radius may overlap."""
    lat = F.col("lat")
    lon = F.col("lon")
    cell_size = cell_size_degrees(radius_km)
    return probes.withColumn(
        "search_y", F.explode(grid_rows_within(lat, radius_km, cell_size))
    ).withColumn(
        "search_x", F.explode(grid_columns_within(lat, lon, radius_km, cell_size))
    )


class TargetIndex:
    """Spatial index over ``target, lat, lon``. Co-located targets are deduplicated to the name that sorts first."""

    def __init__(
        self,
        targets: DataFrame,
        radius_km: float,
        sparse_cell_targets: int = SPARSE_CELL_TARGETS,
    ) -> None:
        self._radius_km = radius_km
        locations = materialize(
            targets.groupBy("lat", "lon").agg(F.min("target").alias("target"))
        )
        cell_counts = (
            self._at_levels(locations, MAX_SPLITS - 1).groupBy(*_CELL_KEYS).count()
        )
        dense_cells = materialize(
            cell_counts.filter(F.col("count") > sparse_cell_targets)
        )
        (self._depth,) = dense_cells.agg(F.zeroifnull(F.max("level") + 1)).first()

        # A location's dense cells are contiguous from level 0, so their count is the level of its leaf cell.
        location_cells = LookupTable(dense_cells, *_CELL_KEYS).attach_to(
            self._at_levels(locations, self._depth)
        )
        is_dense = F.isnotnull("count")
        leaf_level = F.count("count").over(Window.partitionBy("lat", "lon"))
        child_y, child_x = (
            F.when(is_dense, index) for index in self._cell_at(F.col("level") + 1)
        )
        entries = (
            location_cells.withColumn("own_level", leaf_level)
            .filter(F.col("level") <= F.col("own_level"))
            .groupBy(
                *_CELL_KEYS,
                child_y.alias("part_y"),
                child_x.alias("part_x"),
                F.when(~is_dense, F.col("target"))
            )
            .agg(
                F.min(
                    F.struct(
                        "target",
                        F.col("lat").alias("to_lat"),
                        F.col("lon").alias("to_lon"),
                    )
                ).alias("sample")
            )
        )
        self._entries = LookupTable(
            entries.select(*_CELL_KEYS, "part_y", "part_x", "sample.*"), *_CELL_KEYS
        )

    def nearest(self, search_cells: DataFrame) -> DataFrame:
        """Match ``explode_search_cells`` rows to candidate targets, adding ``target`` and ``distance_km``.

        All candidates are within the radius, and they include each probe's nearest target.
        """
        return self._descend(search_cells, ["probe"], any_will_do=False)

    def any_in_cell(self, search_cells: DataFrame) -> DataFrame:
        """Return at least one ``target`` for each ``explode_search_cells`` row whose cell has one within the radius."""
        return self._descend(
            search_cells, ["probe", "search_y", "search_x"], any_will_do=True
        )

    def _descend(
        self, search_cells: DataFrame, partition_keys: list[str], any_will_do: bool
    ) -> DataFrame:
        """Traverse the tree level by level. If the index is broadcast, all levels form one plan with one shuffle."""
        lat = F.col("lat")
        lon = F.col("lon")
        tolerance_km = 2 / _MICROMETRES_PER_KM
        micrometres = F.rint(
            distance_km(lat, lon, F.col("to_lat"), F.col("to_lon"))
            * _MICROMETRES_PER_KM
        )
        candidate = F.struct(
            (micrometres / _MICROMETRES_PER_KM).alias("distance_km"), "target"
        )
        distance = F.col("found.distance_km")
        state_columns = {
            "cell_y": F.col("search_y"),
            "cell_x": F.col("search_x"),
            "found": F.lit(None),
        }
        frontier_df = search_cells.withColumns(state_columns)
        for level in range(self._depth + 1):
            # Lower bound for any target in a child cell: the distance to its centre minus half its diagonal.
            child_size = cell_size_degrees(self._radius_km) / SPLIT_FACTOR ** (
                level + 1
            )
            centre = (
                (F.col(index) + 0.5) * child_size for index in ("part_y", "part_x")
            )
            lower_bound = F.coalesce(
                distance_km(lat, lon, *centre)
                - cell_diagonal_km(child_size) / 2
                - tolerance_km,
                distance,
            )
            is_done = F.lit(any_will_do) & (F.col("best") <= self._radius_km)
            frontier_df = (
                self._entries.attach_to(frontier_df.withColumn("level", F.lit(level)))
                .withColumn(
                    "found",
                    F.when(F.isnotnull("target"), candidate).otherwise(F.col("found")),
                )
                .withColumn("at_least", lower_bound)
                .filter(F.col("at_least") <= self._radius_km)
                .withColumn(
                    "best", F.min(distance).over(Window.partitionBy(*partition_keys))
                )
                .filter(
                    F.when(is_done, distance).otherwise(F.col("at_least"))
                    <= F.col("best")
                )
                .withColumns(
                    {
                        "cell_y": F.when(~is_done, F.col("part_y")),
                        "cell_x": F.col("part_x"),
                    }
                )
                .select(*search_cells.columns, *state_columns)
            )
            if not self._entries.is_broadcast:
                frontier_df = materialize_as_parquet(frontier_df)
        return frontier_df.filter(distance <= self._radius_km).select(
            *search_cells.columns, "found.target", distance
        )

    def _at_levels(self, locations: DataFrame, max_level: int) -> DataFrame:
        exploded_df = locations.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
        )
        return exploded_df.withColumns(
            dict(zip(("cell_y", "cell_x"), self._cell_at(F.col("level"))))
        )

    def _cell_at(self, level: Column) -> list[Column]:
        return [
            grid_index(
                F.col(name) * F.pow(SPLIT_FACTOR, level),
                cell_size_degrees(self._radius_km),
            )
            for name in ("lat", "lon")
        ]
