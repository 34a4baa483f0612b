"""Spatial air quality analysis: heatmap interpolation, nearest traffic corridors and hotspot clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.geo import (
    distance_km,
    grid_columns_within,
    grid_index,
    grid_rows_within,
)
from hazeline.operators.components import connected_components
from hazeline.operators.lookup import LookupTable
from hazeline.operators.proximity import (
    TargetIndex,
    cell_size_degrees,
    explode_search_cells,
)
from hazeline.operators.sites import (
    CORRIDOR,
    STATION,
    select_sites_by_kind,
    drop_missing_coordinates,
)
from hazeline.session import materialize

# Lower bound on the distance from a station to a grid node, which keeps the inverse distance weight finite.
MIN_DISTANCE_KM = 0.1


def build_pollution_heatmap(
    predictions: DataFrame, step: float = 0.02, radius_km: float = 5.0
) -> DataFrame:
    """Interpolate predictions onto a grid of ``step`` degrees using inverse squared distance weighting.

    Each station is exploded to the few grid nodes within ``radius_km``, so the cost is linear and no join is needed.
    """
    lat, lon = F.col("lat"), F.col("lon")
    weight = 1 / F.pow(F.greatest("km", F.lit(MIN_DISTANCE_KM)), 2)
    weighted_mean = F.sum(weight * F.col("ml_predicted_aqi")) / F.sum(weight)
    # Clamp the mean so that floating-point error cannot push it outside the range of its inputs.
    aqi = F.least(
        F.greatest(weighted_mean, F.min("ml_predicted_aqi")), F.max("ml_predicted_aqi")
    )
    return (
        drop_missing_coordinates(predictions)
        .withColumn(
            "grid_y",
            F.explode(grid_rows_within(lat, radius_km, step).cast("array<int>")),
        )
        .withColumn(
            "grid_x",
            F.explode(
                grid_columns_within(lat, lon, radius_km, step).cast("array<int>")
            ),
        )
        .withColumn(
            "km", distance_km(lat, lon, F.col("grid_y") * step, F.col("grid_x") * step)
        )
        .filter(F.col("km") <= radius_km)
        .groupBy("grid_y", "grid_x")
        .agg(F.count("*").alias("stations"), aqi.alias("aqi"))
    )


def find_nearest_corridors(
    sites: DataFrame,
    readings: DataFrame,
    traffic_records: DataFrame,
    radius_km: float = 5.0,
) -> DataFrame:
    """Return each listed station's mean AQI with the mean congestion of its nearest corridor within the radius."""
    search_cells = explode_search_cells(
        select_sites_by_kind(sites, STATION, "probe").select("probe", "lat", "lon"),
        radius_km,
    )
    nearest_corridors = (
        TargetIndex(select_sites_by_kind(sites, CORRIDOR, "target"), radius_km)
        .nearest(search_cells)
        .groupBy(F.col("probe").alias("station"))
        .agg(
            F.min(F.struct("distance_km", F.col("target").alias("point"))).alias(
                "nearest"
            )
        )
        .select("station", "nearest.*")
    )
    congestion = traffic_records.groupBy("point").agg(
        F.avg("congestion_pct").alias("avg_congestion")
    )
    return (
        select_sites_by_kind(sites, STATION, "station")
        .join(_mean_aqi_by_station(readings), "station", "left")
        .join(
            LookupTable(congestion, "point").attach_to(materialize(nearest_corridors)),
            "station",
            "left",
        )
        .select("station", "avg_aqi", "point", "distance_km", "avg_congestion")
    )


def find_pollution_hotspots(
    sites: DataFrame,
    readings: DataFrame,
    aqi_threshold: float = 100,
    radius_km: float = 5.0,
) -> DataFrame:
    """Assign each listed station whose mean AQI exceeds ``aqi_threshold`` to a hotspot.

    A hotspot is a connected component of such stations, linked when within ``radius_km``, and is identified by its
    minimum station name. Stations in the same grid cell are all neighbours, so only cells need to be linked.
    """
    step = cell_size_degrees(radius_km)
    station_cell = _cell_id(
        grid_index(F.col("lat"), step), grid_index(F.col("lon"), step)
    )
    polluted_stations = materialize(
        select_sites_by_kind(sites, STATION, "station")
        .join(
            _mean_aqi_by_station(readings).filter(F.col("avg_aqi") > aqi_threshold),
            "station",
        )
        .select("station", "avg_aqi", "lat", "lon", station_cell.alias("node"))
    )
    components = connected_components(
        _find_connected_cells(polluted_stations, radius_km)
    )
    members = (
        LookupTable(components, "node")
        .attach_to(polluted_stations)
        .withColumn("component", F.coalesce("component", "node"))
    )
    hotspots = members.groupBy("component").agg(
        F.min("station").alias("hotspot"),
        F.count("*").alias("hotspot_stations"),
        F.avg("avg_aqi").alias("hotspot_aqi"),
    )
    enriched_df = LookupTable(hotspots, "component").attach_to(members, "inner")
    return enriched_df.select(
        "station", "avg_aqi", "hotspot", "hotspot_stations", "hotspot_aqi"
    )


def _find_connected_cells(stations: DataFrame, radius_km: float) -> DataFrame:
    """Return cell pairs ``a, b`` where a station in one is within ``radius_km`` of a station in the other.

    One match is enough to connect two cells, and probing one representative station per cell nearly always finds
    it. The remaining stations only probe the cells that their representative did not match.
    """
    index = TargetIndex(stations.withColumnRenamed("station", "target"), radius_km)
    probes = stations.select(
        F.col("station").alias("probe"), "lat", "lon", F.col("node").alias("a")
    )

    def get_candidate_cells(df: DataFrame) -> DataFrame:
        # Adjacency is symmetric, so search each pair of cells in one direction only.
        candidates = explode_search_cells(df, radius_km).withColumn(
            "b", _cell_id(F.col("search_y"), F.col("search_x"))
        )
        return candidates.filter(F.col("b") > F.col("a"))

    representatives = (
        probes.groupBy("a")
        .agg(F.min(F.struct("probe", "lat", "lon")).alias("first"))
        .select("first.*", "a")
    )
    matched_pairs = materialize(
        index.any_in_cell(get_candidate_cells(representatives)).select("a", "b")
    )
    remaining_candidates = LookupTable(matched_pairs, "a", "b").attach_to(
        get_candidate_cells(probes), "left_anti"
    )
    return matched_pairs.union(index.any_in_cell(remaining_candidates).select("a", "b"))


def _mean_aqi_by_station(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station").agg(F.avg("aqi").alias("avg_aqi"))


def _cell_id(grid_y: Column, grid_x: Column) -> Column:
    return F.shiftleft(grid_y, 32) + grid_x
