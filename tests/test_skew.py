"""Force the large-data and skew-handling code paths on small inputs and compare with brute-force results."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hazeline.feeds import AQI, WEATHER
from hazeline.operators.as_of import join_weather_as_of
from hazeline.operators.components import connected_components
from hazeline.operators.lookup import LookupTable
from hazeline.operators.ordering import with_position, with_running_sums
from hazeline.operators.proximity import TargetIndex, explode_search_cells
from hazeline.operators.skew import build_hot_key_predicate
from hazeline.queries import analysis, geography
from hazeline.session import session_settings
from hazeline.sources.tables import Tables
from tests.builders import add_file, make_df, reading, record, iso_timestamp
from tests.comparison import (
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    collect_rows,
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_positions_are_global_and_partitions_balanced_with_many_ties(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (f"site-{i}", rng.choice([None, 7.0, 7.0, rng.random()])) for i in range(600)
    ]
    ranked_df = with_position(
        make_df(spark, "name string, value double", rows),
        F.desc_nulls_last("value"),
        "name",
    )
    sorted_rows = sorted(
        rows, key=lambda row: (math.inf if row[1] is None else -row[1], row[0])
    )
    assert collect_rows(ranked_df) == [
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert max(partition_sizes(ranked_df)) < 150


def test_running_sums_accumulate_across_partitions(spark, many_partitions):
    rows = [
        (hour, None if hour < 40 or hour % 7 == 0 else hour / 4, hour % 3)
        for hour in range(200)
    ]
    sums_df = with_running_sums(
        make_df(spark, "hour int, x double, n bigint", rows[::-1]), "hour", ["x", "n"]
    )
    expected = zip(
        range(200),
        accumulate(x or 0.0 for _, x, _ in rows),
        accumulate(n for *_, n in rows),
    )
    assert_same_rows(collect_rows(sums_df), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_non_broadcast_lookup_distributes_hot_key_across_partitions(
    spark, many_partitions, how
):
    dim_df = make_df(
        spark,
        "key bigint, name string",
        [(0, "hot"), (1, "one"), (1, "uno"), (None, "never")],
    )
    fact_df = spark.range(3200, numPartitions=32).selectExpr(
        "CASE WHEN id > 9 THEN 0 WHEN id > 0 THEN id END AS key"
    )
    small = LookupTable(dim_df, "key")
    large = LookupTable(dim_df, "key", max_broadcast_bytes=100, min_hot_rows=500)
    assert small.is_broadcast and not large.is_broadcast
    for lookup in (small, large):
        assert_same_frames(
            lookup.attach_to(fact_df, how), fact_df.join(dim_df, "key", how)
        )
    assert max(partition_sizes(large.attach_to(fact_df, how))) < 1200


def test_hot_key_predicate_matches_only_keys_above_row_threshold(spark):
    df = spark.range(1000).selectExpr("IF(id < 600, 0, id) AS key")
    assert collect_rows(
        df.filter(build_hot_key_predicate(df, "key", min_rows=500)).distinct()
    ) == [(0,)]
    assert build_hot_key_predicate(df, "key", min_rows=600) is None


@pytest.mark.parametrize(
    "min_heavy_rows", [1_000_000, 50], ids=["plain", "busy-and-crowded"]
)
def test_as_of_join_matches_sql_with_and_without_skew_handling(
    spark, tmp_path, min_heavy_rows
):
    rng = random.Random(2)

    def make_random_key():
        return rng.choice(["hot"] * 12 + ["calm", "", None]), iso_timestamp(
            seconds=30 * rng.randrange(3000)
        )

    def make_weather(station, time):
        return record(
            station=station,
            timestamp=time,
            temp=rng.choice([None, 1, 2]),
            humidity=rng.choice([None, 5]),
        )

    for _ in range(4):
        duplicates = [reading("hot", iso_timestamp(hours=3), 77)] * 40
        add_file(
            tmp_path,
            "aqi_readings",
            [reading(*make_random_key(), 50) for _ in range(60)] + duplicates,
        )
    boundary_offsets = [
        {},
        {"microseconds": -1},
        {"hours": 1},
        {"hours": 1, "microseconds": 1},
    ]
    for station in ("hot", "edge"):
        add_file(
            tmp_path,
            "aqi_readings",
            [
                reading(station, iso_timestamp(days=9, seconds=59, **offset), 9)
                for offset in boundary_offsets
            ],
        )
        add_file(
            tmp_path,
            "weather_readings",
            [
                record(
                    station=station, timestamp=iso_timestamp(days=9, seconds=59), temp=3
                )
            ],
        )
    add_file(
        tmp_path,
        "weather_readings",
        [make_weather(*key) for key in [make_random_key() for _ in range(40)] * 3],
    )

    tables = Tables(spark, str(tmp_path))
    joined_df = join_weather_as_of(
        tables.records(AQI), tables.records(WEATHER), min_heavy_rows=min_heavy_rows
    )
    assert_matches_sql(joined_df, analysis.READINGS_WITH_WEATHER_SQL, str(tmp_path))


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(3).sample(range(10_000, 90_000), 5000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(2001, 2100)),
        (-1, -2),
        (-2, -1),
        (5000, 5000),
    ]
    members = {}
    for node, component in collect_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [-2, -1],
        list(range(2000, 2100)),
        sorted(chain),
    ]
    assert all(component in nodes for component, nodes in members.items())


def make_random_locations(rng, prefix, count, lat, lon, spread):
    return [
        (f"{prefix}{n}", lat + rng.uniform(0, spread), lon + rng.uniform(0, spread))
        for n in range(count)
    ]


def test_nearest_neighbor_search_avoids_cartesian_product_in_dense_cell(spark):
    rng = random.Random(4)
    probes = make_df(
        spark,
        "probe string, lat double, lon double",
        make_random_locations(rng, "p", 1000, 0.005, 80.0, 0.01),
    )
    targets = make_df(
        spark,
        "target string, lat double, lon double",
        make_random_locations(rng, "t", 1000, 0.005, 80.0, 0.01),
    )
    pairs = TargetIndex(targets, 5.0, sparse_cell_targets=8).nearest(
        explode_search_cells(probes, 5.0)
    )
    assert pairs.select("probe").distinct().count() == 1000
    assert pairs.count() < 50_000


@pytest.mark.parametrize(
    "lat, broadcasts", [(-0.02, True), (60.0, True), (60.0, False)]
)
def test_spatial_queries_match_sql_in_dense_and_sparse_regions(
    spark, tmp_path, monkeypatch, lat, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr("hazeline.operators.lookup.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(5)
    # The second cluster is just within range of the first; the third is just out of range of the second.
    stations = [
        *make_random_locations(rng, "first", 80, lat, 10.0, 0.002),
        *make_random_locations(rng, "second", 80, lat + 0.0467, 10.0, 0.002),
        *make_random_locations(rng, "third", 80, lat + 0.0938, 10.0, 0.002),
        *make_random_locations(rng, "twin", 40, lat, 10.3, 0),
        *make_random_locations(rng, "rural", 60, lat, 10.5, 0.5),
    ]
    corridors = [
        *make_random_locations(rng, "inner", 200, lat, 10.0, 0.003),
        *make_random_locations(rng, "stacked", 40, lat, 10.31, 0),
        *make_random_locations(rng, "lane", 30, lat, 10.5, 0.5),
    ]
    sites_by_kind = {"station": stations, "corridor": corridors}
    add_file(
        tmp_path,
        "sites",
        [
            (name, kind, *coords)
            for kind, sites in sites_by_kind.items()
            for name, *coords in sites
        ],
    )
    add_file(
        tmp_path,
        "aqi_readings",
        [
            reading(name, iso_timestamp(), rng.randrange(95, 200))
            for name, *_ in stations[1:]
        ],
    )
    add_file(
        tmp_path,
        "traffic_readings",
        [record(point=name, congestion_pct=len(name)) for name, *_ in corridors],
    )
    add_file(
        tmp_path,
        "prediction_log",
        [("1", name, 0, rng.randrange(300), *coords) for name, *coords in stations],
    )

    data_dir = str(tmp_path)
    hotspots = geography.pollution_hotspots(spark, data_dir)
    assert_matches_sql(hotspots, geography.POLLUTION_HOTSPOTS_SQL, data_dir)
    assert {
        row.hotspot[:5] for row in hotspots.collect() if row.hotspot_stations > 60
    } == {"first", "third"}
    nearest_corridors = geography.station_nearest_corridor(spark, data_dir)
    assert_matches_sql(
        nearest_corridors, geography.STATION_NEAREST_CORRIDOR_SQL, data_dir
    )
    assert_matches_sql(
        geography.pollution_heatmap(spark, data_dir),
        geography.POLLUTION_HEATMAP_SQL,
        data_dir,
    )
