"""End-to-end tests that chain CLI commands as a deployment would. The API responses and sites are synthetic."""

import json
from datetime import date

import pytest

from hazeline.cli import LIVE_TABLES, Jobs, build_parser
from hazeline.marts import PREDICTIONS
from hazeline.plans.daily_loads import IncrementalStationSummary
from hazeline.sources.mart_store import MartStore
from hazeline.streaming.category_changes import CategoryChanges
from hazeline.streaming.closed_hours import FinalizedHours
from hazeline.streaming.current_conditions import CurrentConditions
from tests.builders import add_file, at, make_payload, reading, iso_timestamp
from tests.comparison import assert_same_frames, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command):
        options = build_parser().parse_args(
            command.replace("@", f"{tmp_path}/").split()
        )
        options.job(Jobs(spark, options))

    responses = [
        ("aqi", {"status": "ok", "data": {"aqi": 120}}),
        ("traffic", {"flowSegmentData": {"currentSpeed": 20, "freeFlowSpeed": 50}}),
        ("traffic", {"error": "quota"}),
    ]
    add_file(
        tmp_path,
        "payloads",
        [make_payload(i, *response) for i, response in enumerate(responses)],
    )
    return run_command


def published(spark, snapshot_dir, section):
    """Read a snapshot section from the path listed in ``snapshot.json``, as a front end would."""
    return spark.read.json(
        str(
            snapshot_dir
            / json.loads((snapshot_dir / "snapshot.json").read_text())[section]
        )
    )


def test_pipeline_from_api_responses_to_dashboard_snapshots(spark, tmp_path, run):
    add_file(tmp_path, "sites", [("north", "station", 1.5, 80.0, "North Gate")])
    add_file(
        tmp_path,
        "pollutant_history",
        [(n, date(2025, 1, n), "North Gate", *[n] * 5, 99) for n in range(1, 31)],
    )
    (tmp_path / "city.json").write_text(
        json.dumps({"dry_months": [1, 3], "station_prefix": "no"})
    )

    run("quarantine --payloads @payloads.parquet --output @sorted --load monday")
    run("publish --payloads @sorted/verdict=accepted/load=monday --topics @topics")
    run("land --topics @topics --raw @raw --checkpoint @landing")
    run("compact --raw @raw --output @compacted")
    run(
        "train --archive @pollutant_history.parquet --model @model --seed 1 --city @city.json"
    )
    run(
        "cycle --raw @compacted --marts @marts --model @model --sites @sites.parquet --run-time 2026-06-01T07:05+07:00"
    )
    run("snapshot --marts @marts --output @site --city @city.json")
    run(
        "score-messages --topics @topics --model @model --sites @sites.parquet --output @scored --checkpoint @scoring"
    )

    predictions_df = published(spark, tmp_path / "site/ml", "predictions")
    assert collect_rows(
        predictions_df.select("station", "run_id", "current_aqi", "ml_predicted_aqi")
    ) == [("north", "20260601_000500", 120.0, 99.0)]
    traffic_df = published(spark, tmp_path / "site/dashboard", "traffic")
    assert collect_rows(
        traffic_df.select("item.avg_congestion", "item.traffic_status")
    ) == [(60.0, "Heavy")]
    trend_df, cards_df, points_df = (
        published(spark, tmp_path / "site/views", view).select("item.*")
        for view in ("trend_view", "station_cards", "map_points")
    )
    assert collect_rows(trend_df.select("local_hour", "avg_aqi")) == [
        ("2026-06-01 07:00", 120)
    ]
    assert collect_rows(cards_df.select("short_name", "label")) == [
        ("rth", "Sensitive")
    ]
    assert collect_rows(points_df.select("lat", "predicted", "delta")) == [
        (1.5, 99, -21.0)
    ]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "scored")).select("aqi", "ml_predicted_aqi")
    ) == [(120, 99.0)]


def test_follow_and_maintain_produce_same_forecast(spark, tmp_path, run):
    run(
        "follow --payloads @payloads.parquet --raw @raw --marts @followed --checkpoint @following --strict"
    )
    run(
        "maintain --mart predictions --raw @raw --marts @maintained --checkpoint @maintaining"
    )
    follow_store, maintain_store = (
        MartStore(spark, f"{tmp_path}/{root}") for root in ("followed", "maintained")
    )
    assert_same_frames(follow_store.read(PREDICTIONS), maintain_store.read(PREDICTIONS))
    assert follow_store.read(PREDICTIONS).first().predicted_aqi_next_hour == 123


def test_watch_and_merge_process_backfilled_data(spark, tmp_path, run):
    readings = [
        reading("north", iso_timestamp(days=day), aqi, landed_at=at(days=day))
        for day, aqi in [(0, 20), (0, 20), (1, 80)]
    ]
    add_file(tmp_path, "aqi_readings", readings)
    run("backfill --tables @ --raw @raw --load june")
    for table in LIVE_TABLES:
        run(
            f"watch --table {table} --raw @raw --output @{table} --checkpoint @watching/{table}"
        )
    run("merge --raw @raw --output @merged")

    assert (
        CurrentConditions(spark, f"{tmp_path}/current_conditions").read().first().aqi
        == 80
    )
    assert (
        CategoryChanges(spark, f"{tmp_path}/category_changes")
        .read()
        .first()
        .previous_category
        == "Good"
    )
    assert [
        row[:2]
        for row in collect_rows(
            FinalizedHours(spark, f"{tmp_path}/closed_hours").read()
        )
    ] == [("2026-06-01 00:00", 20.0)]
    assert spark.read.parquet(f"{tmp_path}/distinct_records").count() == 2
    assert (
        IncrementalStationSummary(spark, f"{tmp_path}/merged/station_summary")
        .read()
        .first()
        .total_records
        == 3
    )


def test_restarted_relay_publishes_only_new_responses(spark, tmp_path, run):
    run("relay --payloads @payloads.parquet --topics @topics --checkpoint @relaying")
    add_file(tmp_path, "payloads", [make_payload(3, "uv", {"result": {}})])
    run("relay --payloads @payloads.parquet --topics @topics --checkpoint @relaying")
    assert sorted(
        row.message_id for row in spark.read.parquet(str(tmp_path / "topics")).collect()
    ) == [0, 1, 2, 3]


def test_queries_are_run_by_name(spark, tmp_path, run):
    run("query --name ingest.normalize_traffic --tables @ --output @result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    with pytest.raises(SystemExit):
        run("query --name ingest.nothing --tables @ --output @result")


def test_query_uses_city_and_run_time_options(spark, tmp_path, run):
    add_file(tmp_path, "aqi_readings", [reading("north", iso_timestamp(), 20)])
    for table in ("sites", "pollutant_history"):
        add_file(tmp_path, table, [])
    (tmp_path / "city.json").write_text(json.dumps({"dry_months": [1, 3]}))
    run(
        "query --name learning.serving_features --tables @ --output @out --city @city.json --run-time 2031-02-03"
    )
    features_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_rows(features_df.select("year", "month", "is_dry_season")) == [
        (2031, 2, 1)
    ]
