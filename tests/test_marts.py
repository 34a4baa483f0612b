"""Tests for data cleaning, the six marts, the refresh job and dashboard metrics."""

import json
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from hazeline import marts
from hazeline.feeds import AQI, FEEDS, TRAFFIC, UV, WEATHER
from hazeline.operators import dashboard, summaries
from hazeline.operators.cleaning import clean
from hazeline.operators.forecast import predict_next_hour_aqi, build_rule_forecast
from hazeline.plans.refresh import MissingFeedError, refresh_marts
from hazeline.plans.snapshots import (
    SECTIONS,
    publish_dashboard_snapshot,
    publish_views,
    read_dashboard_snapshot,
    read_views,
)
from hazeline.queries import serving
from hazeline.sources.mart_store import MartStore
from hazeline.sources.prediction_store import LOG_SCHEMA
from hazeline.sources.raw_history import RawHistory
from hazeline.sources.tables import DOCUMENT_SCHEMA, Tables
from tests.builders import (
    START,
    evaluate_column,
    make_df,
    reading,
    record,
    records,
    iso_timestamp,
)
from tests.comparison import (
    MART_SQL,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)


def make_cleaned_records(spark, feed, rows):
    return clean(records(spark, feed, rows), feed)


def test_station_summary_excludes_invalid_readings(spark):
    rows = [
        reading("a", iso_timestamp(), 40, pm25=10),
        reading("a", iso_timestamp(), " 60.9 "),
        reading("a", iso_timestamp(), "-", pm25=99),
        reading("a", "unknown", 500, pm25=99),
        reading(None, iso_timestamp(), 500),
        reading("", iso_timestamp(), 7),
    ]
    expected = [
        ("a", 50.0, 60, 40, 10.0, None, None, 2),
        ("", 7.0, 7, 7, None, None, None, 1),
    ]
    assert_same_rows(
        collect_rows(summaries.station_summary(make_cleaned_records(spark, AQI, rows))),
        expected,
    )


def test_weather_summary_uses_latest_description_even_if_null(spark):
    observations = [
        ("newest-is-null", iso_timestamp(), "rain"),
        ("newest-is-null", iso_timestamp(hours=1), None),
        ("tied", iso_timestamp(), "haze"),
        ("tied", iso_timestamp(), "éclair"),
        ("tied", iso_timestamp(), None),
        (None, "unknown", "storm"),
        (None, iso_timestamp(), "calm"),
    ]
    rows = [
        record(station=station, timestamp=ts, weather_desc=desc, temp=20)
        for station, ts, desc in observations
    ]
    summary = summaries.weather_summary(make_cleaned_records(spark, WEATHER, rows))
    expected = {"newest-is-null": None, "tied": "éclair", None: "calm"}
    assert dict(collect_rows(summary.select("station", "weather_desc"))) == expected


def test_uv_summary_uses_uv_max_for_peak_and_returns_one_row_for_empty_feed(spark):
    uv = make_cleaned_records(
        spark, UV, [record(uv=1, uv_max=9), record(uv=3, uv_max=8)]
    )
    assert collect_rows(summaries.uv_summary(uv)) == [(2.0, 9.0, None, 2)]
    assert collect_rows(summaries.uv_summary(make_cleaned_records(spark, UV, []))) == [
        (None, None, None, 0)
    ]


def test_forecast_rule_branches(spark):
    expected = {
        (100, 80, 1, 50): 115,
        (100, 80, 6, 50): 90,
        (100, None, 6, 50): 90,
        (100, 70, 1, 50): 102,
        (100, 80, 2, 50): 102,
        (100, 80, 5, 50): 102,
        (100, 80, None, 50): 102,
        (50.9, 60, 3, 0): 50,
    }
    forecast = predict_next_hour_aqi(*map(F.col, "ahwc"))
    assert evaluate_column(
        spark, "a double, h double, w double, c double", expected, forecast
    ) == [*expected.values()]


def test_forecast_uses_latest_coordinate_pair_and_averages_congestion_over_readings(
    spark,
):
    coordinates = [
        (iso_timestamp(), 9, 9),
        (iso_timestamp(hours=1), 2, None),
        (iso_timestamp(hours=1), 1, 5),
    ]
    readings = make_cleaned_records(
        spark,
        AQI,
        [reading("a", ts, 320, lat=lat, lon=lon) for ts, lat, lon in coordinates],
    )
    traffic_rows = [("x", 10), ("x", 20), ("x", 30), ("y", 80), (None, 100)]
    traffic = make_cleaned_records(
        spark,
        TRAFFIC,
        [
            record(point=point, congestion_pct=percent)
            for point, percent in traffic_rows
        ],
    )
    expected = ("a", 320.0, None, None, 2.0, None, 35.0, 321, "Very Unhealthy")
    assert collect_rows(build_rule_forecast(readings, traffic)) == [expected]


@pytest.mark.parametrize(
    "raw_format, mart_format", [("json", "parquet"), ("parquet", "json")]
)
def test_refresh_writes_all_columns_of_every_mart(
    spark, small_tables, tmp_path, raw_format, mart_format
):
    all_records = Tables(spark, small_tables).all_records()
    history = RawHistory(spark, str(tmp_path / "raw"), raw_format)
    store = MartStore(spark, str(tmp_path / "marts"), mart_format)
    history.append(all_records, "backfill")
    assert refresh_marts(history, store) == {
        feed.name: all_records[feed].count() for feed in FEEDS
    }
    for mart, sql in MART_SQL.items():
        assert_matches_sql(store.read(mart), sql, small_tables)


def test_refresh_without_optional_feeds_preserves_their_marts_and_forecasts_without_traffic(
    spark, tmp_path
):
    store = MartStore(spark, str(tmp_path / "marts"))
    history_with_traffic, aqi_only_history = (
        RawHistory(spark, str(tmp_path / name)) for name in ("full", "bare")
    )
    aqi_df = records(
        spark, AQI, [reading("a", iso_timestamp(), 100), reading(None, None, None)]
    )
    history_with_traffic.append(
        {
            AQI: aqi_df,
            TRAFFIC: records(spark, TRAFFIC, [record(point="x", congestion_pct=80)]),
        },
        "all",
    )
    aqi_only_history.append({AQI: aqi_df}, "all")

    refresh_marts(history_with_traffic, store)
    assert store.read(marts.PREDICTIONS).first().predicted_aqi_next_hour == 104
    assert refresh_marts(aqi_only_history, store) == {
        "aqi": 2,
        "weather": 0,
        "traffic": 0,
        "uv": 0,
    }
    assert collect_rows(
        store.read(marts.PREDICTIONS).select("predicted_aqi_next_hour")
    ) == [(100,)]
    assert collect_rows(
        store.read(marts.TRAFFIC_SUMMARY).select("point", "traffic_status")
    ) == [("x", "Heavy")]
    assert store.read(marts.UV_SUMMARY).isEmpty()


def test_refresh_without_aqi_feed_fails_before_writing(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path / "raw"))
    history.append({UV: records(spark, UV, [record(uv=1)])}, "all")
    with pytest.raises(MissingFeedError):
        refresh_marts(history, MartStore(spark, str(tmp_path / "marts")))
    assert not (tmp_path / "marts").exists()


def test_aqi_is_categorized_before_rounding_for_cards_and_after_for_map_markers(spark):
    summary = make_df(
        spark,
        marts.STATION_SUMMARY.schema,
        [{"station": "velmora-a", "avg_aqi": 50.4, "avg_temp": 0}],
    )
    assert collect_rows(
        dashboard.station_cards(summary).select(
            "short_name", "aqi", "label", "pm25", "temp"
        )
    ) == [("a", 50, "Moderate", None, 0.0)]
    schema = "station string, current_aqi double, ml_predicted_aqi double, lat double, lon double"
    predictions = make_df(
        spark,
        schema,
        [("velmora-é", 50.36, 50.4, 0, 0), ("nowhere", 80, 80.06, None, 1)],
    )
    assert collect_rows(dashboard.map_points(predictions)) == [
        ("velmora-é", 0.0, 0.0, 50, 50, "Good", "#4ade80", 0.0)
    ]
    comparison = dashboard.prediction_comparison(predictions).select(
        "chart_label", "predicted_label", "trend"
    )
    assert collect_rows(comparison) == [
        ("É", "Moderate", "down"),
        ("NOWHERE", "Moderate", "up"),
    ]


def test_congestion_bar_width_is_capped_and_preserves_nulls(spark):
    summary = make_df(
        spark,
        marts.TRAFFIC_SUMMARY.schema,
        [{"avg_congestion": value} for value in (59.5, 140, None)],
    )
    bars = dashboard.traffic_panel(summary).select("percent", "bar_width", "color")
    assert collect_rows(bars) == [
        (60, 60, "#fb923c"),
        (140, 100, "#f87171"),
        (None, None, "#4ade80"),
    ]


def test_snapshot_contains_all_rows_of_source_marts(spark, small_tables):
    entries = serving.dashboard_snapshot(spark, small_tables).collect()
    assert {entry.timestamp for entry in entries} == {"2026-06-04T06:00:00"}
    with connect_duckdb(small_tables) as connection:
        for section, mart in SECTIONS.items():
            result = connection.sql(MART_SQL[mart])
            expected_rows = [
                dict(zip(result.columns, row)) for row in result.fetchall()
            ]
            published = {
                entry.entry: entry for entry in entries if entry.section == section
            }
            assert len(published) == len(expected_rows)
            for row in expected_rows:
                entry = published[row.get(mart.entry)]
                assert json.loads(entry.item) == pytest.approx(row)
                expected_metrics = (
                    row.get("position"),
                    row[mart.headline],
                    row["total_records"],
                )
                assert (
                    entry.position,
                    entry.headline,
                    entry.total_records,
                ) == pytest.approx(expected_metrics)


def test_missing_marts_produce_empty_sections_and_views(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "absent"))
    publish_dashboard_snapshot(store, str(tmp_path), START)
    assert read_dashboard_snapshot(spark, str(tmp_path)).isEmpty()
    assert list(json.loads((tmp_path / "snapshot.json").read_text())) == [
        "version",
        "path",
        "timestamp",
        *SECTIONS,
    ]
    assert dashboard.trend_view(store.read(marts.TIMESERIES)).isEmpty()


def test_failed_write_preserves_previous_mart_and_snapshot(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "marts"))
    mart = marts.WEATHER_SUMMARY
    snapshot_dir = str(tmp_path / "site")
    store.replace(mart, make_df(spark, mart.schema, [{"station": "earlier"}]))
    publish_dashboard_snapshot(store, snapshot_dir, START)

    updated_df = make_df(
        spark, mart.schema, [{"station": str(i)} for i in range(40)]
    ).repartition(4)
    failing_df = updated_df.withColumn(
        "station", F.expr("IF(station = '39', raise_error('disk full'), station)")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        store.replace(mart, failing_df)
    failing_entries = dashboard.to_dashboard_entries(failing_df, "station", "avg_temp")
    with mock.patch.object(MartStore, "read_entries", return_value=failing_entries):
        with pytest.raises(SparkRuntimeException, match="disk full"):
            publish_dashboard_snapshot(store, snapshot_dir, START)
    assert collect_rows(store.read(mart).select("station")) == [("earlier",)]
    assert collect_rows(
        read_dashboard_snapshot(spark, snapshot_dir).select("entry")
    ) == [("earlier",)]


def test_mart_replacement_keeps_recent_versions_readable_and_limits_retention(
    spark, tmp_path
):
    store = MartStore(spark, str(tmp_path))
    mart = marts.UV_SUMMARY
    version_dfs = []
    for i in range(5):
        store.replace(mart, make_df(spark, mart.schema, [{"total_records": i}]))
        version_dfs.append(store.read(mart))
    assert [df.first().total_records for df in version_dfs[-3:]] == [2, 3, 4]
    assert len(list(tmp_path.glob("uv_summary/slot-*"))) == 3


def test_published_views_match_reference_sql(spark, small_tables):
    sections = {
        "hourly_timeseries": (MART_SQL[marts.TIMESERIES], "hour_bucket", "avg_aqi"),
        "trend_view": (serving.TREND_VIEW_SQL, "hour_bucket", "avg_aqi"),
        "station_cards": (serving.STATION_CARDS_SQL, "station", "aqi"),
        "weather_cards": (serving.WEATHER_CARDS_SQL, "station", "temp"),
        "traffic_panel": (serving.TRAFFIC_PANEL_SQL, "point", "percent"),
        "uv_panel": (serving.UV_PANEL_SQL, None, "uv"),
        "prediction_comparison": (
            serving.PREDICTION_COMPARISON_SQL,
            "station",
            "predicted",
        ),
        "map_points": (serving.MAP_POINTS_SQL, "station", "predicted"),
        "importance_ranking": (serving.IMPORTANCE_RANKING_SQL, "feature", "pct"),
    }
    entries = serving.publish_dashboard(spark, small_tables)
    assert entries.columns == [
        "section",
        "entry",
        "position",
        "headline",
        "item",
        "timestamp",
    ]
    published = {(entry.section, entry.entry): entry for entry in entries.collect()}
    with connect_duckdb(small_tables) as connection:
        for section, (sql, key_col, metric_col) in sections.items():
            result = connection.sql(sql)
            for row in [dict(zip(result.columns, row)) for row in result.fetchall()]:
                entry = published.pop((section, row.get(key_col)))
                assert json.loads(entry.item) == pytest.approx(row)
                assert (entry.position, entry.headline) == pytest.approx(
                    (row.get("position"), row[metric_col])
                )
                assert entry.timestamp == "2026-06-04T06:00:00"
    assert not published


def test_views_without_input_are_empty_and_timeseries_is_published_sorted(
    spark, tmp_path
):
    store = MartStore(spark, str(tmp_path / "marts"))
    hours = [f"2026-06-01 {hour:02}:00" for hour in range(24)]
    store.replace(
        marts.TIMESERIES,
        make_df(spark, marts.TIMESERIES.columns, [(hour, 1.0) for hour in hours[::-1]]),
    )
    publish_views(
        store,
        make_df(spark, LOG_SCHEMA, []),
        make_df(spark, DOCUMENT_SCHEMA, []),
        str(tmp_path),
        START,
    )
    assert {row.section for row in read_views(spark, str(tmp_path)).collect()} == {
        "hourly_timeseries",
        "trend_view",
    }
    timeseries_dir = (
        tmp_path
        / json.loads((tmp_path / "snapshot.json").read_text())["hourly_timeseries"]
    )
    lines = [
        line
        for path in sorted(timeseries_dir.glob("part-*"))
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["entry"] for line in lines] == hours
