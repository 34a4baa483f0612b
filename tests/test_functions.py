"""Edge-case tests for column functions."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hazeline.functions import bands, clock, geo, labels, numbers
from tests.builders import evaluate_column


def assert_function_outputs(spark, data_type, column_fn, expected):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    results = evaluate_column(
        spark, f"x {data_type}", [(value,) for value in expected], column_fn(F.col("x"))
    )
    assert dict(zip(expected, results)) == expected


def test_parse_iso_time_assumes_utc_unless_offset_is_given(spark):
    expected = {
        "2026-06-01T10:15:30": datetime(2026, 6, 1, 10, 15, 30),
        " 2026-06-01T10:15:30.250000 ": datetime(2026, 6, 1, 10, 15, 30, 250000),
        "2026-06-01 10:15": datetime(2026, 6, 1, 10, 15),
        "2026-06-01T10:15:30Z": datetime(2026, 6, 1, 10, 15, 30),
        "2026-06-01T10:15:30+07:00": datetime(2026, 6, 1, 3, 15, 30),
        "2026-06-01T10:15-0130": datetime(2026, 6, 1, 11, 45),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    assert_function_outputs(spark, "string", clock.parse_iso_time, expected)


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    malformed = [
        None,
        "",
        "unknown",
        "now",
        "2026",
        "10:15:30",
        "2026-06-01",
        "2026-6-1T1:2:3",
    ]
    out_of_range = ["2026-06-31T08:15:00", "0000-00-00T00:00:00", "2026-06-01T24:00:00"]
    assert_function_outputs(
        spark, "string", clock.parse_iso_time, dict.fromkeys(malformed + out_of_range)
    )


def test_timestamp_formatting_matches_python(spark):
    timestamps = [
        datetime(2026, 6, 1, 3, 4, 5),
        datetime(2026, 3, 8, 2, 30, 0, 50),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    assert_function_outputs(
        spark,
        "timestamp",
        clock.iso_text,
        {None: None} | {ts: ts.isoformat() for ts in timestamps},
    )
    buckets = {None: None} | {ts: f"{ts:%Y-%m-%d %H}:00" for ts in timestamps}
    assert_function_outputs(
        spark, "timestamp", lambda ts: clock.hour_bucket(clock.epoch_hour(ts)), buckets
    )


def test_local_time_uses_given_time_zone(spark):
    assert_function_outputs(
        spark,
        "string",
        lambda x: clock.local_hour_bucket(x, "+07:00"),
        {"2024-06-01 18:00": "2024-06-02 01:00"},
    )
    days = {
        datetime(2026, 6, 1, 16, 59, 59): date(2026, 6, 1),
        datetime(2026, 6, 1, 17): date(2026, 6, 2),
    }
    assert_function_outputs(
        spark, "timestamp", lambda ts: clock.local_date(ts, "+07:00"), days
    )
    hours = {datetime(2026, 1, 1, 12): 13, datetime(2026, 7, 1, 12): 14}
    assert_function_outputs(
        spark,
        "timestamp",
        lambda ts: clock.local_hour_of_day(ts, "Europe/Berlin"),
        hours,
    )


def test_parse_run_id_returns_utc_timestamp(spark):
    invalid = dict.fromkeys(["", "latest", "20260631_000000", "2026-06-01"])
    assert_function_outputs(
        spark,
        "string",
        clock.parse_run_id,
        {"20260604_060102": datetime(2026, 6, 4, 6, 1, 2), **invalid},
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2026, 6, 1, 7, tzinfo=timezone(timedelta(hours=7)))
    assert_function_outputs(
        spark,
        "int",
        lambda _: clock.timestamp_literal(aware_datetime),
        {0: datetime(2026, 6, 1)},
    )


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    invalid = dict.fromkeys(
        [
            None,
            "",
            "-",
            "n/a",
            "NaN",
            "Infinity",
            "57f",
            "0x1p3",
            "5 7",
            "1e999",
            "9" * 400,
        ]
    )
    valid = {"57": 57.0, " 57.9 ": 57.9, "-.5": -0.5, "+3.": 3.0, "1e2": 100.0}
    assert_function_outputs(
        spark,
        "string",
        numbers.parse_number,
        valid | {"1e300": 1e300, "0.001e310": 1e307} | invalid,
    )


def test_truncation_and_rounding_to_integers(spark):
    assert_function_outputs(
        spark,
        "double",
        numbers.truncate,
        {57.9: 57, -57.9: -57, 2147483647.9: 2147483647, 3e9: None},
    )
    assert_function_outputs(
        spark,
        "double",
        numbers.round_whole,
        {2.5: 3, 3.5: 4, -2.5: -2, 2.49: 2, None: None},
    )


def test_differences_and_percentages_use_decimal_arithmetic(spark):
    deltas = {80.04: 0.0, 80.05: 0.1, 79.95: -0.1, 75.0: -5.0}
    assert_function_outputs(
        spark, "double", lambda x: numbers.exact_difference(x, F.lit(80.0), 1), deltas
    )
    assert_function_outputs(
        spark,
        "double",
        lambda x: numbers.exact_percent(x, 2),
        {0.01005: 1.01, 0.425415: 42.54},
    )


def test_congestion_matches_python_for_integer_speeds(spark):
    speeds = [
        (speed, free_flow)
        for free_flow in range(1, 131)
        for speed in range(free_flow + 3)
    ]
    edge_cases = {(10, 0): 0, (None, -1): 0, (None, 40): None, (20, None): None}
    congestion = numbers.congestion_pct(F.col("speed"), F.col("free_flow"))
    expected = [
        max(0, round(100 * (1 - speed / free_flow), 1)) for speed, free_flow in speeds
    ]
    assert evaluate_column(
        spark, "speed double, free_flow double", [*speeds, *edge_cases], congestion
    ) == [*expected, *edge_cases.values()]


def test_health_band_upper_bounds_are_inclusive(spark):
    expected = {
        None: None,
        -1: "Good",
        50: "Good",
        50.01: "Moderate",
        100: "Moderate",
        150: "Unhealthy for Sensitive Groups",
        200: "Unhealthy",
        300: "Very Unhealthy",
        301: "Hazardous",
    }
    assert_function_outputs(spark, "double", bands.HEALTH_SCALE.label, expected)
    assert_function_outputs(
        spark, "double", bands.FORECAST_SCALE.label, expected | {301: "Very Unhealthy"}
    )
    assert_function_outputs(
        spark,
        "double",
        bands.DISPLAY_SCALE.label,
        expected | {150: "Sensitive", 301: "Very Unhealthy"},
    )


def test_uv_and_traffic_bands(spark):
    uv = {
        2: "Low",
        2.1: "Moderate",
        5: "Moderate",
        7: "High",
        10: "Very High",
        10.1: "Extreme",
    }
    assert_function_outputs(spark, "double", bands.UV_INDEX_SCALE.label, uv)
    traffic = {
        None: "Light",
        29.9: "Light",
        30: "Moderate",
        59.9: "Moderate",
        60: "Heavy",
    }
    assert_function_outputs(spark, "double", bands.traffic_status, traffic)


def test_remove_first_removes_only_first_occurrence_at_any_position(spark):
    names = {
        "a.b-east": "east",
        "old-a.b-a.b-1": "old-a.b-1",
        "A.B-1": "A.B-1",
        "axb-1": "axb-1",
        "": "",
        None: None,
    }
    assert_function_outputs(
        spark, "string", lambda name: labels.remove_first(name, "a.b-"), names
    )


def test_great_circle_distances(spark):
    pairs = [(0, 0, 0, 90), (0, 80, 1, 80), (12.5, 3, 12.5, 3)]
    distances = evaluate_column(
        spark,
        "a double, b double, c double, d double",
        pairs,
        geo.distance_km(*map(F.col, "abcd")),
    )
    assert distances == pytest.approx([6371 * math.pi / 2, 6371 * math.pi / 180, 0])
