"""Tests for duplicate detection and shuffle keys in the data quality report."""

import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from hazeline.feeds import AQI, FEEDS, TEXT_COLUMNS, UV, WEATHER
from hazeline.operators.quality import build_quality_report
from tests.builders import at, reading, record, records, iso_timestamp
from tests.comparison import assert_same_rows, collect_rows
from tests.plans import get_executed_plan


def count_records_and_duplicates(feed, df):
    return collect_rows(build_quality_report({feed: df}).select("records", "repeats"))


def test_shuffle_keys_exclude_feed_columns(spark):
    report_df = build_quality_report(
        {feed: records(spark, feed, [record()] * 2) for feed in FEEDS}
    )
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*)\)", get_executed_plan(report_df)
    )
    shuffle_keys = set(re.findall(r"(\w+)#", " ".join(exchanges)))
    assert "landed_date" in shuffle_keys and shuffle_keys.isdisjoint(
        name for feed in FEEDS for name in feed.columns
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_duplicate_detection_uses_null_safe_equality_on_all_columns(spark, feed):
    texts = ["", " ", "null", "a", "A"]
    numbers = [0.0, 0.1, math.nextafter(0.1, 1), math.inf, -math.inf, math.nan]
    variants = [
        {name: value}
        for name in feed.columns
        for value in (texts if name in TEXT_COLUMNS else numbers)
    ]
    rows = [
        fields | {"landed_at": at(hours=hour)}
        for fields in [{}, *variants]
        for hour in (0, 23)
    ]
    assert count_records_and_duplicates(
        feed, records(spark, feed, rows).repartition(3)
    ) == [(len(rows), len(rows) // 2)]


def test_duplicate_detection_ignores_sign_of_zero_and_nan(spark):
    rows = [record(uv=value) for value in (0.0, -0.0, math.nan, -math.nan)]
    assert count_records_and_duplicates(UV, records(spark, UV, rows)) == [(4, 2)]


def test_string_comparison_is_bytewise_and_respects_column_boundaries(spark):
    # Synthetic data: the first two are deliberately invalid UTF-8, and both decode to the third (U+FFFD).
    pairs = [
        (b"\xfe", b""),
        (b"\xff", b""),
        ("\ufffd".encode(), b""),
        (b"a,", b"b"),
        (b"a", b",b"),
    ]
    df = records(
        spark,
        WEATHER,
        [
            record(weather_main=main.hex(), weather_desc=desc.hex())
            for main, desc in pairs
        ],
    )
    df = df.withColumns(
        {
            name: F.unhex(name).cast("string")
            for name in ("weather_main", "weather_desc")
        }
    )
    assert count_records_and_duplicates(WEATHER, df) == [(5, 0)]


def test_daily_report_counts_defects_in_each_duplicate_and_omits_empty_feeds(spark):
    duplicates = [
        reading("a", iso_timestamp(), 1, landed_at=at(minutes=minutes))
        for minutes in (0, 5, 6, 24 * 60)
    ]
    aqi_df = records(spark, AQI, duplicates + [reading(None, None, None)] * 2)
    assert_same_rows(
        collect_rows(build_quality_report({AQI: aqi_df, UV: records(spark, UV, [])})),
        [
            ("aqi", date(2026, 6, 1), 5, 2, 2, 2, 1, 3),
            ("aqi", date(2026, 6, 2), 1, 0, 0, 0, 1, 0),
        ],
    )
