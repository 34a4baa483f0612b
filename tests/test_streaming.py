"""Verify that streaming results match batch results regardless of micro-batch boundaries, restarts or crashes."""

import os
import random
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazeline import marts
from hazeline.feeds import AQI, FEEDS, TRAFFIC, UV, WEATHER
from hazeline.operators.messages import decode_messages, extract_feed_records
from hazeline.operators.payloads import normalize
from hazeline.plans.refresh import refresh_marts
from hazeline.queries import streams
from hazeline.session import session_settings
from hazeline.sources import files
from hazeline.sources.mart_store import MartStore
from hazeline.sources.raw_history import PARTITION_COLUMNS, RawHistory
from hazeline.sources.tables import MESSAGE_SCHEMA, Tables
from hazeline.sources.topics import FileTopics
from hazeline.streaming.category_changes import CategoryChanges
from hazeline.streaming.closed_hours import DELIVERED_LATE, LANDED_LATE, FinalizedHours
from hazeline.streaming.current_conditions import CurrentConditions
from hazeline.streaming.landing import (
    land_messages,
    land_deduplicated_records,
    land_payloads_and_refresh,
)
from hazeline.streaming.live_marts import (
    SUMMARY_SOURCES,
    maintain_forecast,
    maintain_summary,
)
from tests.builders import (
    at,
    make_df,
    make_message,
    make_payload,
    reading,
    record,
    records,
    iso_timestamp,
)
from tests.comparison import (
    MART_SQL,
    assert_matches_sql,
    assert_same_frames,
    collect_rows,
)


@pytest.mark.parametrize("mart", SUMMARY_SOURCES, ids=lambda mart: mart.name)
def test_streaming_summary_matches_batch_mart(spark, small_tables, rig, mart):
    feed, _ = SUMMARY_SOURCES[mart]
    store = MartStore(spark, rig.output)
    rig.replay(
        small_tables,
        [f"{feed.name}_readings"],
        lambda: maintain_summary(
            rig.inbox.record_stream(feed), mart, store, rig.runner
        ),
    )
    assert_matches_sql(store.read(mart), MART_SQL[mart], small_tables)
    assert any(
        Path(rig.runner.checkpoint).rglob("*.changelog")
    ), "the state is kept in RocksDB"


def test_file_with_old_modification_time_is_read_after_restart(spark, rig):
    store = MartStore(spark, rig.output)
    for age in (timedelta(), timedelta(days=30)):
        mtime = time.time() - age.total_seconds()
        os.utime(rig.deliver("uv_readings", [record(uv=1)]), (mtime, mtime))
        maintain_summary(
            rig.inbox.record_stream(UV), marts.UV_SUMMARY, store, rig.runner
        ).awaitTermination()
    assert store.read(marts.UV_SUMMARY).first().total_records == 2


def test_uv_summary_returns_one_row_without_input_files(spark, tmp_path):
    (tmp_path / "uv_readings.parquet").mkdir()
    assert collect_rows(streams.stream_uv_summary(spark, str(tmp_path))) == [
        (None, None, None, 0)
    ]


def test_streaming_forecast_matches_batch_mart(spark, small_tables, rig):
    store = MartStore(spark, rig.output)
    rig.replay(
        small_tables,
        ["aqi_readings", "traffic_readings"],
        lambda: maintain_forecast(
            rig.inbox.record_stream(AQI),
            rig.inbox.record_stream(TRAFFIC),
            store,
            rig.runner,
        ),
    )
    assert_matches_sql(
        store.read(marts.PREDICTIONS), MART_SQL[marts.PREDICTIONS], small_tables
    )


def test_current_conditions_do_not_depend_on_arrival_order(spark, small_tables, rig):
    conditions = CurrentConditions(spark, rig.output)
    rig.replay(
        small_tables,
        ["aqi_readings", "weather_readings"],
        lambda: conditions.follow(
            rig.inbox.record_stream(AQI), rig.inbox.record_stream(WEATHER), rig.runner
        ),
    )
    assert_matches_sql(
        conditions.read(), streams.STREAM_CURRENT_CONDITIONS_SQL, small_tables
    )


def test_category_changes_do_not_depend_on_arrival_order(spark, small_tables, rig):
    changes = CategoryChanges(spark, rig.output)
    rig.replay(
        small_tables,
        ["aqi_readings"],
        lambda: changes.follow(rig.inbox.record_stream(AQI), rig.runner),
    )
    assert_matches_sql(
        changes.read(), streams.STREAM_CATEGORY_CHANGES_SQL, small_tables
    )


def test_late_readings_insert_update_and_retract_category_changes_across_days(
    spark, rig
):
    changes = CategoryChanges(spark, rig.output)

    def process_batch(*rows):
        rig.deliver("aqi_readings", rows)
        changes.follow(rig.inbox.record_stream(AQI), rig.runner).awaitTermination()
        return sorted(
            collect_rows(
                changes.read().select(
                    "station", "hour_bucket", "previous_category", "aqi_category"
                )
            )
        )

    assert (
        process_batch(
            reading("a", iso_timestamp(), 10), reading("b", iso_timestamp(), 10)
        )
        == []
    )
    assert process_batch(reading("a", iso_timestamp(days=5), 80)) == [
        ("a", "2026-06-06 00:00", "Good", "Moderate")
    ]
    assert process_batch(reading("b", iso_timestamp(days=5), 20)) == [
        ("a", "2026-06-06 00:00", "Good", "Moderate")
    ]
    assert process_batch(reading("a", iso_timestamp(days=5), 250)) == [
        ("a", "2026-06-06 00:00", "Good", "Unhealthy")
    ]
    assert process_batch(reading("a", "unknown", 1)) == [
        ("a", "2026-06-06 00:00", "Good", "Unhealthy")
    ]
    assert process_batch(reading("a", iso_timestamp(), 330)) == []


def test_category_changes_handle_out_of_order_hours_across_date_gaps(spark, rig):
    changes = CategoryChanges(spark, rig.output)
    rng = random.Random(7)
    for _ in range(4):
        keys = [
            (
                f"s{rng.randrange(25)}",
                iso_timestamp(days=rng.randrange(7), hours=rng.randrange(2)),
            )
            for _ in range(40)
        ]
        rig.deliver("aqi_readings", [reading(*key, rng.randrange(160)) for key in keys])
        changes.follow(rig.inbox.record_stream(AQI), rig.runner).awaitTermination()
    assert_matches_sql(
        changes.read(), streams.STREAM_CATEGORY_CHANGES_SQL, rig.inbox.folder
    )


def test_new_and_late_readings_do_not_scan_intermediate_day_partitions(spark, rig):
    changes = CategoryChanges(spark, rig.output)
    rig.deliver(
        "aqi_readings", [reading("a", iso_timestamp(days=day), 10) for day in range(4)]
    )
    changes.follow(rig.inbox.record_stream(AQI), rig.runner).awaitTermination()
    # Temporarily corrupt the intermediate partitions so that the next batch fails if it reads them.
    file_backups = {
        path: path.read_bytes()
        for path in Path(rig.output).glob("hours/rows/day=2026-06-0[34]/*/part-*")
    }
    for path in file_backups:
        path.write_text("not parquet")
    next_day_readings = [
        reading("a", iso_timestamp(days=4), 80),
        reading("newcomer", iso_timestamp(days=4), 80),
    ]
    rig.deliver(
        "aqi_readings", [*next_day_readings, reading("a", iso_timestamp(), 190)]
    )
    changes.follow(rig.inbox.record_stream(AQI), rig.runner).awaitTermination()
    for path, content in file_backups.items():
        path.write_bytes(content)
    assert len(file_backups) == 2 and changes.read().count() == 2
    assert_matches_sql(
        changes.read(), streams.STREAM_CATEGORY_CHANGES_SQL, rig.inbox.folder
    )


def test_records_are_written_exactly_once_across_restarts(spark, small_tables, rig):
    settings_before = spark.conf.getAll
    rig.replay(
        small_tables,
        ["aqi_readings"],
        lambda: land_deduplicated_records(
            rig.inbox.record_stream(AQI), AQI, rig.output, rig.runner
        ),
    )
    assert_matches_sql(
        spark.read.parquet(rig.output),
        streams.STREAM_DROP_REDELIVERED_SQL,
        small_tables,
    )
    assert spark.conf.getAll == settings_before
    assert any(
        Path(rig.runner.checkpoint).rglob("*.changelog")
    ), "the state is kept in RocksDB"


def test_local_session_defaults_to_one_state_partition_per_core(spark, rig):
    rig.deliver("uv_readings", [record()])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        spark.conf.unset("spark.sql.shuffle.partitions")
        land_deduplicated_records(
            rig.inbox.record_stream(UV), UV, rig.output, rig.runner
        ).awaitTermination()
    partitions = list(Path(rig.runner.checkpoint).glob("state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_query_with_processing_time_trigger_keeps_running(spark, rig):
    store = MartStore(spark, rig.output)
    runner = replace(rig.runner, every="200 milliseconds")
    rig.deliver("uv_readings", [])
    query = maintain_summary(
        rig.inbox.record_stream(UV), marts.UV_SUMMARY, store, runner
    )
    try:
        for uv, expected in [(2, 2.0), (4, 3.0)]:
            rig.deliver("uv_readings", [record(uv=uv)])
            # Wait twice: the first call may return on a trigger that listed the directory before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert store.read(marts.UV_SUMMARY).first().avg_uv == expected
    finally:
        query.stop()


@pytest.mark.parametrize(
    "remember_for, copies", [(None, 1), ("1 day", 1), ("1 millisecond", 2)]
)
def test_duplicates_are_dropped_within_state_retention_period(
    spark, rig, remember_for, copies
):
    batches = [[(0.0, 0), (-0.0, 0)], [(5.0, 10)], [(6.0, 10)], [(0.0, 11)]]
    for batch in batches:
        rig.deliver(
            "uv_readings", [record(uv=uv, landed_at=at(days=day)) for uv, day in batch]
        )
        land_deduplicated_records(
            rig.inbox.record_stream(UV), UV, rig.output, rig.runner, remember_for
        ).awaitTermination()
    assert spark.read.parquet(rig.output).filter("uv = 0").count() == copies


def test_deduplication_with_bounded_state_keeps_late_unique_records(spark, rig):
    for uv, day in [(1, 30), (2, 30), (3, 0)]:
        rig.deliver("uv_readings", [record(uv=uv, landed_at=at(days=day))])
        land_deduplicated_records(
            rig.inbox.record_stream(UV), UV, rig.output, rig.runner, "1 day"
        ).awaitTermination()
    assert spark.read.parquet(rig.output).count() == 3


def test_finalized_hours_are_appended_once_and_late_readings_are_quarantined(
    spark, rig
):
    hours = FinalizedHours(spark, rig.output, timedelta(hours=1))

    def process_batch(*rows):
        readings = [
            reading(
                station,
                iso_timestamp(minutes=event_minute),
                aqi,
                landed_at=at(minutes=landing_minute),
            )
            for station, event_minute, landing_minute, aqi in rows
        ]
        rig.deliver("aqi_readings", readings)
        return run_query()

    def run_query():
        hours.follow(rig.inbox.record_stream(AQI), rig.runner).awaitTermination()
        return sorted(collect_rows(hours.read().select("hour_bucket", "avg_aqi")))

    expected = [
        ("2026-06-01 00:00", 20.0),
        ("2026-06-01 01:00", 50.0),
        ("2026-06-01 02:00", 70.0),
    ]
    assert process_batch(("a", 0, 0, 10), ("a", 110, 110, 50)) == []
    assert process_batch(("wrong-clock", 500_000, 111, 1)) == []
    assert (
        process_batch(
            ("in-time", 5, 119, 30), ("just-late", 5, 120, 900), ("a", 130, 130, 70)
        )
        == expected[:1]
    )
    assert (
        process_batch(
            ("too-late", 5, 470, 900), ("restored", 5, 6, 900), ("a", 480, 480, 1)
        )
        == expected
    )
    rig.forget_last_commit()
    assert run_query() == expected
    quarantined_rows = sorted(
        collect_rows(hours.set_aside().select("station", "reason"))
    )
    assert quarantined_rows == [
        ("just-late", LANDED_LATE),
        ("restored", DELIVERED_LATE),
        ("too-late", LANDED_LATE),
    ]


def test_finalized_hours_do_not_depend_on_file_layout_or_batch_size(
    spark, small_tables, rig, monkeypatch
):
    monkeypatch.setattr(files, "MAX_BYTES_PER_BATCH", 1)
    readings = pq.read_table(f"{small_tables}/aqi_readings.parquet")
    shuffled_indices = random.Random(6).sample(range(len(readings)), len(readings))
    for file_index in range(4):
        rig.deliver("aqi_readings", readings.take(shuffled_indices[file_index::4]))
    finalized_df = streams.stream_closed_hours(spark, rig.inbox.folder)
    assert not finalized_df.isEmpty()
    assert_matches_sql(finalized_df, streams.STREAM_CLOSED_HOURS_SQL, small_tables)


def test_messages_are_written_exactly_once_or_quarantined(spark, small_tables, rig):
    history = RawHistory(spark, rig.output)
    rig.replay(
        small_tables,
        ["feed_messages"],
        lambda: land_messages(rig.inbox.stream("feed_messages"), history, rig.runner),
    )
    messages = Tables(spark, small_tables).read("feed_messages")
    for feed in FEEDS:
        assert_same_frames(
            history.read(feed).drop(*PARTITION_COLUMNS),
            extract_feed_records(messages, feed).select(*feed.columns),
        )
    undecodable_df = (
        decode_messages(messages)
        .filter("feed = 'undecodable'")
        .select("message_id", "topic", "value")
    )
    assert not undecodable_df.isEmpty()
    assert_same_frames(history.undecodable().drop(*PARTITION_COLUMNS), undecodable_df)


def test_consumer_group_resumes_and_discovers_new_topics(spark, rig, tmp_path):
    topics = FileTopics(spark, str(tmp_path / "topics"))
    history = RawHistory(spark, rig.output)
    for messages in (
        [],
        [make_message(1, "uv-raw", {"uv": 1}), make_message(2, "status", {})],
        [make_message(3, "aqi-raw", {})],
    ):
        topics.publish(make_df(spark, MESSAGE_SCHEMA, messages))
        land_messages(topics.subscribe(), history, rig.runner).awaitTermination()
    assert [history.read(feed).count() for feed in FEEDS] == [1, 0, 0, 1]


def test_marts_updated_from_payload_stream_match_full_refresh(
    spark, small_tables, rig, tmp_path
):
    history = RawHistory(spark, rig.output)
    live_store, rebuilt_store = (
        MartStore(spark, str(tmp_path / name)) for name in ("live", "rebuilt")
    )
    history.append(
        {
            AQI: records(
                spark, AQI, [reading("backfilled", iso_timestamp(days=-90), 42)]
            )
        },
        "backfill",
    )
    rig.replay(
        small_tables,
        ["payloads"],
        lambda: land_payloads_and_refresh(
            rig.inbox.stream("payloads"), history, live_store, rig.runner
        ),
    )

    payloads = Tables(spark, small_tables).read("payloads")
    for feed in FEEDS:
        streamed_df = history.read(feed).filter(
            F.col("timestamp") != iso_timestamp(days=-90)
        )
        assert_same_frames(
            streamed_df.drop(*PARTITION_COLUMNS),
            normalize(payloads, feed).drop("fetch_id"),
        )
    refresh_marts(history, rebuilt_store)
    for mart in marts.MARTS:
        assert_same_frames(live_store.read(mart), rebuilt_store.read(mart))


def test_live_marts_include_backfill_appended_after_first_run(spark, rig, tmp_path):
    history = RawHistory(spark, rig.output)
    live_store = MartStore(spark, str(tmp_path / "live"))
    rig.deliver(
        "payloads", [make_payload(1, "aqi", {"status": "ok", "data": {"aqi": 120}})]
    )
    land_payloads_and_refresh(
        rig.inbox.stream("payloads"), history, live_store, rig.runner
    ).awaitTermination()
    history.append(
        {AQI: records(spark, AQI, [reading("backfilled", iso_timestamp(), 42)])},
        "backfill",
    )
    land_payloads_and_refresh(
        rig.inbox.stream("payloads"), history, live_store, rig.runner
    ).awaitTermination()
    stations = collect_rows(
        live_store.read(marts.STATION_SUMMARY).select("station", "total_records")
    )
    assert sorted(stations) == [("backfilled", 1), ("north", 1)]
