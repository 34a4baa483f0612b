"""Tests for storage round trips, idempotent writes and crash recovery."""

import gzip
import json
import shutil
from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest

from hazeline.feeds import AQI, FEEDS, TRAFFIC, UV
from hazeline.functions.clock import utc_date
from hazeline.operators import lookup, runs
from hazeline.plans.compaction import compact_history, build_compaction_report
from hazeline.plans.daily_loads import IncrementalStationSummary, IncrementalTimeseries
from hazeline.plans.snapshots import publish_ml_snapshot
from hazeline.queries.streams import STREAM_STATION_SUMMARY_SQL
from hazeline.session import session_settings
from hazeline.sources import files, staging
from hazeline.sources.prediction_store import LOG_SCHEMA, PredictionStore
from hazeline.sources.raw_history import PARTITION_COLUMNS, RawHistory
from hazeline.sources.tables import DOCUMENT_SCHEMA, Tables
from hazeline.sources.upsert_table import UpsertTable
from tests.builders import at, make_df, reading, record, records, iso_timestamp
from tests.comparison import (
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    collect_rows,
)
from tests.plans import get_executed_plan, recorded_plans


@contextmanager
def interrupted_at(operation: str, call: int = 1):
    """Simulate a crash on the given call to a file operation and assert that the block raises InterruptedError."""
    module = staging if hasattr(staging, operation) else files
    side_effects = [mock.DEFAULT] * (call - 1) + [InterruptedError]
    with mock.patch.object(
        module, operation, wraps=getattr(module, operation), side_effect=side_effects
    ):
        with pytest.raises(InterruptedError):
            yield


def list_data_files(directory):
    return set(directory.rglob("part-*"))


def test_raw_history_round_trip_preserves_records(spark, small_tables, tmp_path):
    history = RawHistory(spark, str(tmp_path))
    all_records = Tables(spark, small_tables).all_records()
    history.append(all_records, "backfill")
    for feed in FEEDS:
        assert_same_frames(
            history.read(feed).drop(*PARTITION_COLUMNS),
            all_records[feed].drop("landed_at"),
        )


def test_records_are_stored_as_json_lines_partitioned_by_landing_hour(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path))
    late_reading = reading(
        ' "é"\n', iso_timestamp(days=-40), "", landed_at=at(hours=3, minutes=59)
    )
    history.append(
        {AQI: records(spark, AQI, [late_reading, {"landed_at": at(hours=3)}])}, "first"
    )
    (data_file,) = list_data_files(tmp_path / "aqi/year=2026/month=06/day=01/hour=03")
    lines = [json.loads(line) for line in data_file.read_text().splitlines()]
    assert sorted(lines, key=len) == [
        {},
        {"station": ' "é"\n', "timestamp": iso_timestamp(days=-40), "aqi": ""},
    ]
    assert (
        collect_rows(history.read(AQI).select(*PARTITION_COLUMNS))
        == [("2026", "06", "01", "03")] * 2
    )


def test_landing_time_filter_prunes_partitions(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path), "parquet")
    history.append(
        {
            UV: records(
                spark,
                UV,
                [record(uv=1), record(uv=2, landed_at=at(days=1, minutes=70))],
            )
        },
        "both",
    )
    # Corrupt the first day's file so that the query fails if it is read.
    (first_day_file,) = list_data_files(tmp_path / "uv/year=2026/month=06/day=01")
    first_day_file.write_text("not parquet")
    second_day_df = history.records(UV).filter(utc_date("landed_at") > date(2026, 6, 1))
    assert collect_rows(second_day_df.select("uv", "landed_at")) == [
        (2.0, at(days=1, hours=1))
    ]


@pytest.mark.parametrize(
    "operation, call",
    [("write_document", 1), ("move", 1), ("move_files", 1), ("move", 2)],
)
def test_append_is_idempotent_after_interruption(spark, tmp_path, operation, call):
    history = RawHistory(spark, str(tmp_path))
    load = {
        AQI: records(spark, AQI, [record()] * 3),
        UV: records(spark, UV, [record()]),
    }
    history.append(load, "first")
    with interrupted_at(operation, call):
        history.append(load, "second")
    history.append(load, "second")
    assert not history.append(load, "second")
    assert (history.read(AQI).count(), history.read(UV).count()) == (6, 2)


def test_feed_shuffle_excludes_columns_of_other_feeds(spark, tmp_path):
    load = {AQI: records(spark, AQI, [record()]), UV: records(spark, UV, [record()])}
    with recorded_plans(spark) as plans:
        RawHistory(spark, str(tmp_path)).append(load, "both")
    assert sorted(("pm25#" in plan, "ozone#" in plan) for plan in plans) == [
        (False, True),
        (True, False),
    ]


@pytest.mark.parametrize("stops_again", [False, True])
def test_feed_staged_only_by_failed_attempt_is_not_published(
    spark, tmp_path, stops_again
):
    history = RawHistory(spark, str(tmp_path))
    aqi_load = {AQI: records(spark, AQI, [record()])}
    with interrupted_at("write_document"):
        history.append(aqi_load | {UV: records(spark, UV, [record()])}, "load")
    if stops_again:
        with interrupted_at("move_files"):
            history.append(aqi_load, "load")
    history.append(aqi_load, "load")
    assert (history.read(AQI).count(), history.has(UV)) == (1, False)


def test_partition_paths_are_formatted_per_file_not_per_record(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path))
    load = spark.range(3).selectExpr(
        "'uv' AS feed",
        "timestamp_seconds(array(-1, 1709247599, null)[id]) AS landed_at",
    )
    with recorded_plans(spark) as plans:
        history.append_mixed(load.selectExpr("*", "1D AS uv"), "writer")
    assert plans and not any("lpad" in plan.lower() for plan in plans)
    expected = [
        ("1969", "12", "31", "23"),
        ("2024", "02", "29", "22"),
        (None, None, None, None),
    ]
    assert_same_rows(
        collect_rows(history.read(UV).select(*PARTITION_COLUMNS)), expected
    )


def test_load_scans_staged_files_once(spark, tmp_path):
    load = {AQI: records(spark, AQI, [record()]), UV: records(spark, UV, [record()])}
    with recorded_plans(spark, collected=True) as plans:
        RawHistory(spark, str(tmp_path)).append(load, "both")
    assert sum(plan.count("FileScan binaryFile") for plan in plans) == 1


def test_ledger_records_only_partitions_written_by_each_load(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path / "raw é 100%"))
    loads = [
        [
            ("uv", at(), 1),
            ("uv", at(), 1),
            ("uv", at(hours=1), None),
            ("uv", None, 1),
            (None, at(), 1),
        ],
        [],
        [("uv", at(hours=1), 2), ("é: x", at(days=1), 2)],
    ]
    for batch_id, rows in enumerate(loads):
        history.append_mixed(
            make_df(spark, "feed string, landed_at timestamp, uv double", rows),
            "stream",
            batch_id,
        )
    history.append(
        {AQI: records(spark, AQI, []), UV: records(spark, UV, [record()])}, "backfill"
    )

    june = "year=2026/month=06"
    null_partition = "__HIVE_DEFAULT_PARTITION__"
    null_hour_path = "/".join(f"{name}={null_partition}" for name in PARTITION_COLUMNS)
    assert {
        entry.published: entry.hours for entry in history.ledger.accounts().values()
    } == {
        0: {"uv": {f"{june}/day=01/hour=00": 0}},
        2: {
            "uv": {
                f"{june}/day=01/hour=00": 0,
                f"{june}/day=01/hour=01": 2,
                null_hour_path: 0,
            },
            null_partition: {f"{june}/day=01/hour=00": 0},
            "é%3A x": {f"{june}/day=02/hour=00": 2},
        },
    }


def test_retry_completes_load_staged_in_calendar_partitions(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path))
    load = {UV: records(spark, UV, [record(uv=1)])}
    with interrupted_at("move_files"):
        history.append(load, "only")
    (staged_file,) = list_data_files(tmp_path / "_loads")
    partition_dir = staged_file.parent.parent / "year=2026/month=06/day=01/hour=00"
    partition_dir.mkdir(parents=True)
    staged_file.rename(partition_dir / staged_file.name)
    assert not history.append(load, "only")
    assert collect_rows(history.records(UV).select("uv", "landed_at")) == [(1.0, at())]


def test_partial_load_is_hidden_from_incremental_reads_until_completed(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path))
    move_files = staging.move_files
    load = {
        UV: records(spark, UV, [record(landed_at=at(hours=hour)) for hour in range(4)])
    }

    def move_half_then_fail(moves, *roots):
        move_files(moves.limit(2), *roots)
        raise InterruptedError

    with mock.patch.object(staging, "move_files", move_half_then_fail), pytest.raises(
        InterruptedError
    ):
        history.append(load, "only")
    increment = history.since({})
    assert (history.read(UV).count(), increment.records(UV).count()) == (2, 0)
    history.append(load, "only")
    assert (
        history.read(UV).count(),
        history.since(increment.progress).records(UV).count(),
    ) == (4, 4)


def test_appends_to_existing_partitions_avoid_per_file_calls_and_new_ledger_files(
    spark, tmp_path
):
    history = RawHistory(spark, str(tmp_path / "raw é 100%"))
    day_df = spark.range(24).selectExpr(
        "'uv' AS feed", "timestamp_seconds(id * 3600) AS landed_at", "1D AS uv"
    )
    history.append_mixed(day_df, "stream", 0)
    ledger_entry_count = len(list(tmp_path.glob("*/_loads/**/*")))
    with mock.patch.object(files, "move", wraps=files.move) as mock_move:
        for batch_id in (1, 2):
            history.append_mixed(day_df, "stream", batch_id)
    assert all(
        call.args[2].endswith("account.json") for call in mock_move.call_args_list
    )
    assert len(list(tmp_path.glob("*/_loads/**/*"))) == ledger_entry_count > 0
    assert history.read(UV).count() == 72


def test_append_moves_files_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri()
    )
    history = RawHistory(spark, "viewfs://lake/data/raw")
    for load_id in "ab":
        history.append(
            {UV: records(spark, UV, [record(), record(landed_at=at(hours=1))])}, load_id
        )
    assert history.read(UV).count() == 4


def test_large_hourly_partition_is_written_to_multiple_files(spark, tmp_path):
    large_df = spark.range(40_000, numPartitions=8).selectExpr(
        "'aqi' AS feed",
        "timestamp_seconds(0) AS landed_at",
        "sha2(string(id), 256) AS station",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        RawHistory(spark, str(tmp_path)).append_mixed(large_df, "writer")
    assert len(list_data_files(tmp_path / "aqi/year=1970/month=01/day=01/hour=00")) > 4


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_compaction_preserves_rows_and_rewrites_only_changed_partitions(
    spark, tmp_path, file_format
):
    history = RawHistory(spark, str(tmp_path / "raw"), file_format)
    destination = tmp_path / "compacted"
    hourly_readings = [
        reading("a", "unknown", 1),
        reading(None, None, None, landed_at=at(hours=1)),
    ]
    for load_id in "abc":
        history.append({AQI: records(spark, AQI, hourly_readings)}, load_id)
    # Interrupt the first run after it writes the rows but before it records the compacted partitions.
    with interrupted_at("write_document"):
        compact_history(history, str(destination))
    assert list_data_files(destination / "aqi")
    compacted = compact_history(history, str(destination))
    assert_same_rows(
        collect_rows(build_compaction_report(history, compacted)),
        [
            ("aqi", "2026-06-01 00:00", 3, "unknown", "unknown", 3, 1),
            ("aqi", "2026-06-01 01:00", 3, None, None, 3, 1),
        ],
    )

    files_before = list_data_files(destination / "aqi")
    history.append({AQI: records(spark, AQI, hourly_readings[1:])}, "d")
    compact_history(history, str(destination))
    assert [
        path.parent.name for path in files_before & list_data_files(destination / "aqi")
    ] == ["hour=00"]
    assert_same_frames(compacted.read(AQI), history.read(AQI))


def test_compaction_lists_only_partitions_recorded_in_ledger(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path / "raw"))
    destination = str(tmp_path / "compacted")
    history.append({UV: records(spark, UV, [record()])}, "first")
    compact_history(history, destination)
    (tmp_path / "raw/uv/year=2026/month=06/day=01/hour=00/foreign.jsonl").write_text(
        "{}"
    )
    history.append({UV: records(spark, UV, [record(landed_at=at(hours=1))])}, "second")
    assert compact_history(history, destination).read(UV).count() == 2
    assert compact_history(history, destination, everything=True).read(UV).count() == 3


def test_compaction_splits_large_partition_without_increasing_file_count(
    spark, tmp_path
):
    partition = "uv/year=2026/month=06/day=01/hour=00"
    (tmp_path / "raw" / partition).mkdir(parents=True)
    lines = [f'{{"uv": "mistyped", "undeclared": {i}}}' for i in range(6)]
    for i, line in enumerate(lines):
        (tmp_path / "raw" / partition / f"{i}.jsonl").write_text(line)
    compact_history(
        RawHistory(spark, str(tmp_path / "raw")),
        str(tmp_path / "compacted"),
        file_bytes=1,
    )
    compacted_files = list_data_files(tmp_path / "compacted" / partition)
    assert 1 < len(compacted_files) <= 6
    assert (
        sorted(
            line for path in compacted_files for line in path.read_text().splitlines()
        )
        == lines
    )


def make_single_hour_records(spark, count):
    """Return AQI records for `count` distinct stations, all landing in the first hour of 1970."""
    stations = spark.range(count).selectExpr(
        "concat('é-', id) AS station", "timestamp_seconds(0) AS landed_at"
    )
    return stations.unionByName(
        files.empty_dataframe(spark, AQI.schema), allowMissingColumns=True
    ).fillna(1.5)


def test_large_loads_and_compacted_output_are_gzipped_json_lines(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path / "raw"))
    large_df = make_single_hour_records(spark, 50_000)
    small_df = make_single_hour_records(spark, 2)
    history.append({AQI: large_df}, "large")
    (gzip_file,) = list_data_files(tmp_path / "raw/aqi")
    history.append({AQI: small_df}, "small")
    (uncompressed_file,) = list_data_files(tmp_path / "raw/aqi") - {gzip_file}
    compacted = compact_history(history, str(tmp_path / "compacted"))
    (compacted_file,) = list_data_files(tmp_path / "compacted/aqi")

    text = gzip.decompress(gzip_file.read_bytes()) + uncompressed_file.read_bytes()
    assert sorted(gzip.decompress(compacted_file.read_bytes()).splitlines()) == sorted(
        text.splitlines()
    )
    assert max(gzip_file.stat().st_size, compacted_file.stat().st_size) < len(text) / 4
    for store in (history, compacted):
        assert_same_frames(
            store.read(AQI).select(*AQI.columns),
            large_df.union(small_df).select(*AQI.columns),
        )


def test_compaction_sizes_gzipped_files_by_uncompressed_size(spark, tmp_path):
    partition = "uv/year=2026/month=06/day=01/hour=00"
    (tmp_path / "raw" / partition).mkdir(parents=True)
    content = gzip.compress(b'{"uv": 1.0}\n' * 100)
    for i in range(6):
        (tmp_path / "raw" / partition / f"{i}.jsonl.gz").write_bytes(content)
    history = RawHistory(spark, str(tmp_path / "raw"))
    compacted = compact_history(
        history, str(tmp_path / "compacted"), file_bytes=6 * len(content)
    )
    assert 1 < len(list_data_files(tmp_path / "compacted" / partition)) <= 6
    assert compacted.read(UV).count() == 600


def test_compaction_and_report_size_partitions_of_all_feeds_in_one_pass(
    spark, tmp_path
):
    history = RawHistory(spark, str(tmp_path / "raw"))
    history.append({feed: records(spark, feed, [record()]) for feed in FEEDS}, "all")
    with recorded_plans(spark, collected=True) as plans:
        compacted = compact_history(history, str(tmp_path / "compacted"))
    assert sum("FileScan binaryFile" in plan for plan in plans) == 1
    assert sum("FileScan text" in plan for plan in plans) == len(FEEDS)
    assert (
        get_executed_plan(build_compaction_report(history, compacted)).count("Exchange")
        == 3
    ), "one per listing, one for the report"
    with recorded_plans(spark, collected=True) as plans:
        compact_history(history, compacted.root)
    assert not plans, "nothing has grown"


@pytest.mark.parametrize("max_broadcast_bytes", [0, lookup.MAX_BROADCAST_BYTES])
def test_compaction_splits_partitions_independently_per_feed(
    spark, tmp_path, max_broadcast_bytes
):
    hour_path = "year=2026/month=06/day=01/hour=00"
    for partition, line_count in (
        (f"aqi/{hour_path}", 1000),
        (f"uv/{hour_path}", 1),
        ("aqi/year=2026/month=06/day=01/hour=01", 1),
    ):
        (tmp_path / "raw" / partition).mkdir(parents=True)
        for i in range(6):
            (tmp_path / "raw" / partition / f"{i}.jsonl").write_text(
                "{}\n" * line_count
            )
    history = RawHistory(spark, str(tmp_path / "raw"))
    with mock.patch.object(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes):
        compacted = compact_history(
            history, str(tmp_path / "compacted"), file_bytes=3000
        )
    large_partition, *small_partitions = (
        build_compaction_report(history, compacted)
        .orderBy("feed", "landed_hour")
        .collect()
    )
    assert large_partition.records == 6000 and 1 < large_partition.files_after <= 6
    assert [(row.feed, row.records, row.files_after) for row in small_partitions] == [
        ("aqi", 6, 1),
        ("uv", 6, 1),
    ]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_compaction_preserves_duplicate_null_and_undated_records_and_empty_feeds(
    spark, tmp_path, file_format
):
    history = RawHistory(spark, str(tmp_path / "raw"), file_format)
    rows_by_feed = {
        AQI: [record(timestamp=""), record(), record()],
        TRAFFIC: [],
        UV: [{"landed_at": at()}, {}],
    }
    for load_id in "ab":
        history.append(
            {feed: records(spark, feed, rows_by_feed[feed]) for feed in rows_by_feed},
            load_id,
        )
    compacted = compact_history(history, str(tmp_path / "compacted"))
    assert [feed for feed in FEEDS if compacted.has(feed)] == list(rows_by_feed)
    assert_same_rows(
        collect_rows(
            build_compaction_report(history, compacted).filter(
                "landed_hour LIKE '2026%'"
            )
        ),
        [
            ("aqi", "2026-06-01 00:00", 6, "", iso_timestamp(), 2, 1),
            ("uv", "2026-06-01 00:00", 2, None, None, 2, 1),
        ],
    )
    for feed in rows_by_feed:
        assert_same_frames(compacted.read(feed), history.read(feed))


def test_compaction_rejects_destination_overlapping_source(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        compact_history(RawHistory(spark, str(tmp_path)), f"file:{tmp_path}/aqi/")


def test_incremental_summary_matches_full_recompute(spark, small_tables, tmp_path):
    summary = IncrementalStationSummary(spark, str(tmp_path))
    aqi_records = Tables(spark, small_tables).records(AQI)
    assert summary.merge(aqi_records) == sorted(summary.table.progress())
    assert summary.merge(aqi_records) == []
    assert_matches_sql(
        summary.read().drop("last_load"), STREAM_STATION_SUMMARY_SQL, small_tables
    )


@pytest.mark.parametrize("operation", ["replace_partitions", "write_document", "move"])
def test_merge_is_idempotent_after_interruption(spark, tmp_path, operation):
    summary = IncrementalStationSummary(spark, str(tmp_path))
    summary.merge(
        records(
            spark,
            AQI,
            [reading("a", iso_timestamp(), 10), reading("b", iso_timestamp(), 5)],
        )
    )
    second_day_df = records(
        spark, AQI, [reading("a", iso_timestamp(), 30, landed_at=at(days=1))]
    )
    with interrupted_at(operation):
        summary.merge(second_day_df)
    summary.merge(second_day_df)
    merged_df = summary.read().select(
        "station", "avg_aqi", "total_records", "last_load"
    )
    assert_same_rows(
        collect_rows(merged_df),
        [("a", 20.0, 2, date(2026, 6, 2)), ("b", 5.0, 1, date(2026, 6, 1))],
    )


def test_catch_up_includes_backfills_and_new_rows_for_merged_days(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path / "raw"), "parquet")
    summary = IncrementalStationSummary(spark, str(tmp_path / "summary"))
    series = IncrementalTimeseries(spark, str(tmp_path / "series"))
    loads = [
        ("first", 10, at()),
        ("same-hour", 20, at()),
        ("same-hour", 20, at()),
        ("backfill", 60, at(days=-9)),
    ]
    for load_id, aqi, landed_at in loads:
        is_new = history.append(
            {
                AQI: records(
                    spark,
                    AQI,
                    [reading("a", iso_timestamp(), aqi, landed_at=landed_at)],
                )
            },
            load_id,
        )
        assert (summary.catch_up(history), series.catch_up(history)) == (is_new, is_new)
        # Corrupt the merged files to verify that they are not read again.
        for merged_file in list_data_files(tmp_path / "raw/aqi"):
            merged_file.write_text("not parquet")
    assert collect_rows(
        summary.read().select("avg_aqi", "total_records", "last_load")
    ) == [(30.0, 3, date(2026, 6, 1))]
    assert collect_rows(series.read().select("avg_aqi", "total_records", "loads")) == [
        (30.0, 3, 2)
    ]


def test_initial_merge_includes_files_missing_from_ledger(spark, tmp_path):
    RawHistory(spark, str(tmp_path / "old")).append(
        {AQI: records(spark, AQI, [reading("a", iso_timestamp(), 10)])}, "load"
    )
    shutil.copytree(tmp_path / "old/aqi", tmp_path / "raw/aqi")
    external_record = {"station": "a", "timestamp": iso_timestamp(), "aqi": "30"}
    (tmp_path / "raw/aqi/year=2026/month=06/day=01/hour=00/foreign.jsonl").write_text(
        json.dumps(external_record)
    )
    summary = IncrementalStationSummary(spark, str(tmp_path / "summary"))
    assert [
        summary.catch_up(RawHistory(spark, str(tmp_path / "raw"))) for _ in range(2)
    ] == [True, False]
    assert collect_rows(summary.read().select("avg_aqi", "total_records")) == [
        (20.0, 2)
    ]


def test_merge_rejects_already_merged_day_with_additional_readings(spark, tmp_path):
    summary = IncrementalStationSummary(spark, str(tmp_path))
    summary.merge(records(spark, AQI, [reading("a", iso_timestamp(), 10)]))
    with pytest.raises(ValueError, match="2026-06-01"):
        summary.merge(
            records(
                spark,
                AQI,
                [reading("a", iso_timestamp(), 10), reading("b", iso_timestamp(), 5)],
            )
        )


def test_single_key_upsert_leaves_other_files_unchanged(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "station string, aqi int", keys=("station",)
    )
    table.upsert(
        {"stream": 0},
        make_df(spark, table.schema, [(f"site-{n}", n) for n in range(200)]),
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in list_data_files(tmp_path)
    }
    assert table.upsert({"stream": 1}, make_df(spark, table.schema, [("site-7", -1)]))
    assert not table.upsert(
        {"stream": 1}, make_df(spark, table.schema, [("site-7", -2)])
    )
    assert (
        len(mtimes_before) == table.buckets
        and {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    )
    assert len(list_data_files(tmp_path) - mtimes_before.keys()) == 1
    assert_same_rows(
        collect_rows(table.read()),
        [(f"site-{n}", -1 if n == 7 else n) for n in range(200)],
    )


def test_late_reading_updates_its_hour_without_rewriting_other_days(spark, tmp_path):
    series = IncrementalTimeseries(spark, str(tmp_path))
    series.merge(
        records(
            spark,
            AQI,
            [reading("a", iso_timestamp(hours=hour), 10) for hour in (-30, 0, 1)],
        )
    )
    other_day_files = list_data_files(tmp_path / "rows/day=2026-05-30")
    series.merge(
        records(
            spark,
            AQI,
            [reading("a", iso_timestamp(minutes=5), 30, landed_at=at(days=2))],
        )
    )
    expected = [
        ("2026-05-30 18:00", 10.0, 1),
        ("2026-06-01 00:00", 20.0, 2),
        ("2026-06-01 01:00", 10.0, 1),
    ]
    assert_same_rows(
        collect_rows(series.read().select("hour_bucket", "avg_aqi", "loads")), expected
    )
    assert other_day_files and other_day_files == list_data_files(
        tmp_path / "rows/day=2026-05-30"
    )


def make_prediction_log(spark, run_id, stations):
    return make_df(
        spark,
        LOG_SCHEMA,
        [{"run_id": run_id, "station": station} for station in stations],
    )


def test_retried_run_overwrites_only_its_own_predictions(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path))
    for run_id, stations in [
        ("20260601_000000", "ab"),
        ("20260602_000000", "ac"),
        ("20260602_000000", "a"),
    ]:
        store.write_runs(make_prediction_log(spark, run_id, stations))
    latest_rows = [("a", "20260602_000000")]
    log_df = store.read_log().select("station", "run_id")
    assert_same_rows(
        collect_rows(log_df),
        [("a", "20260601_000000"), ("b", "20260601_000000"), *latest_rows],
    )
    assert (
        collect_rows(runs.get_latest_run(log_df))
        == collect_rows(store.read_latest_run().select("station", "run_id"))
        == latest_rows
    )


def test_ml_snapshot_is_empty_unless_log_and_metadata_are_readable(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path))

    def publish_and_read_snapshot():
        snapshot_df = publish_ml_snapshot(
            store.read_latest_run(), store.read_metadata(), str(tmp_path / "out")
        )
        header = json.loads((tmp_path / "out/snapshot.json").read_text())
        return (
            collect_rows(snapshot_df.select("station", "mae", "r2")),
            header["metadata"],
        )

    assert publish_and_read_snapshot() == ([], {})
    store.write_runs(make_prediction_log(spark, "20260601_000000", "a"))
    assert publish_and_read_snapshot() == ([], {})
    store.write_metadata({"model_metrics": {"mae": 1.5}})
    assert publish_and_read_snapshot() == (
        [("a", 1.5, None)],
        {"model_metrics": {"mae": 1.5}},
    )
    # Simulate a truncated metadata file.
    files.write_bytes(
        spark, str(tmp_path / "ml_metadata/metadata.json"), b'{"model_metrics": {'
    )
    assert publish_and_read_snapshot() == ([], {})


def test_importance_ranking_ignores_non_numeric_values_and_breaks_ties_by_name(spark):
    importances = {
        "so2": 0.4,
        "co": 0.4,
        "o3": 0.00005,
        "text": "0.9",
        "unknown": None,
        "flag": True,
    }
    documents = make_df(
        spark, DOCUMENT_SCHEMA, [("1", json.dumps({"feature_importance": importances}))]
    )
    expected = [("co", 0.4, 40.0, 1), ("so2", 0.4, 40.0, 2), ("o3", 0.00005, 0.01, 3)]
    assert collect_rows(runs.importance_ranking(documents)) == expected
    history = runs.build_metadata_history(
        documents, make_prediction_log(spark, "2", "ab")
    )
    assert_same_rows(
        collect_rows(
            history.select("run_id", "logged_predictions", "readable", "top_feature")
        ),
        [("1", 0, True, "co"), ("2", 2, False, None)],
    )
