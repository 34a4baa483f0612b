"""Tests for API payload normalization and topic message decoding. Malformed inputs are synthetic."""

import json
from datetime import datetime

import pytest

from hazeline.feeds import AQI, FEEDS, TRAFFIC, UV, WEATHER
from hazeline.operators.messages import decode_messages, extract_feed_records
from hazeline.operators.payloads import normalize, with_rejection_reason
from hazeline.plans.publishing import Quarantine, publish_feeds
from hazeline.queries import ingest
from hazeline.session import DUPLICATE_KEYS_SETTING, session_settings
from hazeline.sources.tables import MESSAGE_SCHEMA, PAYLOAD_SCHEMA, Tables
from hazeline.sources.topics import KafkaTopics, FileTopics, from_kafka_records
from tests.builders import START, at, make_df, make_message, make_payload
from tests.comparison import assert_same_frames, assert_same_rows, collect_rows

INVALID_JSON_OBJECTS = [
    "",
    "<html>busy</html>",
    '{"station": "a", "uv": 1',
    '{"uv": 1} trailing',
    '{"uv": 1}{"uv": 2}',
    '{"uv": 1},{"uv": 2}',
    '{"uv": 1}}',
    '{"uv": 1}]',
    '{"uv": 1}]}',
    '{"uv":1}],"items":[{"uv":2}',
    '{"uv": 1,}',
    '{"uv": tru, "lat": 1}',
    '{"uv": NaN}',
    '{"uv": 01}',
    '{"extra": [1, }, "uv": 1}',
    "{'uv': 1}",
    '[{"uv": 1}]',
    '"{}"',
    '""',
    "null",
    "7",
]
WEATHER_BODY = {
    "main": {"temp": 30, "feels_like": 34, "humidity": 70, "pressure": 1009},
    "wind": {"speed": 2},
    "clouds": {"all": 40},
    "weather": [{"main": "Haze", "description": "thin haze"}],
}


def flatten(spark, feed, bodies, *columns, strict=False):
    """Normalize each payload body and return its selected columns, or None if it is rejected."""
    payloads = make_df(
        spark,
        PAYLOAD_SCHEMA,
        [
            make_payload(fetch_id, feed.name, body)
            for fetch_id, body in enumerate(bodies)
        ],
    )
    rows_by_id = {
        row[0]: row[1:]
        for row in collect_rows(
            normalize(payloads, feed, strict).select("fetch_id", *columns)
        )
    }
    return [rows_by_id.get(fetch_id) for fetch_id in range(len(bodies))]


def assert_flattened_rows(spark, feed, columns, cases):
    bodies, expected = zip(*cases)
    assert flatten(spark, feed, bodies, *columns.split()) == list(expected)


def test_normalizes_aqi_payloads(spark):
    def make_response(**data):
        return {"status": "ok", "data": data}

    cases = [
        (
            make_response(aqi=57, iaqi={"pm25": {"v": 57}, "t": {"v": "29.5"}}),
            ("57", 57.0, 29.5),
        ),
        (
            make_response(
                aqi=100.7, iaqi={"pm25": {"v": "-"}, "t": {"v": True}, "dew": None}
            ),
            ("100.7", None, None),
        ),
        (make_response(aqi="-"), ("-", None, None)),
        (make_response(AQI=5), (None, None, None)),
        (
            '{"status": "error", "status": "ok", "data": {"aqi": 1, "aqi": 2}}',
            ("2", None, None),
        ),
        (make_response(aqi=5, iaqi=None), None),
        (make_response(aqi=5, iaqi={"w": 3}), None),
        ({"status": "OK", "data": {}}, None),
        ({"status": "ok", "data": "{}"}, None),
        ({"data": {}}, None),
    ]
    assert_flattened_rows(spark, AQI, "aqi pm25 temp", cases)


def test_normalizes_weather_payloads(spark):
    cases = [
        (WEATHER_BODY, (30.0, 0.0, 0.0, "thin haze")),
        (
            WEATHER_BODY | {"wind": {"speed": 2, "gust": None}, "rain": {"1h": 0.4}},
            (30.0, None, 0.4, "thin haze"),
        ),
        (
            WEATHER_BODY
            | {"main": WEATHER_BODY["main"] | {"temp": None}, "rain": {"3h": 1}},
            (None, 0.0, 0.0, "thin haze"),
        ),
        (
            WEATHER_BODY | {"weather": [{"main": None, "description": None}]},
            (30.0, 0.0, 0.0, None),
        ),
        (WEATHER_BODY | {"weather": []}, None),
        (WEATHER_BODY | {"rain": None}, None),
        (WEATHER_BODY | {"clouds": 40}, None),
    ]
    assert_flattened_rows(spark, WEATHER, "temp wind_gust rain_1h weather_desc", cases)


def test_normalizes_traffic_payloads(spark):
    def make_response(**flow):
        return {"flowSegmentData": flow}

    cases = [
        (
            make_response(currentSpeed=15, freeFlowSpeed=16, confidence=None),
            (15.0, 16.0, 6.2, None),
        ),
        (make_response(currentSpeed="slow", freeFlowSpeed=0), (None, 0.0, 0.0, 0.0)),
        ({"error": "quota"}, (0.0, 1.0, 100.0, 0.0)),
        (make_response(currentSpeed=None, freeFlowSpeed=40), None),
        (make_response(currentSpeed="20", freeFlowSpeed=40), None),
        (make_response(currentSpeed=20, freeFlowSpeed="40"), None),
        ({"flowSegmentData": []}, None),
    ]
    assert_flattened_rows(
        spark, TRAFFIC, "current_speed free_flow_speed congestion_pct confidence", cases
    )


def test_normalizes_uv_payloads(spark):
    cases = [
        (
            {
                "result": {
                    "uv": 3.5,
                    "uv_time": "noon",
                    "safe_exposure_time": {"st3": None},
                }
            },
            (3.5, "noon", None),
        ),
        ({"result": {"uv": None, "uv_time": None}}, (None, None, 0.0)),
        ({"error": "quota"}, (0.0, "", 0.0)),
        ({"result": {"safe_exposure_time": None}}, None),
        ({"result": None}, None),
    ]
    assert_flattened_rows(spark, UV, "uv uv_time safe_exposure", cases)


def test_parsing_does_not_modify_session_config(spark):
    duplicate_key_body = '{"result": {"uv": 1, "uv": 2}}'
    assert flatten(spark, UV, [duplicate_key_body], "uv") == [(2.0,)]
    with session_settings(spark, {DUPLICATE_KEYS_SETTING: "false"}):
        assert flatten(spark, UV, [duplicate_key_body], "uv") == [None]
        assert spark.conf.get(DUPLICATE_KEYS_SETTING) == "false"


def test_parses_large_finite_numbers_and_returns_null_on_overflow(spark):
    bodies = [
        f'{{"result": {{"uv": {number}}}}}'
        for number in ("1e300", '"1E+305"', '"1e309"')
    ]
    assert flatten(spark, UV, bodies, "uv") == [(1e300,), (1e305,), (None,)]


def test_body_must_be_single_json_object(spark):
    assert set(flatten(spark, UV, [None, *INVALID_JSON_OBJECTS], "uv")) == {None}
    assert flatten(spark, UV, ["\n {\n} \r\n"], "uv") == [(0.0,)]


@pytest.mark.parametrize("feed, key", [(TRAFFIC, "flowSegmentData"), (UV, "result")])
def test_strict_mode_drops_error_responses(spark, feed, key):
    assert flatten(
        spark, feed, [{"error": "quota"}, {key: {}}], "lat", strict=True
    ) == [None, (1.5,)]


def test_reports_first_matching_rejection_reason(spark):
    cases = [
        ("AQI", None, "unknown_feed"),
        ("aqi", "[]", "not_json"),
        ("aqi", {"status": None}, "provider_error"),
        ("weather", {"code": 429}, "provider_error"),
        ("weather", {"main": None}, "bad_shape"),
        ("uv", {"result": None}, "bad_shape"),
        ("weather", WEATHER_BODY, None),
    ]
    payloads = make_df(
        spark, PAYLOAD_SCHEMA, [make_payload(0, feed, body) for feed, body, _ in cases]
    )
    assert collect_rows(with_rejection_reason(payloads).select("reason")) == [
        (reason,) for *_, reason in cases
    ]


def test_quarantine_routes_each_payload_unchanged_to_one_output(
    spark, medium_tables, tmp_path
):
    payloads = Tables(spark, medium_tables).read("payloads")
    quarantine = Quarantine(spark, str(tmp_path / "sorted"))
    for load_id, condition in [
        ("uv", "feed = 'uv'"),
        ("rest", "feed <> 'uv'"),
        ("uv", "feed = 'uv'"),
    ]:
        quarantine.sort(payloads.filter(condition), load_id)
    assert_same_frames(
        quarantine.accepted().union(quarantine.rejected().drop("reason")).drop("load"),
        payloads,
    )


def test_published_messages_decode_to_normalized_records(
    spark, medium_tables, tmp_path
):
    payloads = Tables(spark, medium_tables).read("payloads")
    topics = FileTopics(spark, str(tmp_path))
    publish_feeds(payloads, topics)
    for feed in FEEDS:
        decoded = extract_feed_records(topics.read(), feed).drop("received_at")
        assert_same_rows(collect_rows(decoded), collect_rows(normalize(payloads, feed)))


def test_published_messages_contain_all_columns_including_nulls(spark, small_tables):
    payloads = Tables(spark, small_tables).read("payloads")
    metadata_by_id = {
        row[0]: row[1:]
        for row in collect_rows(payloads.select("fetch_id", "site", "fetched_at"))
    }
    feeds_by_topic = {feed.topic: feed for feed in FEEDS}
    published = collect_rows(ingest.publish_feed_messages(spark, small_tables))
    assert {topic for _, topic, *_ in published} == set(feeds_by_topic)
    for fetch_id, topic, site, record_time, value in published:
        polled_site, fetched_at = metadata_by_id[fetch_id]
        assert tuple(json.loads(value)) == feeds_by_topic[topic].columns
        assert (site, record_time) == (
            polled_site if feeds_by_topic[topic].site else None,
            fetched_at,
        )


def test_messages_are_routed_by_exact_topic_and_decodability(spark):
    invalid_utf8 = b'{"uv_time": "\xff"}'
    undecodable = [
        None,
        invalid_utf8,
        *(text.encode() for text in INVALID_JSON_OBJECTS),
    ]
    cases = [("uv-raw", value, "undecodable") for value in undecodable]
    cases += [
        ("UV-RAW", {}, "ignored"),
        ("status", None, "ignored"),
        ("uv-raw", b" {}\n", "uv"),
    ]
    messages = make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(0, topic, value) for topic, value, _ in cases],
    )
    assert collect_rows(decode_messages(messages).select("feed")) == [
        (route,) for *_, route in cases
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    value = {
        "pm25": "offline",
        "o3": [1],
        "station": " Ré ",
        "aqi": 57,
        "co": "2.5",
        "uv": 3,
        "relay": {"co": 9},
    }
    decoded = decode_messages(
        make_df(spark, MESSAGE_SCHEMA, [make_message(0, "aqi-raw", value)])
    )
    fields = decoded.select("feed", "station", "aqi", "pm25", "o3", "co", "temp", "uv")
    assert collect_rows(fields) == [("aqi", " Ré ", "57", None, None, 2.5, None, None)]


def test_kafka_message_ids_are_unique_within_topic(spark):
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    kafka_df = make_df(
        spark,
        schema,
        [("uv-raw", 0, 5, START, b"{}"), ("uv-raw", 1, 5, at(hours=1), None)],
    )
    expected = [
        (5, "uv-raw", START, b"{}"),
        (2**48 + 5, "uv-raw", datetime(2026, 6, 1, 1), None),
    ]
    assert_same_frames(
        from_kafka_records(kafka_df), make_df(spark, MESSAGE_SCHEMA, expected)
    )


def test_new_consumer_group_reads_all_topics_from_earliest_offset(spark):
    options = KafkaTopics(spark, "broker.invalid:9092").read_options()
    assert options["subscribe"] == "aqi-raw,weather-raw,traffic-raw,uv-raw"
    assert options["startingOffsets"] == "earliest"
