"""Synthetic sensor network data, sampled from small value pools to get many nulls, ties, duplicates and edge cases."""

import random
from datetime import date
from itertools import cycle, product
from pathlib import Path

from hazeline.feeds import FEEDS, TEXT_COLUMNS
from tests.builders import add_file, at, make_message, make_payload, iso_timestamp

# The last two sort differently by code point than by UTF-16 code unit.
SITES = ["", "velmora-a", "VELMORA-A", " velmora-a", "velmora-", "é", "Ａ", "𝒜"]
ARCHIVE_NAMES = ["Abbet Circle", "Aa", "de Quay", "Ａ", "𝒜", None]
FEED_NAMES = [*(feed.name for feed in FEEDS), "pollen"]
HOURS = [0, 0.5, 1, 2, 3, 3.25, 5.25, 7.5, 7.75, 16.99, 17, 18, 24, 25, 26, 70]


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    _write_readings(data_dir, rng)
    _write_sites_and_archive(data_dir, rng)
    _write_scoring_runs(data_dir, rng)
    _write_payloads_and_messages(data_dir, rng)


def _write_readings(data_dir: Path, rng: random.Random) -> None:
    site_names = [*SITES, *["velmora-a"] * 3, None]
    text_pools = {
        "station": site_names,
        "point": site_names,
        "timestamp": [
            *(iso_timestamp(hours=hour) for hour in HOURS),
            "2026-06-01T08:00:00+07:00",
            "2026-06-31T00:00:00",
            None,
        ],
        "aqi": [
            "0",
            "50",
            "51",
            "150",
            "151.9",
            " 300 ",
            "301",
            "-7.5",
            "3000000000",
            "-",
            "",
            None,
        ],
    }
    for feed in FEEDS:
        pools = {
            name: (
                text_pools.get(name, ["", "haze", "Été", None])
                if name in TEXT_COLUMNS
                else [0, 1.5, 2, 30, 80.1, None]
            )
            for name in feed.columns
        }
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(250)
        ]
        landed_rows = [
            row | {"landed_at": at(hours=rng.choice([0, 1, 30]), minutes=5)}
            for row in rows + rows[:80]
        ]
        add_file(data_dir, f"{feed.name}_readings", landed_rows)


def _write_sites_and_archive(data_dir: Path, rng: random.Random) -> None:
    site_names = [*SITES[1:], "silent-1", "silent-2"]
    site_types = cycle(["station", "station", "corridor"])
    latitudes = cycle([0, 0.03, 0.06, 0.09])
    add_file(
        data_dir,
        "sites",
        zip(site_names, site_types, latitudes, cycle([0]), cycle(ARCHIVE_NAMES)),
    )

    dates = [
        date(2024, 5, 31),
        date(2024, 6, 1),
        date(2025, 10, 31),
        date(2025, 11, 1),
        None,
    ]
    keys = enumerate(product(dates * 3, ARCHIVE_NAMES))
    add_file(
        data_dir,
        "pollutant_history",
        [(n, *key, *rng.choices([2, 150, 151, None], k=6)) for n, key in keys],
    )


def _write_scoring_runs(data_dir: Path, rng: random.Random) -> None:
    aqi_values = [50, 50.01, 50.4, 50.45, 50.5, 200.5]
    keys = product(
        ["1", "20260601_000000", "20260601_003000", "20260602_000000"], SITES
    )
    log_rows = [
        (*key, *rng.choices(aqi_values, k=2), rng.choice([0, None]), 0.01, "noon")
        for key in keys
    ]
    add_file(data_dir, "prediction_log", log_rows[:-2])
    add_file(
        data_dir,
        "model_documents",
        [("1", '{"timestamp": '), ("3", '{"feature_importance": {"a": 1, "b": "2"}}')],
    )


def _write_payloads_and_messages(data_dir: Path, rng: random.Random) -> None:
    bodies = [
        None,
        "[]",
        {},
        {"status": "ok", "data": {"aqi": 5}},
        {"main": None, "result": {"uv": "3"}},
    ]
    responses = enumerate(product(FEED_NAMES, bodies * 2))
    add_file(
        data_dir,
        "payloads",
        [
            make_payload(n, *response, site=rng.choice(SITES))
            for n, response in responses
        ],
    )

    record = {
        "station": "",
        "point": "p",
        "timestamp": iso_timestamp(),
        "aqi": " 5.5 ",
        "temp": "x",
        "uv": 1,
    }
    messages = enumerate(product(FEED_NAMES, [None, b"[]", {}, record, record]))
    add_file(
        data_dir,
        "feed_messages",
        [make_message(n, f"{feed}-raw", value) for n, (feed, value) in messages],
    )
