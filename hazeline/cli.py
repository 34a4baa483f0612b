"""Run the air-quality jobs. Paths may be on any storage that Spark can reach."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hazeline.city import DEFAULT_CITY, City
from hazeline.feeds import AQI, TRAFFIC, WEATHER, Feed
from hazeline.marts import MARTS, PREDICTIONS
from hazeline.models.forest import ForestSettings
from hazeline.models.imported import import_model, is_imported_model
from hazeline.models.store import load_model
from hazeline.plans.compaction import compact_history
from hazeline.plans.daily_loads import IncrementalStationSummary, IncrementalTimeseries
from hazeline.plans.publishing import Quarantine, publish_feeds
from hazeline.plans.refresh import refresh_marts
from hazeline.plans.scoring import Scorer, refresh_and_score, score_stations
from hazeline.plans.snapshots import (
    publish_dashboard_snapshot,
    publish_ml_snapshot,
    publish_views,
)
from hazeline.plans.training import train_model, tune_model
from hazeline.session import scratch_scope, session_builder
from hazeline.sources.mart_store import MartStore
from hazeline.sources.prediction_store import PredictionStore
from hazeline.sources.raw_history import RawHistory
from hazeline.sources.tables import (
    ARCHIVE_SCHEMA,
    PAYLOAD_SCHEMA,
    SITE_SCHEMA,
    Tables,
    read_parquet_stream,
)
from hazeline.sources.topics import KafkaTopics, FileTopics, Topics
from hazeline.streaming.category_changes import CategoryChanges
from hazeline.streaming.closed_hours import FinalizedHours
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
from hazeline.streaming.publishing import publish_payload_stream
from hazeline.streaming.runner import Runner
from hazeline.streaming.scoring import score_messages

KAFKA_SCHEME = "kafka://"
FILE_FORMATS = ("json", "parquet")
LIVE_TABLES = (
    "current_conditions",
    "category_changes",
    "closed_hours",
    "distinct_records",
)


class Jobs:
    """CLI command handlers. Each public method runs one command with the parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self._spark = spark
        self._options = options

    def publish(self) -> None:
        """Flatten provider replies and publish them on their feeds' topics."""
        publish_feeds(
            self._table(self._options.payloads, PAYLOAD_SCHEMA),
            self._topics(),
            self._options.strict,
        )

    def relay(self) -> None:
        """Like publish, as a stream that picks up new replies."""
        payloads = read_parquet_stream(
            self._spark, self._options.payloads, PAYLOAD_SCHEMA, in_batches=True
        )
        publish_payload_stream(
            payloads, self._topics(), self._runner(), self._options.strict
        ).awaitTermination()

    def quarantine(self) -> None:
        """Sort provider replies into accepted and rejected ones."""
        payloads = self._table(self._options.payloads, PAYLOAD_SCHEMA)
        Quarantine(self._spark, self._options.output).sort(payloads, self._options.load)

    def land(self) -> None:
        """Stream the topics into the raw history."""
        land_messages(
            self._topics().subscribe(), self._history(), self._runner()
        ).awaitTermination()

    def backfill(self) -> None:
        """Append tables of records to the raw history."""
        self._history().append(
            Tables(self._spark, self._options.tables).present_records(),
            self._options.load,
        )

    def compact(self) -> None:
        """Bring a compacted copy of the raw history up to date."""
        compact_history(
            self._history(), self._options.output, everything=self._options.everything
        )

    def refresh(self) -> None:
        """Rebuild the six marts from the raw history."""
        refresh_marts(self._history(), self._marts())

    def train(self) -> None:
        """Train the AQI forest on the daily archive and store it."""
        train_model(**self._training_arguments())

    def tune(self) -> None:
        """Choose the forest's depth by cross-validation, and store the refitted model."""
        tune_model(**self._training_arguments()).orderBy("max_depth").show()

    def score(self) -> None:
        """Score the station summary with a stored or imported model, and publish the run."""
        score_stations(
            self._marts(), self._scorer(), self._predictions(), self._run_time()
        )

    def cycle(self) -> None:
        """Refresh, then score. Schedule this every five minutes."""
        refresh_and_score(
            self._history(),
            self._marts(),
            self._scorer(),
            self._predictions(),
            self._run_time(),
        )

    def snapshot(self) -> None:
        """Publish the summaries, the newest scoring run, the hourly series and all views as JSON for a dashboard."""
        marts = self._marts()
        output = self._options.output
        run_time = self._run_time()
        latest_run = self._predictions().read_latest_run()
        metadata = self._predictions().read_metadata()
        publish_dashboard_snapshot(marts, f"{output}/dashboard", run_time)
        publish_ml_snapshot(latest_run, metadata, f"{output}/ml")
        publish_views(
            marts, latest_run, metadata, f"{output}/views", run_time, self._options.city
        )

    def follow(self) -> None:
        """Stream provider replies straight into the raw history and all six marts."""
        payloads = read_parquet_stream(
            self._spark, self._options.payloads, PAYLOAD_SCHEMA, in_batches=True
        )
        sinks = self._history(), self._marts()
        land_payloads_and_refresh(
            payloads, *sinks, self._runner(), self._options.strict
        ).awaitTermination()

    def maintain(self) -> None:
        """Keep one mart current from whatever lands in the raw history."""
        mart = next(mart for mart in MARTS if mart.name == self._options.mart)
        if mart == PREDICTIONS:
            stream = maintain_forecast(
                self._backlog(AQI),
                self._backlog(TRAFFIC),
                self._marts(),
                self._runner(),
            )
        else:
            feed, _ = SUMMARY_SOURCES[mart]
            stream = maintain_summary(
                self._backlog(feed), mart, self._marts(), self._runner()
            )
        stream.awaitTermination()

    def watch(self) -> None:
        """Keep one of the live tables current from whatever lands in the raw history."""
        output = self._options.output
        runner = self._runner()
        match self._options.table:
            case "current_conditions":
                conditions = CurrentConditions(self._spark, output)
                stream = conditions.follow(
                    self._backlog(AQI), self._backlog(WEATHER), runner
                )
            case "category_changes":
                stream = CategoryChanges(self._spark, output).follow(
                    self._backlog(AQI), runner
                )
            case "closed_hours":
                stream = FinalizedHours(self._spark, output).follow(
                    self._history().stream(AQI), runner
                )
            case _:
                stream = land_deduplicated_records(
                    self._backlog(AQI), AQI, output, runner
                )
        stream.awaitTermination()

    def score_messages(self) -> None:
        """Predict each AQI message as it arrives."""
        messages = self._topics().subscribe()
        score_messages(
            messages, self._scorer(), self._options.output, self._runner()
        ).awaitTermination()

    def merge(self) -> None:
        """Merge the raw history's new loads into a stored station summary and hourly series."""
        IncrementalStationSummary(
            self._spark, f"{self._options.output}/station_summary"
        ).catch_up(self._history())
        IncrementalTimeseries(
            self._spark, f"{self._options.output}/timeseries"
        ).catch_up(self._history())

    def query(self) -> None:
        """Run a ready-made query over a folder of tables, and store its result as Parquet."""
        query_fn = self._options.name
        available_kwargs = {"city": self._options.city, "run_time": self._run_time()}
        kwargs = {
            name: value
            for name, value in available_kwargs.items()
            if name in inspect.signature(query_fn).parameters
        }
        query_fn(self._spark, self._options.tables, **kwargs).write.parquet(
            self._options.output
        )

    def _backlog(self, feed: Feed) -> DataFrame:
        return self._history().stream(feed, in_batches=True)

    def _table(self, path: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)

    def _topics(self) -> Topics:
        address = self._options.topics
        if address.startswith(KAFKA_SCHEME):
            return KafkaTopics(self._spark, address.removeprefix(KAFKA_SCHEME))
        return FileTopics(self._spark, address)

    def _history(self) -> RawHistory:
        return RawHistory(self._spark, self._options.raw, self._options.raw_format)

    def _marts(self) -> MartStore:
        return MartStore(self._spark, self._options.marts, self._options.mart_format)

    def _predictions(self) -> PredictionStore:
        return PredictionStore(
            self._spark, self._options.marts, self._options.mart_format
        )

    def _runner(self) -> Runner:
        return Runner(self._options.checkpoint, self._options.every)

    def _run_time(self) -> datetime:
        return self._options.run_time or datetime.now(timezone.utc)

    def _scorer(self) -> Scorer:
        model_dir = self._options.model
        loader = (
            import_model if is_imported_model(self._spark, model_dir) else load_model
        )
        return Scorer(
            loader(self._spark, model_dir),
            self._table(self._options.sites, SITE_SCHEMA),
            self._options.city,
        )

    def _training_arguments(self) -> dict[str, Any]:
        return {
            "archive": self._table(self._options.archive, ARCHIVE_SCHEMA),
            "folder": self._options.model,
            "settings": ForestSettings(seed=self._options.seed),
            "city": self._options.city,
        }


def _city_file(path: str) -> City:
    return replace(DEFAULT_CITY, **json.loads(Path(path).read_text(encoding="utf-8")))


def _query_name(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"hazeline.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


OPTIONS: dict[str, dict[str, Any]] = {
    "payloads": {"required": True, "help": "Parquet table of fetched provider replies"},
    "topics": {
        "required": True,
        "help": f"folder of topics, or {KAFKA_SCHEME}host:port",
    },
    "tables": {"required": True, "help": "folder of <table>.parquet tables"},
    "archive": {
        "required": True,
        "help": "Parquet table of the daily pollutant archive",
    },
    "sites": {"required": True, "help": "Parquet table of the polled sites"},
    "raw": {"required": True, "help": "root of the raw history"},
    "marts": {"required": True, "help": "root of the marts and the prediction log"},
    "model": {"required": True, "help": "folder of the model"},
    "output": {"required": True, "help": "folder to write to"},
    "checkpoint": {
        "required": True,
        "help": "folder for the stream's progress; reuse it to resume",
    },
    "load": {"required": True, "help": "name of this load, under which it counts once"},
    "mart": {"required": True, "choices": [mart.name for mart in MARTS]},
    "table": {"required": True, "choices": LIVE_TABLES},
    "name": {
        "required": True,
        "type": _query_name,
        "help": "module and query, as in analysis.unhealthy_episodes",
    },
    "raw-format": {"choices": FILE_FORMATS, "default": "json"},
    "mart-format": {"choices": FILE_FORMATS, "default": "parquet"},
    "every": {
        "help": "keep running at this interval, such as '5 minutes', instead of stopping when caught up"
    },
    "strict": {
        "action": "store_true",
        "help": "also reject error replies that would pass as measurements",
    },
    "everything": {
        "action": "store_true",
        "help": "redo all hours, as after another program has added files",
    },
    "seed": {"type": int, "default": ForestSettings.seed},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the run (default: now); repeat it to retry",
    },
    "city": {
        "type": _city_file,
        "default": DEFAULT_CITY,
        "help": "local JSON file with fields of hazeline.city.City",
    },
}

COMMANDS = {
    Jobs.publish: "payloads topics strict",
    Jobs.relay: "payloads topics checkpoint every strict",
    Jobs.quarantine: "payloads output load",
    Jobs.land: "topics raw checkpoint raw-format every",
    Jobs.backfill: "tables raw load raw-format",
    Jobs.compact: "raw output raw-format everything",
    Jobs.refresh: "raw marts raw-format mart-format",
    Jobs.train: "archive model seed city",
    Jobs.tune: "archive model seed city",
    Jobs.score: "marts model sites mart-format run-time city",
    Jobs.cycle: "raw marts model sites raw-format mart-format run-time city",
    Jobs.snapshot: "marts output mart-format run-time city",
    Jobs.follow: "payloads raw marts checkpoint raw-format mart-format every strict",
    Jobs.maintain: "mart raw marts checkpoint raw-format mart-format every",
    Jobs.watch: "table raw output checkpoint raw-format every",
    Jobs.score_messages: "topics model sites output checkpoint every city",
    Jobs.merge: "raw output raw-format",
    Jobs.query: "name tables output run-time city",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hazeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in option_names.split():
            subparser.add_argument(f"--{name}", **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    spark = session_builder(f"hazeline {options.job.__name__}").getOrCreate()
    with scratch_scope(spark):
        options.job(Jobs(spark, options))
