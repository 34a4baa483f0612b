"""Publish dashboard data as JSON snapshots.

A snapshot is a directory of JSON Lines files with a small ``snapshot.json`` manifest pointing to them. The manifest
is replaced last, so a front end sees the previous snapshot until the new one is complete. A single document
containing every station would have to be written by one task.
"""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.city import DEFAULT_CITY, City
from hazeline.functions.clock import as_naive_utc
from hazeline.marts import (
    STATION_SUMMARY,
    TIMESERIES,
    TRAFFIC_SUMMARY,
    UV_SUMMARY,
    WEATHER_SUMMARY,
)
from hazeline.operators import dashboard, runs
from hazeline.operators.dashboard import to_dashboard_entries
from hazeline.operators.frames import union_all
from hazeline.sources import files
from hazeline.sources.mart_store import MartStore
from hazeline.sources.versioned import VersionedFolder

MANIFEST_FILE = "snapshot.json"
SECTIONS = {
    "summary": STATION_SUMMARY,
    "traffic": TRAFFIC_SUMMARY,
    "weather": WEATHER_SUMMARY,
    "uv": UV_SUMMARY,
}

_KEEP_NULLS = {"ignoreNullFields": "false"}
_ENTRY_SCHEMA = (
    "entry string, position bigint, headline double, total_records bigint, item string, timestamp string,"
    " section string"
)


def publish_dashboard_snapshot(
    marts: MartStore, snapshot_dir: str, snapshot_time: datetime
) -> None:
    """Publish the four summary marts, partitioned by section. A missing mart produces an empty section."""
    _publish_sections(
        {name: marts.read_entries(mart) for name, mart in SECTIONS.items()},
        snapshot_dir,
        snapshot_time,
    )


def read_dashboard_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read a published snapshot as one row per entry, with the full row serialized as JSON in ``item``."""
    entries_df = VersionedFolder(spark, snapshot_dir, MANIFEST_FILE).read(
        _ENTRY_SCHEMA, "json"
    )
    return entries_df.select("section", *entries_df.drop("section").columns)


def publish_views(
    marts: MartStore,
    prediction_log: DataFrame,
    metadata_doc: DataFrame,
    snapshot_dir: str,
    snapshot_time: datetime,
    city: City = DEFAULT_CITY,
) -> None:
    """Publish the hourly series and eight views from the stored marts, prediction log and one-row ``metadata_doc``.

    Sections with a ``position`` are sorted by it across their files. A missing mart, an empty log or unreadable
    metadata leaves only the dependent sections empty.
    """
    timeseries_df = marts.read(TIMESERIES)
    latest_run_df = runs.get_latest_run(prediction_log)
    views = {
        "hourly_timeseries": (
            timeseries_df.orderBy("position"),
            "hour_bucket",
            "avg_aqi",
        ),
        "trend_view": (
            dashboard.trend_view(timeseries_df, city),
            "hour_bucket",
            "avg_aqi",
        ),
        "station_cards": (
            dashboard.station_cards(marts.read(STATION_SUMMARY), city),
            "station",
            "aqi",
        ),
        "weather_cards": (
            dashboard.weather_cards(marts.read(WEATHER_SUMMARY), city),
            "station",
            "temp",
        ),
        "traffic_panel": (
            dashboard.traffic_panel(marts.read(TRAFFIC_SUMMARY)),
            "point",
            "percent",
        ),
        "uv_panel": (dashboard.uv_panel(marts.read(UV_SUMMARY)), None, "uv"),
        "prediction_comparison": (
            dashboard.prediction_comparison(latest_run_df, city),
            "station",
            "predicted",
        ),
        "map_points": (dashboard.map_points(latest_run_df), "station", "predicted"),
        "importance_ranking": (runs.importance_ranking(metadata_doc), "feature", "pct"),
    }
    _publish_sections(
        {
            name: to_dashboard_entries(*view).drop("total_records")
            for name, view in views.items()
        },
        snapshot_dir,
        snapshot_time,
    )


def read_views(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the output of ``publish_views`` as one row per entry."""
    return read_dashboard_snapshot(spark, snapshot_dir).drop("total_records")


def publish_ml_snapshot(
    prediction_log: DataFrame, metadata_doc: DataFrame, snapshot_dir: str
) -> DataFrame:
    """Publish the latest run with the one-row ``metadata_doc`` and return the published rows.

    An empty log, or missing or unreadable metadata, produces an empty snapshot.
    """
    spark = prediction_log.sparkSession
    predictions_df = runs.get_latest_predictions_with_metadata(
        prediction_log, metadata_doc
    )
    with VersionedFolder(spark, snapshot_dir, MANIFEST_FILE).next_version() as version:
        version.write(predictions_df, "json", **_KEEP_NULLS)
        published_df = spark.read.schema(predictions_df.schema).json(version.path)
        metadata = {}
        if not published_df.isEmpty():
            metadata = json.loads(
                runs.with_metadata(metadata_doc)
                .select(F.to_json(runs.METADATA.column))
                .first()[0]
            )
        version.details.update(predictions=version.slot, metadata=metadata)
    return published_df


def _publish_sections(
    sections: Mapping[str, DataFrame], snapshot_dir: str, snapshot_time: datetime
) -> None:
    timestamp = as_naive_utc(snapshot_time).isoformat()
    entries_df = union_all(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    sort_columns = [
        name for name in ("section", "position") if name in entries_df.columns
    ]
    entries_df = entries_df.withColumn(
        "timestamp", F.lit(timestamp)
    ).sortWithinPartitions(sort_columns)
    with VersionedFolder(
        entries_df.sparkSession, snapshot_dir, MANIFEST_FILE
    ).next_version() as version:
        version.write(entries_df, "json", ["section"], **_KEEP_NULLS)
        paths = {name: f"{version.slot}/section={name}" for name in sections}
        for path in paths.values():
            files.make_folder(entries_df.sparkSession, f"{snapshot_dir}/{path}")
        version.details.update(timestamp=timestamp, **paths)
