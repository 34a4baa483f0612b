"""Builders for small test inputs. All sites, responses and readings built with them are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.feeds import Feed
from hazeline.sources.tables import SCHEMAS
from tests.comparison import collect_rows

START = datetime(2026, 6, 1)

Row = Mapping[str, Any] | Sequence[Any]


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def iso_timestamp(**offset: float) -> str:
    return at(**offset).isoformat()


def make_arrow_table(schema: str | StructType, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls, and naive timestamps are UTC."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Row]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def records(
    spark: SparkSession, feed: Feed, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return make_df(spark, SCHEMAS[f"{feed.name}_readings"], rows)


def evaluate_column(
    spark: SparkSession, schema: str, rows: Iterable[Row], expr: Column
) -> list:
    """Return the value of ``expr`` for each row, in input order."""
    return [
        value for (value,) in collect_rows(make_df(spark, schema, rows).select(expr))
    ]


def add_file(data_dir: Path, table: str, rows: Iterable[Row] | pa.Table) -> Path:
    """Atomically add a Parquet file to a table's directory."""
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[table], rows)
    )
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file first so that a running stream cannot read a partial file.
    temp_path = table_dir / "_unfinished"
    pq.write_table(arrow_table, temp_path)
    return temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def record(**fields: Any) -> dict[str, Any]:
    """Build a raw record for any feed. ``timestamp`` and ``landed_at`` default to ``START``."""
    return {"timestamp": iso_timestamp(), "landed_at": START, **fields}


def reading(
    station: str | None, timestamp: str | None, aqi: Any, **fields: Any
) -> dict[str, Any]:
    return record(
        station=station,
        timestamp=timestamp,
        aqi=None if aqi is None else str(aqi),
        **fields,
    )


def make_payload(
    fetch_id: int, feed: str, body: Any, **overrides: Any
) -> dict[str, Any]:
    """Build a provider response row. A dict body is serialized to JSON; a string is used as is."""
    text = json.dumps(body) if isinstance(body, dict) else body
    defaults = {"site": "north", "lat": 1.5, "lon": 80.0, "fetched_at": START}
    return {"fetch_id": fetch_id, "feed": feed, "body": text, **defaults, **overrides}


def make_message(
    message_id: int, topic: str, value: Any, received_at: datetime = START
) -> dict[str, Any]:
    """Build a topic message. A dict value is serialized to JSON; bytes are used as is."""
    content = json.dumps(value).encode() if isinstance(value, dict) else value
    return {
        "message_id": message_id,
        "topic": topic,
        "received_at": received_at,
        "value": content,
    }
