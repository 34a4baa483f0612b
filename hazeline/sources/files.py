"""File I/O helpers for any Hadoop-compatible file system available to Spark."""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

MAX_BYTES_PER_BATCH = 64 * 1024**3
MAX_DOCUMENT_BYTES = 64 * 1024**2

# Text writer options. JSON Lines repeats its keys on every line, so even the fastest level compresses well.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark skips files older than maxFileAge, measured relative to the newest file. The default is seven days.
_ANY_FILE_AGE = "1000000d"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths refer to the same location or one is nested under the other."""
    resolved_paths = (_get_filesystem_and_path(spark, path) for path in (first, second))
    shorter, longer = sorted(
        (f"{fs.makeQualified(path).toString()}/" for fs, path in resolved_paths),
        key=len,
    )
    return longer.startswith(shorter)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted partition values from the ``<column>=<value>`` subdirectories of ``folder``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file into an existing directory, atomically replacing any file with the same name."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    file_context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    rename_option = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context.rename(
        source_path, _get_filesystem_and_path(spark, destination)[1], options
    )


def write_document(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    """Write a small, indented JSON document, replacing any existing file only after the write completes."""
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/_{filename}-{uuid.uuid4().hex}"
    write_bytes(
        spark, temp_path, json.dumps(document, indent=2, allow_nan=False).encode()
    )
    move(spark, temp_path, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file's contents, raising ``ValueError`` if it exceeds ``max_bytes``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(f"{path} has {size} bytes; at most {max_bytes} are supported")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(read_bytes(spark, path, MAX_DOCUMENT_BYTES))


def read_json_or_empty(spark: SparkSession, path: str) -> dict[str, Any]:
    return read_json(spark, path) if exists(spark, path) else {}


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType, file_format: str
) -> DataFrame:
    """Read all files under ``path``, or return an empty DataFrame if it does not exist. Other errors propagate."""
    if exists(spark, path):
        return spark.read.schema(schema).format(file_format).load(path)
    return empty_dataframe(spark, schema)


def stream_reader(
    spark: SparkSession, schema: str | StructType, in_batches: bool = False
) -> DataStreamReader:
    """Return a stream reader that recursively discovers existing and new files, regardless of their age.

    Each trigger processes the entire backlog unless ``in_batches`` caps the micro-batch size. Capped batches are
    ordered by file modification time, so use them only for jobs whose result does not depend on arrival order.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_ANY_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        if in_batches
        else reader
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    df.write.save(
        path,
        file_format,
        "overwrite",
        list(partition_cols),
        partitionOverwriteMode="dynamic",
        **options,
    )


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type)
    )


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
