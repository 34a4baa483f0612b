"""Session settings, shared scratch space and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_CONCURRENT_ACTIONS = 9

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate key in a JSON payload, as most JSON parsers do.
    DUPLICATE_KEYS_SETTING: "true",
    # Arrow batches sent to Python are held in several off-heap copies that Spark's memory manager does not track.
    ARROW_BATCH_SETTING: "4m",
    # Streams checkpoint small results in every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # One refresh generates more classes than the default codegen cache holds, forcing recompilation on every cycle.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than planning the smaller jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def session_builder(app_name: str = "hazeline") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Only the duplicate JSON key setting affects results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def apply_default_setting(spark: SparkSession, key: str) -> None:
    """Apply a default from ``SESSION_SETTINGS`` if unset. Intended for entry points that accept any session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, SESSION_SETTINGS[key])


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and survive executor loss.

    Clusters must configure ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder on shared storage."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/hazeline/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path and register it for cleanup by the enclosing ``scratch_scope``."""
    scratch_path = work_folder(spark, "scratch")
    _scratch_tables.get([]).append(scratch_path)
    return scratch_path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result can be reused even after executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of ``materialize`` for iterative joins.

    A checkpoint inherits its plan's size estimate, which each join multiplies; after a dozen iterations Spark
    spends minutes computing plan statistics. Reading from Parquet resets the estimate to the actual size.
    """
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the scope. Write out any results before exiting."""
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for scratch_path in scratch_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started within the context keep the overrides."""
    current_values = {key: spark.conf.get(key, None) for key in settings}
    # Do not restore values that already match: they may be another thread's temporary overrides.
    values_to_restore = {
        key: value for key, value in current_values.items() if value != settings[key]
    }
    try:
        for key in values_to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in values_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(at_once) as pool:
        # Wrap each action separately: threads must not share one copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
