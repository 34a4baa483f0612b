"""Move staged files to their destinations in parallel on the executors."""

import logging
import posixpath
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row

from hazeline.sources import files

logger = logging.getLogger(__name__)

HADOOP_MOVES_AT_ONCE = 64


def move_files(moves: DataFrame, source_root: str, destination_root: str) -> None:
    """Move each ``source`` file to ``destination``. Paths are relative to their roots, which must share a filesystem.

    Executors move files with PyArrow. Failed moves, such as those on a filesystem that only Hadoop supports,
    fall back to concurrent Hadoop calls on the driver. A missing source file is treated as already moved by
    an earlier attempt, so both individual tasks and the whole call are idempotent.
    """
    spark = moves.sparkSession
    source_uri = files.qualify_path(spark, source_root)
    destination_uri = files.qualify_path(spark, destination_root)

    def try_move_with_arrow(source: str, destination: str, fs: FileSystem) -> bool:
        try:
            fs.create_dir(posixpath.dirname(destination))
            fs.move(source, destination)
        except OSError:
            return False
        return True

    def move_and_yield_failures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        try:
            (fs, src_dir), (_, dst_dir) = FileSystem.from_uri(
                source_uri
            ), FileSystem.from_uri(destination_uri)
        except (OSError, pa.ArrowException):
            yield from batches
            return
        for batch in batches:
            pairs = zip(batch["source"].to_pylist(), batch["destination"].to_pylist())
            yield batch.filter(
                [
                    not try_move_with_arrow(f"{src_dir}/{src}", f"{dst_dir}/{dst}", fs)
                    for src, dst in pairs
                ]
            )

    def move_with_hadoop(move: Row) -> None:
        source = f"{source_root}/{move.source}"
        destination = f"{destination_root}/{move.destination}"
        if files.exists(spark, source):
            files.make_folder(spark, posixpath.dirname(destination))
            files.move(spark, source, destination)

    repartitioned_df = moves.select("source", "destination").repartition(
        spark.sparkContext.defaultParallelism, "source"
    )
    if failures := repartitioned_df.mapInArrow(
        move_and_yield_failures, repartitioned_df.schema
    ).collect():
        logger.warning(
            "The executors could not move %d files to %s; using the session.",
            len(failures),
            destination_uri,
        )
        with ThreadPoolExecutor(HADOOP_MOVES_AT_ONCE) as pool:
            list(pool.map(move_with_hadoop, failures))
