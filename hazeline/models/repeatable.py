"""Deterministic partitioning of training data, independent of how it was read."""

import math

from pyspark.sql import DataFrame

from hazeline.session import materialize

# Use at least this many partitions, provided there are enough rows to make each one worthwhile.
PREFERRED_PARTITIONS = 8
MIN_ROWS_PER_PARTITION = 5_000
MAX_ROWS_PER_PARTITION = 500_000


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition, sort and checkpoint ``df`` so that its layout depends only on its row count and unique ``key``.

    MLlib generates random numbers per partition and row. With a fixed layout, the same data and seed produce
    the same model on any cluster, and a retried task generates the same random numbers.
    """
    n_rows = df.count()
    min_partitions = min(PREFERRED_PARTITIONS, 1 + n_rows // MIN_ROWS_PER_PARTITION)
    n_partitions = max(min_partitions, math.ceil(n_rows / MAX_ROWS_PER_PARTITION))
    return materialize(df.repartition(n_partitions, key).sortWithinPartitions(key))
