"""Global row numbers and running sums, without shuffling the table into a single partition.

The table is range-partitioned, sorted and checkpointed, which fixes the partition boundaries. Each partition is
then offset by the total of the preceding ones. Only those totals, one row per partition, are collected.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.session import materialize

_SLICE, _SERIAL = "_slice", "_serial"


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add a 1-based row number as ``position``."""
    # The IDs are consecutive within a partition, and the total ordering keeps them stable across task retries.
    partitioned_df = materialize(
        _range_partition(df, order_by).withColumn(
            _SERIAL, F.monotonically_increasing_id()
        )
    )
    row_counts, min_ids = _collect_partition_aggregates(
        partitioned_df, [F.count("*"), F.min(_SERIAL)]
    )
    offsets = [
        start - min_id
        for start, min_id in zip(accumulate(row_counts, initial=1), min_ids)
    ]
    return partitioned_df.select(
        *df.columns,
        (F.col(_SERIAL) + _current_partition_value(offsets)).alias("position")
    )


def with_running_sums(
    df: DataFrame, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its running sum, including the current row. Nulls count as 0."""
    partitioned_df = materialize(_range_partition(df, [order_by]))
    running_window = Window.partitionBy(_SLICE).orderBy(order_by)
    running_sums = {}
    for name, totals in zip(
        columns,
        _collect_partition_aggregates(
            partitioned_df, [F.sum(name) for name in columns]
        ),
    ):
        offset = _current_partition_value(list(accumulate(totals, initial=0)))
        running_sums[name] = offset + F.coalesce(
            F.sum(name).over(running_window), F.lit(0)
        )
    return partitioned_df.withColumns(running_sums).drop(_SLICE)


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_SLICE, F.spark_partition_id())
    )


def _collect_partition_aggregates(
    partitioned_df: DataFrame, aggregates: list[Column]
) -> list[list[float]]:
    """Return one list per aggregate, indexed by partition ID. Empty partitions and null results yield 0."""
    by_partition = {
        pid: values
        for pid, *values in partitioned_df.groupBy(_SLICE).agg(*aggregates).collect()
    }
    partition_ids = range(max(by_partition, default=0) + 1)
    return [
        [
            (by_partition[pid][i] or 0) if pid in by_partition else 0
            for pid in partition_ids
        ]
        for i in range(len(aggregates))
    ]


def _current_partition_value(partition_values: list[float]) -> Column:
    return F.get(F.lit(partition_values), _SLICE)
