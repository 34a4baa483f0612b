"""Detect the hot keys that cause data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Smaller groups fit in a single task, so splitting them has no benefit.
MIN_HOT_ROWS = 1_000_000
# Only the largest groups are treated as hot. Any other group holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def build_hot_key_predicate(
    df: DataFrame, *keys: str, min_rows: int = MIN_HOT_ROWS
) -> Column | None:
    """Return a predicate matching the keys with more than ``min_rows`` rows in ``df``, or None if there are none.

    Runs one counting pass over the key columns. The predicate applies to any table with the same key columns.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    key_counts = (
        df.groupBy(key_hash.alias("group")).count().filter(F.col("count") > min_rows)
    )
    hot_hashes = [
        row.group
        for row in key_counts.orderBy(F.desc("count"), "group")
        .limit(MAX_HOT_KEYS)
        .collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
