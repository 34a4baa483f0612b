"""Join a large, possibly skewed table to a lookup table of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.frames import get_hashable_columns, get_unused_column_name
from hazeline.operators.skew import MIN_HOT_ROWS, build_hot_key_predicate
from hazeline.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 256

_BYTES_PER_ROW, _BYTES_PER_FIELD = 48, 16


class LookupTable:
    """A reusable lookup table whose size is estimated once to choose the join strategy.

    If it fits in ``max_broadcast_bytes``, it is broadcast to avoid shuffling the large side. Otherwise a
    shuffle join is used. Only hot keys, those with over ``min_hot_rows`` rows on the large side, are salted, so
    only their lookup rows are replicated.
    """

    def __init__(
        self,
        table: DataFrame,
        *keys: str,
        max_broadcast_bytes: int | None = None,
        min_hot_rows: int | None = None,
    ) -> None:
        self._keys = list(keys)
        self._table = materialize(table)
        self._min_hot_rows = MIN_HOT_ROWS if min_hot_rows is None else min_hot_rows
        broadcast_threshold = (
            MAX_BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
        )
        self.is_broadcast = _estimate_size_bytes(self._table) <= broadcast_threshold

    def attach_to(
        self, df: DataFrame, how: str = "left", may_be_skewed: bool = True
    ) -> DataFrame:
        """Join ``df`` to the lookup table with a left, inner, semi or anti join.

        Pass ``may_be_skewed=False`` to skip hot key detection if ``df`` has about one row per key. Detection
        cannot run on a streaming DataFrame; join inside ``foreachBatch`` to salt its hot keys.
        """
        if self.is_broadcast:
            return df.join(F.broadcast(self._table), self._keys, how)
        is_hot_key = None
        if may_be_skewed and not df.isStreaming:
            is_hot_key = build_hot_key_predicate(
                df, *self._keys, min_rows=self._min_hot_rows
            )
        if is_hot_key is None:
            return df.join(self._table, self._keys, how)
        salt_col = get_unused_column_name(df, "_salt")
        num_salts = F.when(is_hot_key, SALTS).otherwise(1)
        # The partition ID spreads exact duplicates across salts. Unlike a random salt, it is stable across retries.
        salted_df = df.withColumn(
            salt_col,
            F.pmod(
                F.hash(F.spark_partition_id(), *get_hashable_columns(df)), num_salts
            ),
        )
        replicated_lookup = self._table.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_lookup, [*self._keys, salt_col], how).drop(
            salt_col
        )


def _estimate_size_bytes(table: DataFrame) -> int:
    row_size = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns))
    for name, data_type in table.dtypes:
        if data_type in ("string", "binary"):
            row_size += F.coalesce(F.octet_length(name), F.lit(0))
        elif data_type.startswith(("array", "map", "struct")):
            row_size += F.coalesce(F.octet_length(F.to_json(name)), F.lit(0))
    return table.agg(F.sum(row_size)).first()[0] or 0
