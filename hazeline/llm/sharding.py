"""Build training shards that preserve the corpus's source mix, using proportional stratified interleaving.

Rows are ranked within each source by a seeded hash. Row ``r`` of ``n`` gets the fractional rank ``(r + 1/2) / n``,
and a global sort on that rank distributes every source evenly. Any contiguous range, and so any shard or batch,
then preserves the source proportions. Both sorts are range-partitioned and shuffle only keys, so no task holds an
entire source. The full rows are shuffled once, to match them with their shard assignments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.columns import fingerprint
from hazeline.operators.frames import (
    get_hashable_columns,
    get_unused_column_name,
    union_all,
)
from hazeline.operators.lookup import LookupTable
from hazeline.operators.ordering import with_position
from hazeline.session import materialize_as_parquet

# Unique row key: the seeded hash, the row fingerprint, and a tiebreaker for duplicate rows.
_ROW_KEY_COLUMNS = ("draw", "key", "serial")


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a 0-based ``shard`` and a consecutive 0-based ``slot`` within it.

    Shard sizes differ by at most one row. A null source is treated as a separate source, and null IDs and texts are
    assigned normally. Ties in fractional rank are broken by the seeded hash, and each duplicate row gets its own slot.
    With fewer rows than shards, some shards are empty. Input columns named ``shard`` or ``slot`` are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = documents.select(
        F.xxhash64(F.lit(seed), id_column).alias("draw"),
        fingerprint(*get_hashable_columns(documents)).alias("key"),
        F.lit(0).alias("serial"),
        fingerprint(F.col(source_column)).alias("source"),
        F.struct("*").alias("row"),
    )
    keys_df = materialize_as_parquet(keyed_df.drop("row"))
    n_rows, n_distinct = keys_df.agg(F.count("*"), F.count_distinct("key")).first()
    if n_distinct < n_rows:
        # Materialized IDs spread duplicate rows across tasks. Which duplicate gets which ID does not affect the result.
        keyed_df = materialize_as_parquet(
            keyed_df.withColumn("serial", F.monotonically_increasing_id())
        )
        keys_df = keyed_df.drop("row")

    placements_df = (
        _assign_interleaved_positions(keys_df)
        .withColumn(
            "shard", F.expr(f"(position - 1) * {n_shards} div {max(n_rows, 1)}")
        )
        .withColumn(
            "slot",
            F.expr(
                f"position - 1 - (shard * {n_rows} + {n_shards - 1}) div {n_shards}"
            ),
        )
        .select(
            *_ROW_KEY_COLUMNS,
            F.struct(F.col("shard").cast("int").alias("shard"), "slot").alias("place"),
        )
    )
    placement_column = get_unused_column_name(documents, "place")
    sharded_df = _align_rows_with_placements(
        keyed_df.drop("source"), placements_df
    ).select("row.*", F.col("place").alias(placement_column))
    return sharded_df.withColumns(
        {name: F.col(placement_column)[name] for name in ("shard", "slot")}
    ).drop(placement_column)


def write_shards(
    sharded_df: DataFrame, output_dir: str, contiguous: bool = False
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory and read it back.

    Each shard is a Parquet partition directory ``shard=<n>``, and each file is sorted by slot. Slot ranges overlap
    slightly between adjacent files. ``contiguous`` adds a shuffle so that reading a shard's files in filename order
    yields its rows in exact slot order.
    """
    output_df = (
        sharded_df.repartitionByRange("shard", "slot") if contiguous else sharded_df
    )
    output_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _assign_interleaved_positions(keys_df: DataFrame) -> DataFrame:
    """Return each row key with its 1-based ``position``, ordered by fractional rank."""
    shuffled_df = with_position(keys_df, "source", *_ROW_KEY_COLUMNS)
    source_ranges_df = shuffled_df.groupBy("source").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    fractional_rank = (F.col("position") - F.col("first") + 0.5) / F.col("size")
    ranked_df = (
        LookupTable(source_ranges_df, "source")
        .attach_to(shuffled_df, "inner")
        .select(fractional_rank.alias("fraction"), *_ROW_KEY_COLUMNS)
    )
    return with_position(ranked_df, "fraction", *_ROW_KEY_COLUMNS)


def _align_rows_with_placements(
    rows_df: DataFrame, placements_df: DataFrame
) -> DataFrame:
    """Match each ``place`` to its ``row``. Unlike a join, this leaves the result range-partitioned by ``draw``.

    A row's fractional rank is close to the quantile of its seeded hash, so each task gets rows from one or two shards.
    """
    row_key_window = (
        Window.partitionBy(*_ROW_KEY_COLUMNS)
        .orderBy(F.isnull("row"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined_df = union_all([rows_df, placements_df]).repartitionByRange(
        *_ROW_KEY_COLUMNS
    )
    return combined_df.withColumn("row", F.first("row").over(row_key_window)).filter(
        F.isnotnull("place")
    )
