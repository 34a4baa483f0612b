"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_count_exceeds(df: DataFrame, threshold: int) -> bool:
    """Return whether ``df`` has more than ``threshold`` rows. The scan stops once the threshold is exceeded."""
    return len(df.select().take(threshold + 1)) > threshold


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, serializing types that Spark cannot hash (maps and variants) to JSON."""
    return [
        (
            F.to_json(quoted(name))
            if "map<" in data_type or "variant" in data_type
            else F.col(quoted(name))
        )
        for name, data_type in df.dtypes
    ]


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so expensive expressions are evaluated once.

    Spark pushes a filter below a projection by inlining the projected expressions, so every predicate
    would parse its input again. It cannot push one below a generator, even one that yields a single row.
    """
    temp_names = {name: get_unused_column_name(df, f"_once_{name}") for name in columns}
    values = F.struct(
        *(value.alias(temp_names[name]) for name, value in columns.items())
    )
    generated_df = df.select("*", F.inline(F.array(values)))
    return generated_df.withColumns(
        {name: F.col(temp_name) for name, temp_name in temp_names.items()}
    ).drop(*temp_names.values())
