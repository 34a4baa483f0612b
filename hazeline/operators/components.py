"""Connected components by randomised contraction.

Each iteration relabels every node with the lowest-ranked node of its neighbourhood under a hash ordering, then
drops self-loops. A new ordering shrinks the graph by a constant factor in expectation, so even a long chain
needs only a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each ordering is used for two iterations: the first gives a hub the lowest-ranked label
in its neighbourhood, so the second merges all its leaves into it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.session import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node connected to another by the undirected ``edges`` (``a, b``).

    Each component is identified by one of its nodes.
    """
    label_mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        label_mappings.append(
            materialize_as_parquet(
                _select_neighbourhood_representatives(
                    edges, seed=len(label_mappings) // 2
                )
            )
        )
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
            )
        )

    # Compose the mappings in reverse, starting with the smallest, so that each table is read once.
    components = edges.toDF("node", "component")
    for label_mapping in reversed(label_mappings):
        components = _relabel_nodes(label_mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_as_parquet(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct()
    )


def _select_neighbourhood_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined_df = df.join(label_mapping.toDF(column, "new_name"), column, "left")
    return joined_df.withColumn(column, F.coalesce("new_name", column)).select(
        *df.columns
    )
