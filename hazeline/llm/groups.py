"""Cluster linked rows into duplicate groups using connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.components import connected_components
from hazeline.session import materialize_as_parquet


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a, b``) with the minimum node of its component as ``component_id``."""
    components = materialize_as_parquet(connected_components(edges))
    # Materialize separately so that adaptive query execution can split the skewed join on a giant component.
    min_nodes = materialize_as_parquet(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return components.join(min_nodes, "component").select("node", "component_id")


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run task-local union-find on edges ``src, dst``, setting ``roots`` in place to each component's minimum index."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
