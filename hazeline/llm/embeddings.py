"""Embedding deduplication with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, SIGMOD 2001).

Unit vectors have cosine similarity at least ``c`` if and only if they are within ``epsilon = sqrt(2 - 2c)``, and
projecting onto the leading principal axes never increases a distance. Vectors are sorted by their cell in a grid of
width epsilon on those axes. The sorted sequence is then self-joined recursively: interval pairs whose bounding boxes
are more than epsilon apart are pruned, and the rest are split. Spark recurses until the intervals fit in a task,
which splits them further into blocks for matrix multiplication. If all vectors in an interval pair are provably
within epsilon, as in a dense cluster of near-duplicates, their links are counted without pairwise comparison.

The remaining pairs are prefiltered using sketches: coordinates on the leading half of the axes, quantized to two
bytes. Only the candidate vectors that pass are shuffled in full and compared in double precision.

The join is exact. How much it prunes depends on the variance explained by the leading axes; for vectors spread
evenly over many dimensions, little is pruned and nearly all sketches are compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import list_array
from hazeline.llm.columns import fingerprint
from hazeline.llm.groups import assign_component_ids
from hazeline.llm.intervals import (
    Sketch,
    compute_exact_links,
    get_grid_coordinates,
    pack_sketch,
    normalize_vectors,
)
from hazeline.operators.frames import union_all
from hazeline.operators.ordering import with_position
from hazeline.session import materialize_as_parquet
from hazeline.sources.files import empty_dataframe

_LINKS_TYPE = "serial long, n_links long, a long, b long"
_OUTLINE_TYPE = (
    "interval long, low array<double>, high array<double>, centre array<double>, radius double, copies long,"
    " label long, start long, sketch binary"
)
_SUSPECTS_TYPE = "first long, second long, positions array<long>"
# Floating-point tolerance, so that pairs near the threshold are compared rather than decided by rounding error.
_ALLOWANCE = 1e-7


@dataclass(frozen=True)
class GridLayout:
    """Partitioning settings for the join. They do not affect its result.

    Attributes:
        axes: Number of principal axes that span the grid.
        interval_bytes: Size of each of the two intervals that a task joins.
        fan_out: Number of subintervals Spark splits a larger interval into at each level. A task compares the
            sketches of at most this many intervals against as many others.
        block_vectors: Interval size, in vectors, at which splitting stops and matrix multiplication is used.
    """

    axes: int = 12
    interval_bytes: int = 4 * 1024 * 1024
    fan_out: int = 32
    block_vectors: int = 256


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    layout: GridLayout = GridLayout(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its integer id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a double-precision cosine similarity of at least ``min_cosine``.
    ``component_id`` is the minimum id in the connected component, and the row with that id is marked ``kept``.
    Rows with a null id, or a vector that is null, empty, zero or contains a null or non-finite value, have no links
    and are kept. Vectors of different dimensions never link. Duplicate rows link to each other, and rows with the
    same id share a component. Empty input yields no rows, and other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    df = embeddings.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    )
    df = df.toDF("id", "vector").withColumn(
        "digest", F.when(F.isnotnull("id"), fingerprint(F.col("vector")))
    )
    is_valid_vector = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    deduped = materialize_as_parquet(
        df.filter(F.isnotnull("id") & is_valid_vector)
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("label"), F.count("*").alias("copies"))
        .withColumn("serial", F.monotonically_increasing_id())
    )

    link_dfs = [empty_dataframe(embeddings.sparkSession, _LINKS_TYPE)]
    for length, count in (
        deduped.groupBy(F.size("vector")).count().filter(F.col("count") > 1).collect()
    ):
        link_dfs.append(
            _grid_order_join(
                deduped.filter(F.size("vector") == length),
                count,
                length,
                min_cosine,
                layout,
            )
        )
    links = materialize_as_parquet(union_all(link_dfs))

    degrees = links.groupBy("serial").agg(F.sum("n_links").alias("n_links"))
    link_counts = deduped.join(degrees, "serial", "left").select(
        "digest",
        "label",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    members = materialize_as_parquet(
        df.join(link_counts, "digest", "left").select("id", "label", "n_links")
    )
    components = assign_component_ids(
        links.select("a", "b").union(members.select("id", "label").dropna())
    )
    component_id = F.coalesce("component_id", "id")
    return members.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _grid_order_join(
    vectors: DataFrame, count: int, length: int, min_cosine: float, layout: GridLayout
) -> DataFrame:
    """Return partial ``n_links`` counts per ``serial`` and enough links ``a, b`` to preserve connectivity."""
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ALLOWANCE
    sketch_axes = _compute_principal_axes(vectors, count, length)[
        :, : max(layout.axes, length // 2)
    ]
    axes = sketch_axes[:, : layout.axes]

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        return list_array(
            np.arange(len(batch) + 1) * axes.shape[1],
            (normalize_vectors(batch, length) @ axes).ravel(),
        )

    def join_intervals(table: pa.Table) -> pa.Table:
        return compute_exact_links(
            table, length, min_cosine, epsilon, layout.block_vectors
        )

    projected = vectors.select(
        "serial", "label", "copies", "vector", project("vector").alias("point")
    )
    with_cells = projected.withColumn(
        "cell", F.transform("point", lambda x: F.floor(x / epsilon))
    )
    vectors_per_interval = max(layout.interval_bytes // (8 * length), 1)
    sequence = with_position(with_cells, "cell", "point", "serial").drop("cell")
    sequence = sequence.withColumn(
        "interval", F.expr(f"(position - 1) div {vectors_per_interval}")
    )
    n_intervals = math.ceil(count / vectors_per_interval)
    summaries = materialize_as_parquet(_summarize_intervals(sequence, sketch_axes))
    pairs = _close_intervals(
        summaries, n_intervals, axes.shape[1], epsilon, layout.fan_out
    )
    pairs = materialize_as_parquet(_with_distance_upper_bound(pairs, summaries))

    is_fully_linked = F.col("widest") <= epsilon - 2 * _ALLOWANCE
    # Wider tiles reduce sketch replication at the cost of parallelism.
    tiles = _assign_pairs_to_tiles(
        pairs.filter(~is_fully_linked),
        summaries,
        width=min(math.isqrt(n_intervals), layout.fan_out),
    )
    candidates = sequence.join(
        materialize_as_parquet(_suspects(tiles, sketch_axes.shape[1], epsilon, layout)),
        "position",
    )
    links = candidates.groupBy("first", "second").applyInArrow(
        join_intervals, _LINKS_TYPE
    )
    return links.union(
        _wholesale_links(pairs.filter(is_fully_linked), summaries, sequence)
    )


def _compute_principal_axes(vectors: DataFrame, count: int, length: int) -> np.ndarray:
    """Return the covariance eigenvectors of the normalized vectors as columns, in descending order of variance."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((length + 1, length))
        for batch in batches:
            unit_vectors = normalize_vectors(batch["vector"], length)
            sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
        yield pa.record_batch({"entry": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = vectors.select("vector").mapInArrow(
        accumulate_moments, "entry long, part double"
    )
    totals = (
        partial_sums.groupBy("entry")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("entry")
    )
    means = totals["total"].to_numpy().reshape(length + 1, length) / count
    return np.linalg.eigh(means[:-1] - np.outer(means[-1], means[-1])).eigenvectors[
        :, ::-1
    ]


def _summarize_intervals(sequence: DataFrame, sketch_axes: np.ndarray) -> DataFrame:
    """Return one summary row per interval.

    Each row has the bounding box on the grid axes, the bounding sphere in the full space, the row count,
    the minimum label, the start position and the sketch.
    """

    def summarize(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        unit_vectors = normalize_vectors(
            table["vector"].combine_chunks(), len(sketch_axes)
        )
        points = get_grid_coordinates(table)
        centroid = unit_vectors.mean(axis=0)
        summary = {
            "interval": key[0].as_py(),
            "low": points.min(axis=0),
            "high": points.max(axis=0),
            "centre": centroid,
            "radius": np.linalg.norm(unit_vectors - centroid, axis=1).max(),
            "copies": table["copies"].to_numpy().sum(),
            "label": table["label"].to_numpy().min(),
            "start": table["position"][0].as_py(),
            "sketch": pack_sketch(unit_vectors @ sketch_axes),
        }
        return pa.Table.from_pylist([summary])

    return sequence.groupBy("interval").applyInArrow(summarize, _OUTLINE_TYPE)


def _close_intervals(
    outlines: DataFrame, n_intervals: int, n_axes: int, epsilon: float, fan_out: int
) -> DataFrame:
    """Find interval pairs ``first <= second`` whose bounding boxes are within ``epsilon``, pruning top-down."""

    def compute_bounding_boxes(span: int, side: str) -> DataFrame:
        return outlines.groupBy(F.expr(f"`interval` div {span}").alias(side)).agg(
            F.array(*(F.min(F.col("low")[axis]) for axis in range(n_axes))).alias(
                f"{side}_low"
            ),
            F.array(*(F.max(F.col("high")[axis]) for axis in range(n_axes))).alias(
                f"{side}_high"
            ),
        )

    spans = [1]
    while spans[-1] * fan_out < n_intervals:
        spans.append(spans[-1] * fan_out)
    gaps = [
        f"greatest(first_low[{axis}] - second_high[{axis}], second_low[{axis}] - first_high[{axis}], 0)"
        for axis in range(n_axes)
    ]
    within_epsilon = F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= epsilon**2

    pairs = outlines.sparkSession.range(1).selectExpr("id AS first", "id AS second")
    for span in reversed(spans):
        for side in ("first", "second"):
            subintervals = F.explode(
                F.sequence(F.col(side) * fan_out, (F.col(side) + 1) * fan_out - 1)
            )
            pairs = pairs.withColumn(side, subintervals).join(
                compute_bounding_boxes(span, side), side
            )
        pairs = materialize_as_parquet(
            pairs.filter((F.col("first") <= F.col("second")) & within_epsilon).select(
                "first", "second"
            )
        )
    return pairs


def _with_distance_upper_bound(pairs: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add ``widest``, an upper bound on the distance between vectors of the two intervals."""
    for side in ("first", "second"):
        spheres = outlines.select("interval", "centre", "radius").toDF(
            side, f"{side}_centre", f"{side}_radius"
        )
        pairs = pairs.join(spheres, side)
    squared_diffs = F.zip_with(
        "first_centre", "second_centre", lambda a, b: (a - b) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return pairs.select(
        "first",
        "second",
        (distance + F.col("first_radius") + F.col("second_radius")).alias("widest"),
    )


def _assign_pairs_to_tiles(
    pairs: DataFrame, outlines: DataFrame, width: int
) -> DataFrame:
    """Partition the pairs into tiles of ``width`` by ``width`` intervals, sending each sketch only once per tile.

    Each pair is stored as an entry in the ``partners`` array of its first interval.
    """
    members = pairs.select(
        F.expr(f"struct(first div {width}, second div {width})").alias("tile"),
        F.explode(F.array_distinct(F.array("first", "second"))).alias("interval"),
        "first",
        "second",
    )
    partners = F.collect_list(
        F.when(F.col("interval") == F.col("first"), F.col("second"))
    ).alias("partners")
    sketches = outlines.select("interval", "start", "sketch")
    return members.groupBy("tile", "interval").agg(partners).join(sketches, "interval")


def _suspects(
    tiles: DataFrame, n_axes: int, epsilon: float, layout: GridLayout
) -> DataFrame:
    """Compare sketches to find the ``position`` of every candidate vector for each interval pair ``first, second``."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        intervals = {
            row["interval"]: row for batch in batches for row in batch.to_pylist()
        }

        def unpack_sketch(interval: int) -> Sketch:
            return Sketch(intervals[interval]["sketch"], n_axes, layout.block_vectors)

        for first in (
            interval for interval, row in intervals.items() if row["partners"]
        ):
            sketch = unpack_sketch(first)
            for second in intervals[first]["partners"]:
                first_idx, second_idx = sketch.suspects(
                    sketch if second == first else unpack_sketch(second), epsilon
                )
                positions = np.union1d(
                    intervals[first]["start"] + first_idx,
                    intervals[second]["start"] + second_idx,
                )
                yield pa.record_batch(
                    {"first": [first], "second": [second], "positions": [positions]}
                )

    candidates = tiles.groupBy("tile").applyInArrow(find_candidates, _SUSPECTS_TYPE)
    return candidates.select(
        "first", "second", F.explode("positions").alias("position")
    )


def _wholesale_links(
    pairs: DataFrame, outlines: DataFrame, sequence: DataFrame
) -> DataFrame:
    """Derive the links of fully linked interval pairs from the interval summaries, without comparing vectors."""
    directed_pairs = (
        pairs.select("first", "second")
        .union(pairs.select("second", "first"))
        .distinct()
    )
    partner_summaries = outlines.select("interval", "copies", "label").toDF(
        "second", "reached", "b"
    )
    partners = directed_pairs.join(partner_summaries, "second").withColumnRenamed(
        "first", "interval"
    )
    totals = partners.groupBy("interval").agg(
        F.sum("reached").alias("reached"),
        F.min("b").alias("b"),
        F.bool_or(F.col("interval") == F.col("second")).alias("reaches_itself"),
    )
    n_links = F.col("reached") - F.when(
        F.col("reaches_itself"), F.col("copies")
    ).otherwise(0)
    vector_links = sequence.join(totals, "interval").select(
        "serial", n_links, "label", "b"
    )
    interval_links = partners.join(outlines, "interval").select(
        F.lit(None), F.lit(0), "label", "b"
    )
    return vector_links.union(interval_links)
