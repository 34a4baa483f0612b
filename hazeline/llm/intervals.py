"""Task-level steps of the grid order join: prefilter pairs of intervals by sketch, then compare them exactly."""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa

from hazeline.llm.groups import union_components

# Quantization steps per unit. At this scale all sums in a squared distance are integers below 2^24,
# which float32 represents exactly.
SKETCH_QUANTIZATION_STEPS = 1024


def normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(-1, dim)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def get_grid_coordinates(table: pa.Table) -> np.ndarray:
    """Return each row's coordinates on the grid axes."""
    return table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def pack_sketch(points: np.ndarray) -> bytes:
    """Quantize projected unit vectors to int16 and serialize them."""
    return np.rint(points * SKETCH_QUANTIZATION_STEPS).astype("<i2").tobytes()


class Sketch:
    """An interval decoded from ``pack_sketch``, laid out so that one matrix product gives squared distances."""

    def __init__(self, packed: bytes, n_axes: int, block_vectors: int) -> None:
        points = np.frombuffer(packed, "<i2").reshape(-1, n_axes).astype(np.float32)
        sq_norms = np.square(points).sum(axis=1, keepdims=True)
        self._as_first = np.hstack([-2 * points, sq_norms, np.ones_like(sq_norms)])
        self._as_second = np.hstack([points, np.ones_like(sq_norms), sq_norms])
        self._boxes = _Boxes(points, block_vectors)
        # The quantization error is at most half a step per axis for each of the two points.
        self._rounding = math.sqrt(n_axes)

    def suspects(
        self, other: "Sketch", epsilon: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's row indices that may be within ``epsilon`` of the other's rows (no false negatives)."""
        radius = math.ceil(epsilon * SKETCH_QUANTIZATION_STEPS + self._rounding)
        left_mask = np.zeros(len(self._as_first), bool)
        right_mask = np.zeros(len(other._as_second), bool)
        for left, right in self._boxes.close_blocks(other._boxes, radius):
            sq_distances = self._as_first[left] @ other._as_second[right].T
            if other is self and left == right:
                np.fill_diagonal(sq_distances, np.inf)
            if sq_distances.min() <= radius**2:
                left_mask[left] |= sq_distances.min(axis=1) <= radius**2
                right_mask[right] |= sq_distances.min(axis=0) <= radius**2
        return np.flatnonzero(left_mask), np.flatnonzero(right_mask)


def compute_exact_links(
    table: pa.Table, dim: int, min_cosine: float, epsilon: float, block_vectors: int
) -> pa.Table:
    """Link rows across two intervals, or within a single one, by cosine similarity in double precision.

    Returns ``n_links`` for each linked ``serial``, and an edge from its label ``a`` to its component's label ``b``.
    """
    table = table.sort_by("position")
    unit_vectors = normalize_vectors(table["vector"].combine_chunks(), dim)
    points = get_grid_coordinates(table)
    intervals = table["interval"].to_numpy()
    copies = table["copies"].to_numpy()
    split = np.count_nonzero(intervals == intervals[0])
    left_boxes = _Boxes(points[:split], block_vectors)
    right_boxes = (
        _Boxes(points[split:], block_vectors, start=split)
        if split < len(table)
        else left_boxes
    )

    n_links = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for left, right in left_boxes.close_blocks(right_boxes, epsilon):
        is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if left == right:
            is_match = np.triu(is_match, 1)
        if is_match.any():
            n_links[left] += is_match @ copies[right]
            n_links[right] += copies[left] @ is_match
            left_indices, right_indices = np.nonzero(is_match)
            union_components(
                roots, left_indices + left.start, right_indices + right.start
            )

    linked = np.flatnonzero(n_links)
    labels = table["label"]
    columns = [
        table["serial"].take(linked),
        n_links[linked],
        labels.take(linked),
        labels.take(roots[linked]),
    ]
    return pa.table(columns, ["serial", "n_links", "a", "b"])


class _Boxes:
    """A binary tree of bounding boxes over consecutive points, with at most ``block_vectors`` points per leaf."""

    def __init__(self, points: np.ndarray, block_vectors: int, start: int = 0) -> None:
        self.rows = slice(start, start + len(points))
        if len(points) <= block_vectors:
            self.halves = []
            self.low = points.min(axis=0)
            self.high = points.max(axis=0)
        else:
            middle = len(points) // 2
            left = _Boxes(points[:middle], block_vectors, start)
            right = _Boxes(points[middle:], block_vectors, start + middle)
            self.halves = [left, right]
            self.low = np.minimum(left.low, right.low)
            self.high = np.maximum(left.high, right.high)

    def close_blocks(
        self, other: "_Boxes", radius: float
    ) -> Iterator[tuple[slice, slice]]:
        """Yield each pair of leaf blocks whose bounding boxes are within ``radius``, exactly once."""
        gaps = np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        if gaps @ gaps > radius**2:
            return
        if not (self.halves or other.halves):
            yield self.rows, other.rows
            return
        if other is self:
            child_pairs = combinations_with_replacement(self.halves, 2)
        else:
            child_pairs = product(self.halves or [self], other.halves or [other])
        for left, right in child_pairs:
            yield from left.close_blocks(right, radius)
