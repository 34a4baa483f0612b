"""Array helpers for processing Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.columns import sanitize_text

# Intermediate arrays take a dozen or more times the memory of the input text, so batches are processed in slices.
SLICE_BYTES = 2 * 1024 * 1024


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of complete texts in an Arrow UDF. It gets no nulls and must return one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    return weighted_slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def weighted_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices, each with a total weight of at most ``limit`` excluding its last item."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(weights)])
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield pa.concat_batches([*pending_batches, batch[:last_group_start]])
            pending_batches = []
        pending_batches.append(batch[last_group_start:])
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Sorting is several times faster than the hash table in ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_values`` for each value, returning the indices and a mask of the values found."""
    if not len(sorted_values):
        return np.zeros(len(values), np.intp), np.zeros(len(values), bool)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return indices, sorted_values[indices] == values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets into ``data``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array; the inverse of ``binary_array``."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
