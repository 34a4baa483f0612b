"""Byte-level BPE encoding and decoding with a given rank table.

Each task splits a slice of texts into pre-tokens and concatenates the distinct ones into one doubly linked list
of bytes. Every adjacent pair that forms a token is queued by rank in a ``RankQueue``. Each iteration pops the
lowest rank, skips entries invalidated by earlier merges, and merges the rest in one vectorized step.
The cost per byte does not grow with pre-token length, so a megabyte without whitespace needs no special handling.
"""

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    binary_array,
    unpack_binary_array,
    find_sorted,
    list_array,
    map_texts,
    lengths_to_offsets,
    weighted_slices,
)
from hazeline.llm.rank_queue import RankQueue
from hazeline.operators.frames import get_unused_column_name, with_columns_no_pushdown
from hazeline.sources import files

# Pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is shipped to every task, so larger files are rejected.
MAX_RANK_FILE_BYTES = 32 * 1024 * 1024

# Each slice makes its own pass over the ranks, so larger slices are cheaper per byte.
_ENCODE_SLICE_BYTES = 4 * 1024 * 1024
_DECODE_SLICE_IDS = 1024 * 1024


class Vocabulary:
    """A BPE vocabulary indexed by rank, which is both the token id and the merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(split_pattern)
        self.no_token = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.no_token + 1)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in pairs], np.int64)
        self._pair_ranks = np.array(
            [*(rank for _, rank in pairs), self.no_token], np.int32
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each pair, or ``no_token`` if the pair cannot be merged."""
        index, is_known = find_sorted(self._pairs, np.int64(left) << 32 | right)
        return self._pair_ranks[np.where(is_known, index, -1)]


def read_vocabulary(
    spark: SparkSession, path: str, split_pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = filter(
        None, files.read_bytes(spark, path, MAX_RANK_FILE_BYTES).splitlines()
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)},
        split_pattern,
    )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, the untruncated encoding of each text. Special tokens are treated as plain text.

    Null or empty text yields no ids. Duplicate rows are preserved, empty input yields empty output, and an
    existing ``token_ids`` column is replaced.
    """
    token_ids = map_texts(
        lambda texts: _encode(texts, vocabulary),
        text_column,
        "array<int>",
        _ENCODE_SLICE_BYTES,
    )
    return with_columns_no_pushdown(documents, token_ids=token_ids)


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the token ids decoded to bytes. A truncated sequence may not be valid UTF-8.

    The result is null if the array is null or contains a null or unknown id. An existing ``decoded`` is replaced.
    """
    tokens = vocabulary.tokens

    def decode(id_lists: pa.Array) -> pa.Array:
        slices = weighted_slices(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _DECODE_SLICE_IDS
        )
        return pa.concat_arrays(
            [_decode(id_lists[row_slice], tokens) for row_slice in slices]
        )

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_column))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = _encode(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [token_ids, _decode(token_ids, vocabulary.tokens)], ["token_ids", "decoded"]
        )

    temp_column = get_unused_column_name(documents, "coded")
    result = map_texts(
        round_trip,
        text_column,
        "token_ids array<int>, decoded binary",
        _ENCODE_SLICE_BYTES,
    )
    df = with_columns_no_pushdown(documents, **{temp_column: result})
    return df.withColumns(
        {field: F.col(temp_column)[field] for field in ("token_ids", "decoded")}
    ).drop(temp_column)


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pieces_per_text = [
        pa.array(vocabulary.pattern.findall(text), pa.large_binary())
        for text in texts.to_pylist()
    ]
    pieces = (
        pa.chunked_array(pieces_per_text, pa.large_binary())
        .combine_chunks()
        .dictionary_encode()
    )
    ids = _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
    text_offsets = lengths_to_offsets(np.fromiter(map(len, pieces_per_text), np.int64))
    return list_array(ids.offsets.to_numpy()[text_offsets], ids.values)


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each pre-token, by direct lookup if it is in the vocabulary and otherwise by merging its bytes."""
    offsets, data = unpack_binary_array(pieces)
    piece_ids = pc.index_in(pieces, vocabulary.tokens)
    singleton_ids = list_array(np.arange(len(pieces) + 1), piece_ids.fill_null(0))
    initial_ids = pc.if_else(
        piece_ids.is_valid(),
        singleton_ids,
        list_array(offsets, vocabulary.byte_ids[data]),
    )
    # ``no_token`` never merges, so using it as a separator prevents merges across pre-token boundaries.
    delimited_ids = np.insert(
        initial_ids.values.to_numpy(),
        initial_ids.offsets.to_numpy(),
        vocabulary.no_token,
    )
    merged_ids = _TokenLinkedList(delimited_ids, vocabulary).merge_all()
    boundaries = np.flatnonzero(merged_ids == vocabulary.no_token)
    return list_array(
        boundaries - np.arange(len(boundaries)), np.delete(merged_ids, boundaries)
    )


class _TokenLinkedList:
    """A doubly linked list of tokens that tracks the merge rank of each adjacent pair."""

    _GONE = -1

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary) -> None:
        positions = np.arange(len(tokens), dtype=np.int32)
        self._vocabulary = vocabulary
        self._tokens = tokens
        self._previous = positions - 1
        self._next = positions + 1
        self._ranks = vocabulary.merged(tokens[:-1], tokens[1:])
        self._queue = RankQueue(vocabulary.no_token)
        self._queue.push(self._ranks, positions[:-1])

    def merge_all(self) -> np.ndarray:
        while self._queue:
            rank, positions = self._queue.pop()
            valid_positions = positions[self._ranks[positions] == rank]
            if len(valid_positions):
                self._merge(rank, self._without_overlaps(valid_positions))
                deferred = valid_positions[self._ranks[valid_positions] == rank]
                if len(deferred):
                    self._queue.push(self._ranks[deferred], deferred)
        return self._tokens[self._tokens != self._GONE]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs (e.g. ``aaaa``), starting from the left."""
        overlaps = positions[1:] == self._next[positions[:-1]]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]

    def _merge(self, rank: int, starts: np.ndarray) -> None:
        """Merge the pairs at ``starts``, with the same result as merging sequentially from left to right."""
        ends = self._next[starts]
        prev_pos, next_pos = self._previous[starts], self._next[ends]
        prev_tokens = self._tokens[prev_pos]
        adjacent = np.flatnonzero(prev_pos[1:] == ends[:-1])
        prev_pos[adjacent + 1], prev_tokens[adjacent + 1] = starts[adjacent], rank
        left_ranks = self._vocabulary.merged(prev_tokens, rank)
        right_ranks = self._vocabulary.merged(rank, self._tokens[next_pos])

        # Stop after the first merge that creates a lower-ranked pair, since that pair takes priority over the rest.
        preempting = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
        if len(preempting):
            starts, ends, prev_pos, next_pos, left_ranks, right_ranks = (
                values[: preempting[0] + 1]
                for values in (
                    starts,
                    ends,
                    prev_pos,
                    next_pos,
                    left_ranks,
                    right_ranks,
                )
            )
        self._tokens[starts] = rank
        self._tokens[ends] = self._ranks[ends] = self._GONE
        self._next[starts], self._previous[next_pos] = next_pos, starts
        self._ranks[starts] = right_ranks
        self._ranks[prev_pos] = left_ranks
        self._queue.push(
            np.concatenate([left_ranks, right_ranks]),
            np.concatenate([prev_pos, starts]),
        )


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each id list to bytes. Out-of-vocabulary ids map to the last entry of ``tokens``, which is null."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
    )
    list_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    n_unknown = np.diff(
        lengths_to_offsets(token_bytes.is_null().to_numpy(zero_copy_only=False))[
            list_offsets
        ]
    )
    byte_offsets, data = unpack_binary_array(token_bytes)
    decoded = binary_array(byte_offsets[list_offsets], data).cast(pa.binary())
    return pc.if_else(pc.and_(id_lists.is_valid(), n_unknown == 0), decoded, None)
