"""Executor-side steps of the MinHash join: computing signatures, counting collisions and verifying candidates."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazeline.llm.batches import (
    find_sorted,
    list_array,
    lengths_to_offsets,
    splitmix64_mix,
    sorted_unique,
    concat_ranges,
    text_slices,
    weighted_slices,
    rebatch_by_key,
)
from hazeline.llm.groups import union_components

# A token identifies a posting list. These bits hold the signature coordinate, and the higher bits hold its value.
COORDINATE_MASK = 0xFF

# Fixed overhead added to each text's shingle count, which bounds the number of short texts in a block.
MEMBER_WEIGHT = 250

SIGNATURE_SCHEMA = "n_shingles long, digest binary, tokens array<long>"
CANDIDATES_SCHEMA = "cell long, key long, label long, partners array<long>"
LINKS_SCHEMA = "key long, a long, b long"

_PAIR_BATCH_SIZE = 50_000
_COORDINATE_BATCH_SIZE = 16
_ROLE_COLUMNS = ("is_probe", "is_target")

# Probe row indices and target row indices.
_BlockPair = tuple[np.ndarray, np.ndarray]


class _Candidate(NamedTuple):
    cell: int
    key: int
    label: int
    partners: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and MinHash signature settings.

    Attributes:
        shingle_words: Words per shingle. Each text is represented by its distinct shingles after ASCII lowercasing.
            A shorter text yields one shingle of all its words. Shingles are compared by their 64-bit hashes.
        threshold: Minimum Jaccard similarity for two shingle sets to be linked.
        coordinates: Signature length.
        miss_rate: False negative rate: the probability that a pair exactly at the threshold matches on too few
            coordinates to become a candidate. It falls steeply for more similar pairs, and is zero for identical sets.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.coordinates <= COORDINATE_MASK + 1
        ):
            raise ValueError(
                "Needed are a word per shingle, a threshold in (0, 1], and 1 to 256 coordinates."
            )
        if not self.min_matches:
            raise ValueError("This threshold and miss rate need more coordinates.")

    @property
    def min_matches(self) -> int:
        """The largest number of matching coordinates that can be required without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether ``numerator / denominator`` is at least the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()[is_word]
        ]
        n_words = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])

        # Pad the end of each text so that a short text still yields one full shingle.
        padding = self.shingle_words - 1
        padded = np.insert(hashes, np.repeat(np.cumsum(n_words), padding), 0)
        shingles = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for offset in range(self.shingle_words):
            shingles = splitmix64_mix(
                shingles + padded[offset : offset + len(shingles)]
            )
        counts = np.maximum(n_words - padding, np.minimum(n_words, 1))
        return [
            sorted_unique(shingles[start : start + count])
            for start, count in zip(lengths_to_offsets(n_words + padding), counts)
        ]

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, shingle set digest and MinHash tokens. An empty set has no tokens."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        shingles = np.concatenate(shingle_sets)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        min_hashes = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in splitmix64_mix(coordinates + 1) | 1
            ],
            1,
        )
        tokens = splitmix64_mix(min_hashes) & ~np.uint64(COORDINATE_MASK) | coordinates
        fields = {
            "n_shingles": sizes,
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "tokens": list_array(
                lengths_to_offsets((sizes > 0) * self.coordinates),
                tokens.ravel().view(np.int64),
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def count_collisions(
        self, batches: Iterator[pa.RecordBatch], block_shingles: int
    ) -> Iterator[pa.RecordBatch]:
        """Pair the probes and targets in each cell, and yield the members of pairs with enough MinHash collisions.

        Batches must be sorted by ``cell``. Full shingle sets are far larger than sketches, so pairs are reassigned to
        new cells with a weight of about ``block_shingles`` on each of the probe and target sides.
        """
        for batch in rebatch_by_key(batches, "cell"):
            sketches = _Sketches(batch, self)
            for block_pair_index, block_pair in enumerate(
                _iter_block_pairs(batch, block_shingles)
            ):
                candidate_pairs = [
                    sketches.colliding(*pairs)
                    for pairs in self._open_pairs(batch, *block_pair)
                ]
                yield _build_candidate_batch(
                    batch, block_pair_index, *map(np.concatenate, zip(*candidate_pairs))
                )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates on their full shingle sets, and yield a spanning forest of each cell's links between labels.

        Batches hold candidates with their ``text``, sorted by ``cell``. The output ``key`` is the member with label ``a``.
        """
        links: list[tuple[int, int, int]] = []
        for _, rows in groupby(self._with_shingles(batches), lambda row: row.cell):
            members = {row.key: row for row in rows}
            links += self._spanning_links([members[key] for key in sorted(members)])
            if len(links) >= _PAIR_BATCH_SIZE:
                yield _build_link_batch(links)
                links = []
        yield _build_link_batch(links)

    def _open_pairs(
        self, batch: pa.RecordBatch, all_probes: np.ndarray, all_targets: np.ndarray
    ) -> Iterator[_BlockPair]:
        """Yield row indices of probe-target pairs that share a cell, are not yet linked, and pass the size filter."""
        cell, key, label, size = (
            batch[name].to_numpy() for name in ("cell", "key", "label", "n_shingles")
        )
        is_settled = batch["is_settled"].to_numpy(zero_copy_only=False)
        starts = np.searchsorted(cell[all_targets], cell[all_probes])
        counts = (
            np.searchsorted(cell[all_targets], cell[all_probes], side="right") - starts
        )
        for chunk in weighted_slices(counts, _PAIR_BATCH_SIZE):
            probes = np.repeat(all_probes[chunk], counts[chunk])
            targets = all_targets[concat_ranges(starts[chunk], counts[chunk])]
            # A pair of unsettled members appears in both directions, so deduplicate it by key order.
            is_eligible = (label[probes] != label[targets]) & (
                is_settled[targets] | (key[probes] < key[targets])
            )
            is_eligible &= self.reaches(size[probes], size[targets]) & self.reaches(
                size[targets], size[probes]
            )
            yield probes[is_eligible], targets[is_eligible]

    def _with_shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Candidate]:
        for batch in batches:
            for rows in (batch[chunk] for chunk in text_slices(batch["text"])):
                id_columns = (
                    rows[name].to_pylist() for name in ("cell", "key", "label")
                )
                partners = rows["partners"].to_numpy(zero_copy_only=False)
                yield from map(
                    _Candidate, *id_columns, partners, self.shingle_sets(rows["text"])
                )

    def _spanning_links(
        self, members: list[_Candidate]
    ) -> Iterator[tuple[int, int, int]]:
        keys = np.array([member.key for member in members])
        sizes = np.array([len(member.shingles) for member in members])
        labels = [member.label for member in members]
        _, first_with_label, label_index = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_with_label[label_index]
        for index, member in enumerate(members):
            partner_indices = np.searchsorted(keys, member.partners)
            partner_indices = partner_indices[roots[partner_indices] != roots[index]]
            if not len(partner_indices):
                continue
            _, is_shared = find_sorted(
                member.shingles,
                np.concatenate([members[i].shingles for i in partner_indices]),
            )
            intersection_sizes = np.add.reduceat(
                is_shared,
                lengths_to_offsets(sizes[partner_indices])[:-1],
                dtype=np.int64,
            )
            matches = partner_indices[
                self.reaches(
                    intersection_sizes,
                    sizes[index] + sizes[partner_indices] - intersection_sizes,
                )
            ]
            _, first_per_component = np.unique(roots[matches], return_index=True)
            yield from (
                (member.key, member.label, members[i].label)
                for i in matches[first_per_component]
            )
            union_components(roots, np.full(len(matches), index), matches)


class _Sketches:
    """A batch's signatures in matrix form. A ``sketch`` lists the low bits of the shared tokens, rarest first."""

    def __init__(self, batch: pa.RecordBatch, config: SimilarityConfig) -> None:
        lengths = pc.list_value_length(batch["sketch"]).to_numpy()
        tokens = batch["sketch"].flatten().to_numpy()
        row_indices = np.arange(len(batch), dtype=np.int32)
        token_rows = np.repeat(row_indices, lengths)
        token_coordinates = tokens & COORDINATE_MASK
        self._max_misses = config.coordinates - config.min_matches
        # Tokens unique to one text are represented by a negative per-row sentinel, so they never match.
        self._values = np.repeat(~row_indices[:, None], config.coordinates, axis=1)
        self._values[token_rows, token_coordinates] = tokens
        self._in_prefix = np.zeros(self._values.shape, bool)
        self._in_prefix[token_rows, token_coordinates] = (
            np.cumsum(lengths)[token_rows] - np.arange(len(token_rows))
            >= config.min_matches
        )
        self._earlier = self._in_prefix & (
            np.arange(config.coordinates) < batch["coordinate"].to_numpy()[:, None]
        )

    def colliding(self, probes: np.ndarray, targets: np.ndarray) -> _BlockPair:
        """Return the pairs that reach the match threshold and share no posting list at an earlier coordinate.

        A pair is pruned as soon as the remaining coordinates cannot bring it to the threshold.
        """
        mismatches = np.zeros(len(probes), np.int64)
        for start in range(0, self._values.shape[1], _COORDINATE_BATCH_SIZE):
            chunk = slice(start, start + _COORDINATE_BATCH_SIZE)
            is_match = self._values[probes, chunk] == self._values[targets, chunk]
            already_paired = (
                is_match
                & self._earlier[probes, chunk]
                & self._in_prefix[targets, chunk]
            ).any(axis=1)
            mismatches += (~is_match).sum(axis=1)
            is_candidate = ~already_paired & (mismatches <= self._max_misses)
            probes = probes[is_candidate]
            targets = targets[is_candidate]
            mismatches = mismatches[is_candidate]
        return probes, targets


def _iter_block_pairs(
    batch: pa.RecordBatch, block_shingles: int
) -> Iterator[_BlockPair]:
    """Yield each block of probes paired with each block of targets from the same cells."""
    cell = batch["cell"].to_numpy()
    weights = batch["n_shingles"].to_numpy() + MEMBER_WEIGHT
    all_probes, all_targets = (
        np.flatnonzero(batch[role].to_numpy(zero_copy_only=False))
        for role in _ROLE_COLUMNS
    )
    for probes in (
        all_probes[chunk]
        for chunk in weighted_slices(weights[all_probes], block_shingles)
    ):
        targets = all_targets[np.isin(cell[all_targets], cell[probes])]
        yield from (
            (probes, targets[chunk])
            for chunk in weighted_slices(weights[targets], block_shingles)
        )


def _build_candidate_batch(
    batch: pa.RecordBatch,
    block_pair_index: int,
    probes: np.ndarray,
    targets: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch with one row per distinct probe or target. Each probe lists its target keys in ``partners``."""
    row_indices = sorted_unique(np.append(probes, targets))
    cell, key, label = batch.select(["cell", "key", "label"]).take(row_indices).columns
    partners = list_array(
        np.append(np.searchsorted(probes, row_indices), len(probes)),
        batch["key"].take(targets),
    )
    return pa.record_batch(
        {
            "cell": cell.to_numpy() ^ block_pair_index,
            "key": key,
            "label": label,
            "partners": partners,
        }
    )


def _build_link_batch(links: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 3).T), ["key", "a", "b"]
    )
