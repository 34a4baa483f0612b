"""A priority queue over a fixed range of integer ranks."""

import numpy as np

from hazeline.llm.batches import run_starts

_WORD_BITS = 64


class RankQueue:
    """A bucket queue with one bucket of positions per rank and a hierarchical bitmap of the non-empty buckets.

    The lowest level has one bit per rank, and each higher level has one bit per word of the level below. Finding the
    minimum rank therefore takes one find-first-set per level: three for up to 262,144 ranks.
    """

    def __init__(self, n_ranks: int) -> None:
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-n_ranks // _WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // _WORD_BITS))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks above the queue's range are ignored."""
        order = np.flatnonzero(ranks < self._n_ranks)
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        starts = run_starts(ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the bucket with the minimum rank, and return that rank and its positions in ascending order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
