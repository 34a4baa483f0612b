"""Exact Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

CHUNK_STEPS = 256


def decode_best_spans(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the labelling that maximises the total score, minus ``penalty`` per label change.

    ``scores`` is an integer array of shape (n_steps, n_labels). It holds any number of concatenated sequences,
    whose first steps are marked by ``is_sequence_start``. Returns the start index and label of each span, in
    order. Ties are broken in favour of keeping the current label, then of the lowest label index.
    """
    if not len(scores):
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    path_scores = _forward_pass(
        scores, np.where(is_sequence_start, 0, -penalty).astype(np.int32)
    )
    is_span_start = np.ones(path_scores.shape, bool)
    is_span_start[:, 1:] = (path_scores[:, :-1] < -penalty) | is_sequence_start[1:]
    backpointers = np.maximum.accumulate(
        np.where(is_span_start, np.arange(len(scores), dtype=np.int32), 0), axis=1
    )

    # Backtrack through all sequences at once, one span per iteration.
    starts, labels = [], []
    ends = np.flatnonzero(np.append(is_sequence_start[1:], True))
    while len(ends):
        labels.append(path_scores[:, ends].argmax(axis=0))
        starts.append(backpointers[labels[-1], ends])
        ends = starts[-1][~is_sequence_start[starts[-1]]] - 1
    order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[order], np.concatenate(labels)[order]


def _forward_pass(scores: np.ndarray, switch_scores: np.ndarray) -> np.ndarray:
    """Return the score of the best path ending at each label and step, relative to that step's best score.

    The steps are split into chunks that are processed in parallel. Each chunk starts from a guess and is
    recomputed until its initial scores match the previous chunk's final scores. Path scores quickly become
    independent of the initial scores, so two passes are nearly always enough
    (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence", PPoPP 2014).
    """
    n_steps, n_labels = scores.shape
    padding = -n_steps % CHUNK_STEPS
    scores = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, CHUNK_STEPS, n_labels)
        .transpose(1, 2, 0)
        .copy()
    )
    switch_scores = (
        np.pad(switch_scores, (0, padding)).reshape(-1, CHUNK_STEPS).T.copy()
    )
    path_scores = np.empty_like(scores)
    initial_scores = np.zeros_like(scores[0])
    stale_chunks = np.arange(initial_scores.shape[1])
    while len(stale_chunks):
        current = initial_scores.take(stale_chunks, axis=1)
        for step in range(CHUNK_STEPS):
            current = np.maximum(current, switch_scores[step, stale_chunks]) + scores[
                step
            ].take(stale_chunks, axis=1)
            current -= current.max(axis=0)
            path_scores[step][:, stale_chunks] = current
        stale_chunks = 1 + np.flatnonzero(
            (initial_scores[:, 1:] != path_scores[-1][:, :-1]).any(axis=0)
        )
        initial_scores[:, stale_chunks] = path_scores[-1][:, stale_chunks - 1]
    return path_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_steps]
