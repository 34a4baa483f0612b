"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from hazeline.llm import embeddings, queries
from hazeline.llm.embeddings import GridLayout, find_embedding_duplicate_groups
from hazeline.llm.intervals import SKETCH_QUANTIZATION_STEPS, Sketch, pack_sketch
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"
FINE_LAYOUT = GridLayout(axes=3, interval_bytes=8 * 16 * 40, fan_out=3, block_vectors=8)


def brute_force_dedup(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(normalized))
    ]


@pytest.mark.parametrize(
    "layout", [GridLayout(), FINE_LAYOUT], ids=["one-interval", "many-levels"]
)
def test_duplicate_groups_match_brute_force(spark, layout):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, 16)) * np.geomspace(1, 0.05, 16)
    cluster = base_vectors[0] + rng.normal(size=(150, 16)) * 0.08
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, [base_vectors[1]] * 100, base_vectors[:20] * 3]
        )
    )
    groups = find_embedding_duplicate_groups(
        make_df(spark, SCHEMA, enumerate(vectors.tolist())), layout=layout
    )
    assert_same_rows(collect_rows(groups), brute_force_dedup(vectors))


def test_prunes_distant_interval_pairs(spark, monkeypatch):
    original_close_intervals = embeddings._close_intervals
    pair_fractions = []

    def spy_close_intervals(bounds, n_intervals, *args):
        pairs = original_close_intervals(bounds, n_intervals, *args)
        pair_fractions.append(pairs.count() / math.comb(n_intervals + 1, 2))
        return pairs

    monkeypatch.setattr(embeddings, "_close_intervals", spy_close_intervals)
    rng = np.random.default_rng(2)
    planar_vectors = rng.normal(size=(1200, 2)) @ rng.normal(size=(2, 16))
    groups = find_embedding_duplicate_groups(
        make_df(spark, SCHEMA, enumerate(planar_vectors.tolist())), layout=FINE_LAYOUT
    )
    assert_same_rows(collect_rows(groups), brute_force_dedup(planar_vectors))
    assert pair_fractions[0] < 0.4


def test_counts_dense_clusters_without_pairwise_comparison(spark, monkeypatch):
    original_wholesale_links = embeddings._wholesale_links
    pair_counts = []

    def spy_wholesale_links(pairs, *args):
        pair_counts.append(pairs.count())
        return original_wholesale_links(pairs, *args)

    monkeypatch.setattr(embeddings, "_wholesale_links", spy_wholesale_links)
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(100, 16))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, *[base_vectors[0] + rng.normal(size=(400, 16)) * 0.01] * 2]
        )
    )
    groups = find_embedding_duplicate_groups(
        make_df(spark, SCHEMA, enumerate(vectors.tolist())), layout=FINE_LAYOUT
    )
    assert_same_rows(collect_rows(groups), brute_force_dedup(vectors))
    assert pair_counts[0] >= 36


def test_shuffles_full_vectors_only_for_candidates(spark, monkeypatch):
    original_suspects = embeddings._suspects
    candidate_counts = []

    def spy_suspects(*args):
        candidates = original_suspects(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(embeddings, "_suspects", spy_suspects)
    rng = np.random.default_rng(4)
    vectors = [*rng.normal(size=(500, 64))]
    for cosine in [0.95 - 1e-9, 0.95 + 1e-9] * 20:
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    vectors = rng.permutation(vectors)
    layout = GridLayout(interval_bytes=8 * 64 * 58, block_vectors=16)
    groups = find_embedding_duplicate_groups(
        make_df(spark, SCHEMA, enumerate(vectors.tolist())), layout=layout
    )
    assert_same_rows(collect_rows(groups), brute_force_dedup(vectors))
    assert 40 <= candidate_counts[0] <= 80


def test_sketch_quantization_has_no_false_negatives():
    # Worst case: on every axis, the two points are rounded away from each other.
    points = np.outer([0.49, 50.51], np.ones(32)) / SKETCH_QUANTIZATION_STEPS
    left, right = (Sketch(pack_sketch(point), 32, block_vectors=8) for point in points)
    distance = math.dist(*points)
    assert [len(rows) for rows in left.suspects(right, distance)] == [1, 1]
    assert [len(rows) for rows in left.suspects(right, 0.99 * distance)] == [0, 0]


def test_handles_edge_case_vectors_duplicates_and_conflicting_columns(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    rows = [
        *enumerate(invalid),
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [1e300, 1e290]),
        (22, [1e-310, 0]),
        (None, [1, 0]),
    ]
    rows += [(30, [1, 0, 0]), (31, [2, 0, 0]), (32, [-1, 0, 0])]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "id", "vector", "label", "n_links"
    )
    expected = [(n, 0, n, True) for n in [*range(len(invalid)), None, 32]]
    expected += [(n, 3, 20, n == 20) for n in (20, 20, 21, 22)] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_same_rows(collect_rows(find_embedding_duplicate_groups(df)), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_duplicate_groups(make_df(spark, SCHEMA, [])).isEmpty()


def test_embedding_duplicates_query_matches_brute_force(spark, small_tables):
    rows = sorted(
        collect_rows(
            queries.read_table(spark, small_tables, "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    expected = brute_force_dedup(np.array([vector for _, vector in rows]))
    assert_same_rows(
        collect_rows(queries.embedding_duplicates(spark, small_tables)), expected
    )
