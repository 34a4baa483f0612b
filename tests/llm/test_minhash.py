"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import pyarrow as pa
import pytest

from hazeline.llm import minhash, queries
from hazeline.llm.minhash import (
    BlockSizes,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hazeline.llm.signatures import SimilarityConfig
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    preserves_conflicting_columns,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_dedup(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts:
        words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus of near-threshold clusters, a chain with dissimilar ends, shared boilerplate and edge cases."""
    rng = random.Random(1)
    chain = [generate_text("chain", 120)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, generate_text("crowd", 100), rng.randrange(9))
        for _ in range(150)
    ] + chain
    texts += [
        f"{generate_text('notice', 60)} {generate_text(n, rng.randrange(1, 30))}"
        for n in range(80)
    ]
    texts += [
        None,
        "",
        " \n",
        "",
        "One",
        "one\t",
        "ÉA",
        "éa",
        "a b",
        "A  B",
        "a b c",
        "a a a a a a",
        "a a a a a a a",
    ]
    texts += [
        generate_text("long", 40_000),
        apply_random_edits(rng, generate_text("long", 40_000), 200),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size, as_if_large", [(2, False), (5, True)])
def test_duplicate_groups_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, size, as_if_large
):
    texts = make_near_duplicate_corpus()
    block_sizes = BlockSizes()
    if as_if_large:
        block_sizes = BlockSizes(sketches=25, shingles=4000)
        monkeypatch.setattr("hazeline.operators.lookup.MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr("hazeline.operators.lookup.MIN_HOT_ROWS", 50)
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(size), blocks=block_sizes
    )
    assert_same_rows(collect_rows(groups), brute_force_dedup(enumerate(texts), size))


def test_groups_near_duplicate_cluster_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    original_confirmed = minhash._confirmed
    comparison_counts = []

    def spy_confirmed(candidates, *args):
        comparison_counts.extend(
            len(partners) for (partners,) in collect_rows(candidates.select("partners"))
        )
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(minhash, "_confirmed", spy_confirmed)
    groups = find_near_duplicate_groups(
        documents(
            spark,
            [
                apply_random_edits(rng, generate_text("crowd", 200), 1)
                for _ in range(1000)
            ],
        )
    )
    assert collect_rows(groups.groupBy("component_id").count()) == [(0, 1000)]
    assert sum(comparison_counts) < 3000


def test_signature_match_rate_approximates_jaccard_similarity():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(500)
        for start in (0, 10)
    ]
    tokens = (
        config.sign(pa.array(texts))
        .field("tokens")
        .flatten()
        .to_numpy()
        .reshape(500, 2, -1)
    )
    matches = (tokens[:, 0] == tokens[:, 1]).sum(axis=1)
    assert matches.mean() == pytest.approx(
        0.8 * 64, abs=0.6
    ) and matches.std() == pytest.approx(3.2, abs=0.4)
    assert matches.min() >= config.min_matches


def test_dedup_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    docs = [
        (5, "a b c d e"),
        (5, "a b c d e"),
        (7, "a b c d"),
        (8, "a b c"),
        (None, "a b c d e"),
        (9, None),
    ]
    docs += [
        (7, "a b c d"),
        (9, None),
        (None, "a b c d e"),
        (None, "f"),
        (10, "g"),
        (10, "h"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", docs), "key", "id", "kept", "count"
    )
    deduped_df = drop_near_duplicates(docs, SimilarityConfig(shingle_words=1))
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id")),
        [(5,), (8,), (None,), (9,), (None,), (10,), (10,)],
    )
    assert deduped_df.columns == docs.columns and preserves_conflicting_columns(
        deduped_df, "key", "id", "kept", "count"
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_config_with_too_few_coordinates_for_threshold():
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(threshold=0.1, coordinates=8)


def test_text_duplicates_query_matches_brute_force(spark, small_tables):
    texts = collect_rows(
        queries.read_table(spark, small_tables, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        collect_rows(queries.text_duplicates(spark, small_tables)),
        brute_force_dedup(texts, 2),
    )
