"""Test fitted sampling rates against their targets and the least-squares optimality conditions."""

import numpy as np
import pytest

from hazeline.llm import queries
from hazeline.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    compute_sampling_rates,
    train_domain_classifier,
)
from tests.builders import make_df
from tests.comparison import assert_same_frames, collect_rows
from tests.llm.corpus import (
    PYTHON_EXEC_PATTERN,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import get_executed_plan, recorded_plans

EXAMPLE_SCHEMA = "text string, label string"
DOMAINS = ("de", "en", "fr")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(("train", n), 2000, domain), domain)
        for domain in DOMAINS
        for n in range(5)
    ]
    return train_domain_classifier(
        make_df(spark, EXAMPLE_SCHEMA, [*rows, ("unlabelled", None)])
    )


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        generate_text(n, 30 + n % 50, ("en", "en", "en", "de", "fr")[n % 5])
        for n in range(400)
    ]
    texts += [
        f"{generate_text(n, 40, 'en')} {generate_text(n, 40, 'de')}" for n in range(60)
    ] + [generate_text("copied", 50)] * 200
    return documents(spark, [*texts, None, "", "neverseen"])


def as_arrays(rates_df, domains=DOMAINS):
    rows = sorted(rates_df.collect(), key=lambda row: row.doc_id)
    posteriors = np.array(
        [[row.posteriors[domain] for domain in domains] for row in rows]
    )
    return (
        np.array([row.n_tokens for row in rows]),
        posteriors,
        np.array([row.rate for row in rows]),
    )


def test_expected_token_counts_match_targets_with_soft_membership(classifier, corpus):
    rates_df = compute_sampling_rates(
        corpus, classifier, MixtureConfig({"de": 3, "en": 5, "fr": 2, "unlearned": 4})
    )
    n_tokens, posteriors, rates = as_arrays(rates_df)
    assert (rates * n_tokens) @ posteriors == pytest.approx(
        np.array([0.3, 0.5, 0.2]) * n_tokens.sum(), rel=2e-3
    )
    assert (
        posteriors.sum(axis=1) == pytest.approx(1)
        and (posteriors[400:460].max(axis=1) < 0.9).mean() > 0.5
    )
    assert list(rates[-3:-1]) == [0, 0] and posteriors[-1] == pytest.approx(1 / 3)
    n_sampled_tokens = sum(
        n for (n,) in collect_rows(sample_mixture(rates_df).select("n_tokens"))
    )
    assert n_sampled_tokens == pytest.approx(n_tokens.sum(), rel=0.08)


def test_rates_converge_to_constrained_optimum_for_infeasible_targets(
    classifier, corpus
):
    n_tokens, posteriors, rates = as_arrays(
        compute_sampling_rates(
            corpus, classifier, MixtureConfig({"de": 1, "fr": 1}, 1.5, 30_000)
        )
    )
    residuals = ((rates * n_tokens) @ posteriors - [15_000, 0, 15_000]) / (
        n_tokens @ posteriors
    )
    next_rates = np.clip(rates - posteriors @ residuals, 0, 1.5)
    assert next_rates[n_tokens > 0] == pytest.approx(rates[n_tokens > 0], abs=0.02)
    assert rates.min() == 0 and rates.max() == 1.5


def test_sampling_is_independent_of_partitioning(classifier, corpus):
    config = MixtureConfig({"de": 1, "en": 1}, max_rate=1)
    baseline_df, repartitioned_df = (
        compute_sampling_rates(df, classifier, config)
        for df in (corpus, corpus.repartition(5))
    )
    assert_same_frames(
        baseline_df.select("doc_id", "copies"),
        repartitioned_df.select("doc_id", "copies"),
    )
    assert {row.copies for row in baseline_df.collect()} == {0, 1}


def test_handles_duplicates_null_ids_long_texts_and_conflicting_columns(
    spark, classifier
):
    df = make_df(
        spark, "doc_id bigint, text string", [(None, generate_text(1, 100_000))]
    )
    df = with_conflicting_columns(df, "text_key", "fit", "copy", "rate")
    sampled_df = sample_mixture(
        compute_sampling_rates(
            df.union(df), classifier, MixtureConfig({"en": 1}, tokens=400_000)
        )
    )
    assert collect_rows(sampled_df.select("n_tokens")) == [(100_000,)] * 4
    assert preserves_conflicting_columns(sampled_df, "text_key", "fit", "copy")
    assert compute_sampling_rates(
        df.limit(0), classifier, MixtureConfig({"en": 1})
    ).isEmpty()


def test_untrained_classifier_leaves_corpus_unchanged(spark):
    untrained_classifier = train_domain_classifier(make_df(spark, EXAMPLE_SCHEMA, []))
    rates_df = compute_sampling_rates(
        documents(spark, ["some words"]), untrained_classifier, MixtureConfig({"en": 1})
    )
    assert collect_rows(rates_df.select("rate", "copies")) == [(1.0, 1)]


def test_language_mixture_query_matches_weights_without_python_udfs(
    spark, medium_tables
):
    with recorded_plans(spark) as plans:
        rates_df = queries.language_mixture(spark, medium_tables)
    assert not PYTHON_EXEC_PATTERN.search(
        "".join([*plans, get_executed_plan(rates_df)])
    )
    n_tokens, posteriors, rates = as_arrays(rates_df, queries.LANGUAGE_WEIGHTS)
    shares = (rates * n_tokens) @ posteriors / n_tokens.sum()
    assert shares == pytest.approx(list(queries.LANGUAGE_WEIGHTS.values()), abs=1e-3)
