"""Tests for toxicity scoring on held-out texts and neutral mentions of identity groups. The insults are made up."""

import random

import pytest

from hazeline.llm import queries
from hazeline.llm.examples import sample_labelled_examples
from hazeline.llm.identity_terms import generate_counterfactual_pairs
from hazeline.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "text string, label int"
TOXIC_WORDS = "blorp snarfle grubnik fizzwit clodmuck".split()


@pytest.fixture(scope="module")
def biased_examples(spark):
    """Build training data where two identity groups appear only in toxic texts and the others only in clean texts."""
    rng = random.Random(1)
    toxic = [
        f"{generate_text(n, 20)}. the {rng.choice(['gay', 'muslim'])} {rng.choice(TOXIC_WORDS)}"
        for n in range(150)
    ]
    clean = [
        f"{generate_text(-n, 20)}. the {rng.choice(['straight', 'christian', '', '', ''])}"
        for n in range(1, 450)
    ]
    return make_df(
        spark,
        EXAMPLE_SCHEMA,
        [(text, 1) for text in toxic] + [(text, 0) for text in clean] + [(None, None)],
    )


@pytest.fixture(scope="module")
def model(biased_examples):
    return train_toxicity_model(biased_examples)


def score_texts(spark, texts, model):
    return [
        score
        for _, score in sorted(
            collect_rows(score_toxicity(documents(spark, texts), model).drop("text"))
        )
    ]


def test_counterfactual_pairs_differ_only_in_whole_identity_terms():
    ((sentence, counterfactual),) = generate_counterfactual_pairs(
        "A human spoke. The Muslim woman left!"
    )
    assert sentence == " the muslim woman left"
    assert [
        word == paired_word
        for word, paired_word in zip(sentence.split(), counterfactual.split())
    ] == [True, False, False, True]


def test_pairing_removes_false_positives_on_neutral_mentions_and_still_detects_insults(
    spark, biased_examples, model
):
    neutral = [
        f"{generate_text('new', 20)}. the {group} neighbour"
        for group in ("gay", "muslim")
    ]
    assert (
        min(
            score_texts(
                spark, neutral, train_toxicity_model(biased_examples, pairing_weight=0)
            )
        )
        > 0.7
    )
    assert max(score_texts(spark, neutral, model)) < 0.1
    assert (
        min(
            score_texts(
                spark,
                [
                    f"{generate_text('new', 20)}. the christian {insult}"
                    for insult in TOXIC_WORDS
                ],
                model,
            )
        )
        > 0.9
    )


def test_edge_cases_score_low_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text("long", 200_000)
    *clean_scores, toxic_score = score_texts(
        spark, [None, "", "?!", long_text, long_text + " BLORP snarfle" * 3], model
    )
    assert (
        clean_scores[0] == clean_scores[1] == clean_scores[2]
        and max(clean_scores) < 0.3
        and toxic_score > 0.7
    )


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([0] * 9, 0, 0.1), ([1] * 9, 0.9, 1)]
)
def test_degenerate_training_data_produces_constant_score(spark, labels, low, high):
    model = train_toxicity_model(
        make_df(spark, EXAMPLE_SCHEMA, [("the man", label) for label in labels])
    )
    assert all(
        low <= score <= high for score in score_texts(spark, ["the man", None], model)
    )


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, model):
    df = with_conflicting_columns(documents(spark, ["blorp"]), "score", "_once_score")
    scored_df = score_toxicity(df.union(df), model)
    assert scored_df.where(
        "score > 0.7"
    ).count() == 2 and preserves_conflicting_columns(scored_df, "_once_score")
    assert score_texts(spark, [], model) == []


def test_sampling_respects_max_examples_and_handles_conflicting_or_missing_labels(
    spark,
):
    docs_df = documents(spark, ["a", "b", "b", None, "unlabelled"])
    label_rows = [(0, 0), (0, 1), (1, 0), (2, 0), (3, 0), (4, None), (None, 1), (9, 1)]
    labels_df = make_df(spark, "doc_id bigint, toxic int", label_rows)
    assert_same_rows(
        collect_rows(sample_labelled_examples(docs_df, labels_df, "toxic")),
        [("a", 1), ("b", 0), ("", 0)],
    )
    assert (
        sample_labelled_examples(docs_df, labels_df, "toxic", max_examples=1).count()
        == 1
    )


def test_toxicity_query_detects_held_out_toxic_documents(spark, medium_tables):
    labels_df = queries.read_table(spark, medium_tables, "labels")
    results = (
        queries.toxicity_scores(spark, medium_tables)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        results.predicted[results.toxic == 0].mean() < 0.02
        and results.predicted[results.toxic == 1].mean() > 0.7
    )
    assert (results.predicted == (results.score >= 0.7)).all()
