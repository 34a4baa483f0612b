"""Test Viterbi decoding against the standard recurrence, and language identification on held-out texts."""

import numpy as np
import pytest

from hazeline.llm import queries
from hazeline.llm.language import identify_languages, train_language_model
from hazeline.llm.viterbi import decode_best_spans
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

TRAINING_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(5)]
    return train_language_model(
        make_df(
            spark,
            TRAINING_SCHEMA,
            [*rows, (None, "en"), ("12", "de"), ("unknown", None)],
        )
    )


def identified(spark, texts, model, **options):
    rows = identify_languages(documents(spark, texts), model, **options).collect()
    return sorted(rows, key=lambda row: row.doc_id)


@pytest.mark.parametrize("spread, penalty", [(50, 60), (2, 300), (1, 0)])
def test_decoded_spans_maximize_score_for_every_sequence(spread, penalty):
    rng = np.random.default_rng(spread)
    sequences = [
        rng.integers(-spread, spread + 1, (length, 3), np.int32)
        for length in (1, 2, 256, 3000, 5, 700)
    ]
    scores = np.concatenate(sequences)
    is_first = np.concatenate([np.arange(len(sequence)) == 0 for sequence in sequences])
    starts, labels = decode_best_spans(scores, is_first, penalty)
    path = np.repeat(labels, np.diff(starts, append=len(scores)))

    best_score = 0
    for sequence in sequences:
        path_scores = np.zeros(3, np.int64)
        for step_scores in sequence:
            path_scores = (
                np.maximum(path_scores, path_scores.max() - penalty) + step_scores
            )
        best_score += path_scores.max()
    assert (
        scores[np.arange(len(scores)), path].sum()
        - penalty * (len(starts) - len(sequences))
        == best_score
    )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        generate_text("a", 20, "en"),
        generate_text("b", 60, "de"),
        generate_text("c", 1, "ru"),
        generate_text("d", 20, "fr").upper(),
    ]
    text = "😀 " + ", ".join(parts) + "!"
    (row,) = identified(spark, [text], model)
    assert [text[span.start : span.end] for span in row.spans] == parts
    assert [span.lang for span in row.spans] == ["en", "de", "ru", "fr"]
    assert row.lang_pred == "de" and 0.5 < row.score < 0.8


def test_single_foreign_word_starts_span_only_with_low_switch_penalty(spark, model):
    text = " ".join([generate_text("a", 10), "schungkeit", generate_text("b", 10)])
    assert len(identified(spark, [text], model)[0].spans) == 1
    assert len(identified(spark, [text], model, switch_penalty=1)[0].spans) == 3


def test_handles_edge_case_and_very_long_texts(spark, model):
    rows = identified(
        spark,
        [None, "", "12 … \u0301", "ж", "字", generate_text("long", 300_000, "es")],
        model,
    )
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "ru", "de", "es"]
    assert [row.score for row in rows] == pytest.approx(
        [0, 0, 0, 1, 1 / len(SYLLABLES), 1]
    )


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, model):
    df = with_conflicting_columns(
        documents(spark, [generate_text(1, 9)]), "identified", "score"
    )
    labelled_df = identify_languages(df.union(df), model)
    assert collect_rows(labelled_df.select("lang_pred", "score")) == [("en", 1.0)] * 2
    assert preserves_conflicting_columns(labelled_df, "identified")
    assert identified(spark, [], model) == []
    (row,) = identified(
        spark, ["word"], train_language_model(make_df(spark, TRAINING_SCHEMA, []))
    )
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_document_languages_query_is_accurate_on_held_out_documents(
    spark, medium_tables
):
    labels_df = queries.read_table(spark, medium_tables, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, medium_tables)
        .drop("spans")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.28 < predictions.held_out.mean() < 0.38
        and (held_out.lang_pred == held_out.lang).mean() > 0.99
    )
    assert predictions.score.between(0, 1).all()
