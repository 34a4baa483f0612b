"""Tests for the corpus pipeline stages, each of which reads the previous stage's output. The email address is fake."""

import pytest

import corpus_pipeline
from hazeline.llm import queries
from hazeline.session import materialize_as_parquet
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = (
    "kept",
    "document",
    "replacements",
    "rate",
    "copies",
    "n_words",
    "component_id",
    "token_ids",
)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_documents(spark):
    duplicate_text = generate_text(4, 80)
    texts = {
        1: None,
        2: "",
        3: generate_text(3, 50_000),
        4: f"{duplicate_text} jo@example.org",
        5: duplicate_text,
        None: generate_text(6, 80),
    }
    rows = [
        (doc_id, text, "en" if doc_id == 3 else None, None, None)
        for doc_id, text in texts.items()
    ]
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[3]]), *CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", [3, 4, 4, 5, None]),
        ("minhash_near_dedup", [1, 2, 3, 4, None]),
        ("pii_surrogates", [1, 2, 3, 4, 4, 5, None]),
        ("mix_to_targets", [3, 4, 4, 5, None]),
    ],
)
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, small_tables, odd_documents, name, kept_ids
):
    result = materialize_as_parquet(STAGES[name](spark, odd_documents, small_tables))
    assert result.dtypes == odd_documents.dtypes and preserves_conflicting_columns(
        result, *CONFLICTING_COLUMNS
    )
    assert_same_rows(
        collect_rows(result.select("doc_id")), [(doc_id,) for doc_id in kept_ids]
    )
    if name == "pii_surrogates":
        assert (
            result.where(
                "n_chars = length(text) AND text NOT LIKE '%jo@example.org'"
            ).count()
            == 2
        )


def test_bpe_stage_round_trips_edge_cases(spark, small_tables, odd_documents):
    encoded_df = STAGES["byte_bpe"](spark, odd_documents, small_tables).where(
        "round_trips"
    )
    assert_same_rows(
        collect_rows(encoded_df.selectExpr("n_tokens > 0")),
        [(False,)] * 2 + [(True,)] * 5,
    )


def test_all_stages_handle_empty_input(spark, small_tables):
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [])
    for stage in STAGES.values():
        docs_df = materialize_as_parquet(stage(spark, docs_df, small_tables))
    assert docs_df.isEmpty()


def test_pipeline_chains_stage_outputs_end_to_end(
    spark, medium_tables, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        corpus_pipeline, "work_folder", lambda _, name: f"{tmp_path}/{name}"
    )
    corpus_pipeline.run(spark, medium_tables)
    paths = [
        f"{medium_tables}/documents.parquet",
        *(f"{tmp_path}/{name}" for name in STAGES),
    ]
    tables = [spark.read.parquet(path).toPandas() for path in paths]
    raw, filtered, deduplicated, anonymized, mixed, encoded = tables
    ids = [set(table.doc_id) for table in tables]
    assert ids[0] > ids[1] > ids[2] == ids[3] > ids[4] == ids[5]
    assert (
        raw.text.str.contains("%%%").any()
        and not filtered.text.str.contains("%%%").any()
    )
    assert not filtered.text.is_unique and deduplicated.text.is_unique
    assert (
        deduplicated.text.str.contains("example.com").any()
        and not anonymized.text.str.contains("example.com").any()
    )
    words_per_lang = mixed.text.str.split().str.len().groupby(mixed.lang).sum()
    assert dict(words_per_lang / words_per_lang.sum()) == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.06
    )
    assert encoded.round_trips.all() and encoded.doc_id.is_unique
