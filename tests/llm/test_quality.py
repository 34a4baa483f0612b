"""Tests for text statistics against a pure Python reference, and for decision lists against known target functions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.decision_list import Condition, DecisionList, learn_decision_list
from hazeline.llm.quality import evaluate_quality, learn_quality_rules
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpus import (
    PYTHON_EXEC_PATTERN,
    WORD_PATTERN,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import get_executed_plan, recorded_plans

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(words) < 50 or 2 * len(
        repeated_positions
    ) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def make_labelled_points(spark, seed, target_fn, noise=0.0):
    rng = random.Random(seed)
    points = [
        {"x": rng.uniform(-10, 10), "y": rng.uniform(0, 10), "z": rng.random()}
        for _ in range(1500)
    ]
    rows = [(point, target_fn(**point) != (rng.random() < noise)) for point in points]
    return make_df(
        spark,
        "features struct<x: double, y: double, z: double>, positive boolean",
        rows,
    )


def test_statistics_match_python_reference_on_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "😀",
        "é#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
        "|<",
    ]
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a",
        "a a a a",
        "x\n\n \nx\nx \nx",
        "a b " * 30_000,
        generate_text(1, 120_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    quality_df = evaluate_quality(documents(spark, texts), DecisionList()).orderBy(
        "doc_id"
    )
    assert collect_rows(quality_df.select(*BASE_COLUMNS)) == [
        reference_statistics(text or "") for text in texts
    ]


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    def make_text(n_distinct, n_repeated=0):
        return " ".join([f"w{n}" for n in range(n_distinct)] + ["again"] * n_repeated)

    quality_df = evaluate_quality(
        documents(
            spark, [make_text(49), make_text(50), make_text(30, 30), make_text(30, 31)]
        ),
        DecisionList(),
    )
    assert [row.kept for row in quality_df.orderBy("doc_id").collect()] == [
        False,
        True,
        True,
        False,
    ]


def test_learns_disjunction_of_conjunctions_from_noisy_labels(spark):
    def target_fn(x, y, z):
        return (x > 3 and y <= 4) or x <= -8

    decision_list = learn_decision_list(
        make_labelled_points(spark, 1, target_fn, noise=0.03)
    )
    prediction = F.isnotnull(decision_list.first_match(F.col("features")))
    held_out_df = make_labelled_points(spark, 2, target_fn)
    assert (
        held_out_df.where(prediction == F.col("positive")).count()
        > 0.97 * held_out_df.count()
    )
    assert [
        sorted({condition.feature for condition in rule})
        for rule in decision_list.rules[:2]
    ] in (
        [["x"], ["x", "y"]],
        [["x", "y"], ["x"]],
    )


def test_first_match_returns_rule_name_and_null_for_missing_features(spark):
    decision_list = DecisionList(
        (
            (Condition("x", True, 5),),
            (Condition("x", True, 1), Condition("x", False, 9)),
        )
    )
    df = make_df(
        spark,
        "features struct<x: double>",
        [({"x": x},) for x in (7, 3, 0, None, float("nan"))],
    )
    rule_names = [
        name
        for (name,) in collect_rows(
            df.select(decision_list.first_match(F.col("features")))
        )
    ]
    assert rule_names == ["x > 5", "x > 1 AND x <= 9", None, None, None]


@pytest.mark.parametrize("labels", [[], [None, None], [1, 1], [0, 0]])
def test_learns_no_rules_without_both_classes(spark, labels):
    examples_df = make_df(
        spark,
        "text string, label int",
        [(generate_text(n, 80), label) for n, label in enumerate(labels)],
    )
    assert learn_quality_rules(examples_df) == DecisionList()


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    df = with_conflicting_columns(
        documents(spark, [generate_text(1, 80)]),
        "statistics",
        "_once_statistics_",
        "kept",
    )
    quality_df = evaluate_quality(df.union(df), DecisionList())
    assert collect_rows(quality_df.select("kept")) == [(True,), (True,)]
    assert preserves_conflicting_columns(quality_df, "statistics", "_once_statistics_")
    assert evaluate_quality(df.limit(0), DecisionList()).isEmpty()


def test_quality_query_matches_labels_without_python_udfs(spark, medium_tables):
    with recorded_plans(spark) as plans:
        verdicts_df = queries.quality_verdicts(spark, medium_tables)
    assert not PYTHON_EXEC_PATTERN.search(
        "".join([*plans, get_executed_plan(verdicts_df)])
    ) and "Exchange" not in get_executed_plan(verdicts_df)
    results = verdicts_df.join(
        queries.read_table(spark, medium_tables, "labels"), "doc_id"
    ).toPandas()
    base_passed = results[~results.base_failed]
    assert (
        base_passed.kept == (base_passed.quality == 1)
    ).mean() > 0.99 and not base_passed.kept.all()
    assert not results.kept[results.base_failed].any()
