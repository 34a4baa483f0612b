"""Tests for URL parsing, rules and features, and for the tree ensemble on held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.urls import UrlRule, classify_urls, lexical_features, train_url_model
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "url string, label int"
PAGE_SCHEMA = "page_id bigint, url string"


def make_labelled_urls(spark, seed):
    """Build labelled URLs where positives have a random host, many query parameters, or just a different suffix."""
    rng, rows = random.Random(seed), []
    for i in range(150):
        site, page = generate_text((seed, i), 2).split()
        rows += [
            (
                f"https://www.{site}.example/{page}/{rng.randrange(999)}{rng.choice(['', '.html', '?page=2'])}",
                0,
            ),
            (f"https://{site}.example/{page}", 0),
            (f"https://{site}.invalid/{page}", 1),
            (f"http://{rng.getrandbits(64):x}.example/{page}", 1),
            (
                f"https://{site}.example/{page}?"
                + "&".join(f"{key}=1" for key in "abcdef"),
                1,
            ),
        ]
    return make_df(
        spark, EXAMPLE_SCHEMA, [*rows, (None, 1), ("http://unlabelled.example", None)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(make_labelled_urls(spark, 1), n_trees=5)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.com/en/A?x#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "ftp://net/fr/x\ny": ("net", "/fr/x\ny", "net/fr/", "block"),
        "https://example.com": ("example.com", "", None, "block"),
        "https://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
        "x://É.org?to=http://example.com/": ("É.org", "", None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    positive_only_df = make_df(spark, EXAMPLE_SCHEMA, [("http://a.example", 1)])
    verdicts_df = queries.url_verdicts(
        make_df(spark, PAGE_SCHEMA, enumerate(expected)), positive_only_df
    )
    assert [row[1:5] for row in sorted(collect_rows(verdicts_df))] == list(
        expected.values()
    )


def test_lexical_features(spark):
    url = "https://a-1.shop.example/x/y%20z.html?p=1&q=22#top?&"
    features = (
        make_df(spark, "url string", [(url,)])
        .withColumns(lexical_features(F.col("url")))
        .first()
    )
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    assert (
        features.length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (len(url), 3, 2, 2)
    assert (features.entropy, features.digit_ratio) == pytest.approx(
        (entropy, 6 / len(url))
    )


def test_model_classifies_held_out_urls_and_rules_take_precedence(spark, model):
    held_out_df = make_labelled_urls(spark, 2).dropna()
    is_correct = (F.col("verdict") == "block") == (F.col("label") == 1)
    assert (
        classify_urls(held_out_df, model).filter(is_correct).count()
        > 0.98 * held_out_df.count()
    )
    overridden_df = classify_urls(
        held_out_df, model, [UrlRule("allow", "invalid", "/")]
    ).filter(F.isnotnull("rule"))
    assert collect_rows(
        overridden_df.groupBy("verdict", F.col("block_score") > 0.5).count()
    ) == [("allow", True, 150)]


def test_handles_edge_case_urls_duplicates_conflicting_columns_and_empty_input(
    spark, model
):
    edge_case_urls = [None, "", "://", "http://unseen.suffix/" + "a." * 200_000]
    conflicting_columns = (
        "features",
        "probability",
        "prediction",
        "rawPrediction",
        "suffix",
        "statistics",
        "label",
    )
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, enumerate(edge_case_urls)),
        *conflicting_columns,
        "host",
        "verdict",
    )
    verdicts_df = classify_urls(pages_df.union(pages_df), model)
    assert (
        verdicts_df.filter(
            "block_score BETWEEN 0 AND 1 AND verdict IN ('allow', 'block')"
        ).count()
        == 8
    )
    assert preserves_conflicting_columns(verdicts_df, *conflicting_columns)
    assert classify_urls(pages_df.limit(0), model).isEmpty()
    untrained_model = train_url_model(make_df(spark, EXAMPLE_SCHEMA, []))
    assert collect_rows(
        classify_urls(pages_df, untrained_model).select("verdict").distinct()
    ) == [("allow",)]
