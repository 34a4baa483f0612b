"""URL filtering: explicit rules first, and gradient-boosted trees on lexical features for all other URLs."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.columns import let, safe_ratio, sanitize_text
from hazeline.operators.frames import get_unused_column_name
from hazeline.session import materialize

ALLOW, BLOCK = "allow", "block"
MAX_URL_EXAMPLES = 200_000
# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
SUFFIX_PRIOR_WEIGHT = 20

# Spark samples split candidates per partition, so a fixed partition count makes training reproducible.
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A GBT model (None for single-class training data), the overall block rate, and per-suffix statistics."""

    trees: GBTClassificationModel | None
    block_rate: float
    suffixes: DataFrame


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if absent."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the model's feature columns for a URL, excluding the suffix statistics."""
    host, path, query = (
        url_host(url),
        url_path(url),
        F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "digit_ratio": safe_ratio(count_matches(url, r"\d"), F.length(url)),
        "host_digit_ratio": safe_ratio(count_matches(host, r"\d"), F.length(host)),
        "host_punctuation": count_matches(host, r"[^a-z0-9.]"),
        "escapes": count_matches(url, "%"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, r"[^&]+"),
    }


def train_url_model(
    examples: DataFrame,
    n_trees: int = 20,
    max_depth: int = 4,
    max_examples: int = MAX_URL_EXAMPLES,
    seed: int = 0,
) -> UrlModel:
    """Train on at most ``max_examples`` distinct rows of ``url`` and ``label`` (1 to block), sampled by hash.

    Rows with nulls are ignored. With a single class every score equals its label; with no examples it is 0.
    """
    labelled_df = (
        examples.select("url", F.col("label").cast("double")).dropna().distinct()
    )
    sampled_df = labelled_df.orderBy(
        F.xxhash64(F.lit(seed), "url"), "url", "label"
    ).limit(max_examples)
    train_df = materialize(
        sampled_df.repartition(_TRAINING_PARTITIONS).sortWithinPartitions(
            "url", "label"
        )
    )
    n_examples, block_rate = train_df.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()

    url = sanitize_text("url")
    smoothed_rate = (F.sum("label") + SUFFIX_PRIOR_WEIGHT * block_rate) / (
        F.count("*") + SUFFIX_PRIOR_WEIGHT
    )
    suffixes = materialize(
        train_df.select("label", F.explode(F.array(*_suffix_keys(url))).alias("suffix"))
        .groupBy("suffix")
        .agg(
            F.array(smoothed_rate, F.count("*") / max(n_examples, 1)).alias(
                "statistics"
            )
        )
        .coalesce(_TRAINING_PARTITIONS)
    )
    model = UrlModel(None, block_rate, suffixes)
    if not 0 < block_rate < 1:
        return model
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.2, minInfoGain=1e-9, seed=seed
    )
    return UrlModel(
        gbt.fit(materialize(_with_features(train_df, url, model, "features"))),
        block_rate,
        suffixes,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``block_score``, and the ``verdict``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, URLs scoring
    at least ``threshold`` are blocked. A URL that is null, empty or missing ``://`` has an empty host and path,
    and is classified by the model. Duplicate rows are preserved, empty input gives empty output, and existing
    columns with these names are overwritten.
    """
    url = sanitize_text(url_column)
    host, path = F.col("host"), F.col("path")
    matched_rule = verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for candidate in sorted(rules, key=lambda rule: -len(str(rule))):
        matched_rule = matched_rule.when(candidate.fits(host, path), str(candidate))
        verdict = verdict.when(candidate.fits(host, path), candidate.verdict)
    verdict = verdict.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    parsed_df = _with_score(pages, url, model).withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    return parsed_df.withColumns({"rule": matched_rule, "verdict": verdict})


def _with_score(pages: DataFrame, url: Column, model: UrlModel) -> DataFrame:
    if model.trees is None:
        return pages.withColumn("block_score", F.lit(model.block_rate))
    features_col = get_unused_column_name(pages, "features")
    prob_col = get_unused_column_name(pages, "probability")
    gbt = model.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
    scored_df = (
        gbt.setRawPredictionCol("")
        .setPredictionCol("")
        .transform(_with_features(pages, url, model, features_col))
    )
    return scored_df.withColumn("block_score", vector_to_array(prob_col)[1]).drop(
        features_col, prob_col
    )


def _with_features(
    df: DataFrame, url: Column, model: UrlModel, output_col: str
) -> DataFrame:
    """Add the feature vector. The suffix table is broadcast, as it has at most two fixed-width rows per example."""
    feature_arrays = [
        F.array(*(value.cast("double") for value in lexical_features(url).values()))
    ]
    temp_cols = []
    for suffix in _suffix_keys(url):
        key_col = get_unused_column_name(df, "suffix")
        stats_col = get_unused_column_name(df, "statistics")
        df = df.join(
            F.broadcast(model.suffixes.toDF(key_col, stats_col)),
            suffix == F.col(key_col),
            "left",
        )
        feature_arrays.append(F.coalesce(stats_col, F.lit([model.block_rate, 0.0])))
        temp_cols += [key_col, stats_col]
    return df.withColumn(output_col, array_to_vector(F.concat(*feature_arrays))).drop(
        *temp_cols
    )


def _suffix_keys(url: Column) -> list[Column]:
    """Return hashed join keys for the host's top-level domain and the path's file extension."""
    return [
        F.xxhash64(F.lit("host"), F.substring_index(url_host(url), ".", -1)),
        F.xxhash64(F.lit("path"), F.regexp_extract(url_path(url), r"\.([^./]*+)$", 1)),
    ]


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from the run lengths of the sorted characters."""

    def entropy_from_run_ends(run_ends: Column) -> Column:
        total = F.try_element_at(run_ends, F.lit(-1))
        probs = F.transform(
            run_ends,
            lambda end, i: (end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))) / total,
        )
        return F.aggregate(probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))

    def entropy_from_sorted_chars(chars: Column) -> Column:
        run_ends = F.transform(
            chars, lambda char, i: F.when(~char.eqNullSafe(F.get(chars, i + 1)), i + 1)
        )
        return let(
            F.filter(run_ends, lambda end: F.isnotnull(end)), entropy_from_run_ends
        )

    return let(F.sort_array(F.split(text, "")), entropy_from_sorted_chars)
