"""Resampling a corpus to target domain weights, using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document ``i`` of ``t_i`` tokens a posterior
``p_i`` over the domains. Sampling it at rate ``r_i`` adds ``r_i t_i p_i`` to the expected tokens of the domains.
Projected gradient descent fits all rates by least squares, so that those totals meet the targets. Each step is
one aggregation over all documents, and only the per-domain totals are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.columns import (
    fingerprint,
    let,
    deterministic_uniform,
    sanitize_text,
    words,
)
from hazeline.operators.frames import get_unused_column_name
from hazeline.session import materialize_as_parquet

MAX_DOMAINS = 64
# Cap a text's evidence at this many in-vocabulary words. Naive Bayes is otherwise overconfident even on mixed texts.
MAX_EVIDENCE_WORDS = 8

# Log-probabilities are stored as fixed-point integers so that their sums do not depend on row order.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes. ``vocabulary`` has the hash of each ``word`` and its ``weights``, one per domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    vocabulary: DataFrame


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for the target mixture. Tokens are counted as words.

    Attributes:
        weights: The relative weight of each domain. Missing domains default to 0, and domains unknown to the
            classifier are ignored.
        max_rate: The maximum expected number of copies of a document.
        tokens: The size of the mixture. Defaults to the corpus size, reduced as needed to satisfy ``max_rate``.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    tokens: float | None = None

    def __post_init__(self) -> None:
        if self.max_rate <= 0 or min(self.weights.values(), default=0) < 0:
            raise ValueError(
                "max_rate must be positive, and no weight may be negative."
            )

    def targets(self, available: Mapping[str, float]) -> list[float]:
        """Return the target token count per domain, or the available counts if no weighted domain has tokens."""
        weights = {
            domain: self.weights.get(domain, 0) if tokens else 0
            for domain, tokens in available.items()
        }
        total_weight = sum(weights.values())
        if not total_weight:
            return list(available.values())
        max_tokens = min(
            self.max_rate * available[domain] * total_weight / w
            for domain, w in weights.items()
            if w
        )
        tokens = (
            min(max_tokens, sum(available.values()))
            if self.tokens is None
            else self.tokens
        )
        return [tokens * weight / total_weight for weight in weights.values()]


def train_domain_classifier(
    examples: DataFrame, vocabulary_size: int = 50_000
) -> DomainClassifier:
    """Train a classifier on ``text`` and its domain in ``label``; rows without a label are ignored.

    The model is broadcast, so it keeps only the top ``vocabulary_size`` words by maximum per-domain frequency.
    """
    labelled = examples.select(
        sanitize_text("text").alias("text"), F.col("label").cast("string")
    ).dropna()
    doc_counts = dict(
        labelled.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_DOMAINS + 1)
        .collect()
    )
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(f"The examples name more than {MAX_DOMAINS} domains")
    word_counts = materialize_as_parquet(
        labelled.select("label", F.explode_outer(words(F.col("text"))).alias("word"))
        .filter(F.isnotnull("word"))
        .groupBy(F.xxhash64("word").alias("word"))
        .agg(
            _to_double_array(
                [F.count_if(F.col("label") == domain) for domain in doc_counts]
            ).alias("counts")
        )
    )
    totals = F.lit(_sum_vectors(word_counts, F.col("counts"), len(doc_counts))).cast(
        "array<double>"
    )
    frequencies = F.zip_with(
        "counts", totals, lambda count, total: count / F.greatest(total, F.lit(1.0))
    )
    smoothing = 0.1 / vocabulary_size
    weights = F.transform(
        frequencies,
        lambda frequency: F.round(F.log(frequency + smoothing) * _UNITS_PER_NAT),
    )
    vocabulary = word_counts.orderBy(F.desc(F.array_max(frequencies)), "word").limit(
        vocabulary_size
    )
    return DomainClassifier(
        tuple(doc_counts),
        tuple(
            math.log(n_docs / sum(doc_counts.values()))
            for n_docs in doc_counts.values()
        ),
        materialize_as_parquet(
            vocabulary.select("word", weights.cast("array<int>").alias("weights"))
        ),
    )


def compute_sampling_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the map of ``posteriors``, the fitted ``rate``, and the ``copies`` sampled at that rate.

    A text with no in-vocabulary words gets the priors as its posteriors. Null or empty text has no tokens and rate 0.
    Infeasible targets are approximated as closely as the rate bounds allow, and if the classifier knows none of the
    target domains, all rates stay 1. Duplicate rows each count and get the same draw, and a row with a null id is
    sampled by its text alone. Empty input gives empty output, and existing columns with these names are overwritten.
    """
    key_col = get_unused_column_name(documents, "text_key")
    fit_col = get_unused_column_name(documents, "fit")
    keyed = documents.withColumn(key_col, fingerprint(F.col(text_column)))
    texts = keyed.select(
        F.col(key_col).alias("key"), sanitize_text(text_column).alias("text")
    )
    posteriors = materialize_as_parquet(_compute_domain_posteriors(texts, classifier))
    fit_struct = F.struct(
        "n_tokens",
        F.map_from_arrays(
            F.lit(list(classifier.domains)).cast("array<string>"), "posteriors"
        ).alias("posteriors"),
        F.when(
            F.col("n_tokens") > 0,
            _fit_sampling_rate(posteriors, classifier.domains, mixture),
        )
        .otherwise(0.0)
        .alias("rate"),
    )
    output_columns = {
        name: F.col(fit_col)[name] for name in ("n_tokens", "posteriors", "rate")
    }
    output_columns["copies"] = F.floor(
        output_columns["rate"] + deterministic_uniform(seed, id_column, key_col)
    ).cast("int")
    # Both join sides are plain shuffles, so AQE can split a partition skewed by a heavily duplicated text.
    with_rates = keyed.join(
        posteriors.select(F.col("key").alias(key_col), fit_struct.alias(fit_col)),
        key_col,
    )
    return with_rates.withColumns(output_columns).drop(key_col, fit_col)


def sample_mixture(documents: DataFrame) -> DataFrame:
    """Repeat each row from ``compute_sampling_rates`` ``copies`` times."""
    copy_col = get_unused_column_name(documents, "copy")
    return documents.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(copy_col)


def _compute_domain_posteriors(
    texts: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return the ``key``, row count ``n_rows``, ``n_tokens`` and ``posteriors`` of each distinct text.

    Word weights are aggregated map-side, so only one row per text is shuffled.
    """
    domain_ids = range(len(classifier.domains))
    n_rows = F.count_if(F.coalesce("place", F.lit(0)) == 0)
    text_stats = (
        texts.select(
            "key.*", F.posexplode_outer(words(F.col("text"))).alias("place", "token")
        )
        .join(
            F.broadcast(classifier.vocabulary),
            F.xxhash64("token") == F.col("word"),
            "left",
        )
        .groupBy("high", "low")
        .agg(
            n_rows.alias("n_rows"),
            (F.count("place") / n_rows).cast("long").alias("n_tokens"),
            (F.count("word") / n_rows).alias("n_known"),
            _to_double_array(
                [F.sum(F.col("weights")[i]) / n_rows for i in domain_ids]
            ).alias("evidence"),
        )
    )
    temperature = (
        F.greatest(F.col("n_known") / MAX_EVIDENCE_WORDS, F.lit(1.0)) * _UNITS_PER_NAT
    )
    logits = _to_double_array(
        [
            F.col("evidence")[i] / temperature + classifier.log_priors[i]
            for i in domain_ids
        ]
    )
    key = F.struct("high", "low").alias("key")
    return text_stats.select(
        key, "n_rows", "n_tokens", _softmax(logits).alias("posteriors")
    )


def _fit_sampling_rate(
    posteriors: DataFrame,
    domains: Sequence[str],
    mixture: MixtureConfig,
    tolerance: float = 1e-4,
    max_iter: int = 100,
) -> Column:
    """Fit a document's sampling rate as an expression over its ``posteriors``.

    The loss is the sum of ``(expected - target)^2 / available`` over the domains. With documents weighted by
    token count, its gradient for one rate is ``posteriors . (expected - target) / available`` and its curvature
    is at most 1, so a step size of 1 always descends. Each row replays all previous steps to avoid rewriting the table.
    """

    def compute_expected_tokens(rate: Column) -> list[float]:
        tokens = F.col("n_rows") * F.col("n_tokens") * rate
        per_domain = let(
            tokens,
            lambda n_sampled: F.transform(
                "posteriors", lambda posterior: posterior * n_sampled
            ),
        )
        return _sum_vectors(posteriors, per_domain, len(domains))

    def apply_gradient_step(rate: Column, residuals: Column) -> Column:
        gradient = sum(
            F.col("posteriors")[i] * residuals[i] for i in range(len(domains))
        )
        return F.least(
            F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(mixture.max_rate))
        )

    available = compute_expected_tokens(F.lit(1.0))
    if not any(available):
        return F.lit(min(1.0, mixture.max_rate))
    targets = mixture.targets(dict(zip(domains, available)))
    initial_rate = float(min(sum(targets) / sum(available), mixture.max_rate))
    expected = [initial_rate * tokens for tokens in available]
    residual_history: list[list[float]] = []
    while True:
        residual_history.append(
            [
                (current - target) / max(tokens, 1)
                for current, target, tokens in zip(expected, targets, available)
            ]
        )
        rate = F.aggregate(
            F.lit(residual_history), F.lit(initial_rate), apply_gradient_step
        )
        previous, expected = expected, compute_expected_tokens(rate)
        if (
            math.dist(previous, expected) <= tolerance * sum(targets)
            or len(residual_history) == max_iter
        ):
            return rate


def _to_double_array(values: Sequence[Column]) -> Column:
    return F.array(*(F.coalesce(value, F.lit(0)) for value in values)).cast(
        "array<double>"
    )


def _sum_vectors(df: DataFrame, vector: Column, dim: int) -> list[float]:
    sums = df.select(vector.alias("vector")).agg(
        _to_double_array([F.sum(F.col("vector")[i]) for i in range(dim)])
    )
    return sums.first()[0]


def _softmax(logits: Column) -> Column:
    """Compute the softmax. The evidence cap bounds the logits, so there is no need to subtract their maximum."""

    def normalize(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: F.transform(exp_logits, lambda x: x / denominator),
        )

    return let(F.transform(logits, lambda logit: F.exp(logit)), normalize)
