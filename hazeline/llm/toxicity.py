"""Toxicity scoring with a classifier that is trained to be insensitive to identity terms.

The classifier is a logistic regression on word and character n-gram frequencies. It is regularised by
counterfactual logit pairing (Garg et al., AIES 2019): each labelled sentence with an identity term is paired with
a counterfactual that swaps the term for another, and any difference between their logits is penalised.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    find_sorted,
    list_array,
    map_texts,
    lengths_to_offsets,
    run_starts,
    sorted_unique,
    concat_ranges,
    text_slices,
)
from hazeline.llm.columns import sanitize_text
from hazeline.llm.examples import MAX_EXAMPLES
from hazeline.llm.identity_terms import IDENTITY_TERMS, generate_counterfactual_pairs
from hazeline.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from hazeline.llm.scripts import TokenizedWords, tokenize_words, script_table
from hazeline.operators.frames import with_columns_no_pushdown

NGRAM_LENGTHS = (4, 6)
# A feature's rate is its count per RATE_WORDS words, capped at MAX_RATE. Shorter texts count as RATE_WORDS long.
RATE_WORDS, MAX_RATE = 100, 2.0
# Longer texts are split into equal passages for scoring, so that clean passages cannot dilute a toxic one.
PASSAGE_WORDS = 400
# Elastic-net penalties for a feature with a log-count ratio of 1. More discriminative features are penalised less.
L1_PENALTY = 0.03
L2_PENALTY = 0.1

# Limits the slice size during feature selection, when every word still expands to several features.
_TRAINING_SLICE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: the sorted hashes of the selected features, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    examples: DataFrame,
    pairing_weight: float = 10.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_features: int = 1024,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a classifier on ``text`` and ``label`` (1 for toxic), ignoring unlabelled rows.

    Spark selects the top ``max_features`` features from all examples. The weights are then fitted on at most
    ``max_examples`` texts and ``max_examples`` distinct counterfactual feature changes. A pair whose logits differ
    by ``d`` adds ``pairing_weight * log cosh(d / 2)``, a smooth absolute difference, to the loss; a weight of 0
    disables this. With no examples every score is 0.5, and with a single class every score is close to its label.
    """
    labelled_df = examples.select(
        sanitize_text("text").alias("text"), F.col("label").cast("int")
    ).dropna()
    features, ratios = _select_top_features(labelled_df, max_features)
    sample = (
        labelled_df.select(
            F.xxhash64("text").alias("draw"),
            "label",
            _extract_features("text", features).alias("present"),
        )
        .orderBy("draw", "label")
        .limit(max_examples)
        .toArrow()
    )
    pairs = (
        _count_counterfactual_changes(labelled_df, features, identity_terms)
        .limit(max_examples)
        .toArrow()
    )

    # Each pair adds a row with the difference of its feature vectors, no bias term, and a target of 0.5.
    # The last row has only the bias term and a target of 0.5, which keeps the bias finite.
    n_rows = len(sample) + len(pairs) + 1
    bias_index = len(features)
    bias_rows = np.append(np.arange(len(sample)), n_rows - 1)
    entries = [
        _entries(sample["present"], 0, 1.0),
        _entries(pairs["added"], len(sample), 1.0),
        _entries(pairs["removed"], len(sample), -1.0),
        (bias_rows, np.full(len(bias_rows), bias_index), np.ones(len(bias_rows))),
    ]
    weights = fit_logistic(
        SparseMatrix(
            *map(np.concatenate, zip(*entries)), shape=(n_rows, bias_index + 1)
        ),
        targets=np.append(
            sample["label"].to_numpy() == 1, np.full(len(pairs) + 1, 0.5)
        ),
        row_weights=np.concatenate(
            [np.ones(len(sample)), pairing_weight * pairs["count"].to_numpy(), [1.0]]
        ),
        l1=np.append(L1_PENALTY / ratios, 0),
        l2=np.append(L2_PENALTY / ratios**2, 0),
    )
    nonzero_indices = np.flatnonzero(weights[:bias_index])
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(weights[bias_index])
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the maximum toxicity probability over all passages of the text.

    Null and empty texts get the same score as any text with no model features. Duplicate rows are preserved,
    empty input gives empty output, and an existing ``score`` column is overwritten.
    """
    scripts = script_table()

    def score_batch(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts, scripts)
        lengths = np.bincount(words.text, minlength=len(texts))
        n_passages = np.maximum(-(-lengths // PASSAGE_WORDS), 1)
        offsets = lengths_to_offsets(n_passages)
        positions = np.arange(len(words.text)) - lengths_to_offsets(lengths)[words.text]
        passage_ids = (
            offsets[words.text]
            + positions * n_passages[words.text] // lengths[words.text]
        )
        passage, feature, rate = _compute_feature_rates(
            words, passage_ids, model.features
        )
        logits = model.bias + np.bincount(
            passage, model.weights[feature] * rate, offsets[-1]
        )
        return pa.array(sigmoid(np.maximum.reduceat(logits, offsets[:-1])))

    return with_columns_no_pushdown(
        documents, score=map_texts(score_batch, text_column, "double")
    )


def _select_top_features(
    labelled_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by chi-squared statistic, sorted by hash, and their absolute log-count ratios."""
    is_toxic = F.col("label") == 1
    n_toxic, n_clean = labelled_df.agg(
        F.count_if(is_toxic), F.count_if(~is_toxic)
    ).first()
    if not (n_toxic and n_clean):
        return np.zeros(0, np.int64), np.zeros(0)
    scripts = script_table()

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in text_slices(batch["text"], _TRAINING_SLICE_BYTES)
            ):
                words = tokenize_words(rows["text"], scripts)
                text_ids, hashes, _ = _compute_feature_rates(words, words.text, None)
                features, inverse, text_counts = np.unique(
                    hashes, return_inverse=True, return_counts=True
                )
                toxic_counts = np.bincount(
                    inverse[rows["label"].to_numpy()[text_ids] == 1],
                    minlength=len(features),
                )
                yield pa.record_batch(
                    {"feature": features, "toxic": toxic_counts, "texts": text_counts}
                )

    smoothing = 1 / (n_toxic + n_clean)
    toxic_freq = F.sum("toxic") / n_toxic
    clean_freq = (F.sum("texts") - F.sum("toxic")) / n_clean
    overall_freq = F.sum("texts") * smoothing
    top_features = (
        labelled_df.mapInArrow(
            count_document_frequencies, "feature long, toxic long, texts long"
        )
        .groupBy("feature")
        .agg(
            F.sum("texts").alias("texts"),
            F.try_divide(
                (toxic_freq - clean_freq) ** 2, overall_freq * (1 - overall_freq)
            ).alias("chi_squared"),
            F.abs(F.log((toxic_freq + smoothing) / (clean_freq + smoothing))).alias(
                "ratio"
            ),
        )
        .filter((F.col("texts") > 1) & (F.col("ratio") > 0))
        .orderBy(F.desc("chi_squared"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["ratio"].to_numpy()


def _count_counterfactual_changes(
    labelled_df: DataFrame, features: np.ndarray, identity_terms: Sequence[str]
) -> DataFrame:
    """Count counterfactual pairs by their ``added`` and ``removed`` features, in descending ``count`` order."""
    term_pattern = (
        "(^|[^a-z])(" + "|".join(" ".join(identity_terms).split()) + ")([^a-z]|$)"
    )

    def generate_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].filter(
                pc.match_substring_regex(batch["text"], term_pattern, ignore_case=True)
            )
            if pairs := [
                pair
                for text in texts.to_pylist()
                for pair in generate_counterfactual_pairs(text, identity_terms)
            ]:
                yield pa.record_batch(
                    list(map(pa.array, zip(*pairs))), ["sentence", "twin"]
                )

    return (
        labelled_df.mapInArrow(generate_pair_batches, "sentence string, twin string")
        .select(
            _extract_features("sentence", features).alias("before"),
            _extract_features("twin", features).alias("after"),
        )
        .groupBy(
            F.array_except("after", "before").alias("added"),
            F.array_except("before", "after").alias("removed"),
        )
        .count()
        .orderBy(F.desc("count"), "added", "removed")
    )


def _extract_features(text_column: str, vocabulary: np.ndarray) -> Column:
    """Return an array column with the vocabulary index and rate of each feature in the text."""
    scripts = script_table()

    def extract_batch(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts, scripts)
        text_ids, *fields = _compute_feature_rates(words, words.text, vocabulary)
        entries = pa.StructArray.from_arrays(fields, ["feature", "rate"])
        return list_array(np.searchsorted(text_ids, np.arange(len(texts) + 1)), entries)

    return map_texts(
        extract_batch, text_column, "array<struct<feature: long, rate: double>>"
    )


def _compute_feature_rates(
    words: TokenizedWords, segment_ids: np.ndarray, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return (segment, feature, rate) arrays sorted by segment. ``segment_ids`` maps words to texts or passages.

    Features are identified by vocabulary index, or by hash if ``vocabulary`` is None.
    """
    n_spellings = len(words.spellings)
    feature_groups = [
        (np.arange(n_spellings), words.spellings.hashes()),
        *map(words.spellings.ngrams, NGRAM_LENGTHS),
    ]
    spelling_ids, hashes = map(np.concatenate, zip(*feature_groups))
    known_hashes = (
        sorted_unique(hashes.view(np.int64)) if vocabulary is None else vocabulary
    )
    feature_ids, is_known = find_sorted(known_hashes, hashes.view(np.int64))
    spelling_features = feature_ids[is_known][
        np.argsort(spelling_ids[is_known], kind="stable")
    ]
    counts = np.bincount(spelling_ids[is_known], minlength=n_spellings)

    word_features = spelling_features[
        concat_ranges(
            lengths_to_offsets(counts)[words.spelling], counts[words.spelling]
        )
    ]
    occurrences = np.sort(
        np.repeat(segment_ids, counts[words.spelling]) << 32 | word_features
    )
    starts = run_starts(occurrences)
    segment = occurrences[starts] >> 32
    feature = occurrences[starts] & 0xFFFFFFFF
    rate = (
        np.diff(starts, append=len(occurrences))
        * RATE_WORDS
        / np.maximum(np.bincount(segment_ids)[segment], RATE_WORDS)
    )
    return (
        segment,
        known_hashes[feature] if vocabulary is None else feature,
        np.minimum(rate, MAX_RATE),
    )


def _entries(
    feature_lists: pa.ChunkedArray, row_offset: int, sign: float
) -> tuple[np.ndarray, ...]:
    """Convert lists of (feature, rate) structs to sparse matrix entries in COO format: rows, columns and values."""
    features, rates = pc.list_flatten(feature_lists).flatten()
    rows = np.repeat(
        np.arange(len(feature_lists)), pc.list_value_length(feature_lists).to_numpy()
    )
    return rows + row_offset, features.to_numpy(), sign * rates.to_numpy()
