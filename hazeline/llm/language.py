"""Language identification that labels the spans of mixed-language text.

A word's script narrows its candidates to the languages that are written in it. Each candidate scores the word
by its character n-grams, and Viterbi decoding with a penalty for every switch turns those scores into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import SLICE_BYTES, list_array, map_texts, text_slices
from hazeline.llm.columns import sanitize_text
from hazeline.llm.scripts import (
    N_SCRIPT_CODES,
    TokenizedWords,
    tokenize_words,
    script_table,
)
from hazeline.llm.viterbi import decode_best_spans
from hazeline.operators.frames import get_unused_column_name, with_columns_no_pushdown

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
NGRAM_BUCKETS = 1 << 17
# The model is shipped to every task and takes half a megabyte per language.
MAX_LANGUAGES = 256
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02
# Cap on one word's evidence against a candidate, in nats, so that a name or loanword does not start a new span.
MAX_WORD_EVIDENCE = 8.0

_RESULT_TYPE = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
_EXCLUDED_SCORE = -1000.0
_UNIFORM_SMOOTHING_WEIGHT = 0.01
_UNITS_PER_NAT = 100


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log-probabilities and a mask of the scripts in use, each with one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    is_candidate: np.ndarray

    def word_scores(self, words: TokenizedWords) -> np.ndarray:
        """Return the fixed-point log-likelihood of each word in each language, relative to the best candidate."""
        scores = np.zeros((len(words.spellings), len(self.languages)))
        for length in NGRAM_LENGTHS:
            spelling_ids, hashes = words.spellings.ngrams(length)
            for lang_id, log_probs in enumerate(
                self.log_probabilities.take(_hash_to_bucket(hashes), axis=0).T
            ):
                scores[:, lang_id] += np.bincount(
                    spelling_ids, log_probs, len(scores)
                ) / len(NGRAM_LENGTHS)
        script_codes = np.zeros(len(scores), np.uint8)
        script_codes[words.spelling] = words.script
        is_candidate = self.is_candidate[script_codes]
        best_scores = np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        scores = np.where(
            is_candidate,
            np.maximum(scores - best_scores, -MAX_WORD_EVIDENCE),
            _EXCLUDED_SCORE,
        )
        return (
            np.rint(scores * _UNITS_PER_NAT)
            .astype(np.int32)
            .take(words.spelling, axis=0)
        )


def train_language_model(
    documents: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train a model on the n-gram and script counts of labelled documents. Each task emits only aggregated counts."""
    labelled = documents.select(
        sanitize_text(text_column), F.col(label_column).cast("string")
    ).toDF("text", "lang")
    labelled = labelled.filter(F.isnotnull("lang"))
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} names more than {MAX_LANGUAGES} languages")
    scripts = script_table()
    shape = (NGRAM_BUCKETS + N_SCRIPT_CODES, len(languages))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in text_slices(texts):
                    totals[:, languages.index(language)] += _count_features(
                        tokenize_words(texts[chunk], scripts)
                    )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.flat[flat_indices]}
        )

    summed = (
        labelled.mapInArrow(count_partition, "cell long, total long")
        .groupBy("cell")
        .agg(F.sum("total"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.put(summed[0].to_numpy(), summed[1].to_numpy())
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [NGRAM_BUCKETS])
    )
    smoothed = (
        1 - _UNIFORM_SMOOTHING_WEIGHT
    ) * ngram_freqs + _UNIFORM_SMOOTHING_WEIGHT / NGRAM_BUCKETS
    return LanguageModel(
        tuple(languages),
        np.log(smoothed).astype(np.float32),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text_column: str = "text",
) -> DataFrame:
    """Add the language ``spans`` of each full text, its dominant language ``lang_pred``, and a confidence ``score``.

    A span runs from its first letter to its last, as zero-based code point offsets with an exclusive end. Switching
    language costs ``switch_penalty`` nats. The dominant language has the most letters, with ties broken by name. Its
    score is its fraction of the letters, with each span weighted by its confidence. Text in a script that no language
    uses therefore gets the first language, with a chance-level score.

    A text that is null or has no letters gets ``und``, score 0 and no spans, as does every text if the model has no
    languages. Duplicate rows are preserved, empty input gives empty output, and existing columns with these names
    are overwritten.
    """
    scripts = script_table()
    penalty = round(switch_penalty * _UNITS_PER_NAT)
    # The score matrix has one column per language, so use smaller slices for larger models.
    slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)
    result = map_texts(
        lambda texts: _identify_batch(texts, model, scripts, penalty),
        text_column,
        _RESULT_TYPE,
        slice_bytes,
    )
    if not model.languages:
        result = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_RESULT_TYPE}>"
        )
    temp_col = get_unused_column_name(documents, "identified")
    identified = with_columns_no_pushdown(documents, **{temp_col: result})
    return identified.withColumns(
        {field: F.col(temp_col)[field] for field in ("lang_pred", "score", "spans")}
    ).drop(temp_col)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (NGRAM_BUCKETS - 1)).astype(np.intp)


def _count_features(words: TokenizedWords) -> np.ndarray:
    """Return the count of each n-gram bucket, followed by the word count of each script."""
    spelling_counts = np.bincount(words.spelling)
    ngram_counts = np.zeros(NGRAM_BUCKETS)
    for length in NGRAM_LENGTHS:
        spelling_ids, hashes = words.spellings.ngrams(length)
        ngram_counts += np.bincount(
            _hash_to_bucket(hashes), spelling_counts[spelling_ids], NGRAM_BUCKETS
        )
    return np.append(
        ngram_counts.astype(np.int64),
        np.bincount(words.script, minlength=N_SCRIPT_CODES),
    )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, scripts: np.ndarray, penalty: int
) -> pa.Array:
    words = tokenize_words(texts, scripts)
    scores = model.word_scores(words)
    first_word, lang_ids = decode_best_spans(
        scores, np.diff(words.text, prepend=-1) != 0, penalty
    )
    last_word = np.append(first_word, len(scores))[1:] - 1
    text_ids = words.text[first_word]

    span_scores = np.add.reduceat(scores, first_word, dtype=np.int64) / _UNITS_PER_NAT
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(first_word)), lang_ids] / likelihoods.sum(
        axis=1
    )
    span_letters = np.add.reduceat(words.end - words.start, first_word)
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_counts, (text_ids, lang_ids), span_letters)
    np.add.at(weighted_counts, (text_ids, lang_ids), span_letters * confidence)
    dominant_lang = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)

    labels = pa.array([*model.languages, UNDETERMINED])
    span_fields = [
        words.start[first_word].astype(np.int32),
        words.end[last_word].astype(np.int32),
        labels.take(lang_ids),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"])
    fields = {
        "lang_pred": labels.take(
            np.where(total_letters > 0, dominant_lang, len(model.languages))
        ),
        "score": weighted_counts[np.arange(len(texts)), dominant_lang]
        / np.maximum(total_letters, 1),
        "spans": list_array(
            np.searchsorted(text_ids, np.arange(len(texts) + 1)), spans
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
