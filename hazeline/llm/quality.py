"""Quality filtering with document-level statistics, two base thresholds, and a decision list trained on labels.

The statistics are row-level array expressions, so evaluating a corpus takes one scan and no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.columns import WORD_PATTERN, let, safe_ratio, sanitize_text, words
from hazeline.llm.decision_list import DecisionList, learn_decision_list
from hazeline.operators.frames import get_unused_column_name, with_columns_no_pushdown

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# Maps each count's field name to the character class it counts.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.!?]",
}

_POSITION_MASK = (1 << 31) - 1


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all of which are 0 for null or blank text.

    - ``n_words`` and ``word_chars``: tokens delimited by ASCII whitespace, and their total length in code points.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and how many of them duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated word trigram, including its first occurrence.
    - One count for each entry in ``CHARACTER_CLASSES``.
    """

    def build_counts_struct(
        clean_text: Column, tokens: Column, lines: Column
    ) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            **{
                name: F.regexp_count(clean_text, F.lit(pattern))
                for name, pattern in CHARACTER_CLASSES.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_statistics(clean_text: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(clean_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            words(clean_text),
            lambda tokens: let(
                non_blank_lines,
                lambda lines: build_counts_struct(clean_text, tokens, lines),
            ),
        )

    return let(sanitize_text(text), compute_statistics)


def quality_features(statistics: Column) -> Column:
    """Build the struct of features available to the learned rules."""
    n_words = statistics["n_words"]
    word_chars = statistics["word_chars"]
    return F.struct(
        n_words.cast("double").alias("n_words"),
        safe_ratio(word_chars, n_words).alias("mean_word_length"),
        safe_ratio(statistics["n_symbols"], n_words).alias("symbols_per_word"),
        safe_ratio(statistics["n_stops"], n_words).alias("stops_per_word"),
        safe_ratio(statistics["n_capitals"], word_chars).alias("capital_share"),
        safe_ratio(statistics["n_digits"], word_chars).alias("digit_share"),
        safe_ratio(statistics["n_dup_lines"], statistics["n_lines"]).alias(
            "dup_line_share"
        ),
        safe_ratio(statistics["n_repeat_words"], n_words).alias("repeat_word_share"),
    )


def learn_quality_rules(examples: DataFrame) -> DecisionList:
    """Learn rejection rules from ``text`` and ``label`` (0 for low quality, 1 for high quality).

    Examples that fail the base thresholds are excluded, since the rules are never applied to such documents. Unless
    both classes are present, the decision list is empty and rejects nothing.
    """
    statistics_df = with_columns_no_pushdown(
        examples.select("text", "label"), statistics=text_statistics("text")
    )
    statistics = F.col("statistics")
    return learn_decision_list(
        statistics_df.filter(~_fails_base_thresholds(statistics)).select(
            quality_features(statistics).alias("features"),
            (F.col("label").cast("int") == 0).alias("positive"),
        )
    )


def evaluate_quality(
    documents: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add the ``text_statistics`` counts and the quality verdict to each document.

    ``base_failed`` is true if the document has fewer than 50 words (including null and empty text), or if more than
    half of its words are in repeated trigrams. For all other documents, ``rejected_by`` is the first matching learned
    rule. ``kept`` is true if both checks pass. Duplicate rows get the same verdict, empty input gives empty output,
    and input columns that share a name with an output column are overwritten.
    """
    statistics_column = get_unused_column_name(documents, "statistics")
    statistics_df = with_columns_no_pushdown(
        documents, **{statistics_column: text_statistics(text_column)}
    )
    statistics = F.col(statistics_column)
    base_failed = _fails_base_thresholds(statistics)
    rejected_by = F.when(~base_failed, rules.first_match(quality_features(statistics)))
    counts = {
        name: statistics[name]
        for name in statistics_df.schema[statistics_column].dataType.names
    }
    verdict = {
        "base_failed": base_failed,
        "rejected_by": rejected_by,
        "kept": ~base_failed & F.isnull(rejected_by),
    }
    return statistics_df.withColumns(counts | verdict).drop(statistics_column)


def _fails_base_thresholds(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams. Sort by hash to find the few candidates, then by text to verify them."""

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.xxhash64(*ngram_at(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def to_ngram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - (WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _filter_duplicate_entries(
        F.transform(start_tokens, pack_hash_and_start),
        lambda packed: packed.bitwiseAND(~_POSITION_MASK),
    )
    repeated_ngrams = _filter_duplicate_entries(
        F.transform(candidates, to_ngram_struct), lambda entry: entry["words"]
    )
    return let(
        F.sort_array(F.transform(repeated_ngrams, lambda entry: entry["start"])),
        count_covered_words,
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)
