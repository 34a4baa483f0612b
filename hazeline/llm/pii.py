"""Pseudonymization of personal data and secrets with realistic surrogates.

Each text is scanned once. Surrogates are assigned from the extracted mentions alone, and only texts with
mentions are shuffled for the join; all others pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.columns import let, sanitize_text
from hazeline.llm.entities import (
    CANDIDATE_PATTERN,
    find_mentions,
    parse_mention,
    extract_candidates,
)
from hazeline.llm.surrogates import assign_surrogates, format_surrogate
from hazeline.operators.frames import get_unused_column_name
from hazeline.session import materialize_as_parquet


def pseudonymize_pii(
    documents: DataFrame, secret_key: str, text_column: str = "text"
) -> DataFrame:
    """Pseudonymize each full text and add ``replacements``: the ``kind`` and ``surrogate`` of each mention, in order.

    Names, street, e-mail and IP addresses, phone, card, bank account and social security numbers, passwords and
    access keys are replaced. Surrogates preserve format, case and script, names preserve gender, and card and
    account numbers have valid check digits. Within a call, entities map one-to-one to surrogates. Punctuation in
    numbers is ignored, but an abbreviated address counts as a separate entity. The mapping is also consistent
    across calls with the same ``secret_key``, except where an entity has a collision in only one of them.

    Null, empty and PII-free texts are unchanged and have no replacements. Duplicate rows are preserved, empty input
    gives empty output, and an existing ``replacements`` column is overwritten. The shared folder contains the
    original texts and query plans contain key material: protect both like the corpus itself.
    """
    if not secret_key:
        raise ValueError("Surrogates need a key.")
    row_id_col, mentions_col, patches_col = (
        get_unused_column_name(documents, name) for name in ("row", "found", "patches")
    )
    # Materialize so that the nondeterministic row ids stay stable.
    annotated = materialize_as_parquet(
        documents.withColumns(
            {
                row_id_col: F.monotonically_increasing_id(),
                mentions_col: find_mentions(sanitize_text(text_column)),
            }
        )
    )
    mentions = materialize_as_parquet(
        annotated.select(F.col(row_id_col).alias("row"), F.inline(mentions_col))
        .select("row", "index", parse_mention(F.col("piece")).alias("mention"))
        .select("*", "mention.kind", "mention.value")
    )
    patch = F.struct(
        "index",
        "kind",
        format_surrogate(F.col("mention"), F.col("surrogate")).alias("surrogate"),
    )
    # Both join sides are plain shuffles, so AQE can split a partition skewed by a very frequent entity.
    patches_by_row = (
        mentions.join(assign_surrogates(mentions, secret_key), ["kind", "value"])
        .groupBy(F.col("row").alias(row_id_col))
        .agg(F.sort_array(F.collect_list(patch)).alias(patches_col))
    )
    replacements = F.transform(patches_col, lambda x: x.dropFields("index"))
    pseudonymized = (
        annotated.filter(F.size(mentions_col) > 0)
        .join(patches_by_row, row_id_col)
        .withColumns(
            {
                text_column: _apply_replacements(
                    sanitize_text(text_column), F.col(patches_col)
                ),
                "replacements": replacements,
            }
        )
        .drop(row_id_col, mentions_col, patches_col)
    )
    no_replacements = F.array().cast("array<struct<kind: string, surrogate: string>>")
    unchanged = (
        annotated.filter(F.size(mentions_col) == 0)
        .withColumn("replacements", no_replacements)
        .drop(row_id_col, mentions_col)
    )
    return unchanged.union(pseudonymized)


def _apply_replacements(text: Column, patches: Column) -> Column:
    """Replace the candidate at each patch's index with its surrogate, applying all patches in a single pass."""

    def splice(gaps: Column, segments: Column) -> Column:
        def concat_segments(start: Column, stop: Column) -> Column:
            return F.concat_ws(
                "",
                F.transform(
                    F.array_repeat(start, stop - start),
                    lambda base, i: segments[base + i],
                ),
            )

        def render_through_patch(patch: Column, position: Column) -> Column:
            start = F.coalesce(F.get(patches, position - 1)["index"] + 1, F.lit(0))
            return F.concat(
                concat_segments(start, patch["index"]),
                gaps[patch["index"]],
                patch["surrogate"],
            )

        suffix = concat_segments(
            F.element_at(patches, -1)["index"] + 1, F.size(segments)
        )
        return F.concat_ws("", F.transform(patches, render_through_patch), suffix)

    def rebuild_text(gaps: Column) -> Column:
        segments = F.zip_with(
            gaps,
            extract_candidates(text),
            lambda gap, candidate: F.concat_ws("", gap, candidate),
        )
        return let(segments, lambda bound_segments: splice(gaps, bound_segments))

    return let(F.split(text, CANDIDATE_PATTERN), rebuild_text)
