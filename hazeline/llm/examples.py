"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.columns import sanitize_text
from hazeline.session import materialize_as_parquet

MAX_EXAMPLES = 20_000


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the evaluation holdout set, a deterministic third of the documents."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``text, label`` for at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    Null ids and labels are dropped, conflicting labels resolve to the maximum, and rows are deduplicated on text
    and label. The limit keeps the labels small enough to broadcast, which avoids shuffling the corpus.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_labels = (
        labels.groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label_column).alias("label"))
        .dropna()
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    return materialize_as_parquet(
        texts.join(F.broadcast(sampled_labels), "id").select("text", "label").distinct()
    )
