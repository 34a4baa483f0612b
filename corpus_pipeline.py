"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII pseudonymization, mixing and tokenization.

Each stage takes the session, the previous stage's output and the table directory. All stages but the last preserve
the input columns, including extra columns of any name; the last stage drops the extra columns.
Every stage processes texts without truncation, accepts nulls in any column, and returns no rows for empty input.
The first stage drops null and empty texts. The second drops duplicate rows; other stages treat each copy identically.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import bpe, minhash, mixing, pii, quality
from hazeline.llm.columns import sanitize_text
from hazeline.llm.examples import sample_labelled_examples
from hazeline.llm.queries import (
    LANGUAGE_WEIGHTS,
    read_table,
    load_standard_vocabulary,
    get_surrogate_key,
)
from hazeline.llm.signatures import SimilarityConfig
from hazeline.session import (
    ARROW_BATCH_SETTING,
    apply_default_setting,
    scratch_scope,
    session_builder,
    work_folder,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality thresholds or a rule learned from the ``labels`` table."""
    rules = quality.learn_quality_rules(
        sample_labelled_examples(docs, read_table(spark, sf_dir, "labels"), "quality")
    )
    return _unnest_documents(
        quality.evaluate_quality(_nest_documents(docs), rules).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's lowest id and all texts without words."""
    apply_default_setting(spark, ARROW_BATCH_SETTING)
    return minhash.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars`` for modified texts."""
    pseudonymized_df = pii.pseudonymize_pii(
        _nest_documents(docs), get_surrogate_key(spark)
    )
    n_chars = F.when(F.size("replacements") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    return _unnest_documents(
        pseudonymized_df.withColumn(
            "document", F.col("document").withField("n_chars", n_chars)
        )
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest mixture matching ``LANGUAGE_WEIGHTS`` without replacement. Texts without words are dropped."""
    classifier = mixing.train_domain_classifier(
        sample_labelled_examples(docs, docs, "lang")
    )
    rates_df = mixing.compute_sampling_rates(
        _nest_documents(docs),
        classifier,
        mixing.MixtureConfig(LANGUAGE_WEIGHTS, max_rate=1.0),
    )
    return _unnest_documents(mixing.sample_mixture(rates_df))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether it round-trips. Null text produces no tokens."""
    apply_default_setting(spark, ARROW_BATCH_SETTING)
    return bpe.encode_and_decode(docs, load_standard_vocabulary(spark)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("mix_to_targets", mix_languages),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = work_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the rest in ``document`` to avoid name collisions with output columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )


def _unnest_documents(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    options = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
