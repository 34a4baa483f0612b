"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and reads its table in full.

The tables are ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels`` (``doc_id, quality, toxic``),
``embeddings`` (``vec_id, embedding``) and ``pages`` (``page_id, url``).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import (
    bpe,
    embeddings,
    language,
    minhash,
    mixing,
    pii,
    quality,
    sharding,
    toxicity,
    urls,
)
from hazeline.llm.examples import is_held_out, sample_labelled_examples
from hazeline.llm.signatures import SimilarityConfig
from hazeline.session import ARROW_BATCH_SETTING, apply_default_setting, work_folder

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)
N_SHARDS = 8
TOXICITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_50k.tiktoken"

SURROGATE_KEY_CONF = "spark.hazeline.surrogates.secret"
# This key is public, so its surrogates are vulnerable to dictionary attacks. Set your own for real data.
PUBLIC_SURROGATE_KEY = "public-example-key"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table. The session may be unconfigured, so default to small Arrow batches for long texts."""
    apply_default_setting(spark, ARROW_BATCH_SETTING)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_CONF, PUBLIC_SURROGATE_KEY)


def load_standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the 50k vocabulary from a local directory, which defaults to ``TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.read_vocabulary(spark, f"file://{path.absolute()}")


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that each language's token share follows ``LANGUAGE_WEIGHTS``."""
    documents = read_table(spark, data_dir, "documents")
    classifier = mixing.train_domain_classifier(
        sample_labelled_examples(documents, documents, "lang")
    )
    rates_df = mixing.compute_sampling_rates(
        documents, classifier, mixing.MixtureConfig(LANGUAGE_WEIGHTS)
    )
    return rates_df.select(
        "doc_id", "source", "lang", "n_tokens", "posteriors", "rate", "copies"
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a tree model trained on ``labelled_urls``."""
    classified_df = urls.classify_urls(
        pages.select("page_id", "url"), urls.train_url_model(labelled_urls), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.95 or higher, and its resulting duplicate group."""
    return embeddings.find_embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in each document with surrogates, and list the replacements."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized_df = pii.pseudonymize_pii(documents, get_surrogate_key(spark))
    return pseudonymized_df.select(
        "doc_id", "text", F.size("replacements").alias("n_replaced"), "replacements"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. Held-out documents are excluded from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = language.train_language_model(documents.filter(~F.col("held_out")))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as eight shards balanced by row count and source mix, and return a manifest of their rows."""
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(sharded_df, work_folder(spark, "shards")).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. Held-out labels are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    examples = sample_labelled_examples(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out()), "toxic"
    )
    scored_df = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(examples)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return minhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token IDs and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), load_standard_vocabulary(spark)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base thresholds and the learned rules."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(
        sample_labelled_examples(
            documents, read_table(spark, data_dir, "labels"), "quality"
        )
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(documents, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )
