"""Predefined queries that run each operator with production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    trim,
)

from riskfold.llm.chat import format_conversations
from riskfold.llm.corpus import collapse_whitespace
from riskfold.llm.decontamination import find_contamination
from riskfold.llm.exact_dedup import find_exact_duplicates
from riskfold.llm.language_model import ClassBigramLearner
from riskfold.llm.licenses import scan_licenses
from riskfold.llm.packing import pack_pieces
from riskfold.llm.simhash import find_near_duplicates
from riskfold.llm.substring_dedup import remove_repeated_passages
from riskfold.llm.tokenizing import tokenize_into_pieces
from riskfold.llm.toxicity import ToxicityLearner, ToxicityModel, score_toxicity
from riskfold.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from riskfold.sources.tables import ensure_parallelism, table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# (verdict, host, path prefix)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Number of document folds per model. One fold is held out for evaluation.
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir`` with its stored schema."""
    return spark.read.parquet(table_path(sf_dir, name))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(read_table(spark, sf_dir, "documents"))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add a CRC32 checksum to each.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string")) % num_folds
    return fold.eqNullSafe(1).alias("held_out")


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the documents labeled in ``sf_dir``, excluding the held-out fold."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(TOXICITY_FOLDS))
    return ToxicityLearner().fit(docs, labels)


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document piece to a 1,024-token sequence and an offset within it."""
    pieces = build_training_pieces(read_documents(spark, sf_dir))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_documents(spark, sf_dir))


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    return apply_url_rules(
        read_table(spark, sf_dir, "pages"), create_rule_table(spark, URL_RULES)
    ).drop("url")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 20-word passages, returning word counts and a digest of the cleaned text."""
    cleaned = remove_repeated_passages(read_documents(spark, sf_dir))
    digest = sha2(trim(collapse_whitespace(col("clean_text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_documents(spark, sf_dir)
    scores = score_toxicity(docs, fit_toxicity_model(spark, docs, sf_dir))
    return scores.select("doc_id", is_held_out(TOXICITY_FOLDS), "score", "predicted")


def license_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their spans."""
    return scan_licenses(read_documents(spark, sf_dir))


def chat_formatting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as training texts, dropping any that are a prefix of another."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a class bigram model of the corpus and a unigram baseline."""
    docs = read_documents(spark, sf_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = ClassBigramLearner().fit(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
