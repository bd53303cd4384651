"""The text operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.decontamination import benchmark_matches
from hourglass.llm.language_id import identify_languages, train_languages
from hourglass.llm.near_duplicates import near_duplicates as group_near_duplicates
from hourglass.llm.quality_rules import apply_policy, quality_ledger, rule_mask
from hourglass.llm.secret_scan import scan_secrets
from hourglass.llm.sharding import shard_documents
from hourglass.llm.token_counts import token_counts as count_tokens
from hourglass.llm.toxicity import score_toxicity, train_toxicity
from hourglass.llm.word_tokens import encode_texts, token_digests
from hourglass.sources.warehouse import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 80 % of their two-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents"), width=2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents against the quality rules and apply the latest policy."""
    ledger = quality_ledger(read_table(spark, folder, "documents"))
    base = F.col("failures").bitwiseAND(F.lit(rule_mask(("few_words", "repeated_passages")))) != 0
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_policy(ledger).select("doc_id", *measures, base.alias("base_failed"), "kept", "failures")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents and flag those beyond a context of 4096."""
    return count_tokens(read_table(spark, folder, "documents"), model="piece_bpe_32k.model", limit=4096)


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to eight shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that hold benchmark items, exact or with other numbers and names."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in all documents; their values are given as checksums only."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"),
                        "occurrences", "probability")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of all documents, learning from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    named = identify_languages(docs, train_languages(docs.where(~held_out)))
    return named.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "switches")


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by way of their distinct words and decode them again; gives counts and checksums."""
    return token_digests(encode_texts(read_table(spark, folder, "documents")))
