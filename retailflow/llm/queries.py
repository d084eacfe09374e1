"""Training-data jobs over the stored tables, one function per job.

Each takes ``(spark, base_dir)``, reads whole tables and returns one row per
input row.  The operators return texts, ids and spans; the digests that compare
results across systems are made of them here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import (bpe, decontamination, factor_dedup, language, packing, pairwise_quality, quality_rules,
                            simhash, suffix_dedup, token_counts, url_filter)
from retailflow.llm.common import WORD_BREAK, fold, read_columns, stored
from retailflow.llm.pieces import read_tokenizer

ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]
TOKEN_LIMIT = 512


def sha256(text: Column) -> Column:
    """Lower-case hex digest of a text's UTF-8 bytes or of a binary."""
    return F.sha2(text.cast("binary"), 256)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's URL by rule or by its lexical features."""
    pages = read_columns(spark, base_dir, "pages", "page_id", "url")
    return url_filter.filter_urls(pages, ALLOWED_URLS, BLOCKED_URLS)


def quality_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank every document by quality, learning from four fifths of the labels."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, base_dir, "labels", "doc_id", "quality")
    ranker = pairwise_quality.train_ranker(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    scored = pairwise_quality.rank_quality(docs, ranker)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    return token_digests(bpe.encode_documents(docs, read_tokenizer("word_bpe_49k.json")))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Length of each id sequence, and digests of the ids and of the decoded text."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          sha256(F.col("ids")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count what the quality rules look at in every document, and judge it."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, base_dir, "labels", "doc_id", "quality")
    return quality_rules.judge_quality(docs, quality_rules.train_quality(docs, labels))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of them."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.train_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "trusted")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those over the limit."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    return token_counts.count_tokens(docs, read_tokenizer("byte_bpe_50k.json"), TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates."""
    return simhash.simhash_groups(read_columns(spark, base_dir, "documents", "doc_id", "text"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find benchmark items, verbatim or with other values, in all documents."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    return decontamination.find_benchmark_items(docs, read_columns(spark, base_dir, "benchmark", "item_id", "text"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds, and digest the words that stay."""
    kept = factor_dedup.remove_repeats(read_columns(spark, base_dir, "documents", "doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("repeats.text", F.lit("")), WORD_BREAK, " "))
    return kept.select("doc_id", "repeats.n_words", "repeats.n_removed", sha256(words).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte strings, and digest the bytes that stay."""
    kept = suffix_dedup.remove_repeated_strings(read_columns(spark, base_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256(F.col("kept")).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut every document's tokens into pieces and pack them into training sequences."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    pieces = packing.token_pieces(docs, read_tokenizer("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    # Written here, so that no other Python workers run beside those that encode.
    return packing.pack_sequences(stored(digests, "piece-digests"))
