"""Each text operator applied to the ``documents`` table of a folder.

Every function takes a session and the folder that holds the tables, reads all
documents in full, and returns one row for each (``packed_sequences``: for each
piece).  The session needs a checkpoint directory that all executors share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (benchmark_leaks, credentials, language_model, line_rules, manifest, mixing, packing, passages,
                          quality, simhash, source_divergence, token_store)
from starmart.llm.text import bucket_of, read_documents
from starmart.llm.tokens import tokenizer_path
from starmart.runtime import ensure_checkpoint_dir, path_join

# A text counts as good from this probability.
GOOD = 0.7


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """How likely each text is of good quality, learned from ``labels`` without
    a held-out quarter of the documents."""
    docs, held_out = read_documents(spark, input_dir), bucket_of("doc_id", 4) == 2
    labels = spark.read.parquet(path_join(input_dir, "labels.parquet")).where(~held_out)
    model = quality.learn(docs, labels, "quality")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.probability("text", model, 1).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def stored_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the token ids of all texts to a new store in the checkpoint
    directory, and describe each document from what is read back."""
    location = path_join(ensure_checkpoint_dir(spark), f"tokens-{uuid.uuid4().hex}")
    token_store.write_tokens(read_documents(spark, input_dir), location, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, location)


def mixed_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    ensure_checkpoint_dir(spark)
    plan = mixing.plan_mix(read_documents(spark, input_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """The log10 probability of each text by a model of nine tenths of them."""
    ensure_checkpoint_dir(spark)
    scored = language_model.score_texts(read_documents(spark, input_dir), bucket_of("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack(read_documents(spark, input_dir), tokenizer_path("word_bpe_49k.json"), end_id=1)


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for each text."""
    return line_rules.line_first_rules(read_documents(spark, input_dir)).select(
        "doc_id", *[f"rules.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                 "base_failed", "kept", "lost")])


def unique_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each text keeps once passages of earlier documents are removed."""
    return passages.remove_repeats(read_documents(spark, input_dir)).select(
        "doc_id", "unique.n_words", "unique.n_removed", F.sha2("unique.kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each text holds secrets."""
    return credentials.scan_secrets(read_documents(spark, input_dir)).select(
        "doc_id", *[f"secrets.{name}" for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")])


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fingerprint of each text and the group of near-duplicates it is in."""
    ensure_checkpoint_dir(spark)
    return simhash.near_duplicates(read_documents(spark, input_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the words of each source differ from those of its language's others."""
    ensure_checkpoint_dir(spark)
    return source_divergence.audit_sources(read_documents(spark, input_dir))


def leaked_benchmark_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of each text repeats passages of ``benchmark``, and of which items."""
    ensure_checkpoint_dir(spark)
    benchmark = spark.read.parquet(path_join(input_dir, "benchmark.parquet"))
    marked = benchmark_leaks.mark_leaks(read_documents(spark, input_dir).select("doc_id", "text"), benchmark)
    n_hit = benchmark_leaks.leaked_words(F.col("leaks.spans"))
    return marked.select(
        "doc_id", "leaks.n_words", n_hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def manifest_proofs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store a manifest of all documents in the checkpoint directory, and prove
    a copy of them in which a fifth of the texts lost their capital letters."""
    location = path_join(ensure_checkpoint_dir(spark), f"manifest-{uuid.uuid4().hex}")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = F.when(bucket_of("doc_id", 5) == 0, lower).otherwise(F.col("text"))
    return manifest.prove_copy(read_documents(spark, input_dir), received, location)
