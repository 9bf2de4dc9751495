"""From raw documents to packed training sequences.

The stages run in the order of ``STAGES``.  Each takes a session, the documents
that the stage before it kept, and the folder of the input tables; each result
is written as Parquet and read again for the next.  All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import credentials, line_rules, mixing, packing, simhash
from starmart.llm.text import read_documents
from starmart.llm.tokens import tokenizer_path
from starmart.runtime import ensure_checkpoint_dir, path_join


def clean(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Remove lines that are no prose, and documents that consist of them."""
    return line_rules.clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ensure_checkpoint_dir(spark)
    return simhash.deduplicate(docs)


def mask(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace secrets; no document goes."""
    return credentials.mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that sources get their weights."""
    ensure_checkpoint_dir(spark)
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Cut and pack all documents into sequences of at most 2,048 tokens, with
    the ids to train on."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, with_ids=True)


STAGES = [("clean", clean), ("deduplicate", deduplicate), ("mask", mask), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.  Their results go to a new folder in
    the checkpoint directory."""
    folder = path_join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_documents(spark, input_dir)
    for name, stage in STAGES:
        stage(spark, docs, input_dir).write.parquet(path_join(folder, name))
        docs = spark.read.parquet(path_join(folder, name))
    return docs
