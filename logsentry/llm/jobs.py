"""The corpus operators applied to a folder of tables.

Each job takes a session and the folder that holds ``documents.parquet`` and, where needed,
``labels.parquet`` and ``benchmark.parquet``, and reads the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.llm import (bpe, contamination, exact_dedup, licenses, near_dedup, packing, pii, secrets, sharding, token_counts,
                           toxicity)

#: Tokenizer files in the folder that the environment variable TOKENIZER_DIR names.
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
ENGLISH_BPE = "byte_bpe_50k.json"
#: The token that ends each document in a packed sequence.
END_TOKEN = 2
SEQUENCE_TOKENS = 1024
SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of the token ids and of the text they decode to, for each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, "text", tokenizer_file(WORD_BPE)).select("doc_id", *bpe.digests())


def _listed(spans: Column) -> Column:
    return F.coalesce(F.array_join(spans, ","), F.lit(""))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, all spans, and a digest of them."""
    found = secrets.BlobLedger(spark).scan(_table(spark, folder, "documents"), "text", "doc_id")
    spans = F.coalesce("spans", F.array().cast("array<struct<kind:string,start:int,end:int>>"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in secrets.RULES]
    text = _listed(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.withColumn("found", spans).select(
        F.col("path").alias("doc_id"), *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and characters by source, language and tokenizer version."""
    rollup = token_counts.TokenRollup(spark, tokenizer_file(BYTE_BPE), BYTE_BPE.removesuffix(".tiktoken"))
    rollup.commit("first load", _table(spark, folder, "documents"))
    return rollup.totals()


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of plain identifiers by kind, and all spans."""
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), "text").select("doc_id", "pii.*")
    counts = [pii.count_kind(F.col("plain"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"), _listed(F.col("every")).alias("spans"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes; documents without any have no row."""
    found = licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"), "text")
    return found.select("doc_id", F.inline("licenses"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"), "doc_id", "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the place and the similarity."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return contamination.find_passages(docs, "doc_id", "text", items, "item_id", "text")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with all shards within the byte limit."""
    return sharding.plan_shards(_table(spark, folder, "documents"), "doc_id", "text", SHARD_BYTES)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learnt from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    lexicon = toxicity.learn(docs, "doc_id", "text", _table(spark, folder, "labels"), "toxic")
    scored = toxicity.score_texts(docs, "text", lexicon, "score")
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text", width=3, similarity_percent=85)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in training sequences of equal length."""
    docs = _table(spark, folder, "documents")
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file(ENGLISH_BPE), END_TOKEN, SEQUENCE_TOKENS)
