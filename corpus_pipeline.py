"""From raw documents to token ids: the stages that a training corpus passes through.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables; its result is written to the shared work folder and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.llm import bpe, contamination, exact_dedup, near_dedup, toxicity
from logsentry.llm.jobs import WORD_BPE, tokenizer_file
from logsentry.llm.work import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    lexicon = toxicity.learn(docs, "doc_id", "text", spark.read.parquet(f"{folder}/labels.parquet"), "toxic")
    return toxicity.score_texts(docs, "text", lexicon, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    return exact_dedup.drop_copies(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.drop_contaminated(docs, "doc_id", "text", items, "item_id", "text")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token ids, packed as little-endian unsigned 32-bit integers."""
    coded = bpe.encode_texts(docs, "text", tokenizer_file(WORD_BPE))
    return coded.select("doc_id", "lang", "source", F.col("bpe.ids").alias("token_ids"), *bpe.digests())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
