"""Exact duplicates through a hash index on shared files.

Texts count as equal if they are identical after white space is deleted.  Owner tasks each
take a share of the hash keys.  Under one key, unequal texts are chained as separate entries,
told apart by comparing their bytes.  The finished index holds one narrow entry for each
distinct text and is written in buckets of extendible hashing: a bucket that outgrows its
limit splits on another bit, and the others stay as they are.

A null text counts as empty, and empty texts equal one another.  Of equal texts the longest
original stays, then the smallest id; a null id loses to any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.llm.directory import assign, build_directory
from logsentry.llm.work import new_folder, stored, text_of

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_ENTRIES = 1_000_000


def squeezed(text: str) -> Column:
    """The text without white space."""
    return F.regexp_replace(text_of(text), WHITE_SPACE, "")


def build_index(docs: DataFrame, id_column: str, text: str, folder: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write and return the index: ``key, digest, keep_id, group_size`` for each distinct text.

    Copies are combined before the shuffle, so a text that fills a third of the table
    arrives at its owner as one row from each task.
    """
    chains = docs.select(
        F.xxhash64(squeezed(text)).alias("key"), squeezed(text).alias("squeezed"),
        F.length(text_of(text)).alias("n_chars"), F.col(id_column).alias("id"),
    ).groupBy("key", "squeezed", "n_chars").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    narrow = chains.select("key", F.sha2("squeezed", 256).alias("digest"), "n_chars", "id", "copies")
    best = F.min(F.struct((-F.col("n_chars")).alias("longest"), F.isnull("id").alias("unnamed"), "id"))
    entries = stored(narrow.groupBy("key", "digest").agg(best.alias("best"), F.sum("copies").alias("group_size")), "text-keys")
    directory = build_directory(entries.withColumn("one", F.lit(1)), "key", "one", bucket_entries)
    placed = assign(entries, "key", directory, "place").select(
        "key", "digest", F.col("best.id").alias("keep_id"), "group_size",
        F.concat_ws("-", "place.depth", "place.bucket").alias("bucket"))
    placed.repartition("bucket").write.partitionBy("bucket").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder).drop("bucket")


def find_copies(docs: DataFrame, id_column: str, text: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for each row.

    Rows that repeat both the id and the text are all marked as the id's own row is.
    """
    index = build_index(docs, id_column, text, new_folder(docs.sparkSession, "text-index"), bucket_entries)
    rows = docs.select(F.col(id_column), F.xxhash64(squeezed(text)).alias("key"), F.sha2(squeezed(text), 256).alias("digest"))
    return rows.join(index, ["key", "digest"]).select(
        id_column, "keep_id", "group_size",
        F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """The documents without their exact copies, columns unchanged; one row of each group stays."""
    index = build_index(docs, id_column, text, new_folder(docs.sparkSession, "text-index"))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), F.col(id_column).alias("id"),
                       F.xxhash64(squeezed(text)).alias("key"), F.sha2(squeezed(text), 256).alias("digest"),
                       F.length(text_of(text)).alias("n_chars"))
    keepers = rows.join(index, ["key", "digest"]).where(F.col("id").eqNullSafe(F.col("keep_id")))
    # Rows may repeat an id together with its text.
    first = Window.partitionBy("key", "digest").orderBy(F.desc("n_chars"))
    return keepers.withColumn("nth", F.row_number().over(first)).where("nth = 1").select("doc.*")
