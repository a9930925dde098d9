"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.session import work_dir

#: The largest table that is sent whole to every executor.
BROADCAST_BYTES = 64 << 20
#: The length of the bitmaps that ``bitmap_construct_agg`` makes.
BITMAP_BITS = 1 << 15


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no earlier run has used."""
    return f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    That cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its rows fit ``limit``; otherwise Spark shuffles it."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def likely_members(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose hash ``key`` is in the one-column table ``keys``, and a few percent of the others at most.

    Long rows are not shuffled for it.  Every task gets a bitmap in which each key sets one bit of 64 for
    each key, so others rarely meet a set bit.  Beyond ``BROADCAST_BYTES`` there are fewer bits, and more others stay.
    """
    bits = min(max(64 * keys.count(), BITMAP_BITS), 8 * BROADCAST_BYTES)

    def place(of: Column) -> list[Column]:
        at = F.pmod(of, F.lit(bits))
        return [F.floor(at / BITMAP_BITS).alias("_block"), (at % BITMAP_BITS).alias("_bit")]

    # A whole block is built in one task, since a partial one is as long.
    bitmaps = keys.select(*place(F.col(keys.columns[0]))).repartition("_block").groupBy("_block").agg(
        F.bitmap_construct_agg("_bit").alias("_bitmap"))
    marked = rows.select("*", *place(key)).join(F.broadcast(bitmaps), "_block")
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return marked.where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*rows.columns)


def text_of(column: str):
    """The column's text, null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(id_column: str, text: str):
    """A row by its id and its text, for ids may be null or repeated.  Null ids come last in order."""
    return F.struct(F.isnull(id_column).alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(text_of(text)).alias("text"))
