"""Shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of each row's hash, and only shards over the
byte limit split on another bit.  Adding rows later therefore moves only the rows of shards
that overflow.

The hash covers the id and the text, so rows with a null or repeated id spread by their text.
Rows equal in both stay together: a shard may pass the limit only if it holds one such
group, or one text longer than the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.llm.directory import assign, build_directory
from logsentry.llm.work import stored, text_of


NAME = "concat('s', if(_shard.depth = 0, '', lpad(bin(_shard.bucket), int(_shard.depth), '0')))"


def _key(id_column: str, text: str):
    return F.xxhash64(F.col(id_column), text_of(text))


def plan_shards(docs: DataFrame, id_column: str, text: str, max_bytes: int) -> DataFrame:
    """``id, n_bytes, shard, shard_bytes`` for each row; a shard's name is its hash prefix in binary."""
    n_bytes = F.octet_length(text_of(text)).cast("long")
    keyed = stored(docs.select(F.col(id_column), n_bytes.alias("n_bytes"), _key(id_column, text).alias("_key")), "shard-keys")
    placed = assign(keyed, "_key", build_directory(keyed, "_key", "n_bytes", max_bytes), "_shard")
    return placed.select(id_column, "n_bytes", F.expr(NAME).alias("shard"), F.col("_shard.weight").alias("shard_bytes"))


def write_shards(docs: DataFrame, id_column: str, text: str, max_bytes: int, folder: str) -> None:
    """Write the rows to ``folder``, one Parquet subfolder ``shard=...`` for each shard."""
    keys = docs.select(_key(id_column, text).alias("_key"), F.octet_length(text_of(text)).alias("_bytes"))
    directory = build_directory(keys, "_key", "_bytes", max_bytes)
    placed = assign(docs.withColumn("_key", _key(id_column, text)), "_key", directory, "_shard")
    named = placed.withColumn("shard", F.expr(NAME)).select(*[c for c in docs.columns if c != "shard"], "shard")
    named.repartition("shard").write.partitionBy("shard").parquet(folder)
