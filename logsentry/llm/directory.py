"""Directories of extendible hashing: buckets named by the leading bits of a hash.

A bucket over its limit is split on one more bit, and only that bucket; the others keep
their shorter prefixes.  The sums of all prefix lengths come from one small histogram,
so a whole generation of splits is one aggregation rather than one pass per bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.work import small_side, stored

STEP_BITS = 12
HASH_BITS = 60


def prefix(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def build_directory(keys: DataFrame, key: str, weight: str, limit: int) -> DataFrame:
    """Buckets ``depth, bucket, weight`` whose weights are at most ``limit``.

    ``bucket`` is the hash prefix of ``depth`` bits.  A bucket stays over the limit only if
    its keys agree in the first sixty bits, or if a single row weighs more than the limit.
    Each generation adds twelve bits, and reads only the keys of overfull buckets.
    """
    rest, base, buckets = keys.select(F.col(key).alias("key"), F.col(weight).cast("long").alias("weight")), 0, None
    while True:
        top = min(base + STEP_BITS, HASH_BITS)
        fine = rest.groupBy(prefix(F.col("key"), top).alias("fine")).agg(F.sum("weight").alias("weight"))
        levels = fine.select("weight", "fine", F.explode(F.sequence(F.lit(base), F.lit(top))).alias("depth"))
        levels = levels.withColumn("bucket", F.expr(f"shiftrightunsigned(fine, {top} - depth)"))
        sums = stored(levels.groupBy("depth", "bucket").agg(F.sum("weight").alias("weight")), "directory")
        fits = (F.col("weight") <= limit) | (F.col("depth") == HASH_BITS)
        # A prefix is a bucket if it fits and its parent does not.
        over = sums.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("bucket").alias("parent"))
        leaves = sums.where(fits).withColumn("parent", F.shiftrightunsigned("bucket", 1))
        leaves = leaves.join(over, ["depth", "parent"], "left_semi").select("depth", "bucket", "weight")
        if base == 0:
            leaves = leaves.unionByName(sums.where(fits & (F.col("depth") == 0)))
        buckets = leaves if buckets is None else buckets.unionByName(leaves)
        overfull = sums.where(~fits & (F.col("depth") == top)).select(F.col("bucket").alias("over"))
        if top == HASH_BITS or overfull.isEmpty():
            return stored(buckets, "directory")
        rest = rest.join(overfull, prefix(F.col("key"), top) == F.col("over"), "left_semi")
        base = top


def assign(rows: DataFrame, key: str, directory: DataFrame, into: str) -> DataFrame:
    """Add each row's bucket as a column ``into`` of ``depth``, ``bucket`` and ``weight``.

    A row looks its prefix up at every depth in use, of which there are at most sixty-one.
    """
    depths = sorted(r.depth for r in directory.select("depth").distinct().collect())
    probes = F.array(*[F.struct(F.lit(d).alias("depth"), prefix(F.col(key), d).alias("bucket")) for d in depths or [0]])
    found = directory.select(F.struct("depth", "bucket").alias("_probe"), F.struct("depth", "bucket", "weight").alias(into))
    found = small_side(found, row_bytes=64)
    return rows.withColumn("_probe", F.explode(probes)).join(found, "_probe").drop("_probe")
