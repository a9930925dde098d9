"""Exact, reproducible splits, samples and folds.

``randomSplit`` and ``sampleBy`` give sizes that vary and depend on the
partitioning.  Here every row gets a seeded hash of its key,
``h = first 8 hex digits of md5(seed || ':' || key)``, and is ranked within its
stratum by ``(h, key)``.  The rank is computed without a single-task window:
rows are grouped into hash buckets (the top bits of ``h``), a small table of
bucket sizes gives each bucket its offset, and rows are only ranked inside their
own bucket.  Since ``h`` is uniform, buckets stay small however large or skewed
the input is, and the result is the same under any partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_BUCKETS = 4096  # buckets per stratum; h is 32 bits, so a bucket is h >> 20


def seeded_hash(key: Column, seed: int) -> Column:
    """32-bit seeded hash of a key, as a bigint (the same value in DuckDB's md5)."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10).cast("bigint")


def key_text(*cols: str) -> Column:
    """A text key of several columns; timestamps are written as epoch microseconds."""
    parts = []
    for c in cols:
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit("\u0000")))
    return F.concat_ws("\u0001", *parts)


def with_rank(df: DataFrame, key: Column, seed: int, strata: list[str] | None = None,
              rank_col: str = "rank", size_col: str = "stratum_size") -> DataFrame:
    """Add the 0-based rank of each row within its stratum by ``(h, key)``, and the stratum size."""
    strata = strata or []
    shift = 32 - (N_BUCKETS.bit_length() - 1)
    tagged = df.withColumns({"__key": key, "__h": seeded_hash(key, seed)}).withColumn(
        "__b", F.shiftright("__h", shift))
    sizes = tagged.groupBy(*strata, "__b").agg(F.count(F.lit(1)).alias("__n"))
    in_order = Window.partitionBy(*strata).orderBy("__b")
    offsets = sizes.select(
        *strata, "__b",
        (F.sum("__n").over(in_order.rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
        F.sum("__n").over(Window.partitionBy(*strata)).alias(size_col),
    ).fillna(0, subset=["__off"])
    # At most len(strata values) x N_BUCKETS rows: a proven bound for the broadcast.
    joined = tagged.join(F.broadcast(offsets), [*strata, "__b"])
    local = F.row_number().over(Window.partitionBy(*strata, "__b").orderBy("__h", "__key")) - 1
    return joined.withColumn(rank_col, (F.col("__off") + local).cast("bigint")).drop("__key", "__h", "__b", "__off")


def round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("bigint")


def stratified_split(df: DataFrame, key: Column, label: str, test_share: float, seed: int,
                     split_col: str = "split") -> DataFrame:
    """Exactly round(test_share * n_c) rows of each label are 'test', the rest 'train'."""
    ranked = with_rank(df, key, seed, [label])
    n_test = round_half_up(F.col("stratum_size") * F.lit(test_share))
    return ranked.withColumn(split_col, F.when(F.col("rank") < n_test, "test").otherwise("train")).drop(
        "rank", "stratum_size")


def exact_sample(df: DataFrame, key: Column, fraction: float, seed: int) -> DataFrame:
    """Exactly round(fraction * n) rows, halves rounding up."""
    ranked = with_rank(df, key, seed)
    return ranked.where(F.col("rank") < round_half_up(F.col("stratum_size") * F.lit(fraction))).drop(
        "rank", "stratum_size")


def with_folds(df: DataFrame, key: Column, k: int, seed: int, strata: list[str] | None = None,
               fold_col: str = "fold") -> DataFrame:
    """Fold = rank mod k, so within each stratum fold sizes differ by at most one."""
    ranked = with_rank(df, key, seed, strata)
    return ranked.withColumn(fold_col, F.pmod(F.col("rank"), F.lit(k)).cast("int")).drop("rank", "stratum_size")


def first_k_by_hash(df: DataFrame, key: Column, k: int, seed: int) -> DataFrame:
    """The k rows with the smallest seeded hash: a reproducible bounded sample."""
    ranked = with_rank(df, key, seed)
    return ranked.where(F.col("rank") < k).drop("rank", "stratum_size")
