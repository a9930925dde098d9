"""Top-k reports, first-row-per-key and exact global ordinals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.session import work_dir


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The k first rows by ``order`` with their rank from 1.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own k best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The k first rows of every group with their rank from 1.

    A ``row_number() <= k`` filter lets Spark insert a ``WindowGroupLimit``
    before the shuffle, so a hot group sends at most k rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str], keep: list[str]) -> DataFrame:
    """For each key, the row with the least ``order_cols`` (columns ``keep`` carried along).

    A hash aggregation of ``min(struct(order..., keep...))`` with map-side
    partial aggregation: a hot key is reduced in every task before the shuffle.
    """
    carried = [c for c in keep if c not in order_cols and c not in keys]
    best = F.min(F.struct(*[F.col(c) for c in order_cols + carried])).alias("__first")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in order_cols + carried])


def with_global_ordinal(df: DataFrame, order: list[Column], ordinal_col: str = "ordinal") -> DataFrame:
    """Attach the exact 0-based position of each row in ``order``.

    The data is range-partitioned and sorted, then checkpointed to the shared
    work folder so partitions are fixed; each row's position is its partition's
    offset (from a table with one row per partition) plus its index within the
    partition.  No step gathers the rows in one task.
    """
    work_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid", F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    # One row per partition: a proven bound for the broadcast.
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(ordinal_col, (F.col("__off") + local).cast("bigint"))
            .drop("__pid", "__mid", "__off"))
