"""Exact percentiles with linear interpolation, per group, without gathering a group.

``percentile`` keeps every distinct value of a group in one task.  Instead:

1. a ``percentile_approx`` sketch per group brackets the target ranks
   (its rank error is at most n / accuracy);
2. one pass counts, per group, the values below the bracket and those inside;
3. only the distinct values inside the bracket are ranked, by their counts, and the
   two order statistics around rank ``q (n - 1)`` are interpolated.

Groups too small for the sketch bound to hold, or where the check of step 2
fails, use the whole group as the bracket, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def percentile_by_group(df: DataFrame, keys: list[str], value: str, q: float = 0.99,
                        accuracy: int = ACCURACY, out: str = "threshold") -> DataFrame:
    """One row per group: keys, ``n`` and the exact interpolated ``q`` percentile of ``value``.

    Null values are ignored; a group with no values gets no row.
    """
    if not keys:
        whole = percentile_by_group(df.withColumn("__all", F.lit(0)), ["__all"], value, q, accuracy, out)
        return whole.drop("__all")
    vals = df.select(*keys, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    margin = 3.0 / accuracy
    lo_q, hi_q = max(0.0, q - margin), min(1.0, q + margin)
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", [lo_q, hi_q], accuracy).alias("__b"),
    )
    small = F.col("n") < F.lit(4 * accuracy)
    stats = stats.select(
        *keys, "n",
        (F.lit(q) * (F.col("n") - 1)).alias("__r"),
        F.when(small, F.lit(None)).otherwise(F.col("__b")[0]).alias("__lo"),
        F.when(small, F.lit(None)).otherwise(F.col("__b")[1]).alias("__hi"),
    )
    stats = stats.withColumns({"__rl": F.floor("__r").cast("bigint"), "__rh": F.ceil("__r").cast("bigint")})

    def in_bracket(lo, hi):
        return (lo.isNull() | (F.col("__v") >= lo)) & (hi.isNull() | (F.col("__v") <= hi))

    tagged = vals.join(stats, keys)
    check = tagged.groupBy(*keys).agg(
        F.count_if(F.col("__lo").isNotNull() & (F.col("__v") < F.col("__lo"))).alias("__below"),
        F.count_if(in_bracket(F.col("__lo"), F.col("__hi"))).alias("__inside"),
    )
    stats = stats.join(check, keys)
    ok = (F.col("__below") <= F.col("__rl")) & (F.col("__below") + F.col("__inside") >= F.col("__rh") + 1)
    stats = stats.select(
        *keys, "n", "__r", "__rl", "__rh",
        F.when(ok, F.col("__lo")).alias("__lo"), F.when(ok, F.col("__hi")).alias("__hi"),
        F.when(ok, F.col("__below")).otherwise(F.lit(0)).alias("__below"),
    )
    tagged = vals.join(stats, keys)
    inside = tagged.where(in_bracket(F.col("__lo"), F.col("__hi")))
    # Equal values are counted first, so that many ties make one row.  It covers the ranks from __from to before __to.
    held = inside.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__copies"), *[
        F.first(c).alias(c) for c in ("n", "__r", "__rl", "__rh", "__below")])
    order = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = held.withColumn("__to", F.col("__below") + F.sum("__copies").over(order))
    ranked = ranked.withColumn("__from", F.col("__to") - F.col("__copies"))

    def holds(rank):
        return (F.col("__from") <= F.col(rank)) & (F.col(rank) < F.col("__to"))

    result = ranked.where(holds("__rl") | holds("__rh")).groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in ("n", "__r", "__rl")],
        F.max(F.when(holds("__rl"), F.col("__v"))).alias("__sl"), F.max(F.when(holds("__rh"), F.col("__v"))).alias("__sh"))
    return result.select(
        *keys, "n",
        (F.col("__sl") + (F.col("__r") - F.col("__rl")) * (F.col("__sh") - F.col("__sl"))).alias(out),
    )


def flag_above(df: DataFrame, keys: list[str], value: str, q: float = 0.99, flag: str = "is_anomaly",
               threshold_col: str | None = None) -> DataFrame:
    """Flag rows whose value is strictly above their group's q percentile."""
    if not keys:
        whole = flag_above(df.withColumn("__all", F.lit(0)), ["__all"], value, q, flag, threshold_col)
        return whole.drop("__all")
    thresholds = percentile_by_group(df, keys, value, q).drop("n")
    joined = df.join(thresholds, keys, "left")
    joined = joined.withColumn(flag, F.coalesce(F.col(value) > F.col("threshold"), F.lit(False)))
    if threshold_col:
        return joined.withColumnRenamed("threshold", threshold_col)
    return joined.drop("threshold")
