"""Mergeable summaries of client traffic, from which profiles of any longer period are built.

A summary holds, for one client, host and five-minute bucket, everything that the nine profile
metrics need and that adds up: a HyperLogLog sketch for each distinct count, sums with their
numbers of values, and row counts.  Sketches of several buckets merge into the sketch of their
union, so a path seen in every bucket of a day still counts once.  A summary takes a few
kilobytes at most, however many requests a scanner sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.operators.profiles import FEATURES, KEY, bucket_rows

_DISTINCT = dict(zip(["url_path", "method", "user_agent"], FEATURES[:3]))
_MEANS = dict(zip(["request_bytes", "response_bytes", "response_time", "server_time"], FEATURES[3:7]))
# 2^12 registers: a standard error of 1.6 %.
SKETCH_BITS = 12
PERIODS = ("hour", "day")


def summaries(logs: DataFrame) -> DataFrame:
    """One summary per client, host and five-minute bucket of flat log rows, copies counted once."""
    # Sketches leave out empty texts, so they are given hashes instead.
    hashes = [F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias(text) for text in _DISTINCT]
    rows = bucket_rows(logs).select("doc_id", *KEY, *hashes, *_MEANS, "status_code").distinct()
    return rows.groupBy(*KEY).agg(
        *[F.hll_sketch_agg(text, SKETCH_BITS).alias(f"{text}_sketch") for text in _DISTINCT],
        *[F.coalesce(F.sum(number), F.lit(0)).cast("double").alias(f"{number}_sum") for number in _MEANS],
        *[F.count(number).alias(f"{number}_values") for number in _MEANS],
        F.count_if(F.col("status_code") >= 400).alias("errors"), F.count(F.lit(1)).alias("requests"))


def roll_up(stored: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Profiles of whole hours and days (UTC) from stored summaries.

    The summaries may come from several loads, also of the same bucket, as long as no document is
    in two loads.  Distinct counts are estimates; the other metrics are exact.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "window_start").alias("period_start")) for p in periods])
    spread = stored.select("*", F.inline(starts))
    merged = spread.groupBy("client_ip", "host_name", "period", "period_start").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(f"{text}_sketch")).alias(name) for text, name in _DISTINCT.items()],
        *[F.coalesce(F.try_divide(F.sum(f"{number}_sum"), F.sum(f"{number}_values")), F.lit(0.0)).alias(name)
          for number, name in _MEANS.items()],
        (F.sum("errors") / F.sum("requests")).alias("error_ratio"), F.sum("requests").alias("total_requests"))
    return merged.select("client_ip", "host_name", "period", "period_start", *FEATURES)
