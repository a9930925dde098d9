"""Five-minute behaviour profiles per client address and host.

A log row joins one bucket per distinct host name it was addressed to, keyed by
``(client_ip, host_name, window_start)``.  The nine metrics come from two
aggregations over the same key, joined where they lie:

* exact distinct counts of paths, methods and user agents.  Spark rewrites
  several distinct aggregates into an ``Expand`` whose first aggregation is
  keyed by (bucket, value): a hot bucket is spread over tasks by its values,
  and duplicates collapse map-side before the shuffle;
* means of sizes and times, 0.0 when no value is present;
* the share of rows with status >= 400, null statuses counted in the divisor;
* the row count.

The approximate variant swaps the distinct counts for HyperLogLog sketches: no path
or user agent is shuffled at all, and a bucket has at most 8,192 short rows for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.functions.timewin import floor_minutes

KEY = ["client_ip", "host_name", "window_start"]
FEATURES = [
    "distinct_urls", "methods_variety", "unique_user_agents", "bytes_avg_request", "bytes_avg_response",
    "avg_response_time", "avg_server_time", "error_ratio", "total_requests",
]
PROFILE_COLUMNS = KEY + FEATURES
WINDOW_MINUTES = 5
# The sketches of the approximate profile have 2^13 registers, for a standard error of 1.15 %.
REGISTER_BITS = 13


NUMBERS = ["request_bytes", "response_bytes", "response_time", "server_time", "status_code"]
TEXTS = ["url_path", "method", "user_agent"]


def bucket_rows(logs: DataFrame, minutes: int = WINDOW_MINUTES, domains: DataFrame | None = None) -> DataFrame:
    """Rows with a client address, one per delivery and distinct host, keyed by their bucket.

    With ``domains``, only hosts that equal one of them (case-sensitively) are kept: a
    semi-join before any aggregation, so other sites' rows are never shuffled.
    """
    hosts = F.array_distinct(F.filter("host_names", lambda h: h.isNotNull()))
    rows = (logs.where(F.col("client_ip").isNotNull() & (F.col("client_ip") != ""))
            .select("doc_id", "client_ip", F.explode(hosts).alias("host_name"),
                    floor_minutes(F.col("ts"), minutes).alias("window_start"), *TEXTS, *NUMBERS))
    return rows if domains is None else on_active_sites(rows, domains)


def on_active_sites(rows: DataFrame, domains: DataFrame) -> DataFrame:
    """The rows whose ``host_name`` equals an active site's domain, each once however many links share it."""
    return rows.join(domains.select(F.col("domain").alias("host_name")), "host_name", "left_semi").select(*rows.columns)


def _mean_or_zero(col: str):
    return F.coalesce(F.avg(col), F.lit(0.0)).cast("double")


def _distinct_counts() -> list[Column]:
    return [F.count_distinct(text).cast("bigint").alias(name) for text, name in zip(TEXTS, FEATURES)]


def _number_metrics() -> list[Column]:
    return [
        _mean_or_zero("request_bytes").alias("bytes_avg_request"),
        _mean_or_zero("response_bytes").alias("bytes_avg_response"),
        _mean_or_zero("response_time").alias("avg_response_time"),
        _mean_or_zero("server_time").alias("avg_server_time"),
        (F.count_if(F.col("status_code") >= 400) / F.count(F.lit(1))).cast("double").alias("error_ratio"),
        F.count(F.lit(1)).cast("bigint").alias("total_requests")]


def _sketched_counts(rows: DataFrame) -> DataFrame:
    """Distinct counts of each bucket's texts, estimated from HyperLogLog sketches with one row for each register in use.

    Most buckets have a few requests, and a whole sketch for each would take far more memory than its values.
    """
    registers = F.lit(1 << REGISTER_BITS)
    seen = F.array(*[F.struct(F.lit(i).alias("what"), F.xxhash64(text).alias("hash"), F.col(text).isNotNull().alias("present"))
                     for i, text in enumerate(TEXTS)])
    rest = F.shiftrightunsigned("hash", REGISTER_BITS)
    # The rank of the first set bit of a hash's other bits.
    rank = F.when(F.col("present"), 65 - REGISTER_BITS - F.length(F.bin(rest)) + F.when(rest == 0, 1).otherwise(0))
    used = (rows.select(*KEY, F.inline(seen))
            .select(*KEY, "what", F.when(F.col("present"), F.pmod("hash", registers)).cast("int").alias("register"), rank.cast("int").alias("rank"))
            .groupBy(*KEY, "what", "register").agg(F.max("rank").alias("rank")))

    def estimate(i: int) -> Column:
        own = F.col("what") == i
        filled = F.count(F.when(own, F.col("register")))
        empty = registers - filled
        harmonic = empty + F.coalesce(F.sum(F.when(own, F.pow(F.lit(2.0), -F.col("rank")))), F.lit(0.0))
        raw = 0.7213 / (1 + 1.079 / registers) * registers * registers / harmonic
        few = (raw <= 2.5 * registers) & (empty > 0)
        return F.round(F.when(few, registers * F.log(registers / empty)).otherwise(raw)).cast("bigint")

    return used.groupBy(*KEY).agg(*[estimate(i).alias(name) for i, name in enumerate(FEATURES[:3])])


def client_profiles(logs: DataFrame, approx: bool = False, minutes: int = WINDOW_MINUTES,
                    domains: DataFrame | None = None) -> DataFrame:
    """Profiles of flat log rows; repeated deliveries of a document count once.

    Copies of a document cannot change a distinct count, so only the numbers are
    de-duplicated, and paths and user agents stay out of that shuffle.
    """
    rows = bucket_rows(logs, minutes, domains)
    variety = _sketched_counts(rows) if approx else rows.groupBy(*KEY).agg(*_distinct_counts())
    numbers = rows.select("doc_id", *KEY, *NUMBERS).distinct().groupBy(*KEY).agg(*_number_metrics())
    return variety.join(numbers, KEY).select(*PROFILE_COLUMNS)


def document_profiles(documents: DataFrame) -> DataFrame:
    """Profiles of bucket rows that hold each document once, in one aggregation."""
    return documents.groupBy(*KEY).agg(*_distinct_counts(), *_number_metrics()).select(*PROFILE_COLUMNS)


def url_fanout(logs: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Only the distinct-path count of each profile bucket."""
    return (bucket_rows(logs, minutes).groupBy(*KEY)
            .agg(F.count_distinct("url_path").cast("bigint").alias("distinct_urls")))


def fill_missing_metrics(profiles: DataFrame) -> DataFrame:
    return profiles.fillna(0, subset=FEATURES[:3] + FEATURES[8:]).fillna(0.0, subset=FEATURES[3:8])
