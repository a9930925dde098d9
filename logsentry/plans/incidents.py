"""Traversal incidents: each client's signature-matched requests, gathered while they go on.

A client may send a large share of all requests, so its requests are not put in order one by one.
Requests of one ten-minute block always belong together; blocks are summed up first, and only
their first and last times are compared, which are bounded by the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsentry.functions.timewin import floor_minutes
from logsentry.functions.urls import first_host, traversal_rule
from logsentry.session import use_utc
from logsentry.sources.waf import read_table

PAUSE_MINUTES = 10


def passed(log_type: str = "log_type", status: str = "status_code"):
    """Whether the firewall let a request through and the site answered it without an error."""
    return ~F.col(log_type).eqNullSafe("WF") & F.coalesce(F.col(status) < 400, F.lit(False))


def traversal_requests(events: DataFrame) -> DataFrame:
    """The requests whose path matches the signature, each document once, with all its host names."""
    path = F.col("url.path")
    return events.where(path.isNotNull() & (traversal_rule(path) == 1)).select(
        "doc_id", "ts", F.col("client.ip").alias("client_ip"), F.col("host.name").alias("host_names"), path.alias("url_path"),
        F.col("waf.log_type").alias("log_type"), F.col("http.response.status_code").alias("status_code")).distinct()


def incidents(requests: DataFrame, pause: int = PAUSE_MINUTES) -> DataFrame:
    """One row for each client and stretch of requests without a pause of more than ``pause`` minutes."""
    rows = requests.where("client_ip != ''").select(
        "*", first_host(F.col("host_names")).alias("host_name"), floor_minutes(F.col("ts"), pause).alias("block"), passed().alias("passed"))
    blocks = rows.groupBy("client_ip", "block").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    order = Window.partitionBy("client_ip").orderBy("block")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.when(gap.isNull() | (gap > pause * 60_000_000), F.col("first"))
    starts = blocks.select("client_ip", "block", begins.alias("begins")).select(
        "client_ip", "block", F.last("begins", ignorenulls=True).over(order).alias("start_ts"))
    return rows.join(starts, ["client_ip", "block"]).groupBy("client_ip", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("requests"), F.count_distinct("host_name").alias("hosts"),
        F.count_distinct("url_path").alias("paths"), F.count_if(F.col("log_type") == "WF").alias("blocked"),
        F.count_if("passed").alias("passed"), F.min(F.when(F.col("passed"), F.col("ts"))).alias("first_passed_ts"))


def traversal_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Every client's traversal incidents, and which of them got past the firewall."""
    use_utc(spark)
    return incidents(traversal_requests(read_table(spark, root, "waf_events")))
