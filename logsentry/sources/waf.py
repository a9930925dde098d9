"""Reading the log tables.

``waf_events`` holds one nested document per row as exported from the log
index.  :func:`flat_logs` lifts the fields the jobs use into top-level columns;
because it is a plain projection, Catalyst prunes the nested columns that a job
does not touch and pushes time filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.functions.urls import first_host

# Output columns of the flat log table, in order.
FLAT_COLUMNS = [
    "doc_id", "ts", "ingest_ts", "client_ip", "country", "host_names", "host_name", "url_path",
    "url_query", "method", "referrer", "request_bytes", "status_code", "response_bytes", "user_agent",
    "log_type", "attack_description", "response_time", "server_time",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def flat_columns() -> dict[str, Column]:
    """Nested document fields as flat columns; a field is null when any enclosing struct is."""
    return {
        "doc_id": F.col("doc_id"),
        "ts": F.col("ts"),
        "ingest_ts": F.col("ingest_ts"),
        "client_ip": F.col("client.ip"),
        "country": F.col("client.geo.country_iso_code"),
        "host_names": F.col("host.name"),
        "host_name": first_host(F.col("host.name")),
        "url_path": F.col("url.path"),
        "url_query": F.col("url.query"),
        "method": F.col("http.request.method"),
        "referrer": F.col("http.request.referrer"),
        "request_bytes": F.col("http.request.bytes"),
        "status_code": F.col("http.response.status_code"),
        "response_bytes": F.col("http.response.bytes"),
        "user_agent": F.col("user_agent.original"),
        "log_type": F.col("waf.log_type"),
        "attack_description": F.col("waf.attack_description"),
        "response_time": F.col("waf.response_timetaken"),
        "server_time": F.col("waf.server_time"),
    }


def flat_logs(events: DataFrame) -> DataFrame:
    return events.select([c.alias(name) for name, c in flat_columns().items()])


def read_logs(spark: SparkSession, root: str) -> DataFrame:
    """The ``waf_events`` table of ``root`` as flat rows (copies not yet removed)."""
    return flat_logs(read_table(spark, root, "waf_events"))
