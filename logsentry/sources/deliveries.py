"""Reading log deliveries whose columns differ into one table with fixed columns.

Exporters leave out columns they have no values for, and some send ``url`` as plain text.
Deliveries of one layout are read in one scan, so the plan grows with the number of
layouts, not of deliveries.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from logsentry.functions.urls import first_host, report_path

DELIVERY_COLUMNS = ["doc_id", "ts", "url_path", "country", "host_name", "client_ip"]


def _has(schema: StructType, path: str) -> bool:
    at = schema
    for name in path.split("."):
        if not isinstance(at, StructType) or name not in at.names:
            return False
        at = at[name].dataType
    return True


def _url_path(schema: StructType) -> Column:
    if not _has(schema, "url"):
        return F.lit(None).cast("string")
    if isinstance(schema["url"].dataType, StringType):
        return F.col("url")
    return report_path(F.col("url")) if _has(schema, "url.path") else F.when(F.col("url").isNotNull(), F.lit(""))


def fixed_columns(delivery: DataFrame) -> DataFrame:
    """The report's columns; those that the delivery lacks are null."""
    schema = delivery.schema

    def known(path: str, kind: str = "string") -> Column:
        return F.col(path) if _has(schema, path) else F.lit(None).cast(kind)

    host = first_host(F.col("host.name")) if _has(schema, "host.name") else F.lit(None).cast("string")
    return delivery.select(
        "doc_id", known("ts", "timestamp").alias("ts"), _url_path(schema).alias("url_path"),
        known("client.geo.country_iso_code").alias("country"), host.alias("host_name"),
        known("client.ip").alias("client_ip"))


def read_deliveries(spark: SparkSession, folders: list[str]) -> DataFrame:
    """All deliveries as one table, one row per document.

    A document that came in several deliveries takes each value from one that has it.
    """
    layouts = defaultdict(list)
    for folder in folders:
        layouts[spark.read.parquet(folder).schema.json()].append(folder)
    parts = [fixed_columns(spark.read.parquet(*same)) for same in layouts.values()]
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in DELIVERY_COLUMNS[1:]])
