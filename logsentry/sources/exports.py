"""Daily JSON exports of the log: one folder for each UTC date, one document to a line.

A folder is named ``date=yyyy-MM-dd``.  Documents have the log table's fields under their names,
but the event time as ``@timestamp``.  The schema is given, so nothing is read to infer it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.session import path_exists

EXPORT_SCHEMA = (
    "doc_id string, `@timestamp` timestamp, client struct<ip string, geo struct<country_iso_code string>>, "
    "host struct<name array<string>>, url struct<path string, query string>, user_agent struct<original string>, "
    "http struct<request struct<method string, referrer string, bytes bigint>, response struct<status_code int, bytes bigint>>, "
    "waf struct<log_type string, attack_description string, response_timetaken double, server_time double>, broken string")


def read_exports(spark: SparkSession, folder: str, start: datetime, end: datetime) -> tuple[DataFrame, DataFrame]:
    """The log rows with times from ``start`` up to ``end``, and the lines of those dates that are no whole document.

    Only the folders of dates in the range are opened; dates without one have no rows.
    """
    days = range((end - timedelta(microseconds=1)).date().toordinal() - start.date().toordinal() + 1)
    dated = [f"{folder}/date={(start + timedelta(days=i)).date()}" for i in days]
    present = [path for path in dated if path_exists(spark, path)]
    text = (spark.read.option("basePath", folder).text(present) if present
            else spark.createDataFrame([], "value string, date date"))
    document = F.from_json("value", EXPORT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})
    lines = text.select("date", document.alias("document")).select("date", "document.*")
    whole = lines.where(F.col("broken").isNull()).withColumnRenamed("@timestamp", "ts").drop("broken", "date")
    rows = whole.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    return rows, lines.where(F.col("broken").isNotNull()).select("date", F.col("broken").alias("line"))
