"""Hourly and daily client profiles, kept after the raw logs have expired.

Five-minute profiles miss a scanner that sends a request every few minutes; its day shows it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logsentry.operators.rollups import roll_up, summaries
from logsentry.session import dataset_dir, use_utc
from logsentry.sources.waf import read_logs


def store_summaries(logs: DataFrame, folder: str) -> None:
    """Add the summaries of newly arrived documents to the table in ``folder``."""
    summaries(logs).write.mode("append").parquet(folder)


def client_profile_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the logs into a new table, and build every hour and day from that table alone."""
    use_utc(spark)
    folder = dataset_dir(spark, root, f"profile-summaries/{uuid.uuid4().hex}")
    store_summaries(read_logs(spark, root), folder)
    return roll_up(spark.read.parquet(folder))
