"""Client behaviour profile jobs over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsentry.operators.profiles import client_profiles as build_profiles
from logsentry.operators.profiles import url_fanout
from logsentry.session import use_utc
from logsentry.sources.waf import read_logs


def _logs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_logs(spark, root)


def client_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Nine behaviour metrics per client address, host and five-minute window."""
    return build_profiles(_logs(spark, root))


def client_profiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same profiles with sketched distinct counts."""
    return build_profiles(_logs(spark, root), approx=True)


def client_url_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Distinct paths per client address, host and five-minute window."""
    return url_fanout(_logs(spark, root))
