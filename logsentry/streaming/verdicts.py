"""Traversal verdicts of the signature and of the newest forest on arriving requests.

Before each micro-batch the stream looks up which forests the model store holds, so a newly trained
one is taken over without a restart.  A request is judged by the newest forest that existed when it
was ingested.  Its verdict therefore does not depend on how the stream is cut into batches, and a
batch that is repeated after a failure gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logsentry.functions.urls import FEATURES, report_path, traversal_rule
from logsentry.operators import forest as rf
from logsentry.plans.forest import listed_versions, load_model
from logsentry.plans.traversal import labelled_features
from logsentry.streaming.jobs import adaptive, read_landing, start, write_epoch

STAMP = "yyyyMMdd_HHmmss"
COLUMNS = ["doc_id", "rule_flag", "model_version", "model_flag", "either_flag"]


def with_version(rows: DataFrame, versions: list[str]) -> DataFrame:
    """Add the newest of ``versions`` (``yyyyMMdd_HHmmss``, UTC) that is not later than ``ingest_ts``."""
    # Times are compared, since writing each row's time as text takes longer than all the rest.
    known = F.array(*[F.to_timestamp(F.lit(v), STAMP) for v in versions]).cast("array<timestamp>")
    newest = F.array_max(F.filter(known, lambda at: at <= F.col("ingest_ts")))
    return rows.withColumn("model_version", F.date_format(newest, STAMP))


def requests_of(events: DataFrame, versions: list[str]) -> DataFrame:
    """One row per document of nested log rows: the signature's verdict, the forest to ask, and its features."""
    rows = events.select("doc_id", "ingest_ts", report_path(F.col("url")).alias("url_path")).distinct()
    return labelled_features(with_version(rows.withColumn("rule_flag", traversal_rule(F.col("url_path"))), versions))


def judge(requests: DataFrame, models: dict) -> DataFrame:
    """The verdicts on ``requests_of`` some events, given the forests that they name.

    Requests share few feature vectors, so each forest judges its distinct vectors only.
    """
    key = ["model_version", *FEATURES]
    vectors = requests.select(*key).distinct()
    parts = [vectors.where("model_version is null").withColumn("model_flag", F.lit(None).cast("int"))]
    for version, model in sorted(models.items()):
        judged = rf.predict(model, vectors.where(F.col("model_version") == version))
        parts.append(judged.select(*key, F.col("prediction").alias("model_flag")))
    verdicts = requests.join(reduce(DataFrame.unionByName, parts), key, "left")
    return verdicts.withColumn("either_flag", F.greatest("rule_flag", "model_flag")).select(*COLUMNS)


def verdict_stream(spark: SparkSession, landing: str, schema: StructType, store: str, sink: str, checkpoint: str,
                   available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append the verdicts on arriving documents to ``sink``; ``store`` holds the forests.

    A document that is delivered again, in a later batch, gets an equal row again.
    """
    models: dict = {}

    def write(batch: DataFrame, epoch: int) -> None:
        with adaptive(batch):
            requests = requests_of(batch, listed_versions(batch.sparkSession, store)).persist()
            used = {r.model_version for r in requests.select("model_version").distinct().collect()} - {None}
            for version in set(models) - used:
                del models[version]
            models.update({version: load_model(f"{store}/{version}") for version in used - set(models)})
            write_epoch(judge(requests, models), sink, epoch)
            requests.unpersist()

    writer = read_landing(spark, landing, schema, files_per_batch).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, available_now)


def read_verdicts(spark: SparkSession, sink: str) -> DataFrame:
    """One row for each document that the stream has judged."""
    return spark.read.parquet(sink).select(*COLUMNS).distinct()
