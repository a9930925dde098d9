"""A learned detector for every kind of attack that the firewall confirms.

The model reads only a request's path and query.  Their character trigrams, with runs of digits as
one sign, are hashed and weighed by naive Bayes.  That needs one pass over the history and only adds
up whole numbers, so neither the layout of the rows nor a lost task changes the model.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.plans.traversal import ATTACK_LOG_TYPE, TRAFFIC_LOG_TYPE
from logsentry.session import dataset_dir, new_version, report_dir, use_utc
from logsentry.sources.sinks import write_csv
from logsentry.sources.waf import read_logs

BUCKETS = 1 << 16
TEST_FROM = datetime(2026, 3, 10, tzinfo=timezone.utc)
RUN_SCHEMA = "version string"


def request_trigrams(path: Column, query: Column) -> Column:
    """Distinct trigrams of the lower-cased request; every request has at least one."""
    text = F.concat(F.lit("^"), F.coalesce(path, F.lit("")), F.lit(" ?"), F.coalesce(query, F.lit("")), F.lit("$"))
    shape = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    # A look-ahead matches at every position, so trigrams overlap.
    return F.array_distinct(F.regexp_extract_all(shape, F.lit("(?s)(?=(...))"), 1))


def labelled_requests(logs: DataFrame) -> DataFrame:
    """Confirmed attacks (1) and ordinary traffic (0), each document once."""
    attack = (F.col("log_type") == ATTACK_LOG_TYPE) & F.col("attack_description").isNotNull()
    label = F.when(attack, 1).when(F.col("log_type") == TRAFFIC_LOG_TYPE, 0)
    rows = logs.select("doc_id", "ts", "url_path", "url_query", label.alias("label"),
                       F.when(attack, F.col("attack_description")).alias("attack_description"))
    return rows.where(F.col("label").isNotNull()).distinct()


def _with_trigrams(rows: DataFrame) -> DataFrame:
    return rows.withColumn("trigrams", request_trigrams(F.col("url_path"), F.col("url_query")))


def fit(rows: DataFrame) -> PipelineModel:
    """Fit on rows with ``url_path``, ``url_query`` and ``label``."""
    if rows.select("label").distinct().count() < 2:
        raise ValueError("training needs both attacks and ordinary traffic")
    hashed = HashingTF(inputCol="trigrams", outputCol="features", numFeatures=BUCKETS, binary=True)
    return Pipeline(stages=[hashed, NaiveBayes()]).fit(_with_trigrams(rows).select("trigrams", F.col("label").cast("double")))


def judge(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` of an attack and ``prediction`` (1 above 0.5) to rows with path and query."""
    scored = model.transform(_with_trigrams(rows).withColumnRenamed("label", "known")).drop("prediction")
    chance = vector_to_array("probability")[1]
    return (scored.withColumn("probability", chance).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
            .withColumnRenamed("known", "label").drop("trigrams", "features", "rawPrediction"))


def save(spark: SparkSession, model: PipelineModel, store: str) -> str:
    """Save a model under a new version, and list it once it is complete."""
    version = new_version(spark, store + "/{}")
    model.save(f"{store}/{version}")
    spark.createDataFrame([(version,)], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/runs")
    return version


def load_newest(spark: SparkSession, store: str) -> PipelineModel:
    version = spark.read.schema(RUN_SCHEMA).parquet(f"{store}/runs").agg(F.max("version")).first()[0]
    return PipelineModel.load(f"{store}/{version}")


def found_by_kind(judged: DataFrame) -> DataFrame:
    """For each kind of attack: how many requests there were, and the share that the model found."""
    attacks = judged.where("label = 1").groupBy("attack_description")
    return attacks.agg(F.count(F.lit(1)).alias("requests"), F.avg("prediction").alias("found_share"))


def train_attack_model(spark: SparkSession, root: str, test_from: datetime = TEST_FROM) -> DataFrame:
    """Train on the history before ``test_from``, save the model, and judge the later requests with it.

    The share found of each kind of attack is filed as a report.
    """
    use_utc(spark)
    store = dataset_dir(spark, root, "attack_models")
    rows = labelled_requests(read_logs(spark, root))
    save(spark, fit(rows.where(F.col("ts") < F.lit(test_from))), store)
    judged = judge(load_newest(spark, store), rows.where(F.col("ts") >= F.lit(test_from))).checkpoint()
    write_csv(found_by_kind(judged), f"{report_dir(spark, root, 'train_attack_model')}/found_by_kind")
    return judged.select("doc_id", "label", "attack_description", "probability", "prediction")
