"""Directory-traversal jobs: detection, history scans and the labelled training set.

Detection is a time filter pushed into the Parquet scan, native expressions
for the signature and the window, and one de-duplication: copies of a document
are identical rows, so ``distinct()`` over the projected columns removes them
with a hash aggregation that shuffles only those columns.  The training set
unions five days of firewall-confirmed attacks with the last hour of traffic,
keeping one benign row per path.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.clock import day_range, last_complete_window, resolve_now, trailing_range
from logsentry.functions.timewin import between_closed, between_half_open, floor_minutes
from logsentry.functions.urls import FEATURES, report_path, traversal_rule, url_features
from logsentry.operators.metrics import classification_report, confusion_cells
from logsentry.operators.ranking import first_per_key
from logsentry.operators.sampling import stratified_split, with_folds
from logsentry.session import use_utc
from logsentry.sources.exports import read_exports
from logsentry.sources.waf import read_table

ATTACK_LOG_TYPE = "WF"
TRAFFIC_LOG_TYPE = "TR"
ATTACK_DESCRIPTION = "DIRECTORY_TRAVERSAL_BEYOND_ROOT"
SEED = 42
TEST_SHARE = 0.2
FOLDS = 3
DETECTION_HOURS = 10  # the detector reads 00:00 up to 10:00 of the previous day
ATTACK_DAYS = 5
BENIGN_MINUTES = 60
REPORT_COLUMNS = ["doc_id", "ts", "window_start", "url_path", "country", "host_name", "client_ip", "rule_flag"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "waf_events")


def traversal_report(events: DataFrame) -> DataFrame:
    """Report columns and the signature verdict of nested log rows (one per document)."""
    rows = events.select(
        "doc_id", "ts",
        floor_minutes(F.col("ts"), 5).alias("window_start"),
        report_path(F.col("url")).alias("url_path"),
        F.col("client.geo.country_iso_code").alias("country"),
        F.get(F.col("host.name"), 0).alias("host_name"),
        F.col("client.ip").alias("client_ip"),
    ).distinct()
    return rows.withColumn("rule_flag", traversal_rule(F.col("url_path")))


def detection_range(now):
    start, _ = day_range(now, 1)
    return start, start + timedelta(hours=DETECTION_HOURS)


def detect_traversal(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The previous morning's requests (00:00 to 10:00 UTC) with the signature verdict."""
    start, end = detection_range(resolve_now(spark, now))
    events = _events(spark, root).where(between_half_open(F.col("ts"), start, end))
    return traversal_report(events).select(*REPORT_COLUMNS)


def detect_traversal_exports(spark: SparkSession, folder: str, quarantine: str, now=None) -> DataFrame:
    """The same report from daily JSON exports; broken lines are written to the new folder ``quarantine``."""
    use_utc(spark)
    rows, broken = read_exports(spark, folder, *detection_range(resolve_now(spark, now)))
    broken.write.parquet(quarantine)
    return traversal_report(rows).select(*REPORT_COLUMNS)


def signature_matches(events: DataFrame) -> DataFrame:
    """Documents whose path contains a signature match, anywhere in the history."""
    path = F.col("url.path")
    hits = events.where(path.isNotNull() & (traversal_rule(path) == 1))
    return hits.select(
        "doc_id", "ts", floor_minutes(F.col("ts"), 5).alias("window_start"),
        F.col("client.ip").alias("client_ip"), F.get(F.col("host.name"), 0).alias("host_name"),
        path.alias("url_path"), F.col("waf.log_type").alias("log_type"),
    ).distinct()


def traversal_signature_scan(spark: SparkSession, root: str) -> DataFrame:
    return signature_matches(_events(spark, root))


def url_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The five model features of every logged request, one row per document."""
    events = _events(spark, root).select("doc_id", F.col("url.path").alias("path")).distinct()
    return events.select("doc_id", *[c.alias(n) for n, c in url_features(F.col("path")).items()])


def last_complete_window_events(spark: SparkSession, root: str, now=None, minutes: int = 15) -> DataFrame:
    """Rows of the aligned window that most recently ended, with its yyyyMMdd_HHmm label."""
    start, end = last_complete_window(resolve_now(spark, now), minutes)
    rows = _events(spark, root).where(between_half_open(F.col("ts"), start, end)).select("doc_id", "ts")
    return rows.distinct().withColumn("window_label", F.lit(start.strftime("%Y%m%d_%H%M")))


def _attack_rows(events: DataFrame, now) -> DataFrame:
    start, end = day_range(now, ATTACK_DAYS, ATTACK_DAYS)
    return events.where(
        (F.col("waf.log_type") == ATTACK_LOG_TYPE) & (F.col("waf.attack_description") == ATTACK_DESCRIPTION)
        & between_half_open(F.col("ts"), start, end))


def attack_path_list(events: DataFrame, now) -> DataFrame:
    """Distinct non-null paths of confirmed traversal attacks in the five days before today."""
    rows = _attack_rows(events, now).select(F.col("url.path").alias("url_path"))
    return rows.where(F.col("url_path").isNotNull()).distinct()


def attack_paths(spark: SparkSession, root: str, now=None) -> DataFrame:
    return attack_path_list(_events(spark, root), resolve_now(spark, now))


def labelled_parts(events: DataFrame, now) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(attack rows, benign candidates, kept benign rows) of the training set, one row per document."""
    attacks = (_attack_rows(events, now)
               .select("doc_id", "ts", report_path(F.col("url")).alias("url_path"))
               .distinct().withColumn("label", F.lit(1)))
    start, end = trailing_range(now, BENIGN_MINUTES)
    candidates = (events.where((F.col("waf.log_type") == TRAFFIC_LOG_TYPE) & between_closed(F.col("ts"), start, end))
                  .select("doc_id", "ts", report_path(F.col("url")).alias("url_path"))
                  .distinct())
    # Earliest document per exact path; null paths form one group.
    benign = first_per_key(candidates, ["url_path"], ["ts", "doc_id"], []).withColumn("label", F.lit(0))
    return attacks, candidates, benign.select("doc_id", "ts", "url_path", "label")


def labelled_set(events: DataFrame, now) -> DataFrame:
    attacks, _, benign = labelled_parts(events, now)
    return attacks.unionByName(benign)


def traversal_labelled_set(spark: SparkSession, root: str, now=None) -> DataFrame:
    return labelled_set(_events(spark, root), resolve_now(spark, now))


def split_labelled(labelled: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    return stratified_split(labelled, F.col("doc_id"), "label", test_share, seed)


def traversal_split(spark: SparkSession, root: str, now=None, seed: int = SEED) -> DataFrame:
    return split_labelled(traversal_labelled_set(spark, root, now), seed).select("doc_id", "label", "split")


def fold_training_rows(split: DataFrame, seed: int = SEED, k: int = FOLDS) -> DataFrame:
    train = split.where(F.col("split") == "train")
    return with_folds(train, F.col("doc_id"), k, seed, ["label"])


def traversal_folds(spark: SparkSession, root: str, now=None, seed: int = SEED) -> DataFrame:
    return fold_training_rows(traversal_split(spark, root, now, seed), seed).select("doc_id", "label", "fold")


def traversal_run_counts(spark: SparkSession, root: str, now=None, seed: int = SEED) -> DataFrame:
    """Row counts of a training run, in one row."""
    now = resolve_now(spark, now)
    attacks, candidates, benign = labelled_parts(_events(spark, root), now)
    split = split_labelled(attacks.unionByName(benign), seed)
    tagged = (attacks.select(F.lit("attack").alias("part"), "url_path")
              .unionByName(candidates.select(F.lit("candidate").alias("part"), "url_path"))
              .unionByName(benign.select(F.lit("benign").alias("part"), "url_path"))
              .unionByName(split.select(F.col("split").alias("part"), F.lit(None).cast("string").alias("url_path"))))

    def rows(part):
        return F.count_if(F.col("part") == part).cast("bigint")

    def paths(part):
        return F.count_distinct(F.when(F.col("part") == part, F.col("url_path"))).cast("bigint")

    return tagged.agg(
        rows("attack").alias("attack_rows"), paths("attack").alias("attack_paths"),
        rows("candidate").alias("benign_candidates"), rows("benign").alias("benign_rows"),
        paths("benign").alias("benign_paths"), rows("test").alias("test_rows"), rows("train").alias("train_rows"))


def rule_confusion_matrix(spark: SparkSession, root: str, now=None) -> DataFrame:
    """How the signature's verdicts agree with the training labels, all four cells."""
    labelled = traversal_labelled_set(spark, root, now)
    return confusion_cells(labelled.withColumn("prediction", traversal_rule(F.col("url_path"))))


def rule_classification_report(spark: SparkSession, root: str, now=None) -> DataFrame:
    return classification_report(rule_confusion_matrix(spark, root, now))


def labelled_features(labelled: DataFrame) -> DataFrame:
    """The labelled rows with the five model features of their path."""
    return labelled.select("*", *[c.alias(n) for n, c in url_features(F.col("url_path")).items()])


__all__ = [
    "FEATURES", "attack_paths", "detect_traversal", "labelled_features", "last_complete_window_events",
    "rule_classification_report", "rule_confusion_matrix", "traversal_folds", "traversal_labelled_set",
    "traversal_run_counts", "traversal_signature_scan", "traversal_split", "url_feature_table",
]
