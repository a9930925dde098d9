"""How late logs change reconnaissance alerts, to choose how long a window waits for its judgement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.functions.timewin import floor_minutes
from logsentry.operators.profiles import KEY, PROFILE_COLUMNS, WINDOW_MINUTES, bucket_rows, client_profiles, fill_missing_metrics
from logsentry.operators.quantiles import flag_above
from logsentry.plans.recon import QUANTILE, score_profiles
from logsentry.session import use_utc, work_dir
from logsentry.sources.models import Autoencoder, load_latest, read_store
from logsentry.sources.sites import active_domains
from logsentry.sources.waf import read_logs, read_table

WAIT_MINUTES = 10


def alert_revisions(logs: DataFrame, domains: DataFrame, model: Autoencoder, wait_minutes: int = WAIT_MINUTES) -> DataFrame:
    """Alerts that differ between a judgement ``wait_minutes`` after each window's end and the final one.

    Only windows with late documents can differ, so the others' rows are dropped before profiling.
    """
    work_dir(logs.sparkSession)
    window = floor_minutes(F.col("ts"), WINDOW_MINUTES)
    judged_at = window + F.make_dt_interval(mins=F.lit(WINDOW_MINUTES + wait_minutes))
    late = (bucket_rows(logs.where(F.col("ingest_ts") > judged_at), domains=domains)
            .groupBy(*KEY).agg(F.count_distinct("doc_id").alias("late_requests")).checkpoint())
    touched = late.select(F.col("window_start").alias("__window")).distinct()
    logs = logs.withColumn("__window", window).join(touched, "__window", "left_semi")

    def scores(known: DataFrame) -> DataFrame:
        profiles = fill_missing_metrics(client_profiles(known, domains=domains)).select(*PROFILE_COLUMNS)
        return score_profiles(profiles, model).select(*KEY, "anomaly_score")

    def judge(scored: DataFrame, name: str) -> DataFrame:
        flagged = flag_above(scored, ["window_start"], "anomaly_score", QUANTILE)
        return flagged.select(*KEY, F.col("anomaly_score").alias(f"{name}_score"), F.col("is_anomaly").alias(name))

    final = scores(logs)
    # A bucket without late documents has the same score in both judgements, so only the others are profiled again.
    clients = late.select("client_ip", F.col("window_start").alias("__window")).distinct()
    known = logs.where(F.col("ingest_ts") <= judged_at).join(clients, ["client_ip", "__window"], "left_semi")
    again = scores(known).join(late, KEY, "left_semi")
    both = judge(final, "final").join(judge(final.join(late, KEY, "left_anti").unionByName(again), "early"), KEY, "left")
    early = F.coalesce("early", F.lit(False))
    changed = both.where(F.col("final") != early).join(late, KEY, "left")
    return changed.select(*KEY, F.when(F.col("final"), "added").otherwise("withdrawn").alias("change"), "early_score",
                          "final_score", F.coalesce("late_requests", F.lit(0)).alias("late_requests"))


def recon_alert_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The revised alerts of the whole history, judged by the latest stored model."""
    use_utc(spark)
    domains = active_domains(read_table(spark, root, "site_pages"))
    return alert_revisions(read_logs(spark, root), domains, load_latest(*read_store(spark, root)))
