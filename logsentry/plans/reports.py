"""Scheduled runs: detections and extracts that leave their reports as CSV files.

Each run writes to a new folder below the work folder and returns the rows that it filed.
Rows are checkpointed first, so the files and the result come from one computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.clock import resolve_now
from logsentry.plans import recon, traversal, vps
from logsentry.session import report_dir, work_dir
from logsentry.sources.sinks import write_csv
from logsentry.sources.waf import read_table


def _kept(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint()


def _client_count(df: DataFrame):
    return F.count_distinct(F.when(F.col("client_ip") != "", F.col("client_ip"))).alias("clients")


def attack_paths(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The distinct paths of confirmed traversal attacks, in ascending order across the report's files."""
    paths = _kept(traversal.attack_paths(spark, root, now).orderBy("url_path"))
    write_csv(paths, f"{report_dir(spark, root, 'attack_paths')}/attack_paths")
    return paths


def labelled_set(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The traversal training set; attack rows and benign rows have a file each."""
    rows = _kept(traversal.traversal_labelled_set(spark, root, now))
    folder = report_dir(spark, root, "traversal_labelled_set")
    write_csv(rows.where("label = 1"), f"{folder}/attack_rows")
    write_csv(rows.where("label = 0"), f"{folder}/benign_rows")
    return rows


def detect_recon(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Reconnaissance detection, with all scored profiles, the threshold and the ten highest scores on file."""
    scored = _kept(recon.detect_recon(spark, root, now))
    recon.file_scores(scored, report_dir(spark, root, "detect_recon"))
    return scored


def detect_vps_clients(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The VPS client report, with the listed clients and their number on file."""
    clients = _kept(vps.detect_vps_clients(spark, root, now))
    folder = report_dir(spark, root, "detect_vps_clients")
    write_csv(clients, f"{folder}/clients")
    write_csv(clients.agg(_client_count(clients)), f"{folder}/client_count")
    return clients


def detection_run(spark: SparkSession, root: str, now=None, folder: str | None = None) -> DataFrame:
    """All three detections for one clock: what each found, one row per report.

    ``folder`` must be new; by default the run makes one below the work folder.
    """
    now = resolve_now(spark, now)
    folder = folder or report_dir(spark, root, "detection_run")
    found = [
        ("directory_traversal", traversal.detect_traversal(spark, root, now), F.col("rule_flag") == 1),
        ("reconnaissance", recon.detect_recon(spark, root, now), F.col("is_anomaly")),
        ("vps", vps.detect_vps_clients(spark, root, now), F.col("is_vps")),
    ]
    summary = None
    for name, rows, flag in found:
        rows = _kept(rows)
        write_csv(rows, f"{folder}/{name}")
        threshold = F.lit(None).cast("double")
        if name == "reconnaissance":
            write_csv(recon.top_anomalies(rows), f"{folder}/top_anomalies")
            threshold = F.lit(recon.batch_threshold(rows).first()["threshold"]).cast("double")
        line = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(flag).alias("flagged"), _client_count(rows)).select(
            F.lit(name).alias("report"), "rows", "flagged", "clients", threshold.alias("threshold"))
        summary = line if summary is None else summary.unionByName(line)
    return summary


def client_threats(spark: SparkSession, root: str) -> DataFrame:
    """Every client with traversal requests or reconnaissance alerts, with its activity and network owner."""
    hits = traversal.traversal_signature_scan(spark, root).where("client_ip != ''")
    alerts = recon.recon_detect_backfill(spark, root).where("is_anomaly")
    suspects = (hits.select("client_ip", F.lit(1).alias("hit"), F.lit(0).alias("alert"))
                .unionByName(alerts.select("client_ip", F.lit(0).alias("hit"), F.lit(1).alias("alert")))
                .groupBy("client_ip").agg(F.sum("hit").alias("traversal_requests"), F.sum("alert").alias("recon_alerts")))
    suspects = _kept(suspects)
    events = read_table(spark, root, "waf_events").select("doc_id", "ts", F.col("client.ip").alias("client_ip"))
    # Narrow rows of the suspects only; a distinct removes repeated deliveries.
    activity = (events.join(suspects.select("client_ip"), "client_ip", "left_semi").distinct()
                .groupBy("client_ip").agg(F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"),
                                          F.max("ts").alias("last_ts")))
    owners = vps.vps_status(suspects.select("client_ip"), read_table(spark, root, "asn_networks"))
    return (suspects.join(activity, "client_ip").join(owners, "client_ip")
            .select("client_ip", "requests", "first_ts", "last_ts", "traversal_requests", "recon_alerts", "org", "is_vps",
                    "vps_provider"))
