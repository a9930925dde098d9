"""Alert payload jobs for the three detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.functions.timewin import iso_millis
from logsentry.operators.alerts import alert_payloads, deliver
from logsentry.plans import recon, traversal, vps
from logsentry.session import report_dir, ship_package


def traversal_alert_payloads(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Yesterday morning's signature-flagged requests, ordered by (ts, doc_id), in chunks."""
    flagged = traversal.detect_traversal(spark, root, now).where(F.col("rule_flag") == 1)
    records = flagged.select("doc_id", iso_millis(F.col("ts")).alias("timestamp"),
                             iso_millis(F.col("window_start")).alias("window_start"), "url_path", "country",
                             "host_name", "client_ip", F.col("ts").alias("at"))
    # The text is cut to milliseconds, so the time itself gives the order.
    return alert_payloads(records, "directory_traversal", [F.col("at"), F.col("doc_id")], hidden=["at"])


def vps_alert_payloads(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The VPS client report in ascending client_ip order, in chunks."""
    report = vps.detect_vps_clients(spark, root, now)
    records = report.select(iso_millis(F.col("ts")).alias("timestamp"), "host_name", "client_ip", "user_id",
                            "is_vps", "vps_provider")
    return alert_payloads(records, "vps", [F.col("client_ip")])


def recon_alert_payloads(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Flagged reconnaissance profiles by descending score, in chunks."""
    flagged = recon.detect_recon(spark, root, now).where("is_anomaly")
    records = flagged.withColumn("window_start", iso_millis(F.col("window_start")))
    order = [F.col("anomaly_score").desc(), F.col("client_ip"), F.col("host_name"), F.col("window_start")]
    return alert_payloads(records, "reconnaissance", order)


def queue_alerts(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The three detectors' payloads, filed in a new outbox table before anything is sent."""
    payloads = (traversal_alert_payloads(spark, root, now).withColumn("anomaly", F.lit("directory_traversal"))
                .unionByName(vps_alert_payloads(spark, root, now).withColumn("anomaly", F.lit("vps")))
                .unionByName(recon_alert_payloads(spark, root, now).withColumn("anomaly", F.lit("reconnaissance"))))
    outbox = report_dir(spark, root, "webhook_outbox")
    payloads.select("anomaly", "chunk", "payload").write.parquet(outbox)
    return spark.read.parquet(outbox)


def webhook_delivery(spark: SparkSession, root: str, now=None, transport=None, key: bytes | None = None) -> DataFrame:
    """Send the three detectors' payloads to a webhook, signed with HMAC-SHA256, at least once.

    The payloads wait in an outbox table, so a failed delivery can be repeated from there with
    ``deliver``.  Without a transport they stay queued, with null status and signature.
    """
    queued = queue_alerts(spark, root, now)
    if transport is None:
        return queued.select("anomaly", "chunk", F.lit(None).cast("int").alias("status"), F.lit(0).alias("attempts"),
                             F.lit(None).cast("string").alias("signature"))
    ship_package(spark)
    # Kept, so that reading the statuses twice does not send the alerts twice.
    return deliver(queued, transport, key).checkpoint()
