"""What threatened each managed site, and whether its logs arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.operators.networks import vps_status
from logsentry.plans import recon
from logsentry.plans.incidents import passed, traversal_requests
from logsentry.session import use_utc
from logsentry.sources.sites import active_domains
from logsentry.sources.waf import read_table

COUNTS = ["requests", "clients", "vps_clients", "traversal_requests", "traversal_passed", "recon_alerts"]


def site_threats(spark: SparkSession, root: str) -> DataFrame:
    """One row for each active site, also for those without logs.

    A request belongs to each site among its host names.  Every part is summed up by site before
    the parts meet, so only one row for each site is joined.
    """
    use_utc(spark)
    events = read_table(spark, root, "waf_events")
    domains = active_domains(read_table(spark, root, "site_pages"))

    def of_sites(rows: DataFrame) -> DataFrame:
        hosts = rows.withColumn("domain", F.explode(F.array_distinct("host_names"))).drop("host_names")
        return hosts.join(domains, "domain", "left_semi")

    rows = of_sites(events.select("doc_id", "ts", F.col("client.ip").alias("client_ip"), F.col("host.name").alias("host_names"))).distinct()
    traffic = rows.groupBy("domain").agg(F.count(F.lit(1)).alias("requests"), F.max("ts").alias("last_ts"))
    pairs = rows.where("client_ip != ''").select("domain", "client_ip").distinct()
    rented = vps_status(pairs.select("client_ip").distinct(), read_table(spark, root, "asn_networks")).select("client_ip", "is_vps")
    clients = pairs.join(rented, "client_ip").groupBy("domain").agg(F.count(F.lit(1)).alias("clients"), F.count_if("is_vps").alias("vps_clients"))
    attacks = of_sites(traversal_requests(events)).groupBy("domain").agg(
        F.count(F.lit(1)).alias("traversal_requests"), F.count_if(passed()).alias("traversal_passed"))
    alerts = recon.recon_detect_backfill(spark, root).where("is_anomaly").groupBy(F.col("host_name").alias("domain")).agg(
        F.count(F.lit(1)).alias("recon_alerts"))
    joined = reduce(lambda a, b: a.join(b, "domain", "left"), [domains, traffic, clients, attacks, alerts])
    return joined.fillna(0, COUNTS).select("domain", "requests", "last_ts", *COUNTS[1:])
