"""The shortest list of CIDR blocks that covers the addresses of VPS providers and no others.

Networks nest, and the most specific one owns an address.  The first addresses of all networks,
and those just behind them, cut the address space into stretches with one owner each.  The owner
is looked up as for any address; stretches of providers that touch are joined and written as the
fewest blocks.  All of it works on the ownership table, which does not grow with the traffic.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsentry.functions.ipaddr import with_address_text
from logsentry.operators.networks import is_vps_org
from logsentry.session import report_dir, use_utc, work_dir
from logsentry.sources.networks import prefix_table
from logsentry.sources.waf import read_table


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The fewest blocks that hold the addresses from ``first`` up to, but without, ``next`` (null: to the end)."""
    for batch in batches:
        found = []
        for family, first, after in zip(batch["family"], batch["first"], batch["next"]):
            kind, width = (ipaddress.IPv4Address, 32) if family == 4 else (ipaddress.IPv6Address, 128)
            last = int(after, 2) - 1 if after else (1 << width) - 1
            found += [(int(family), b.prefixlen, format(int(b.network_address), f"0{width}b"))
                      for b in ipaddress.summarize_address_range(kind(int(first, 2)), kind(last))]
        yield pd.DataFrame(found, columns=["family", "prefix_len", "bits"])


def vps_blocks(asn: DataFrame) -> DataFrame:
    """``block, family, prefix_len`` of the fewest blocks with exactly the providers' addresses."""
    owners = prefix_table(asn).groupBy("family", "prefix_len", "prefix").agg(F.max(is_vps_org(F.col("org"))).alias("is_vps"))
    width = F.when(F.col("family") == 4, 32).otherwise(128)
    # The address behind a network: its prefix plus one, which the network at the very end does not have.
    behind = F.when(F.col("prefix").contains("0"), F.concat(F.regexp_replace("prefix", "01*$", ""), F.lit("1")))
    cuts = owners.select("family", F.explode(F.array("prefix", behind)).alias("cut")).where("cut is not null").select(
        "family", F.rpad("cut", width, "0").alias("first")).distinct()
    lengths = owners.groupBy("family").agg(F.collect_set("prefix_len").alias("lengths"))
    probes = cuts.join(lengths, "family").select("family", "first", F.explode("lengths").alias("prefix_len"))
    probes = probes.withColumn("prefix", F.substring(F.col("first"), F.lit(1), F.col("prefix_len")))
    stretches = probes.join(owners, ["family", "prefix_len", "prefix"], "left").groupBy("family", "first").agg(
        F.coalesce(F.max_by("is_vps", F.when(F.col("is_vps").isNotNull(), F.col("prefix_len"))), F.lit(False)).alias("is_vps"))
    order = Window.partitionBy("family").orderBy("first")
    turns = stretches.withColumn("before", F.lag("is_vps", 1, False).over(order)).where("is_vps != before")
    ranges = turns.withColumn("next", F.lead("first").over(order)).where("is_vps").select("family", "first", "next")
    found = ranges.mapInPandas(_blocks, "family int, prefix_len int, bits string")
    named = with_address_text(found, "family", "bits", "address")
    return named.select(F.concat_ws("/", "address", "prefix_len").alias("block"), "family", "prefix_len")


def vps_block_list(spark: SparkSession, root: str) -> DataFrame:
    """The block list for the firewall, also written as text with one block to a line."""
    use_utc(spark)
    work_dir(spark)
    blocks = vps_blocks(read_table(spark, root, "asn_networks")).checkpoint()
    blocks.select("block").write.text(report_dir(spark, root, "vps_block_list"))
    return blocks
