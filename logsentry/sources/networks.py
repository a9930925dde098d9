"""The network-ownership table: CIDR blocks, AS numbers and organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.functions.ipaddr import with_address_text, with_ip_bits


def _parsed_blocks(asn: DataFrame) -> DataFrame:
    parts = asn.withColumns({
        "__addr": F.substring_index("network", "/", 1),
        "__len_text": F.when(F.instr("network", "/") > 0, F.substring_index("network", "/", -1)),
    })
    parts = with_ip_bits(parts, "__addr", "family", "__bits")
    max_len = F.when(F.col("family") == 4, F.lit(32)).when(F.col("family") == 6, F.lit(128))
    prefix_len = F.when(F.col("__len_text").rlike(r"^(0|[1-9][0-9]{0,2})$"), F.col("__len_text").cast("int"))
    parts = parts.withColumn("prefix_len", prefix_len)
    host_bits = F.substring("__bits", F.col("prefix_len") + 1, 1 << 10)
    valid = (F.col("family").isNotNull() & F.col("prefix_len").isNotNull() & (F.col("prefix_len") <= max_len)
             & (F.size(F.split("network", "/")) == 2)
             & ~host_bits.contains("1"))
    parsed = parts.withColumn("__valid", F.coalesce(valid, F.lit(False)))
    # Reference data of fixed size: parse once and cut the lineage, so later
    # filters read the parsed rows instead of inlining the parse into predicates.
    return parsed.checkpoint(eager=True)


def asn_ranges_with_rejects(asn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid blocks with family, prefix length and first and last address; and the invalid rows.

    A block is valid CIDR text when the address parses, the prefix length is
    within the family's width, and no address bit beyond the prefix is set.
    """
    parsed = _parsed_blocks(asn)
    good = parsed.where("__valid")
    prefix = F.substring("__bits", F.lit(1), F.col("prefix_len"))
    width = F.length("__bits")
    good = good.withColumns({"__first": F.rpad(prefix, width, "0"), "__last": F.rpad(prefix, width, "1")})
    good = with_address_text(good, "family", "__first", "first_address")
    good = with_address_text(good, "family", "__last", "last_address")
    ranges = good.select("network", "asn", "org", "family", "prefix_len", "first_address", "last_address")
    rejects = parsed.where(~F.col("__valid")).select("network", "asn", "org")
    return ranges, rejects


def asn_ranges(asn: DataFrame) -> DataFrame:
    return asn_ranges_with_rejects(asn)[0]


def prefix_table(asn: DataFrame) -> DataFrame:
    """Valid blocks keyed for the longest-prefix join: (family, prefix_len, prefix)."""
    parsed = _parsed_blocks(asn).where("__valid")
    return parsed.select(
        "family", "prefix_len", F.substring("__bits", F.lit(1), F.col("prefix_len")).alias("prefix"),
        "network", "asn", "org",
    )
