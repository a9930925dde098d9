"""IPv4 and IPv6 text as native expressions.

Addresses become bit strings ('0'/'1', 32 or 128 characters), so "network
contains address" turns into "the address's first ``prefix_len`` bits equal the
network's prefix": an equi-join key instead of a range condition, which Spark
would otherwise plan as a nested loop.  Invalid text gives null; nothing here
raises under ANSI mode.

Only codegen-friendly expressions are used (no higher-order functions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_RE = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"
_H = "[0-9A-Fa-f]{1,4}"
# Eight hex groups, or fewer with exactly one '::' standing for the missing zero groups.
IPV6_RE = (
    rf"^(?:(?:{_H}:){{7}}{_H}|(?:{_H}:){{1,7}}:|(?:{_H}:){{1,6}}:{_H}|(?:{_H}:){{1,5}}(?::{_H}){{1,2}}"
    rf"|(?:{_H}:){{1,4}}(?::{_H}){{1,3}}|(?:{_H}:){{1,3}}(?::{_H}){{1,4}}|(?:{_H}:){{1,2}}(?::{_H}){{1,5}}"
    rf"|{_H}:(?::{_H}){{1,6}}|:(?:(?::{_H}){{1,7}}|:))$"
)
IPV6_CHARS_RE = r"^[0-9A-Fa-f:.]+$"
_T = "__ip_"


def ip_bits(s: Column) -> Column:
    """Bit string of address text: 32 characters for IPv4, 128 for IPv6, null when invalid.

    Valid IPv4 is dotted decimal with four parts 0-255 and no leading zeros.
    Valid IPv6 has hex groups of one to four digits, at most one '::', and may
    end in dotted IPv4.  Ports, zones, spaces and other text are invalid.

    Each subexpression is referenced at most twice, so the expression stays
    small even when the optimizer inlines it into pushed-down predicates.
    """
    v4 = F.split(s, r"\.")
    v4_bits = F.concat(*[F.lpad(F.conv(v4.getItem(i), 10, 2), 8, "0") for i in range(4)])
    # A trailing dotted IPv4 becomes two hex groups.
    tail = F.regexp_extract(s, r":((?:\d{1,3}\.){3}\d{1,3})$", 1)
    o = F.split(tail, r"\.")
    as_hex = F.lower(F.lpad(F.hex(((o.getItem(0).cast("bigint") * 256 + o.getItem(1).cast("bigint")) * 65536)
                                  + o.getItem(2).cast("bigint") * 256 + o.getItem(3).cast("bigint")), 8, "0"))
    embedded = F.concat(F.regexp_replace(s, r"(?:\d{1,3}\.){3}\d{1,3}$", ""), F.substring(as_hex, 1, 4), F.lit(":"),
                        F.substring(as_hex, 5, 4))
    s3 = F.when(tail == "", s).when(tail.rlike(IPV4_RE), embedded)
    valid = F.when(s3.rlike(IPV6_RE), s3)
    missing = F.lit(8) - F.regexp_count(valid, F.lit("[0-9A-Fa-f]+"))
    zeros = F.concat(F.lit(":"), F.repeat(F.lit("0:"), missing))
    expanded = F.regexp_replace(F.replace(valid, F.lit("::"), zeros), r"^:|:$", "")
    padded = F.regexp_replace(F.regexp_replace(expanded, "(^|:)", "$1000"), r"0*([0-9A-Fa-f]{4})(?=:|$)", "$1")
    hex32 = F.replace(padded, F.lit(":"), F.lit(""))
    v6_bits = F.concat(F.lpad(F.conv(F.substring(hex32, 1, 16), 16, 2), 64, "0"),
                       F.lpad(F.conv(F.substring(hex32, 17, 16), 16, 2), 64, "0"))
    return (F.when(s.rlike(IPV4_RE), v4_bits)
            .when(s.rlike(IPV6_CHARS_RE) & (F.instr(s, ":") > 0), v6_bits))


def with_ip_bits(df: DataFrame, ip_col: str, family_col: str = "family", bits_col: str = "bits") -> DataFrame:
    """Add the address family (4, 6 or null) and bit string of ``ip_col``."""
    df = df.withColumn(bits_col, ip_bits(F.col(ip_col)))
    width = F.length(bits_col)
    return df.withColumn(family_col, F.when(width == 32, F.lit(4)).when(width == 128, F.lit(6)).cast("int"))


def v4_text(bits: Column) -> Column:
    """Dotted decimal text of 32 bits."""
    return F.concat_ws(".", *[F.conv(F.substring(bits, i * 8 + 1, 8), 2, 10) for i in range(4)])


def with_address_text(df: DataFrame, family_col: str, bits_col: str, out: str) -> DataFrame:
    """Add the canonical text of an address given as family and bits.

    IPv4 is dotted decimal.  IPv6 is lower-case groups without leading zeros,
    with the longest run of two or more zero groups (the first on ties)
    written '::'.
    """
    bits = F.col(bits_col)
    groups = [F.lower(F.conv(F.substring(bits, i * 16 + 1, 16), 2, 16)) for i in range(8)]
    df = df.withColumn(_T + "f", F.concat(F.lit(":"), F.concat_ws(":", *groups), F.lit(":")))
    framed = F.col(_T + "f")
    longest = F.lit(None).cast("int")
    for run in range(2, 9):
        longest = F.when(F.instr(framed, ":" + "0:" * run) > 0, F.lit(run)).otherwise(longest)
    df = df.withColumn(_T + "k", longest)
    k = F.col(_T + "k")
    pos = F.instr(framed, F.concat(F.lit(":"), F.repeat(F.lit("0:"), k)))
    replaced = F.concat(F.substring(framed, F.lit(1), pos - 1), F.lit("::"),
                        F.substring(framed, pos + k * 2 + 1, F.lit(1 << 10)))
    df = df.withColumn(_T + "r", F.when(k.isNotNull(), replaced).otherwise(framed))
    r = F.col(_T + "r")
    left = F.when(r.startswith("::"), F.lit(1)).otherwise(F.lit(2))
    right_cut = F.when(r.endswith("::"), F.lit(0)).otherwise(F.lit(1))
    v6 = F.substring(r, left, F.length(r) - left + 1 - right_cut)
    df = df.withColumn(out, F.when(F.col(family_col) == 4, v4_text(bits)).when(F.col(family_col) == 6, v6))
    return df.drop(_T + "f", _T + "k", _T + "r")
