"""Column functions against hand-derived vectors and Python's ipaddress."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from logsentry.functions.ipaddr import with_address_text, with_ip_bits
from logsentry.functions.urls import referrer_user_id, traversal_rule, url_features

# (path, length, dots, slashes, traversals, ends with '/', signature)
URL_CASES = [
    ("/index.html", 11, 1, 1, 0, 0, 0),
    ("/a/b/", 5, 0, 3, 0, 1, 0),
    ("/../../etc/passwd", 17, 4, 4, 2, 0, 1),
    ("/%2e%2e%2fetc", 13, 0, 1, 3, 0, 1),
    ("/%2E%2E/x", 9, 0, 2, 2, 0, 1),
    ("/..%2fx", 7, 2, 1, 1, 0, 1),
    ("/%2e%2e%5cx", 11, 0, 1, 2, 0, 1),
    ("/..\\x", 5, 2, 1, 0, 0, 1),
    ("/%2e%2e\\x", 9, 0, 1, 2, 0, 1),
    ("/..%5cx", 7, 2, 1, 0, 0, 1),
    ("/%252e%252e%255cx", 17, 0, 1, 0, 0, 1),
    ("/..%255cx", 9, 2, 1, 0, 0, 1),
    ("/%252e%252e%252fx", 17, 0, 1, 0, 0, 0),
    ("/.%2e/x", 7, 1, 2, 1, 0, 0),
    ("/a/..", 5, 2, 2, 0, 0, 0),
    ("/wait.../x", 10, 3, 2, 1, 0, 1),
    ("/a%2Fb", 6, 0, 1, 1, 0, 0),
    ("/é😀", 3, 0, 1, 0, 0, 0),
    ("", 0, 0, 0, 0, 0, 0),
    (None, 0, 0, 0, 0, 0, 0),
]


def test_url_features_and_signature(spark):
    df = spark.createDataFrame([(c[0],) for c in URL_CASES], "path string")
    feats = url_features(F.col("path"))
    out = df.select("path", *[v.alias(k) for k, v in feats.items()], traversal_rule(F.col("path")).alias("rule"))
    got = {r.path: tuple(r)[1:] for r in out.collect()}
    for case in URL_CASES:
        assert got[case[0]] == case[1:], case


def test_signature_ignores_case(spark):
    paths = [c[0] for c in URL_CASES if c[0]]
    df = spark.createDataFrame([(p, p.upper(), p.lower()) for p in paths], "p string, u string, l string")
    rows = df.select(traversal_rule(F.col("p")).alias("a"), traversal_rule(F.col("u")).alias("b"),
                     traversal_rule(F.col("l")).alias("c")).collect()
    assert all(r.a == r.b == r.c for r in rows)


def test_referrer_user_id(spark):
    cases = [("?cid=7&x=1", "7"), ("?acid=7&cid=9", "7"), ("?cid=&cid=5", "5"), ("?cid=7#t", "7#t"),
             ("?x=1", None), (None, None)]
    df = spark.createDataFrame(cases, "r string, expected string")
    for row in df.select(referrer_user_id(F.col("r")).alias("got"), "expected").collect():
        assert row.got == row.expected


def _expected(text):
    try:
        a = ipaddress.ip_address(text)
    except ValueError:
        return None, None
    if "%" in text:
        return None, None
    return a.version, bin(int(a))[2:].zfill(a.max_prefixlen)


def test_ip_bits_match_ipaddress(spark):
    rnd = random.Random(7)
    # Hand-picked odd forms, then random addresses in several spellings.
    texts = ["10.1.2.3", "10.1.2.300", "10.2.3.4:51515", " 10.2.3.4", "01.2.3.4", "1.2.3", "::", "::1", "1::",
             "1:2:3:4:5:6:7::", "::1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8::", "2001:DB8::1",
             "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1::2::3", ":::1", "1:::2", "fe80::1%eth0", "12345::", "",
             "not-an-ip", "::1.2.3.400", "1.2.3.4::", "1:2:3:4:5:6:7:1.2.3.4"]
    for _ in range(100):
        b = rnd.getrandbits(128) & ~((1 << rnd.randint(0, 128)) - 1)
        texts += [str(ipaddress.IPv6Address(b)), ipaddress.IPv6Address(b).exploded.upper(),
                  str(ipaddress.IPv4Address(rnd.getrandbits(32)))]
    df = with_ip_bits(spark.createDataFrame([(t,) for t in texts], "ip string"), "ip")
    for row in df.collect():
        assert (row.family, row.bits) == _expected(row.ip), row.ip


def test_address_text_is_canonical(spark):
    rnd = random.Random(11)
    values = [0, 1, (1 << 128) - 1, int(ipaddress.IPv6Address("1:0:0:1:0:0:0:1")),
              int(ipaddress.IPv6Address("1:0:0:2:0:0:3:4")), int(ipaddress.IPv6Address("0:0:1::"))]
    for _ in range(200):
        v = rnd.getrandbits(128)
        for _ in range(rnd.randint(0, 6)):
            g = rnd.randint(0, 7)
            v &= ~(0xFFFF << (16 * g))
        values.append(v)
    rows = [(6, bin(v)[2:].zfill(128), ipaddress.IPv6Address(v).compressed) for v in values
            if not ipaddress.IPv6Address(v).ipv4_mapped]
    rows += [(4, bin(v)[2:].zfill(32), str(ipaddress.IPv4Address(v))) for v in (0, 1, 2 ** 32 - 1, 167772161)]
    df = spark.createDataFrame(rows, "family int, bits string, expected string")
    for row in with_address_text(df, "family", "bits", "text").collect():
        assert row.text == row.expected
