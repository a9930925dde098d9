"""Operators against brute-force versions on rows built here, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsentry.operators.metrics import classification_report, confusion_cells
from logsentry.operators.quantiles import flag_above, percentile_by_group
from logsentry.operators.ranking import first_per_key, top_k_per_group, with_global_ordinal
from logsentry.operators.sampling import exact_sample, stratified_split, with_folds
from logsentry.sources.sites import active_crm_sites, active_ma_sites


def test_percentile_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in range(1, 101)]
    rows += [("b", 5.0)] * 7 + [("c", 2.5)]
    rows += [("d", float(v)) for v in rng.normal(size=500)] + [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.threshold for r in percentile_by_group(df, ["g"], "v", 0.99).collect()}
    assert abs(got["a"] - 99.01) < 1e-9
    assert got["b"] == 5.0 and got["c"] == 2.5
    d = np.array([v for g, v in rows if g == "d" and v is not None])
    assert abs(got["d"] - np.percentile(d, 99)) < 1e-12
    flags = flag_above(df, ["g"], "v").groupBy("g").agg(F.sum(F.col("is_anomaly").cast("int")).alias("n"))
    counts = {r.g: r.n for r in flags.collect()}
    assert counts["a"] == 1 and counts["b"] == 0 and counts["c"] == 0


def test_global_percentile(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "v double")
    (row,) = percentile_by_group(df, [], "v", 0.99).collect()
    assert abs(row.threshold - 99.01) < 1e-9 and row.n == 100


def test_percentile_with_many_ties(spark):
    # Each fourth value is 7, the others run from 0 to 14; group b is one value only.
    df = spark.range(120_000).select(F.when(F.col("id") % 4 == 0, 7).otherwise(F.col("id") % 15).cast("double").alias("v"),
                                     F.when(F.col("id") < 100_000, "a").otherwise("b").alias("g"))
    df = df.withColumn("v", F.when(F.col("g") == "b", 3.0).otherwise(F.col("v")))
    a = [7 if i % 4 == 0 else i % 15 for i in range(100_000)]
    for q in (0.0, 0.3, 0.5, 0.9321, 1.0):
        got = {r.g: (r.n, r.threshold) for r in percentile_by_group(df, ["g"], "v", q).collect()}
        assert got == {"a": (100_000, pytest.approx(np.percentile(a, 100 * q))), "b": (20_000, 3.0)}


def test_stratified_split_is_exact_and_stable(spark):
    rows = [(f"d{i}", i % 3 == 0 and 1 or 0) for i in range(1000)] + [("odd-id-ü", 1), ("", 0)]
    df = spark.createDataFrame(rows, "doc_id string, label int")
    split = stratified_split(df, F.col("doc_id"), "label", 0.2, 42)
    sizes = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n1 = sum(1 for _, lab in rows if lab == 1)
    n0 = len(rows) - n1
    assert sizes[(1, "test")] == int(np.floor(0.2 * n1 + 0.5)) and sizes[(0, "test")] == int(np.floor(0.2 * n0 + 0.5))
    again = stratified_split(df.repartition(7), F.col("doc_id"), "label", 0.2, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_folds_and_sample(spark):
    df = spark.createDataFrame([(f"k{i}", i % 2) for i in range(101)], "k string, label int")
    folds = with_folds(df, F.col("k"), 3, 42, ["label"]).groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r.label == label]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1
    assert exact_sample(df, F.col("k"), 0.1, 42).count() == 10


def test_first_per_key_and_top_k(spark):
    rows = [("ip1", 3, "c"), ("ip1", 1, "b"), ("ip1", 1, "a"), ("ip2", 5, "z"), (None, 0, "n")]
    df = spark.createDataFrame(rows, "ip string, ts int, doc_id string")
    got = {r.ip: (r.ts, r.doc_id) for r in first_per_key(df, ["ip"], ["ts", "doc_id"], []).collect()}
    assert got == {"ip1": (1, "a"), "ip2": (5, "z"), None: (0, "n")}
    top = top_k_per_group(df.where("ip is not null"), ["ip"], 2, [F.col("ts").desc(), F.col("doc_id")]).collect()
    assert sorted((r.ip, r["rank"], r.doc_id) for r in top) == [("ip1", 1, "c"), ("ip1", 2, "a"), ("ip2", 1, "z")]


def test_global_ordinal(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "v int").repartition(5)
    out = with_global_ordinal(df, [F.col("v")]).collect()
    assert sorted((r.ordinal, r.v) for r in out) == [(i, i) for i in range(101)]


def test_classification_report(spark):
    labelled = spark.createDataFrame([(1, 1)] * 8 + [(1, 0)] * 2 + [(0, 0)] * 5 + [(0, 1)] * 5, "label int, prediction int")
    cells = confusion_cells(labelled)
    report = {r["class"]: r for r in classification_report(cells).collect()}
    assert report["1"].precision == 8 / 13 and report["1"].recall == 0.8 and report["1"].support == 10
    assert report["accuracy"].f1 == 13 / 20 and report["accuracy"].precision is None
    empty = spark.createDataFrame([], "label int, prediction int")
    zero = {r["class"]: r for r in classification_report(confusion_cells(empty)).collect()}
    assert zero["0"].precision == 0.0 and zero["accuracy"].support == 0


# Site-directory rows made up for the test: active and inactive flags, odd labels,
# attribute order, entities and missing buttons.
PAGE = """<table>
<tr><td><i class="fa fa-circle blink"><span class="hidden">1</span></i></td><td>
<button class="btn btn-default btn-xs" onclick="window.open('https://crm.a.test/console/')">CRM</button>
<button onclick="window.open('https://a.test')" class="btn btn-default btn-xs"> MA </button></td></tr>
<tr><td><i class="fa fa-circle blink"><span class="hidden">0</span></i></td><td>
<button class="btn btn-default btn-xs" onclick="window.open('https://b.test')">MA</button></td></tr>
<tr><td><i class="fa fa-circle"><span class="hidden">1</span></i></td><td>
<button class="btn btn-default btn-xs" onclick="window.open('https://c.test')">MA</button></td></tr>
<tr><td><i class="fa fa-circle blink"><span class="hidden">
 1 </span></i></td><td>
<button class="btn btn-default btn-xs" onclick="window.open(&#39;http://d.test/&#39;)">
 MA
</button>
<button class="btn btn-default btn-xs" onclick="window.open('http://crm.d.test//console')">CRM</button></td></tr>
<tr><td><i class="fa fa-circle blink"><span class="hidden">1</span></i></td><td>
<button class="btn btn-default btn-xs" onclick="window.open(&quot;https://e.test&quot;)">MA</button>
<button class="btn btn-default btn-xs" onclick="location.href='https://f.test'">CRM</button></td></tr>
<tr><td><i class="fa fa-circle blink"><span class="hidden">1</span></i></td><td>
<button class="btn btn-default btn-xs" onclick="window.open('https://g.test')">MAP</button>
<button class="btn btn-primary btn-xs" onclick="window.open('https://h.test')">MA</button>
<button class="btn btn-default btn-xs" onclick="window.open('https://https://i.test')">MA</button></td></tr>
</table>"""


def test_active_sites(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, PAGE)], "page_id bigint, html string")
    ma = sorted(tuple(r) for r in active_ma_sites(pages).collect())
    assert ma == [("http://d.test/", "http://d.test/"), ("https://a.test", "a.test"),
                  ("https://https://i.test", "i.test")]
    crm = sorted(tuple(r) for r in active_crm_sites(pages).collect())
    assert crm == [("http://crm.d.test//console", "crm.d.test"), ("https://crm.a.test/console/", "crm.a.test/console/")]


def test_alert_payload_chunks(spark):
    import json

    from logsentry.operators.alerts import alert_payloads, deliver
    rows = [(i, f"h{i % 3}" if i % 4 else None) for i in range(23)]
    df = spark.createDataFrame(rows, "n int, host string")
    out = sorted(alert_payloads(df, "test", [F.col("n")], chunk_size=5).collect())
    assert [r.chunk for r in out] == [0, 1, 2, 3, 4]
    records = [rec for r in out for rec in json.loads(r.payload)["data"]]
    assert [rec["n"] for rec in records] == list(range(23))
    assert all("host" in rec for rec in records) and records[0]["host"] is None
    assert all(json.loads(r.payload)["anomaly"] == "test" for r in out)
    sent = []

    def transport(body, headers):
        sent.append(headers["signature"])
        return 200

    status = deliver(spark.createDataFrame([(r.chunk, r.payload) for r in out], "chunk int, payload string"),
                     transport, b"k").collect()
    assert all(s.status == 200 and len(s.signature) == 64 for s in status)
