"""Report files, alert delivery and the jobs that join the detectors."""

from __future__ import annotations

import csv
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from logsentry.operators.alerts import deliver
from logsentry.operators.profiles import KEY, NUMBERS, client_profiles
from logsentry.operators.quantiles import percentile_by_group
from logsentry.plans import profiles, reports, traversal
from logsentry.plans.ingest import merge_by_doc_id
from logsentry.sources.sinks import write_csv
from logsentry.sources.sites import active_ma_sites


def read_back(folder: str) -> list[list[str]]:
    rows = []
    for name in sorted(glob.glob(f"{folder}/*.csv")):
        with open(name, newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
            rows += body
    return [header, *rows]


def test_csv_keeps_hostile_text(spark):
    # Made-up paths with everything that CSV readers trip over.
    paths = ['/a,"b"', "/c\\", '\\"', " /d ", "/e\nf", "/g\r\nh", "/i\rj", "", "/é😀"]
    folder = tempfile.mkdtemp() + "/out"
    write_csv(spark.createDataFrame([(p,) for p in paths], "url_path string"), folder)
    header, *rows = read_back(folder)
    assert header == ["url_path"] and sorted(r[0] for r in rows) == sorted(paths)


def test_csv_of_an_empty_report_has_a_header(spark):
    folder = tempfile.mkdtemp() + "/out"
    write_csv(spark.range(5).where("id > 9").groupBy("id").count(), folder)
    assert read_back(folder) == [["id", "count"]]


def test_detection_run_files_what_it_counts(spark, root_small):
    folder = tempfile.mkdtemp() + "/run"
    summary = {r.report: r for r in reports.detection_run(spark, root_small, folder=folder).collect()}
    assert set(summary) == {"directory_traversal", "reconnaissance", "vps"}
    for name, line in summary.items():
        header, *rows = read_back(f"{folder}/{name}")
        at = header.index("client_ip")
        assert len(rows) == line.rows and len({r[at] for r in rows} - {""}) == line.clients
    assert summary["directory_traversal"].flagged == traversal.detect_traversal(spark, root_small).where("rule_flag = 1").count()


def test_refused_alerts_are_repeated_and_never_dropped(spark):
    payloads = spark.createDataFrame([("vps", 0, "{}")], "anomaly string, chunk int, payload string").coalesce(1)

    def moody():
        answers = [503, 404, 202]
        return lambda body, headers: answers.pop(0)

    sent = deliver(payloads, moody(), b"key made up for the test", pause=0).first()
    assert (sent.anomaly, sent.chunk, sent.status, sent.attempts) == ("vps", 0, 202, 3)
    with pytest.raises(Exception, match="refused 2 times, last status 400"):
        deliver(payloads, lambda body, headers: 400, b"key made up for the test", attempts=2, pause=0).collect()
    with pytest.raises(ValueError):
        deliver(payloads, moody(), b"")


def test_estimated_profiles_stay_near_the_exact_ones(spark, root_small):
    exact = {tuple(r[c] for c in KEY): r for r in profiles.client_profiles(spark, root_small).collect()}
    rough = profiles.client_profiles_approx(spark, root_small).collect()
    assert len(rough) == len(exact)
    for r in rough:
        for name in ("distinct_urls", "methods_variety", "unique_user_agents"):
            count = exact[tuple(r[c] for c in KEY)][name]
            assert abs(r[name] - count) <= 0.1 * count + 1 and (r[name] == 0) == (count == 0)


def test_estimates_hold_no_whole_sketch_per_bucket_and_fit_large_buckets(spark):
    # Made-up requests of one client, up to the sizes where the estimate's formula changes.
    requests = spark.range(60000).selectExpr(
        "string(id) as doc_id", "array('a.example') as host_names", "timestamp'2026-03-01' as ts", "string(null) as method",
        "string(id % 400) as user_agent", "concat('/p', id) as url_path", "explode(array(1, 300, 20480, 60000)) as size", "id",
        *[f"1L as {name}" for name in NUMBERS]).where("id < size").withColumn("client_ip", F.col("size").cast("string"))
    estimated = client_profiles(requests, approx=True)
    assert "approx_count_distinct" not in estimated._jdf.queryExecution().optimizedPlan().toString()
    for r in estimated.collect():
        size = int(r.client_ip)
        assert abs(r.distinct_urls - size) <= 0.1 * size + 1 and r.methods_variety == 0
        assert abs(r.unique_user_agents - min(size, 400)) <= 0.1 * min(size, 400) + 1


def test_profiles_shuffle_numbers_without_texts_and_filter_hosts_first(spark, root_small):
    from logsentry.sources.waf import read_logs
    domains = spark.createDataFrame([("shop.example",)], "domain string")
    plan = client_profiles(read_logs(spark, root_small), approx=True, domains=domains)._jdf.queryExecution().optimizedPlan().toString()
    # Aggregates sit above the semi-join in both branches, and the distinct holds no text.
    assert plan.count("LeftSemi") == 2
    (distinct,) = [line for line in plan.splitlines() if "Aggregate [" in line and "doc_id#" in line]
    assert "path" not in distinct and "user_agent" not in distinct


def test_percentile_by_sketch_is_exact_with_ties(spark):
    rows = spark.range(6000).select((F.col("id") % 3).alias("g"), F.greatest(F.lit(300), F.col("id") % 1000).cast("double").alias("v"))
    got = {r.g: r.threshold for r in percentile_by_group(rows, ["g"], "v", 0.99, accuracy=100).collect()}
    expected = {r.g: r.p for r in rows.groupBy("g").agg(F.percentile("v", 0.99).alias("p")).collect()}
    assert got == pytest.approx(expected)
    tied = percentile_by_group(rows, ["g"], "v", 0.2, accuracy=100).collect()
    assert [r.threshold for r in tied] == [300.0] * 3


def test_site_links_decode_references_once(spark):
    # A directory row made up for the test: numeric references, and tags inside the label.
    page = ('<tr><td><i class="fa fa-circle blink"><span class="hidden">1</span></i><button class="btn btn-default btn-xs" '
            'onclick="window.open(&#039;https://a.test/?x=&amp;#39;&#x2f;&#233;&#39;)"><b>MA</b></button></td></tr>')
    rows = active_ma_sites(spark.createDataFrame([(1, page)], "page_id bigint, html string")).collect()
    assert [r.link for r in rows] == ["https://a.test/?x=&#39;/é"]


def test_merge_after_a_broken_off_write_adds_each_document_once(spark):
    target = tempfile.mkdtemp() + "/table"
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "doc_id string, n int")
    # Data without a success marker is what a write leaves that stopped half-way.
    batch.where("doc_id = 'a'").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target)
    for _ in range(2):
        merge_by_doc_id(spark, batch, target)
        assert sorted(r.doc_id for r in spark.read.parquet(target).collect()) == ["a", "b"]
