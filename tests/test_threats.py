"""Incidents, site reports, block lists, JSON exports and stored thresholds."""

from __future__ import annotations

import ipaddress
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from logsentry.plans import blocklist, incidents, recon, sites, traversal
from logsentry.session import use_utc, work_dir
from logsentry.sources.exports import read_exports
from tests.conftest import duck

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
REQUEST = "doc_id string, ts timestamp, client_ip string, host_names array<string>, url_path string, log_type string, status_code int"


def test_incidents_end_after_a_pause(spark):
    use_utc(spark)
    # Minutes of made-up requests: ten minutes apart still belong together, a microsecond more does not.
    at = [0, 9, 19, 29, 39 + 1e-6 / 60, 45, 300]
    rows = [(str(i), START + timedelta(minutes=m), "10.0.0.1", ["a", "b"] if i % 2 else None, f"/../{i % 3}",
             "WF" if i == 1 else None, [200, 200, 404, None, 301, 200, 500][i]) for i, m in enumerate(at)]
    rows += [("x", START, None, [], "/../", None, 200), ("y", START, "", [], "/../", None, 200)]
    found = incidents.incidents(spark.createDataFrame(rows, REQUEST)).orderBy("start_ts").collect()
    assert [(r.requests, r.hosts, r.paths, r.blocked, r.passed) for r in found] == [(4, 1, 3, 1, 1), (2, 1, 2, 0, 2), (1, 0, 1, 0, 0)]
    assert found[0].first_passed_ts == found[0].start_ts and found[2].first_passed_ts is None


def test_incidents_cover_the_scan(spark, root_small):
    found = incidents.traversal_incidents(spark, root_small)
    scan = traversal.traversal_signature_scan(spark, root_small).where("client_ip != ''")
    assert found.agg(F.sum("requests")).first()[0] == scan.count()


def test_block_list_is_exact_and_shortest(spark):
    use_utc(spark)
    work_dir(spark)
    vps, other = "x LINODE y", "someone else"
    rows = [("10.0.0.0/8", vps), ("10.1.0.0/16", other), ("10.1.2.0/24", vps), ("11.0.0.0/8", "Vultr"), ("0.0.0.0/0", None),
            ("255.255.255.0/24", vps), ("2001:db8::/32", other), ("2001:db8:1::/48", vps), ("2001:db8:1:0::/48", other), ("10.0.0.1/8", vps)]
    asn = spark.createDataFrame([(n, i, o) for i, (n, o) in enumerate(rows)], "network string, asn long, org string")
    found = {r.block for r in blocklist.vps_blocks(asn).collect()}
    expected = set()
    for wide, hole in (("10.0.0.0/7", "10.1.0.0/16"),):
        expected |= {str(b) for b in ipaddress.ip_network(wide).address_exclude(ipaddress.ip_network(hole))}
    assert found == expected | {"10.1.2.0/24", "255.255.255.0/24", "2001:db8:1::/48"}


def test_exports_give_documents_unchanged(spark, tmp_path):
    use_utc(spark)
    path = '/a"b\\\\c/é\\n../x'  # as JSON text: a quote needs a backslash too
    day = tmp_path / "date=2026-03-01"
    day.mkdir()
    whole = '{"doc_id": "1", "@timestamp": "2026-03-01T05:00:00.000123Z", "client": {}, "url": {"path": "%s"}}' % path.replace('"', '\\"')
    (day / "part.json").write_text(f"{whole}\n{whole[:60]}\n")
    (tmp_path / "date=2026-03-09").write_text("not a folder")
    rows, broken = read_exports(spark, str(tmp_path), START, START + timedelta(days=2))
    row = rows.first()
    assert rows.count() == 1 and row.url.path == '/a"b\\c/é\n../x' and row.client.ip is None
    assert row.ts.microsecond == 123
    assert [r.line for r in broken.collect()] == [whole[:60]]
    assert read_exports(spark, str(tmp_path), START + timedelta(days=3), START + timedelta(days=4))[0].count() == 0


def test_site_threats(spark, root_small):
    rows = {r.domain: r for r in sites.site_threats(spark, root_small).collect()}
    domains = [r.domain for r in sites.active_domains(spark.read.parquet(f"{root_small}/site_pages.parquet")).collect()]
    assert set(rows) == set(domains)
    counted = dict(duck(root_small).sql("""
        select h, count(distinct doc_id) from (select doc_id, unnest(host.name) h from waf_events) group by h""").fetchall())
    assert all(r.requests == counted.get(d, 0) for d, r in rows.items())
    alerts = recon.recon_detect_backfill(spark, root_small).where("is_anomaly").count()
    assert sum(r.recon_alerts for r in rows.values()) == alerts


def test_threshold_is_stored_with_the_model(spark, root_mid, tmp_path):
    model, threshold = recon.calibrate(spark, root_mid, str(tmp_path))
    scores = sorted(r[0] for r in recon.score_profiles(recon.recon_training_profiles(spark, root_mid), model).select("anomaly_score").collect())
    at = 0.99 * (len(scores) - 1)
    assert scores[int(at)] <= threshold <= scores[-int(-at // 1)]
    assert recon.calibrate(spark, root_mid, str(tmp_path))[1] == threshold
