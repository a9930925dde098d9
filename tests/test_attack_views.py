"""Roll-ups, revised alerts, the model of all attacks, and forests that change while a stream runs."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F
from logsentry.operators.rollups import roll_up, summaries
from logsentry.plans import attacks, forest, recon, revisions, rollups
from logsentry.session import use_utc
from logsentry.sources.waf import read_logs
from logsentry.streaming import verdicts

START = datetime(2026, 3, 1, 23, 50, tzinfo=timezone.utc)


def test_hours_and_days_equal_a_scan_of_the_logs(spark, root_small):
    use_utc(spark)
    documents = {r.doc_id: r for r in read_logs(spark, root_small).collect() if r.client_ip and r.host_names}
    groups = defaultdict(list)
    for r in documents.values():
        for host in set(r.host_names) - {None}:
            hour = r.ts.replace(minute=0, second=0, microsecond=0)
            groups[r.client_ip, host, "hour", hour].append(r)
            groups[r.client_ip, host, "day", hour.replace(hour=0)].append(r)
    found = {(r.client_ip, r.host_name, r.period, r.period_start): r for r in rollups.client_profile_rollups(spark, root_small).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        got = found[key]
        for metric, field in (("distinct_urls", "url_path"), ("methods_variety", "method"), ("unique_user_agents", "user_agent")):
            exact = len({r[field] for r in rows} - {None})
            assert abs(got[metric] - exact) <= 0.1 * exact and (got[metric] == 0) == (exact == 0)
        for metric, field in (("bytes_avg_request", "request_bytes"), ("avg_server_time", "server_time")):
            values = [r[field] for r in rows if r[field] is not None]
            assert abs(got[metric] - (sum(values) / len(values) if values else 0)) < 1e-6
        assert got.total_requests == len(rows)
        assert abs(got.error_ratio - sum((r.status_code or 0) >= 400 for r in rows) / len(rows)) < 1e-12


def test_summaries_of_two_loads_merge(spark, root_small):
    use_utc(spark)
    # 6,000 made-up requests to 3,000 paths over 20 minutes around midnight, one path being empty.
    schema = read_logs(spark, root_small).schema
    rows = spark.range(6000).select(
        F.col("id").cast("string").alias("doc_id"), (F.lit(START) + F.make_dt_interval(secs=F.col("id") / 5)).alias("ts"),
        F.lit("10.0.0.1").alias("client_ip"), F.array(F.lit("a"), F.lit("a"), F.lit(None)).alias("host_names"),
        F.when(F.col("id") % 3000 > 0, F.concat(F.lit("/"), (F.col("id") % 3000).cast("string"))).otherwise("").alias("url_path"))
    logs = rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in rows.columns])
    early, late = logs.where("doc_id % 2 = 0"), logs.where("doc_id % 2 = 1")
    found = roll_up(summaries(early).unionByName(summaries(late.union(late))))
    days = {r.period_start.day: r for r in found.where("period = 'day'").collect()}
    assert {day: r.total_requests for day, r in days.items()} == {1: 3000, 2: 3000}
    assert all(abs(r.distinct_urls - 3000) <= 300 and r.methods_variety == 0 and r.bytes_avg_request == 0 for r in days.values())


def test_revisions_equal_two_full_judgements(spark, root_mid, tmp_path):
    use_utc(spark)
    for table in ("site_pages", "ae_runs", "ae_tensors", "ae_scalers"):
        os.symlink(f"{root_mid}/{table}.parquet", tmp_path / f"{table}.parquet")
    events = spark.read.parquet(f"{root_mid}/waf_events.parquet")
    in_time = F.unix_micros("ingest_ts") <= (F.floor(F.unix_seconds("ts") / 300) * 300 + 900) * 1_000_000
    events.where(in_time).write.parquet(str(tmp_path / "waf_events.parquet"))

    def flagged(root):
        return {tuple(r[:3]) for r in recon.recon_detect_backfill(spark, root).where("is_anomaly").collect()}

    early, final = flagged(str(tmp_path)), flagged(root_mid)
    found = {tuple(r[:3]): r.change for r in revisions.recon_alert_revisions(spark, root_mid).collect()}
    assert found == {k: "added" for k in final - early} | {k: "withdrawn" for k in early - final}
    assert found


def test_attack_model_on_later_requests(spark, root_mid):
    judged = attacks.train_attack_model(spark, root_mid)
    shares = {r.label: r.share for r in judged.groupBy("label").agg(F.avg("prediction").alias("share")).collect()}
    assert shares[1] >= 0.85 and shares[0] <= 0.1
    assert judged.where("probability is null or prediction != int(probability > 0.5)").isEmpty()


def test_attack_model_reads_missing_and_empty_requests(spark):
    # Made-up requests.
    rows = [("a", "/x", None, 0), ("b", "/x' OR '1'='1", None, 1), ("c", None, None, 0), ("d", "", "", 0)]
    frame = spark.createDataFrame(rows, "doc_id string, url_path string, url_query string, label int")
    judged = {r.doc_id: r for r in attacks.judge(attacks.fit(frame), frame).collect()}
    assert judged["c"].probability == judged["d"].probability
    assert [judged[d].prediction for d in "abcd"] == [0, 1, 0, 0]


def test_a_forest_judges_each_feature_vector_once(spark, monkeypatch):
    """Made-up requests: 300 documents with two paths, and one from before the first forest."""
    judged = []

    def predict(_, vectors):
        judged.append(vectors.count())
        return vectors.withColumns({"probability": F.lit(1.0), "prediction": (F.col("num_dots") > 0).cast("int")})

    monkeypatch.setattr(verdicts.rf, "predict", predict)
    rows = [(f"d{i}", datetime(2026, 3, 2), ("/a.b" if i % 2 else "/a",)) for i in range(300)] + [("early", datetime(2026, 2, 1), ("/a.b",))]
    events = spark.createDataFrame(rows, "doc_id string, ingest_ts timestamp, url struct<path string>")
    found = verdicts.judge(verdicts.requests_of(events, ["20260301_000000"]), {"20260301_000000": None}).collect()
    assert judged == [2]
    assert len(found) == 301 and sum(r.model_flag or 0 for r in found) == 150
    assert [(r.model_version, r.model_flag, r.either_flag) for r in found if r.doc_id == "early"] == [(None, None, 0)]
