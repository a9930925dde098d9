"""Raw-document ingest against a brute-force Python parse, and the doc-id merge."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

from logsentry.plans import ingest

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _expected(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid_json", None
    if not isinstance(doc, dict):
        return "invalid_json", None
    t = doc.get("@timestamp")
    if isinstance(t, bool) or t is None:
        return "bad_timestamp", None
    if isinstance(t, (int, float)):
        return None, datetime.fromtimestamp(t / 1000, timezone.utc).replace(tzinfo=None)
    if isinstance(t, str) and ISO.match(t):
        return None, datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    return "bad_timestamp", None


def test_every_document_is_loaded_or_rejected(spark, root_small):
    raw = spark.read.parquet(f"{root_small}/raw_docs.parquet")
    rows, rejects = ingest.split_raw_docs(raw)
    loaded = {r.doc_id: r for r in rows.collect()}
    rejected = {r.doc_id: r.reason for r in rejects.collect()}
    bodies = {r.doc_id: r.body for r in raw.collect()}
    assert set(loaded) | set(rejected) == set(bodies) and not set(loaded) & set(rejected)
    for doc_id, body in bodies.items():
        reason, ts = _expected(body)
        if reason:
            assert rejected.get(doc_id) == reason, body
            continue
        row = loaded[doc_id]
        assert abs((row.ts.replace(tzinfo=None) - ts).total_seconds()) < 1e-3, body
        doc = json.loads(body)
        url = doc.get("url")
        expected_path = url.get("path", "") if isinstance(url, dict) else url
        assert row.url_path == expected_path, body
        names = (doc.get("host") or {}).get("name") if isinstance(doc.get("host"), dict) else None
        expected_names = [names] if isinstance(names, str) else names
        assert row.host_names == expected_names, body


def test_merge_is_idempotent(spark, tmp_path):
    # Made-up documents for the test, one of them delivered twice.
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("a", 1)], "doc_id string, v int")
    target = str(tmp_path / "table")
    ingest.merge_by_doc_id(spark, batch, target)
    ingest.merge_by_doc_id(spark, batch, target)
    ingest.merge_by_doc_id(spark, spark.createDataFrame([("c", 3)], "doc_id string, v int"), target)
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [("a", 1), ("b", 2), ("c", 3)]
