"""Deliveries with differing columns, and the backtest of the forest.  The rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from logsentry.sources.deliveries import read_deliveries

AT = datetime(2026, 3, 1, 12)


def test_deliveries_with_absent_columns(spark, tmp_path):
    whole = ("doc_id string, ts timestamp, url struct<path string>, host struct<name array<string>>, "
             "client struct<ip string, geo struct<country_iso_code string>>")
    parts = {
        "whole": ([("a", AT, ("/x ",), (["h1", "h2"],), ("10.0.0.1", ("NL",))), ("b", AT, (None,), ([],), None),
                   ("c", AT, None, None, (None, None))], whole),
        "text": ([("d", AT, "/plain"), ("e", AT, None), ("d", AT, "/plain")], "doc_id string, ts timestamp, url string"),
        "bare": ([("f", AT), ("a", AT)], "doc_id string, ts timestamp"),
        "no path": ([("g", AT, ("q",))], "doc_id string, ts timestamp, url struct<query string>"),
        "empty": ([], whole),
    }
    for name, (rows, schema) in parts.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
    got = sorted(tuple(r) for r in read_deliveries(spark, [str(tmp_path / name) for name in parts]).drop("ts").collect())
    assert got == [
        ("a", "/x ", "NL", "h1", "10.0.0.1"), ("b", "", None, None, None), ("c", None, None, None, None),
        ("d", "/plain", None, None, None), ("e", None, None, None, None), ("f", None, None, None, None),
        ("g", "", None, None, None)]
