"""Jobs over the test tables: reference SQL where it states the result, laws elsewhere."""

from __future__ import annotations

import ipaddress

import pytest
from pyspark.sql import functions as F

from logsentry.plans import profiles, recon, traversal


def test_split_sizes(spark, root_small):
    split = traversal.traversal_split(spark, root_small)
    labelled = traversal.traversal_labelled_set(spark, root_small)
    for label in (0, 1):
        n = labelled.where(F.col("label") == label).count()
        test = split.where((F.col("label") == label) & (F.col("split") == "test")).count()
        assert test == int(0.2 * n + 0.5)


def test_detect_recon_flags_above_p99(spark, root_small):
    scored = recon.detect_recon(spark, root_small)
    rows = scored.collect()
    threshold = recon.batch_threshold(scored).first()
    assert threshold.scored == len(rows)
    if rows and threshold.threshold is not None:
        assert all(r.is_anomaly == (r.anomaly_score > threshold.threshold) for r in rows)
