"""The autoencoder and the forest: gradients, learning, saved versions and explanations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from logsentry.operators import autoencoder as ae
from logsentry.operators.profiles import FEATURES, KEY
from logsentry.plans import forest, recon
from logsentry.sources.models import load_latest, read_store


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    weights, x = ae.init_weights(3, rng), rng.uniform(size=(5, 9))
    exact = ae.gradients(weights, x)
    for i, w in enumerate(weights):
        at = tuple(0 for _ in w.shape)
        moved = [v.copy() for v in weights]
        moved[i][at] += 1e-6
        up = ae.mse(moved, x)
        moved[i][at] -= 2e-6
        assert (up - ae.mse(moved, x)) / 2e-6 == pytest.approx(exact[i][at], abs=1e-6)


@pytest.mark.parametrize("partitions", [1, 2])
def test_training_lowers_the_loss(spark, partitions):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(300, 1)) * np.linspace(0.2, 1.0, 9)
    names = [f"x{i}" for i in range(9)]
    rows = [(*map(float, row), i % 3, i) for i, row in enumerate(x)]
    data = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names) + ", fold int, __order bigint")
    data = data.repartition(partitions, "__order").cache()
    before = ae.mse(ae.init_weights(3, np.random.default_rng(42)), x)
    (spec,) = ae.train_models(data, names, [ae.ModelSpec(0, 3, 0.01)], epochs=8)
    assert ae.mse(spec.weights, x) < before / 2


def test_recon_scores_match_a_numpy_pass(spark, root_mid):
    model = load_latest(*read_store(spark, root_mid))
    rows = recon.detect_recon(spark, root_mid).collect()
    span = np.where(model.data_max == model.data_min, 1.0, model.data_max - model.data_min)
    x = (np.array([[float(r[f]) for f in FEATURES] for r in rows]) - model.data_min) / span
    h = x
    for k in range(0, 8, 2):
        h = h @ model.weights[k].T + model.weights[k + 1]
        h = np.maximum(h, 0) if k < 6 else h
    scores = ((h - x) ** 2).mean(axis=1)
    assert np.allclose([r.anomaly_score for r in rows], scores, rtol=1e-9)
    assert [r.is_anomaly for r in rows] == list(scores > np.percentile(scores, 99))


def test_search_saves_its_best_model(spark, root_mid, tmp_path):
    (best,) = recon.autoencoder_search(spark, root_mid, store=str(tmp_path)).where("is_best").collect()
    saved = load_latest(*read_store(spark, str(tmp_path)))
    assert (saved.ld, saved.lr) == (best.ld, best.lr)


def test_alert_causes_add_up_to_the_score(spark, root_small):
    causes = recon.recon_alert_causes(spark, root_small).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("share").alias("total"), F.min("share").alias("least")).collect()
    alerts = {tuple(r[c] for c in KEY) for r in recon.recon_detect_backfill(spark, root_small).where("is_anomaly").collect()}
    assert {tuple(r[c] for c in KEY) for r in causes} == alerts
    assert all(r.n == 9 and abs(r.total - 1) < 1e-9 and r.least >= 0 for r in causes)


def test_model_drift_covers_every_version(spark, root_small):
    rows = recon.recon_model_drift(spark, root_small).collect()
    versions = {r.version for r in read_store(spark, root_small)[0].collect()}
    assert {r.version for r in rows} == versions
    latest = recon.recon_score_backfill(spark, root_small).groupBy(F.to_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("anomaly_score").alias("mean"),
        F.percentile("anomaly_score", 0.99).alias("p99")).collect()
    found = {r.day: r for r in rows if r.version == max(versions)}
    assert set(found) == {r.day for r in latest}
    for r in latest:
        assert found[r.day].profiles == r.n and found[r.day].out_of_range <= r.n
        assert found[r.day].mean_score == pytest.approx(r["mean"]) and found[r.day].p99_score == pytest.approx(r.p99)


def test_each_training_saves_a_version_for_its_own_rows(spark, root_mid):
    first = forest.train_and_save(spark, root_mid, "2026-03-10 00:15:00", trials=2)
    assert forest.matching_run(spark, root_mid, "2026-03-10 00:15:00") == first
    predictions = {r.doc_id: r.probability for r in forest.train_traversal_model(spark, root_mid, trials=2).collect()}
    second = forest.matching_run(spark, root_mid)
    assert second != first and forest.latest_run(spark, root_mid) == second
    again = forest.held_out_predictions(spark, root_mid, second).collect()
    assert {r.doc_id: r.probability for r in again} == predictions
    assert np.mean([r.label == r.prediction for r in again]) >= 0.9
