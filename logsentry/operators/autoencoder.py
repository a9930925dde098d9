"""The reconnaissance autoencoder: scoring in Arrow batches, training on partitions.

Scoring.  The network is 9 -> 2ld -> ld -> 2ld -> 9 with ReLU after the first
three layers.  The forward pass is a vectorised numpy matrix product per Arrow
batch; the weights travel with the task closure.

Training.  Mini-batch Adam on mean squared error, data-parallel by iterative
parameter mixing: every epoch the current weights and Adam moments are
broadcast, each partition trains on its own rows in ``mapInPandas`` with numpy,
and the results are averaged by row count in a Spark aggregation, so only one
vector per model reaches the driver.  With one partition this is ordinary
sequential training.  Many models (search trials, folds, refits) are trained in
the same passes: each row carries its fold and each model skips its held-out
fold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.operators.profiles import FEATURES
from logsentry.session import ship_package
from logsentry.sources.models import layer_shapes

BATCH = 64
EPOCHS = 20
BETA1, BETA2, EPS = 0.9, 0.999, 1e-8


# ---------------------------------------------------------------- scoring

def scaled_features(bounds_min, bounds_max) -> list[Column]:
    """(x - min) / (max - min), or x - min when the bounds are equal; not clipped."""
    cols = []
    for i, name in enumerate(FEATURES):
        lo, hi = float(bounds_min[i]), float(bounds_max[i])
        span = hi - lo if hi != lo else 1.0
        cols.append(((F.col(name).cast("double") - F.lit(lo)) / F.lit(span)).alias(f"__x{i}"))
    return cols


def with_anomaly_score(df: DataFrame, weights: list[np.ndarray], data_min, data_max,
                       score_col: str = "anomaly_score") -> DataFrame:
    """Add the mean squared reconstruction error of the nine scaled features.

    The forward pass runs in an Arrow-batched pandas UDF with the weights (a
    few hundred numbers) in its closure.  Written as column arithmetic, the
    network would be inlined by predicate pushdown into every filter on the
    score, growing exponentially with depth; the UDF keeps it one evaluation.
    """
    ship_package(df.sparkSession)
    ws = [np.asarray(w, dtype=float) for w in weights]
    lo = np.asarray(data_min, dtype=float)
    span = np.asarray(data_max, dtype=float) - lo
    span = np.where(span == 0, 1.0, span)

    @F.pandas_udf("double")
    def score(*cols: pd.Series) -> pd.Series:
        x = (np.column_stack([c.to_numpy(dtype=float) for c in cols]) - lo) / span
        y = forward(ws, x)[1][-1]
        return pd.Series(np.mean((y - x) ** 2, axis=1))

    return df.withColumn(score_col, score(*[F.col(c).cast("double") for c in FEATURES]))


def with_reconstruction(df: DataFrame, weights: list[np.ndarray], data_min, data_max,
                        column: str = "reconstruction") -> DataFrame:
    """Add the network's output for the nine scaled features, in feature order."""
    ship_package(df.sparkSession)
    lo = np.asarray(data_min, dtype=float)
    span = np.asarray(data_max, dtype=float) - lo
    span = np.where(span == 0, 1.0, span)

    @F.pandas_udf("array<double>")
    def rebuild(*cols: pd.Series) -> pd.Series:
        x = (np.column_stack([c.to_numpy(dtype=float) for c in cols]) - lo) / span
        return pd.Series(list(forward(weights, x)[1][-1]))

    return df.withColumn(column, rebuild(*[F.col(c).cast("double") for c in FEATURES]))


# ---------------------------------------------------------------- numpy network

def init_weights(ld: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) for weights and biases."""
    out = []
    for shape in layer_shapes(ld):
        fan_in = shape[1] if len(shape) == 2 else out[-1].shape[1]
        bound = 1.0 / np.sqrt(fan_in)
        out.append(rng.uniform(-bound, bound, size=shape))
    return out


def forward(ws: list[np.ndarray], x: np.ndarray):
    acts = [x]
    pre = []
    h = x
    for k in range(4):
        a = h @ ws[2 * k].T + ws[2 * k + 1]
        pre.append(a)
        h = np.maximum(a, 0.0) if k < 3 else a
        acts.append(h)
    return pre, acts


def mse(ws: list[np.ndarray], x: np.ndarray) -> float:
    return float(np.mean((forward(ws, x)[1][-1] - x) ** 2)) if len(x) else 0.0


def gradients(ws: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    pre, acts = forward(ws, x)
    delta = 2.0 * (acts[-1] - x) / x.size
    grads = [None] * 8
    for k in range(3, -1, -1):
        grads[2 * k] = delta.T @ acts[k]
        grads[2 * k + 1] = delta.sum(axis=0)
        if k:
            delta = (delta @ ws[2 * k]) * (pre[k - 1] > 0)
    return grads


def flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def unflatten(vec, ld: int) -> list[np.ndarray]:
    out, pos = [], 0
    for shape in layer_shapes(ld):
        size = int(np.prod(shape))
        out.append(np.asarray(vec[pos:pos + size], dtype=float).reshape(shape))
        pos += size
    return out


def adam_epoch(ws, m, v, t, x, lr, batch=BATCH):
    """One pass over ``x`` in order, in mini-batches, updating weights and moments in place."""
    for start in range(0, len(x), batch):
        g = gradients(ws, x[start:start + batch])
        t += 1
        for i in range(8):
            m[i] = BETA1 * m[i] + (1 - BETA1) * g[i]
            v[i] = BETA2 * v[i] + (1 - BETA2) * g[i] * g[i]
            m_hat = m[i] / (1 - BETA1 ** t)
            v_hat = v[i] / (1 - BETA2 ** t)
            ws[i] = ws[i] - lr * m_hat / (np.sqrt(v_hat) + EPS)
    return ws, m, v, t


# ---------------------------------------------------------------- distributed training

@dataclass
class ModelSpec:
    model_id: int
    ld: int
    lr: float
    holdout: int = -1  # fold left out of training, -1 for none
    weights: list = field(default_factory=list)
    m: list = field(default_factory=list)
    v: list = field(default_factory=list)
    t: int = 0


STATE_SCHEMA = "model_id int, kind int, pos int, weighted double, n bigint, steps bigint"


def _epoch_task(specs_bc, feature_cols):
    def run(batches):
        specs = specs_bc.value
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values("__order", kind="stable")
        x_all = pdf[feature_cols].to_numpy(dtype=float)
        folds = pdf["fold"].to_numpy()
        for s in specs:
            x = x_all[folds != s["holdout"]]
            if not len(x):
                continue
            ws = unflatten(s["w"], s["ld"])
            m = unflatten(s["m"], s["ld"])
            v = unflatten(s["v"], s["ld"])
            ws, m, v, t = adam_epoch(ws, m, v, s["t"], x, s["lr"])
            n, steps = len(x), t - s["t"]
            for kind, vec in enumerate((flatten(ws), flatten(m), flatten(v))):
                yield pd.DataFrame({"model_id": s["model_id"], "kind": kind, "pos": np.arange(len(vec)),
                                    "weighted": vec * n, "n": n, "steps": steps})
    return run


def _error_task(specs_bc, feature_cols):
    def run(batches):
        specs = specs_bc.value
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        x_all = pdf[feature_cols].to_numpy(dtype=float)
        folds = pdf["fold"].to_numpy()
        rows = []
        for s in specs:
            x = x_all[folds == s["holdout"]] if s["holdout"] >= 0 else x_all
            if len(x):
                ws = unflatten(s["w"], s["ld"])
                rows.append((s["model_id"], float(np.sum((forward(ws, x)[1][-1] - x) ** 2)), x.size))
        yield pd.DataFrame(rows, columns=["model_id", "sse", "cells"])
    return run


def _payload(specs: list[ModelSpec]) -> list[dict]:
    return [{"model_id": s.model_id, "ld": s.ld, "lr": s.lr, "holdout": s.holdout, "t": s.t,
             "w": flatten(s.weights), "m": flatten(s.m), "v": flatten(s.v)} for s in specs]


def train_models(data: DataFrame, feature_cols: list[str], specs: list[ModelSpec], epochs: int = EPOCHS,
                 seed: int = 42) -> list[ModelSpec]:
    """Train every spec on ``data`` (columns ``feature_cols``, ``fold`` and ``__order``).

    ``data`` should be checkpointed or cached: it is read once per epoch.
    """
    spark = data.sparkSession
    ship_package(spark)
    rng = np.random.default_rng(seed)
    for s in specs:
        if not s.weights:
            s.weights = init_weights(s.ld, rng)
        s.m = [np.zeros_like(w) for w in s.weights]
        s.v = [np.zeros_like(w) for w in s.weights]
    columns = [*feature_cols, "fold", "__order"]
    for _ in range(epochs):
        bc = spark.sparkContext.broadcast(_payload(specs))
        parts = data.select(*columns).mapInPandas(_epoch_task(bc, feature_cols), STATE_SCHEMA)
        mixed = (parts.groupBy("model_id", "kind", "pos")
                 .agg((F.sum("weighted") / F.sum("n")).alias("value"),
                      (F.sum(F.col("steps") * F.col("n")) / F.sum("n")).alias("steps"))
                 .toPandas())
        bc.unpersist()
        for s in specs:
            rows = mixed[mixed["model_id"] == s.model_id]
            if rows.empty:
                continue
            size = len(flatten(s.weights))
            vecs = []
            for kind in range(3):
                part = rows[rows["kind"] == kind].sort_values("pos")
                vec = np.zeros(size)
                vec[part["pos"].to_numpy()] = part["value"].to_numpy()
                vecs.append(vec)
            s.weights, s.m, s.v = (unflatten(vec, s.ld) for vec in vecs)
            s.t = s.t + int(round(float(rows["steps"].iloc[0])))
    return specs


def held_out_errors(data: DataFrame, feature_cols: list[str], specs: list[ModelSpec]) -> dict[int, float]:
    """Mean squared error of each model on its held-out fold (all rows when it has none)."""
    spark = data.sparkSession
    bc = spark.sparkContext.broadcast(_payload(specs))
    out = (data.select(*feature_cols, "fold").mapInPandas(_error_task(bc, feature_cols),
                                                          "model_id int, sse double, cells bigint")
           .groupBy("model_id").agg((F.sum("sse") / F.sum("cells")).alias("mse")).collect())
    bc.unpersist()
    return {r.model_id: r.mse for r in out}
