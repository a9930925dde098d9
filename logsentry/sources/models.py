"""Stored reconnaissance autoencoders.

A store holds three tables with one row per version, tensor or scaler bound:

* ``ae_runs``: version (``yyyyMMdd_HHmmss``), saved_at, ld, lr
* ``ae_tensors``: version, name (``layer1.weight`` ... ``layer4.bias``), shape, values (row-major)
* ``ae_scalers``: version, feature, feature_index, data_min, data_max

The latest model is the greatest version string.  A model is at most a few
hundred numbers, so loading one into the driver is bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.operators.profiles import FEATURES

LAYER_NAMES = [f"layer{k}.{part}" for k in range(1, 5) for part in ("weight", "bias")]
RUNS_SCHEMA = "version string, saved_at timestamp, ld int, lr double"
TENSORS_SCHEMA = "version string, name string, shape array<int>, values array<double>"
SCALERS_SCHEMA = "version string, feature string, feature_index int, data_min double, data_max double"


@dataclass
class Autoencoder:
    version: str
    ld: int
    lr: float
    weights: list[np.ndarray]  # W1, b1, W2, b2, W3, b3, W4, b4
    data_min: np.ndarray
    data_max: np.ndarray


def layer_shapes(ld: int, n_in: int = len(FEATURES)) -> list[tuple[int, ...]]:
    widths = [n_in, 2 * ld, ld, 2 * ld, n_in]
    shapes = []
    for k in range(4):
        shapes += [(widths[k + 1], widths[k]), (widths[k + 1],)]
    return shapes


def n_parameters(ld: int) -> int:
    return int(sum(np.prod(s) for s in layer_shapes(ld)))


def latest_version(runs: DataFrame) -> DataFrame:
    return runs.orderBy(F.col("version").desc()).limit(1)


def latest_model_summary(runs: DataFrame, tensors: DataFrame, scalers: DataFrame) -> DataFrame:
    """One row: version, saved_at, ld, lr, the nine scaler bounds and the parameter count."""
    latest = latest_version(runs)
    bounds = (scalers.dropDuplicates(["version", "feature"])
              .groupBy("version").agg(F.sort_array(F.collect_list(F.struct("feature_index", "data_min", "data_max")))
                                      .alias("b")))
    sizes = (tensors.dropDuplicates(["version", "name"]).groupBy("version")
             .agg(F.sum(F.size("values")).cast("int").alias("n_parameters")))
    return (latest.join(bounds, "version", "left").join(sizes, "version", "left")
            .select("version", "saved_at", "ld", "lr",
                    F.transform("b", lambda s: s["data_min"]).alias("data_min"),
                    F.transform("b", lambda s: s["data_max"]).alias("data_max"), "n_parameters"))


def load_latest(runs: DataFrame, tensors: DataFrame, scalers: DataFrame) -> Autoencoder:
    """The latest version's weights and bounds, brought to the driver (a few hundred numbers)."""
    head = latest_version(runs).collect()
    if not head:
        raise ValueError("the model store holds no version")
    run = head[0]
    rows = tensors.where(F.col("version") == run.version).dropDuplicates(["name"]).collect()
    by_name = {r.name: np.asarray(r["values"], dtype=float).reshape(tuple(r.shape)) for r in rows}
    missing = [n for n in LAYER_NAMES if n not in by_name]
    if missing:
        raise ValueError(f"version {run.version} lacks tensors {missing}")
    bounds = (scalers.where(F.col("version") == run.version).dropDuplicates(["feature"])
              .orderBy("feature_index").collect())
    if len(bounds) != len(FEATURES):
        raise ValueError(f"version {run.version} has {len(bounds)} scaler bounds, expected {len(FEATURES)}")
    return Autoencoder(run.version, int(run.ld), float(run.lr), [by_name[n] for n in LAYER_NAMES],
                       np.array([b.data_min for b in bounds]), np.array([b.data_max for b in bounds]))


def read_store(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(spark.read.parquet(f"{root.rstrip('/')}/{t}.parquet") for t in ("ae_runs", "ae_tensors", "ae_scalers"))


def tensors_frame(spark: SparkSession, version: str, weights: list[np.ndarray]) -> DataFrame:
    rows = [(version, name, [int(d) for d in w.shape], [float(x) for x in w.ravel()])
            for name, w in zip(LAYER_NAMES, weights)]
    return spark.createDataFrame(rows, TENSORS_SCHEMA)


def save_version(spark: SparkSession, store: str, model: Autoencoder, saved_at) -> None:
    """Append one version to a store folder (three Parquet tables, one folder per version)."""
    runs = spark.createDataFrame([(model.version, saved_at, model.ld, model.lr)], RUNS_SCHEMA)
    scalers = spark.createDataFrame(
        [(model.version, f, i, float(model.data_min[i]), float(model.data_max[i])) for i, f in enumerate(FEATURES)],
        SCALERS_SCHEMA)
    for name, df in (("ae_runs", runs), ("ae_tensors", tensors_frame(spark, model.version, model.weights)),
                     ("ae_scalers", scalers)):
        df.coalesce(1).write.parquet(f"{store}/{name}.parquet/version={model.version}")
