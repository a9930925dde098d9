"""Traversal random-forest jobs: fit, search, versioned training, evaluation and explanation.

A training run searches the hyper-parameters on the training rows, refits the
best setting on all of them and saves the model with its trial table under a
``yyyyMMdd_HHmmss`` version, the time of saving, in a model store below the work
folder.  The store's ``runs`` table gives each finished version the fingerprint of
its labelled rows.

``train_traversal_model`` trains on every call.  The search, evaluation and Shapley
jobs reuse a version only if its labelled rows are those of their own clock and
tables, so that no test row was trained on.  Importances and detection take the
latest version.  A job that finds no version to use trains one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.clock import resolve_now
from logsentry.functions.urls import FEATURES, url_features
from logsentry.operators import forest as rf
from logsentry.operators.metrics import classification_report, confusion_cells
from logsentry.operators.sampling import first_k_by_hash, with_folds
from logsentry.plans import traversal
from logsentry.session import dataset_dir, new_version, path_exists, report_dir, work_dir
from logsentry.sources.sinks import write_csv
from logsentry.sources.waf import read_table

SEED = 42
BACKGROUND_ROWS = 100
TRIAL_SCHEMA = ("trial int, num_trees int, max_depth int, min_rows_per_leaf int, feature_fraction double, "
                "mean_accuracy double, is_best boolean")
RUN_SCHEMA = "version string, labelled_rows string"
PREDICTION_COLUMNS = ["doc_id", "label", "prediction", "probability"]


def training_frames(spark: SparkSession, root: str, now=None, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(training rows with folds, test rows), both with the five features.

    They are checkpointed, since a run reads them many times and the logs should be read once.
    """
    work_dir(spark)
    labelled = traversal.labelled_features(traversal.traversal_labelled_set(spark, root, now))
    split = traversal.split_labelled(labelled, seed).checkpoint()
    train = with_folds(split.where(F.col("split") == "train"), F.col("doc_id"), 3, seed, ["label"])
    return train.checkpoint(), split.where(F.col("split") == "test")


def traversal_forest_fit(spark: SparkSession, root: str, now=None) -> DataFrame:
    """A default forest (100 trees, unlimited depth, sqrt features) fitted on the training rows."""
    train, test = training_frames(spark, root, now)
    model = rf.fit(train, rf.ForestParams(), SEED)
    return rf.predict(model, test).select(*PREDICTION_COLUMNS)


def _store(spark: SparkSession, root: str) -> str:
    return dataset_dir(spark, root, "traversal_forest")


def fingerprint(spark: SparkSession, root: str, now=None) -> str:
    """Identifies the labelled rows of a clock and tables folder, whatever their order."""
    return _fingerprint(traversal.traversal_labelled_set(spark, root, now))


def _fingerprint(labelled: DataFrame) -> str:
    row = labelled.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("doc_id", "label", "url_path"))).first()
    return f"{row[0]}:{row[1]}"


def train_and_save(spark: SparkSession, root: str, now=None, seed: int = SEED, trials: int = rf.TRIALS,
                   frames: tuple[DataFrame, DataFrame] | None = None) -> str:
    """Search, refit the best setting on all training rows, and save it as a new version."""
    now = resolve_now(spark, now)
    train, test = frames or training_frames(spark, root, now, seed)
    counts = rf.count_training_rows(train)
    results = rf.search_counts(spark, counts, trials=trials, seed=seed)
    best_id, best, _ = rf.best_trial(results)
    model = rf.fit_counts(spark, counts, best, seed)
    store = _store(spark, root)
    version = new_version(spark, store + "/{}")
    model.save(f"{store}/{version}/model")
    rows = [(t, p.num_trees, p.max_depth, p.min_rows_per_leaf, p.feature_fraction, acc, t == best_id)
            for t, p, acc in results]
    spark.createDataFrame(rows, TRIAL_SCHEMA).coalesce(1).write.parquet(f"{store}/{version}/trials")
    # Written last: a version that lacks its row here was never finished.
    labelled = train.select("doc_id", "label", "url_path").unionByName(test.select("doc_id", "label", "url_path"))
    list_version(spark, store, version, _fingerprint(labelled))
    return f"{store}/{version}"


def list_version(spark: SparkSession, store: str, version: str, labelled_rows: str | None = None) -> None:
    """Make a completely saved version known to the readers of ``store``."""
    run = [(version, labelled_rows)]
    spark.createDataFrame(run, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/runs")


def listed_versions(spark: SparkSession, store: str) -> list[str]:
    """The versions in ``store``, one for each training run, oldest first."""
    if not path_exists(spark, f"{store}/runs"):
        return []
    return sorted(r.version for r in spark.read.schema(RUN_SCHEMA).parquet(f"{store}/runs").distinct().collect())


def _newest(spark: SparkSession, root: str, labelled_rows: str | None = None) -> str | None:
    store = _store(spark, root)
    if not path_exists(spark, f"{store}/runs"):
        return None
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{store}/runs")
    if labelled_rows is not None:
        runs = runs.where(F.col("labelled_rows") == labelled_rows)
    version = runs.agg(F.max("version")).first()[0]
    return version and f"{store}/{version}"


def latest_run(spark: SparkSession, root: str, now=None) -> str:
    """The newest saved version of this tables folder, training one first when there is none."""
    return _newest(spark, root) or train_and_save(spark, root, now)


def matching_run(spark: SparkSession, root: str, now=None) -> str:
    """The newest version trained on this clock's labelled rows, training one first when there is none."""
    return _newest(spark, root, fingerprint(spark, root, now)) or train_and_save(spark, root, now)


def load_model(path: str) -> rf.Forest:
    return rf.Forest.load(SparkSession.active(), f"{path}/model")


def forest_trial_history(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Every trial of the search over this clock's training rows, in the order tried."""
    return spark.read.parquet(f"{matching_run(spark, root, now)}/trials").orderBy("trial")


def traversal_forest_search(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The winning setting of the search and its cross-validated accuracy."""
    trials = forest_trial_history(spark, root, now).where("is_best")
    return trials.select("num_trees", "max_depth", "min_rows_per_leaf", "feature_fraction",
                         F.col("mean_accuracy").alias("cv_accuracy"))


def held_out_predictions(spark: SparkSession, root: str, path: str, now=None) -> DataFrame:
    """The saved model's verdicts on the test rows of this clock."""
    return _predictions(path, training_frames(spark, root, now)[1])


def _predictions(path: str, test: DataFrame) -> DataFrame:
    return rf.predict(load_model(path), test).select(*PREDICTION_COLUMNS)


def train_traversal_model(spark: SparkSession, root: str, now=None, trials: int = rf.TRIALS) -> DataFrame:
    """Train and save a new forest, file the run's reports, and return its test-row predictions.

    The report folder gets CSV tables of the attack paths, the attack and benign rows, the
    confusion matrix, the per-class report, feature importances, mean Shapley values and row
    counts.
    """
    now = resolve_now(spark, now)
    frames = training_frames(spark, root, now)
    path = train_and_save(spark, root, now, trials=trials, frames=frames)
    predictions = _predictions(path, frames[1]).checkpoint()
    attacks, _, benign = traversal.labelled_parts(read_table(spark, root, "waf_events"), now)
    cells = confusion_cells(predictions)
    reports = {
        "attack_paths": traversal.attack_paths(spark, root, now),
        "attack_rows": attacks,
        "benign_rows": benign,
        "confusion_matrix": cells,
        "classification_report": classification_report(cells),
        "feature_importance": importance_table(spark, path),
        "shapley_summary": shapley_summary(explain(path, frames)),
        "row_counts": traversal.traversal_run_counts(spark, root, now),
    }
    folder = report_dir(spark, root, "train_traversal_model")
    for name, table in reports.items():
        write_csv(table, f"{folder}/{name}")
    return predictions


def forest_evaluation_report(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Per-class scores of the tuned forest on rows that it was not trained on."""
    return classification_report(confusion_cells(held_out_predictions(spark, root, matching_run(spark, root, now), now)))


def importance_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.createDataFrame(rf.importances(load_model(path)), "feature string, importance double")


def forest_feature_importance(spark: SparkSession, root: str, now=None) -> DataFrame:
    return importance_table(spark, latest_run(spark, root, now))


def forest_shapley_values(spark: SparkSession, root: str, now=None, seed: int = SEED) -> DataFrame:
    """Exact Shapley values of the attack probability per distinct test vector and feature.

    Their mean absolute value per feature is filed as a report.
    """
    values = explain(matching_run(spark, root, now), training_frames(spark, root, now, seed), seed).checkpoint()
    write_csv(shapley_summary(values), f"{report_dir(spark, root, 'forest_shapley_values')}/shapley_summary")
    return values


def explain(path: str, frames: tuple[DataFrame, DataFrame], seed: int = SEED) -> DataFrame:
    """Shapley values of a saved forest for the distinct test vectors of ``training_frames``."""
    model, (train, test) = load_model(path), frames
    # At most BACKGROUND_ROWS rows reach the driver: a bounded sample chosen by the seed.
    background = [tuple(r) for r in first_k_by_hash(train, F.col("doc_id"), BACKGROUND_ROWS, seed)
                  .select(*FEATURES).collect()]
    vectors = test.select(*FEATURES).distinct()
    return rf.shapley_values(model, vectors, background)


def shapley_summary(values: DataFrame) -> DataFrame:
    """Mean absolute Shapley value per feature."""
    return values.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))


def detect_traversal_with_model(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The detection report with the latest forest's verdict beside the signature's, and their union."""
    model = load_model(latest_run(spark, root, now))
    report = traversal.detect_traversal(spark, root, now)
    feats = report.select("*", *[c.alias(n) for n, c in url_features(F.col("url_path")).items()])
    scored = rf.predict(model, feats.withColumn("label", F.lit(0)))
    return scored.select(*traversal.REPORT_COLUMNS, F.col("prediction").alias("model_flag"),
                         F.greatest("rule_flag", "prediction").alias("either_flag"))
