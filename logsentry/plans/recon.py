"""Reconnaissance jobs: profile selection, autoencoder scoring, training and reports.

Detection aggregates five-minute client profiles, keeps those on active sites,
scores them with the latest stored autoencoder and
flags scores strictly above the batch's exact 99th percentile.  Training takes
an exact, reproducible 10% sample of one day's profiles, fits min-max bounds on
it, and trains every search candidate, fold model and refit in the same
data-parallel passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.clock import day_range, resolve_now
from logsentry.functions.timewin import between_half_open, utc_date
from logsentry.operators import autoencoder as ae
from logsentry.operators.networks import vps_status
from logsentry.operators.profiles import FEATURES, KEY, PROFILE_COLUMNS, client_profiles, fill_missing_metrics
from logsentry.operators.quantiles import flag_above, percentile_by_group
from logsentry.operators.ranking import top_k, top_k_per_group
from logsentry.operators.sampling import exact_sample, key_text, seeded_hash, with_folds
from logsentry.session import dataset_dir, new_version, path_exists, report_dir, use_utc, work_dir
from logsentry.sources.models import Autoencoder, latest_model_summary, load_latest, read_store, save_version, \
    tensors_frame
from logsentry.sources.sinks import write_csv
from logsentry.sources.sites import active_domains
from logsentry.sources.waf import read_logs, read_table

SEED = 42
SAMPLE_FRACTION = 0.1
FOLDS = 3
TRIALS = 15
LD_RANGE = (3, 5)
LR_RANGE = (1e-4, 1e-2)
DEFAULT_LD, DEFAULT_LR = 4, 0.001
QUANTILE = 0.99
TOP = 10
TRAINING_DAYS_BACK = 10
DETECTION_MINUTES = 5
# Partitions that train side by side and are averaged after each epoch.  The trained model depends
# on this number, so it is a setting and does not follow the row count.
TRAINING_PARTITIONS = 4
THRESHOLD_SCHEMA = "quantile double, profiles bigint, threshold double"
SCORED_COLUMNS = PROFILE_COLUMNS + ["anomaly_score", "is_anomaly"]


def _setup(spark: SparkSession) -> None:
    use_utc(spark)


def profiles_between(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Profiles of the rows with ts in [start, end), on active sites, missing metrics as 0."""
    logs = read_logs(spark, root)
    if start is not None:
        logs = logs.where(between_half_open(F.col("ts"), start, end))
    domains = active_domains(read_table(spark, root, "site_pages"))
    return fill_missing_metrics(client_profiles(logs, domains=domains)).select(*PROFILE_COLUMNS)


def latest_recon_model(spark: SparkSession, root: str) -> DataFrame:
    """The most recent stored model: version, saved_at, ld, lr, scaler bounds, parameter count."""
    return latest_model_summary(*read_store(spark, root))


def score_profiles(profiles: DataFrame, model: Autoencoder) -> DataFrame:
    """Scored profiles, checkpointed to the shared work folder.

    The exact percentile reads the scores several times; the checkpoint keeps
    that from re-running the profile aggregation over the logs, and cuts the
    lineage so a lost executor does not recompute it either.
    """
    work_dir(profiles.sparkSession)
    scored = ae.with_anomaly_score(profiles, model.weights, model.data_min, model.data_max)
    return scored.checkpoint(eager=True)


def detection_window(now):
    start, _ = day_range(now, 1)
    return start, start + timedelta(minutes=DETECTION_MINUTES)


def detect_recon(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Yesterday's first five-minute window, scored and flagged above the batch's p99."""
    _setup(spark)
    start, end = detection_window(resolve_now(spark, now))
    scored = score_profiles(profiles_between(spark, root, start, end), load_latest(*read_store(spark, root)))
    return flag_above(scored, [], "anomaly_score", QUANTILE).select(*SCORED_COLUMNS)


def file_scores(scored: DataFrame, folder: str) -> None:
    """CSV reports of a scored batch: all profiles, the threshold, and the ten highest scores."""
    write_csv(scored, f"{folder}/scored_profiles")
    write_csv(batch_threshold(scored), f"{folder}/threshold")
    write_csv(top_anomalies(scored), f"{folder}/top_anomalies")


def batch_threshold(scores: DataFrame) -> DataFrame:
    """scored, threshold and flagged of one batch of scores, as one row (null threshold when empty)."""
    counts = scores.agg(F.count("anomaly_score").cast("bigint").alias("scored"),
                        F.count_if("is_anomaly").cast("bigint").alias("flagged"))
    thresholds = percentile_by_group(scores, [], "anomaly_score", QUANTILE).select("threshold")
    one = F.lit(0).alias("__one")
    return (counts.select("*", one).join(thresholds.select("*", one), "__one", "left")
            .select("scored", "threshold", "flagged"))


def recon_batch_threshold(spark: SparkSession, root: str, now=None) -> DataFrame:
    return batch_threshold(detect_recon(spark, root, now))


def top_anomalies(scored: DataFrame, k: int = TOP) -> DataFrame:
    order = [F.col("anomaly_score").desc(), *[F.col(c).asc() for c in KEY]]
    return top_k(scored, k, order).select("rank", *KEY, "anomaly_score", "is_anomaly")


def recon_top_anomalies(spark: SparkSession, root: str, now=None) -> DataFrame:
    return top_anomalies(detect_recon(spark, root, now))


def recon_score_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every profile of the history on active sites, scored with the latest stored model."""
    _setup(spark)
    scored = score_profiles(profiles_between(spark, root), load_latest(*read_store(spark, root)))
    return scored.select(*KEY, "anomaly_score")


def recon_detect_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfilled scores flagged against the p99 of their own window."""
    return flag_above(recon_score_backfill(spark, root), ["window_start"], "anomaly_score", QUANTILE).select(
        *KEY, "anomaly_score", "is_anomaly")


def recon_top_anomalies_daily(spark: SparkSession, root: str) -> DataFrame:
    scored = recon_score_backfill(spark, root).withColumn("day", utc_date(F.col("window_start")))
    order = [F.col("anomaly_score").desc(), *[F.col(c).asc() for c in KEY]]
    return top_k_per_group(scored, ["day"], TOP, order).select("day", "rank", *KEY, "anomaly_score")


def recon_anomalies_with_network(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Flagged profiles of a detection run with the owning network and VPS status of each client."""
    return _with_network(spark, root, detect_recon(spark, root, now).where("is_anomaly"))


def recon_alert_history(spark: SparkSession, root: str) -> DataFrame:
    """The flagged profiles of every window of the history, with network and VPS status."""
    return _with_network(spark, root, recon_detect_backfill(spark, root).where("is_anomaly"))


def _with_network(spark: SparkSession, root: str, flagged: DataFrame) -> DataFrame:
    flagged = flagged.select(*KEY, "anomaly_score")
    status = vps_status(flagged.select("client_ip").distinct(), read_table(spark, root, "asn_networks"))
    return (flagged.join(status, "client_ip", "left")
            .select(*KEY, "anomaly_score", "network", "asn", "org", F.coalesce("is_vps", F.lit(False)).alias("is_vps"),
                    "vps_provider"))


def recon_alert_causes(spark: SparkSession, root: str) -> DataFrame:
    """Nine rows for each alert of the history: a metric, what the model expected, and its share of the score."""
    _setup(spark)
    model = load_latest(*read_store(spark, root))
    scored = score_profiles(profiles_between(spark, root), model)
    alerts = flag_above(scored, ["window_start"], "anomaly_score", QUANTILE).where("is_anomaly")
    rebuilt = ae.with_reconstruction(alerts, model.weights, model.data_min, model.data_max)
    parts = []
    for i, (name, scaled) in enumerate(zip(FEATURES, ae.scaled_features(model.data_min, model.data_max))):
        lo, span = float(model.data_min[i]), float(model.data_max[i] - model.data_min[i]) or 1.0
        output = F.col("reconstruction")[i]
        parts.append(F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"),
                              (output * span + lo).alias("expected"), F.pow(output - scaled, 2).alias("error")))
    causes = rebuilt.select(*KEY, F.array(*parts).alias("parts"))
    total = F.aggregate("parts", F.lit(0.0), lambda acc, part: acc + part["error"])
    return (causes.select(*KEY, total.alias("total"), F.inline("parts"))
            .select(*KEY, "feature", "value", "expected", (F.col("error") / F.col("total")).alias("share")))


def recon_model_drift(spark: SparkSession, root: str) -> DataFrame:
    """For each day and stored model: mean and 99th-percentile score, and profiles outside the scaler's bounds."""
    _setup(spark)
    work_dir(spark)
    runs, tensors, scalers = read_store(spark, root)
    profiles = profiles_between(spark, root).withColumn("day", utc_date(F.col("window_start"))).checkpoint()
    scored = None
    # One pass over the profiles for each stored version.
    for (version,) in runs.select("version").distinct().collect():
        model = load_latest(runs.where(F.col("version") == version), tensors, scalers)
        outside = F.lit(False)
        for name, lo, hi in zip(FEATURES, model.data_min, model.data_max):
            outside = outside | (F.col(name) < float(lo)) | (F.col(name) > float(hi))
        one = ae.with_anomaly_score(profiles, model.weights, model.data_min, model.data_max).select(
            "day", F.lit(version).alias("version"), "anomaly_score", outside.alias("outside"))
        scored = one if scored is None else scored.unionByName(one)
    if scored is None:
        raise ValueError("the model store holds no version")
    scored = scored.checkpoint()
    keys = ["day", "version"]
    means = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("profiles"), F.avg("anomaly_score").alias("mean_score"),
                                      F.count_if("outside").alias("out_of_range"))
    tails = percentile_by_group(scored, keys, "anomaly_score", QUANTILE, out="p99_score").drop("n")
    return means.join(tails, keys).select(*keys, "profiles", "mean_score", "p99_score", "out_of_range")


def calibrate(spark: SparkSession, root: str, store: str | None = None, now=None) -> tuple[Autoencoder, float | None]:
    """The latest model and its threshold: the 99th percentile of its scores on the training day's profiles.

    The threshold is stored with the model's version and computed only once for it.  It is null
    if the training day has no profiles.
    """
    model = load_latest(*read_store(spark, root))
    path = f"{store or dataset_dir(spark, root, 'recon_thresholds')}/version={model.version}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        scored = score_profiles(recon_training_profiles(spark, root, now), model)
        found = percentile_by_group(scored, [], "anomaly_score", QUANTILE).first()
        row = [(QUANTILE, found.n if found else 0, found.threshold if found else None)]
        spark.createDataFrame(row, THRESHOLD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return model, spark.read.schema(THRESHOLD_SCHEMA).parquet(path).first().threshold


# ---------------------------------------------------------------- training

def _bucket_key():
    return key_text("client_ip", "host_name", "__ws_micros")


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("__ws_micros", F.unix_micros("window_start"))


def recon_training_profiles(spark: SparkSession, root: str, now=None) -> DataFrame:
    """One earlier day's profiles, checkpointed, since sampling and folds read them several times."""
    _setup(spark)
    work_dir(spark)
    start, end = day_range(resolve_now(spark, now), TRAINING_DAYS_BACK)
    return profiles_between(spark, root, start, end).checkpoint()


def training_sample(profiles: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED,
                    min_rows: int = FOLDS) -> DataFrame:
    """Exactly round(fraction * n) profiles chosen by a seeded hash of the bucket key."""
    sample = exact_sample(_keyed(profiles), _bucket_key(), fraction, seed).drop("__ws_micros")
    chosen = sample.count()
    if chosen < min_rows:
        raise ValueError(f"the training sample has {chosen} rows, fewer than the {min_rows} folds")
    return sample


def recon_training_sample(spark: SparkSession, root: str, now=None) -> DataFrame:
    return training_sample(recon_training_profiles(spark, root, now))


def sample_folds(sample: DataFrame, seed: int = SEED, k: int = FOLDS) -> DataFrame:
    return with_folds(_keyed(sample), _bucket_key(), k, seed).drop("__ws_micros")


def recon_folds(spark: SparkSession, root: str, now=None) -> DataFrame:
    return sample_folds(recon_training_sample(spark, root, now)).select(*KEY, "fold")


@dataclass
class TrainingData:
    frame: DataFrame  # scaled features __x0..__x8, fold, __order, plus the profile columns
    data_min: np.ndarray
    data_max: np.ndarray
    n_rows: int


def prepare_training(sample: DataFrame, seed: int = SEED, partitions: int = TRAINING_PARTITIONS) -> TrainingData:
    """Fit min-max bounds on the sample, scale it, assign folds, and checkpoint it for the epochs."""
    bounds = sample.agg(*[F.min(c).cast("double").alias(f"min_{i}") for i, c in enumerate(FEATURES)],
                        *[F.max(c).cast("double").alias(f"max_{i}") for i, c in enumerate(FEATURES)]).first()
    lo = np.array([bounds[f"min_{i}"] for i in range(len(FEATURES))])
    hi = np.array([bounds[f"max_{i}"] for i in range(len(FEATURES))])
    folded = sample_folds(sample, seed)
    keyed = _keyed(folded)
    staged = keyed.select("*", *ae.scaled_features(lo, hi), seeded_hash(_bucket_key(), seed + 1).alias("__order"))
    n = staged.count()
    frame = staged.drop("__ws_micros").repartition(partitions, "__order").checkpoint(eager=True)
    return TrainingData(frame, lo, hi, n)


SCALED = [f"__x{i}" for i in range(len(FEATURES))]


def search_trials(seed: int = SEED, trials: int = TRIALS) -> list[tuple[int, int, float]]:
    """(trial, ld, lr) candidates: ld uniform in 3..5, lr log-uniform in [1e-4, 1e-2]."""
    rng = np.random.default_rng(seed)
    out = []
    for t in range(1, trials + 1):
        ld = int(rng.integers(LD_RANGE[0], LD_RANGE[1] + 1))
        lr = float(10 ** rng.uniform(np.log10(LR_RANGE[0]), np.log10(LR_RANGE[1])))
        out.append((t, ld, lr))
    return out


@dataclass
class SearchResult:
    trials: list[tuple[int, int, float, float]]  # trial, ld, lr, mean_val_error
    best_trial: int
    refit: ae.ModelSpec


def run_search(data: TrainingData, seed: int = SEED) -> SearchResult:
    """Train every (trial, fold) model and every trial's refit together; pick the least held-out error."""
    specs = []
    candidates = search_trials(seed)
    for t, ld, lr in candidates:
        for f in range(FOLDS):
            specs.append(ae.ModelSpec(model_id=t * 10 + f, ld=ld, lr=lr, holdout=f))
        specs.append(ae.ModelSpec(model_id=t * 10 + 9, ld=ld, lr=lr, holdout=-1))
    ae.train_models(data.frame, SCALED, specs, seed=seed)
    errors = ae.held_out_errors(data.frame, SCALED, [s for s in specs if s.holdout >= 0])
    results = []
    for t, ld, lr in candidates:
        per_fold = [errors.get(t * 10 + f, float("nan")) for f in range(FOLDS)]
        results.append((t, ld, lr, float(np.mean(per_fold))))
    best = min(results, key=lambda r: (r[3], r[0]))[0]
    refit = next(s for s in specs if s.model_id == best * 10 + 9)
    return SearchResult(results, best, refit)


def save_best(spark: SparkSession, data: TrainingData, result: SearchResult, now, store: str) -> Autoencoder:
    """Save the winner of a search, trained on the whole sample, with its setting as a new version."""
    version = new_version(spark, store + "/ae_runs.parquet/version={}")
    model = Autoencoder(version, result.refit.ld, result.refit.lr, result.refit.weights, data.data_min, data.data_max)
    save_version(spark, store, model, now)
    return model


def autoencoder_search(spark: SparkSession, root: str, now=None, store: str | None = None) -> DataFrame:
    """Every trial of the search with its held-out error; the best one's model is saved as a new version."""
    now = resolve_now(spark, now)
    data = prepare_training(recon_training_sample(spark, root, now))
    result = run_search(data)
    save_best(spark, data, result, now, store or dataset_dir(spark, root, "recon_models"))
    rows = [(t, ld, lr, err, t == result.best_trial) for t, ld, lr, err in result.trials]
    return spark.createDataFrame(rows, "trial int, ld int, lr double, mean_val_error double, is_best boolean")


def autoencoder_fit(spark: SparkSession, root: str, now=None) -> DataFrame:
    """One model with the default latent width and learning rate, as its eight tensors."""
    data = prepare_training(recon_training_sample(spark, root, now))
    (spec,) = ae.train_models(data.frame, SCALED, [ae.ModelSpec(0, DEFAULT_LD, DEFAULT_LR)], seed=SEED)
    return tensors_frame(spark, "", spec.weights).drop("version")


def train_recon(spark: SparkSession, root: str, now=None, store: str | None = None) -> tuple[DataFrame, Autoencoder]:
    """Search, refit, save a version, and score the sample with the refitted model."""
    now = resolve_now(spark, now)
    data = prepare_training(recon_training_sample(spark, root, now))
    result = run_search(data)
    model = save_best(spark, data, result, now, store or dataset_dir(spark, root, "recon_models"))
    scored = ae.with_anomaly_score(data.frame.select(*PROFILE_COLUMNS), model.weights, model.data_min,
                                   model.data_max)
    flagged = flag_above(scored, [], "anomaly_score", QUANTILE)
    out = flagged.select(*PROFILE_COLUMNS, F.lit(model.ld).cast("int").alias("best_ld"),
                         F.lit(model.lr).cast("double").alias("best_lr"), "anomaly_score", "is_anomaly")
    return out, model


def train_recon_model(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Train and save a new version; file the scored sample, its threshold and its ten highest scores."""
    scored = train_recon(spark, root, now)[0].checkpoint()
    file_scores(scored, report_dir(spark, root, "train_recon_model"))
    return scored
