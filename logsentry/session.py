"""Session helpers: building a session, UTC time, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from logsentry.clock import version_stamp

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "logsentry", shuffle_partitions: int | None = None,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings these jobs assume: UTC, AQE and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All log times are UTC; date and text conversions follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep model stores, merged tables and stream checkpoints below it.  On a
    cluster it must be a shared file system path; it is never invented here.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        jvm_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jvm_dir.get() if jvm_dir.isDefined() else None
    if not configured:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def dataset_dir(spark: SparkSession, root: str, name: str) -> str:
    """A folder under the work dir reserved for outputs derived from ``root``."""
    digest = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/logsentry/{digest}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def new_version(spark: SparkSession, pattern: str) -> str:
    """A version name ``yyyyMMdd_HHmmss``, from the present time on, whose path ``pattern.format(name)`` is free."""
    at = datetime.now(timezone.utc)
    while path_exists(spark, pattern.format(version_stamp(at))):
        at += timedelta(seconds=1)
    return version_stamp(at)


def report_dir(spark: SparkSession, root: str, job: str) -> str:
    """A new folder for the report files of one run of a job; earlier runs keep theirs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    return dataset_dir(spark, root, f"reports/{job}/{stamp}-{uuid.uuid4().hex[:8]}")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs that run Python on executors (pandas UDFs, ``mapInArrow``) need the package
    there.  The calling process zips it and ``addPyFile`` hands it to the executors, so
    no folder has to be shared for it.
    """
    context_id = spark.sparkContext.applicationId
    if context_id in _shipped:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="logsentry-code-")) / "logsentry.zip"
    with zipfile.ZipFile(target, "w") as archive:
        for path in sorted(package.rglob("*")):
            if path.suffix in (".py", ".sql"):
                archive.write(path, path.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(target))
    _shipped.add(context_id)
