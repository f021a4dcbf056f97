"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def get_session(app_name: str = "airshed", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    Wall-clock times are ``timestamp_ntz``; the session zone is pinned to UTC
    so that the few zoned conversions never shift them.  AQE stays on so that
    Spark re-plans joins and coalesces partitions from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh private folder; a cluster session without it
    is an error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running jobs")
        configured = tempfile.mkdtemp(prefix="airshed-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the working folder for one run of a job."""
    return f"{work_dir(spark)}/airshed-runs/{name}-{uuid.uuid4().hex[:12]}"
