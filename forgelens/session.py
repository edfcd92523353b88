"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for all timestamp maths and
# adaptive execution so joins and skewed partitions are re-planned at runtime.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "forgelens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # repeated keys are valid JSON


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir``). Only a local-mode
    session that names none gets a fresh private folder; on a cluster a
    machine-local folder would not survive the loss of an executor, so the
    setting is required there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="forgelens-ckpt-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the files one run of a job writes, under the shared root."""
    root = checkpoint_root(spark)
    return f"{root}/forgelens/{job}/{uuid.uuid4().hex}"


def materialized(spark: SparkSession, df):
    """Compute ``df`` once and cut its lineage in the shared checkpoint folder.

    The rows are cached while the checkpoint is written, so they are computed
    a single time; later readers use the checkpoint files, which survive the
    loss of any executor.
    """
    checkpoint_root(spark)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
