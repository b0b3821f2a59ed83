"""Session settings every job relies on, and the shared folder for state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job needs regardless of who built the session: UTC for every
# date and day boundary, adaptive execution for runtime broadcast decisions,
# skew splitting and partition coalescing.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and job state, with its URI scheme.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it. A session on
    one machine (``local[...]``) that has none gets a fresh folder; anywhere
    else a missing setting is an error, because executors don't see each
    other's disks.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = "file://" + tempfile.mkdtemp(prefix="stationlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return "/".join([shared_dir(spark).rstrip("/"), purpose, uuid.uuid4().hex])


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return that table.

    Later steps then start from stored files: the work before them is done
    once, and a lost executor costs a reread instead of a recomputation.
    Spark deletes the shuffle files of finished work only when its driver
    collects garbage; asking for that here keeps a job's disk use to that of its largest step.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
