"""Spark session defaults for the jobs in this package."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC rendering of event times, adaptive query
# execution (runtime broadcast of small join sides, skew-join splitting,
# partition coalescing) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "adpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; the fallback is only
    used (and then recorded in the session) when that setting is unset, as in
    local tests.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the driver and all executors can reach.

    It is the one named in ``spark.checkpoint.dir``.  A local session without
    that setting gets a new temporary folder; on a cluster a local folder would
    scatter the parts over the executors' own disks, so there it is an error.
    """
    local = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return checkpoint_dir(spark, None if named or not local else tempfile.mkdtemp(prefix="adpulse-"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder, as compressed Parquet, and read it back.

    Used where one input feeds several passes (multi-pass order statistics,
    several scans over one device timeline): the upstream plan -- parsing,
    de-duplication -- then runs once instead of once per pass, and a lost
    executor does not force it to rerun.
    """
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
