"""Session settings and shared locations for cohort jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every cohort job relies on: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_DIR_KEY = "methylframe.output.dir"


def build_session(master: str | None = None, app_name: str = "methylframe", **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share for intermediate tables.

    Where the session names none, a session on one machine takes a temporary
    folder for good; on a cluster that is an error, as executors don't share
    local folders.
    """
    found = checkpoint_dir(spark)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Name a folder that all executors share in spark.checkpoint.dir")
        found = tempfile.mkdtemp(prefix="methylframe-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, so that later steps read it instead of computing it again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def output_dir(spark: SparkSession) -> str:
    """Where jobs write their files when the caller names no folder.

    That is ``methylframe.output.dir``, or else a folder below the shared one.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    return configured.rstrip("/") if configured else shared_dir(spark).rstrip("/") + "/methylframe-output"
