"""Spark session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every keyward job relies on: UTC wall clock for naive timestamps,
# adaptive execution (runtime broadcast conversion, partition coalescing and
# skewed-partition splitting), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "keyward",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with keyward's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and output tables.

    It is the folder named by ``spark.checkpoint.dir``. When that is unset and
    Spark runs in local mode, a fresh local folder is created and registered;
    on a cluster an unset setting is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="keyward-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running keyward jobs")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, one per run."""
    return f"{shared_root(spark)}/keyward/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))
