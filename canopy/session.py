"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event times, adaptive execution (runtime
# broadcast of small sides, skew-join splitting, partition coalescing).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "canopy") -> SparkSession:
    """A local session for development and tests (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables under it, so it must be visible to every executor.
    Only a local-mode session without the setting (development, tests) gets a
    fresh folder under the local temp directory; on a cluster a missing
    setting is an error rather than a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="canopy-ckpt-")
    sc.setCheckpointDir(configured)
    return str(sc.getCheckpointDir())


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder of ``job`` over ``inputs``: the same in every session, so a stopped job finds its work again.

    It lies in the folder that ``spark.checkpoint.dir`` names.  A session
    without that setting has no place that outlives it and uses its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    name = hashlib.sha256("\n".join(i.rstrip("/") for i in inputs).encode("utf-8")).hexdigest()[:16]
    return f"{root.rstrip('/')}/{job}/{name}"
