"""Spark session defaults and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and coalesces
# partitions from runtime sizes, the skew-join rule splits oversized partitions,
# dynamic partition overwrite replaces only the partitions a write touches, the
# cleaner removes reliable-checkpoint files once nothing references them, and a
# UTC session keeps date arithmetic independent of the host's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "chanscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, leave ``master`` unset so the launcher decides, and set
    ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, laptops), a
    fresh local folder is created and recorded in the session.  On a cluster the
    setting must be configured, because a machine-local folder is not visible to
    executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    active = current.get() if current.isDefined() else None
    root = sc.getConf().get("spark.checkpoint.dir", None) or active
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="chanscope-")
    if not active:
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
