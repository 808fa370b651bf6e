"""Session settings and the shared work area.

Jobs that write intermediate tables, stream checkpoints or report files put
them under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  Each run takes a fresh sub-folder, so concurrent or
repeated runs never clobber each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app: str = "revline", **conf: str) -> SparkSession:
    """A session with the settings the reports rely on (UTC, AQE, dynamic partition overwrite)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/revline/{name}-{uuid.uuid4().hex[:12]}"
