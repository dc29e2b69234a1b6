"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder that the
cluster names in ``spark.checkpoint.dir``. That folder must be shared by all
executors (HDFS, an object store, a network mount). Only a local-mode session
without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


# Adaptive execution settings the jobs rely on: runtime broadcast only after a
# side has been measured, splitting of skewed join partitions (one movie may
# hold a large share of all reviews) and right-sized write tasks.
ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone (review months are UTC calendar months) and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    for key, value in ADAPTIVE.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="reviewflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint root; Spark makes the folder on the first write."""
    root = checkpoint_root(spark)
    return f"{root}/reviewflow/{purpose}/{uuid.uuid4().hex}"
