"""Session-level settings the jobs read: checkpoint and output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs keep stream progress and lineage cuts there.  The folder must be on
    storage every executor can reach, so it is never invented here.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints (for example on HDFS or object storage)"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_checkpoint_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """The folder of the session's warehouse, where output tables live by default."""
    root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")
