"""Session-level helpers: where jobs may write scratch tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder, since there the
    machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="workweb-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder for one written table."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` to a new table in the work folder and read it back.

    Cuts the lineage like a reliable checkpoint, and the re-read plan starts
    afresh: no constraints or statistics of earlier steps are carried along,
    which keeps planning time flat across the iterations of a loop.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
