"""Session helpers: where jobs write, and Spark settings the jobs rely on."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs write their tables, staging data and stream checkpoints below it.
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then recorded as the session's checkpoint directory.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def run_name() -> str:
    """A folder name for one run of a job; later runs sort after earlier ones."""
    return f"run={time.time_ns():020d}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write df once as Parquet under the shared folder and return it read back.

    This cuts the lineage (a lost executor recomputes from the written
    files) and, unlike a reliable RDD checkpoint, computes the plan once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
