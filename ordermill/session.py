"""Session helpers: shared scratch folders and lineage cuts.

Jobs that write intermediate results (exports, staged tables, checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage (HDFS, S3, GCS, ...) so that every executor
sees it and lost executors do not lose data.  Nothing here invents a
machine-local folder: if the setting is missing the caller has to set it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs that stage data"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/ordermill/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into reliable checkpoint files and return a DataFrame over them.

    Used before overwriting a table that the plan itself reads, and inside
    iterative algorithms so that plans stay short.  Reliable checkpoints
    survive the loss of the executors that computed them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch folder and return the rows from there.

    For results that several reports read: each then reads only the columns
    it needs, and the plan that made them runs once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
