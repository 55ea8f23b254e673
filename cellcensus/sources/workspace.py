"""The shared folder that jobs write intermediate tables, checkpoints and outputs to.

On a cluster this is the folder named by ``spark.checkpoint.dir``: it is on
shared storage and survives the loss of any executor. The library never picks a
machine-local folder itself; callers that run without that setting (tests, a
laptop) set it on the session first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotConfigured(RuntimeError):
    pass


def work_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; raises when it is not configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a shared folder (or call SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the workspace for one run of one job; nothing else writes there."""
    return f"{work_root(spark)}/cellcensus/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the workspace when the context has no folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/cellcensus/rdd-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and start a fresh lineage from it.

    Used by iterative jobs so that plans do not grow with every iteration and a
    lost executor is recovered from the checkpoint instead of from scratch.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    A checkpoint hands what the optimizer knows about its columns on to the next plan. In loops that join tables with
    themselves this knowledge grows with each step, until planning takes longer than the work. A table has none.
    """
    path = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
