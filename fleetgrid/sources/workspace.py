"""Where jobs write the tables they produce when no explicit path is given.

Jobs that store results (the density store, forecast files, fitted models)
accept an output path.  When none is given they write under the shared folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach
and which survives the loss of any one executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session has none."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir for this session")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/fleetgrid/{name}-{uuid.uuid4().hex[:12]}"
