"""Where jobs keep the tables they write: the session's shared checkpoint folder.

Jobs that persist state (report history, resumable runs, stream logs) take an explicit
path. When none is given they use a fresh folder under the folder named in
`spark.checkpoint.dir`, which must be storage that the driver and every executor reach. A
session without that setting uses a folder in its SQL warehouse, which serves a cluster only
if `spark.sql.warehouse.dir` names shared storage; by default it is local.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to one in the warehouse if it has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = sc.getConf().get("spark.checkpoint.dir")
        sc.setCheckpointDir(named or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job's outputs."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
