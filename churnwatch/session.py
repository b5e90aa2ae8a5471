"""Where jobs keep their outputs, checkpoints and model artifacts.

Everything a job writes goes under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (a local session,
as in tests) does the library create a folder of its own and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = tempfile.mkdtemp(prefix="churnwatch-")
    sc.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder of its own for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", job, run_id or uuid.uuid4().hex)


def store_dir(spark: SparkSession, name: str) -> str:
    """A long-lived folder shared by runs, such as the model store or run log."""
    return os.path.join(shared_dir(spark), name)
