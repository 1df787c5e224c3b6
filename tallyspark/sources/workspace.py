"""Where jobs write the tables they produce.

Jobs that write (next catalog states, laid-out orders, exported files,
stream checkpoints) put their output under the cluster's shared folder:
``spark.checkpoint.dir`` when the session names one, else the SQL
warehouse folder. Each run takes a fresh sub-folder, so a rerun never
overwrites an earlier result and no job deletes a path it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{shared_folder(spark)}/tallyspark/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder the session already names."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    sc.setCheckpointDir(f"{shared_folder(spark)}/tallyspark/_checkpoints")
