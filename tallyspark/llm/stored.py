"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.sources.workspace import job_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage: later steps reread files that every executor can
    reach, so a lost executor costs no recomputation, and values that depend
    on how rows were spread over tasks stay as they were written.
    """
    path = job_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
