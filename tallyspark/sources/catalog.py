"""Catalog tables, session staging and whole-file reads.

Typed tables are registered in Spark's catalog over Parquet folders; a
query result can be materialized as a new table; rows reused within a
session are staged as a cached temporary view and released afterwards; a
folder of documents is read one row per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _free_name(spark: SparkSession, name: str, database: str | None) -> str:
    """The qualified name, with an earlier external table of that name taken off the catalog.

    Only an external table's catalog entry goes, its files stay; a managed
    table of that name is an error.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"{database}.{name}" if database else name
    if spark.catalog.tableExists(qualified):
        if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
            raise ValueError(f"{qualified} is a managed table; drop it explicitly before replacing it")
        spark.sql("DROP TABLE " + ".".join(f"`{part}`" for part in qualified.split(".")))
    return qualified


def create_table(spark: SparkSession, name: str, schema: str | StructType, path: str, database: str | None = None) -> str:
    """Replace the catalog entry ``name`` with an empty typed Parquet table at the new ``path``.

    ``path`` must not exist yet. Returns the qualified name. Constraints are not
    enforced by Parquet; the integrity checks report their violations instead.
    """
    qualified = _free_name(spark, name, database)
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    spark.createDataFrame([], struct).write.parquet(path)
    spark.catalog.createTable(qualified, path=path, source="parquet", schema=struct)
    return qualified


def create_table_as(df: DataFrame, name: str, path: str, database: str | None = None) -> DataFrame:
    """Materialize a query as a new table at ``path``, with the query's column names and types, and return it read back."""
    qualified = _free_name(df.sparkSession, name, database)
    df.write.option("path", path).saveAsTable(qualified)
    return df.sparkSession.table(qualified)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Stage rows for reuse within a session: cached and visible as ``name`` until the block ends, in whatever way.

    Results that outlive the block must be written within it. A view of that name must not exist yet.
    """
    df.createTempView(name)
    try:
        df.cache()
        yield df.sparkSession.table(name)
    finally:
        df.unpersist()
        df.sparkSession.catalog.dropTempView(name)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` (a folder or glob): its path and its whole text, as it stands in the file.

    Spark's file scan passes over empty files; they are added from its list of
    files, which the driver holds for any scan, and give empty text.
    """
    files = spark.read.text(path, wholetext=True)
    texts = files.select(F.input_file_name().alias("path"), F.col("value").alias("text"))
    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "path string")
    return listed.join(texts, "path", "left").select("path", F.coalesce("text", F.lit("")).alias("text"))
