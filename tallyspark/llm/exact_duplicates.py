"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition becomes one run: its rows' text digests, sorted. Runs
are merged ``fan_in`` at a time in rounds, as in a binomial reduction, until
one run is left; each level holds one entry per text and run, with the
retained id and the number of rows below it. The result then travels back
down the tree, so no task ever handles more rows of one text than a run or a
merge level holds, however many copies the text has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stored import stored

# Three independent properties of the text: rows merge only when all agree, which verifies the digest.
_KEY = ["_sha", "_bytes", "_check"]


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fan_in: int = 16
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` names the id that stays of equal texts, ``smallest`` or ``largest``.
    A null text counts as empty. A null id is never retained while its text has
    another id. Rows repeated whole, id included, are copies of each other: all
    are counted, and all are marked kept where their id is. Other columns of
    ``docs`` are ignored, whatever their names; an empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("_id"),
            F.unhex(F.sha2(text, 256)).alias("_sha"),
            F.octet_length(text).alias("_bytes"),
            F.xxhash64(text).alias("_check"),
            F.spark_partition_id().alias("_run"),
        ).sortWithinPartitions("_sha"),
        "exact_duplicates",
    )
    leaves = rows.groupBy("_run", *_KEY).agg(pick("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    runs = (rows.agg(F.max("_run")).first()[0] or 0) + 1
    level = leaves
    while runs > 1:
        merged_run = F.floor(F.col("_run") / fan_in).cast("int").alias("_run")
        level = level.groupBy(merged_run, *_KEY).agg(pick("_keep").alias("_keep"), F.sum("_size").alias("_size"))
        runs = -(-runs // fan_in)
    groups = level.where("_size > 1").select(*_KEY, "_keep", "_size")
    repeated = leaves.select("_run", *_KEY).join(groups, _KEY)
    found = rows.join(repeated, ["_run", *_KEY], "left")
    keep_id = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return found.select(
        F.col("_id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def without_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """The rows of ``docs`` whose text stays, with their columns. Rows repeated whole remain as they are."""
    dropped = exact_duplicates(docs, id_col, text_col, keep).where(~F.col("kept"))
    gone = dropped.select(F.col(id_col).alias("_id"), F.unhex("text_sha256").alias("_sha"))
    sha = F.unhex(F.sha2(F.coalesce(docs[text_col], F.lit("")), 256))
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_id"]) & (sha == gone["_sha"]), "left_anti")
