"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that the stage before it kept,
and the folder of the tables, and returns a DataFrame. ``run`` applies them
in turn and stores every stage's result, so that a lost executor or a failed
stage never repeats earlier ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.decontamination import without_benchmark_leaks
from tallyspark.llm.exact_duplicates import without_exact_duplicates
from tallyspark.llm.near_duplicates import without_near_duplicates
from tallyspark.llm.packing import assemble_sequences, pack_documents
from tallyspark.llm.quality import fit_quality, without_low_quality
from tallyspark.llm.stored import stored
from tallyspark.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return without_low_quality(docs, fit_quality(docs, labels, F.col("quality")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest id."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most of its wording: the one with the smallest id."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without_benchmark_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2048 token ids, with the documents in each."""
    return assemble_sequences(pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline/" + name.replace(" ", "_"))
    return docs
