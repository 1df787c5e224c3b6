"""Labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label: Column, rows: int) -> DataFrame:
    """About ``rows`` labelled documents at most, as ``id``, ``text`` and ``label``, chosen by a hash of the id.

    ``rows`` bounds what a model is fitted on whatever the corpus holds. Rows
    without an id or label are left out; of an id labelled twice, one label is taken.
    """
    known = (
        labels.select(F.col(id_col).cast("long").alias("id"), label.cast("int").alias("label"))
        .where("id is not null and label is not null")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    share = min(1.0, rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(_STEPS)) < int(share * _STEPS))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "id")
