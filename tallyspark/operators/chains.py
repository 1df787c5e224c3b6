"""Chains of links: rows that name the row after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.workspace import ensure_checkpoint_dir


def follow_links(links: DataFrame) -> DataFrame:
    """The end of every chain, as ``id``, ``last`` and ``steps`` (links followed, at least 1).

    ``links`` holds ``id`` (unique) and ``next``, neither NULL. A chain ends at
    the first id that has no link. ``last`` and ``steps`` are NULL where the
    links lead into a circle.

    Every turn joins each row with the row it has reached so far and takes over
    all that row's steps, so a chain of n links takes about log2(n) turns. A
    turn in which no chain ends shows that the open rows reach open rows only:
    these run in circles. Turns are checkpointed, so the plan stays short.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = links.select("id", F.col("next").alias("last"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("ended")).checkpoint()
    still_open, before = state.count(), None
    while still_open and still_open != before:
        onward = state.select(
            F.col("id").alias("last"), F.col("last").alias("on"), F.col("steps").alias("more"), F.col("ended").alias("on_ended")
        )
        # An id without a link finds no partner: the chain ends there, in this turn and all later ones.
        state = (
            state.join(onward, "last", "left")
            .select(
                "id",
                F.coalesce("on", "last").alias("last"),
                (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                F.coalesce("on_ended", F.lit(True)).alias("ended"),
            )
            .checkpoint()
        )
        before, still_open = still_open, state.where(~F.col("ended")).count()
    return state.select("id", *[F.when(F.col("ended"), F.col(c)).alias(c) for c in ("last", "steps")])
