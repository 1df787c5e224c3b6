"""The table of stored report replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.changes import insert_with_identity
from tallyspark.sources.tables import conform, once

REPORT_COLUMNS = "report_id bigint, reply_id string, xml_data string"


def store_replies(reports: DataFrame, queue: DataFrame, path: str) -> DataFrame:
    """Append to ``reports`` the queued replies that it lacks; write the next table to ``path`` and return it.

    ``queue`` holds ``reply_id``, ``received_at`` and ``xml_data``; a reply queued twice
    counts once. New rows are numbered without gaps from the largest stored
    ``report_id`` on, in order of arrival, those of the same moment by ``reply_id``.
    Stored rows stay as they are, so a second run on the result appends nothing.
    """
    new = once(queue, "reply_id").join(reports.select("reply_id"), "reply_id", "left_anti")
    numbered = insert_with_identity(reports, new, "report_id", [F.col("received_at"), F.col("reply_id")])
    conform(reports, REPORT_COLUMNS).union(conform(numbered, REPORT_COLUMNS)).write.parquet(path)
    return reports.sparkSession.read.schema(REPORT_COLUMNS).parquet(path)
