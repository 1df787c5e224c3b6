"""The report service: answer report requests arriving as a stream, each reply stored once.

Requests are read with Structured Streaming from a folder of Parquet files
(an explicit schema, new files picked up as they land). Redelivered copies
are recognized by the stored results: a message that a committed batch has
checked is not checked again, however late its copy arrives, also after a
restart. The stream itself keeps no state, so nothing grows in its
checkpoint or in executors' memory; with a redelivery horizon, results older
than that are no longer looked at. Each micro-batch is answered in one set-based
pass (``foreachBatch``): rejected requests are quarantined with their
reason; accepted ones are counted against order calendars written once per
run: orders per customer and day, and per customer and month. A request's
range splits into its first and last month, counted from the daily table by
an equi-join on (customer, month), and the whole months between, counted
from the monthly table: each request meets at most two months of days and
one row per month of its customer, whatever the customer's volume.

Exactly once without deleting anything: every attempt at a batch writes to
its own folder and, once its writes have completed, records a commit row.
A batch replayed after a failure writes a new attempt; readers of replies and
of rejects keep, per batch, the first committed attempt only. Report ids go on
from the largest one committed before.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.semistructured import to_xml_document
from tallyspark.operators.joins import bounded
from tallyspark.operators.ordering import with_position
from tallyspark.plans.requests import REQUEST_TYPE, check_requests
from tallyspark.sources.tables import SCHEMAS, conform, ddl_fields, read_table, table_path
from tallyspark.sources.workspace import job_folder

REPLY_COLUMNS = (
    "report_id bigint, message_id string, customer_id bigint, begin_date date, end_date date, "
    "order_count bigint, reply string"
)
CHECKED_COLUMNS = "message_id string, customer_id bigint, begin_date date, end_date date, reason string"
_COMMIT = "batch_id bigint, attempt string, committed_at timestamp, last_report_id bigint"


def daily_orders(orders: DataFrame) -> DataFrame:
    """Orders per customer and day, with the day's month."""
    return (
        orders.groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("month", F.trunc("order_date", "month"))
    )


def monthly_orders(daily: DataFrame) -> DataFrame:
    """Orders per customer and month."""
    return daily.groupBy("customer_id", "month").agg(F.sum("n").alias("n"))


def count_orders(requests: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """(message_id, order_count): orders of the request's customer dated begin_date..end_date."""
    first = F.trunc("begin_date", "month")
    last = F.trunc("end_date", "month")
    edges = requests.select(
        "message_id", "customer_id", "begin_date", "end_date", F.explode(F.array_distinct(F.array(first, last))).alias("month")
    )
    edge_counts = (
        edges.join(daily, ["customer_id", "month"])
        .where(F.col("order_date").between(F.col("begin_date"), F.col("end_date")))
        .groupBy("message_id")
        .agg(F.sum("n").alias("n"))
    )
    spans = requests.select("message_id", "customer_id", first.alias("first"), last.alias("last"))
    middle_counts = (
        spans.join(monthly, "customer_id")
        .where((F.col("month") > F.col("first")) & (F.col("month") < F.col("last")))
        .groupBy("message_id")
        .agg(F.sum("n").alias("n"))
    )
    return edge_counts.unionByName(middle_counts).groupBy("message_id").agg(F.sum("n").alias("order_count"))


def reply_document(customer_id, count) -> F.Column:
    element = F.struct(customer_id.cast("string").alias("_CustomerID"), count.cast("string").alias("_Count"))
    return to_xml_document(F.struct(element.alias("Sales.Customers")), "Report")


def answer_batch(
    batch: DataFrame,
    batch_id: int,
    customers: DataFrame,
    daily: DataFrame,
    monthly: DataFrame,
    out: str,
    redelivery_horizon: str | None = None,
) -> None:
    """Answer the messages of one micro-batch that no earlier batch has checked, in a new attempt folder, then commit it."""
    spark = batch.sparkSession
    commits = _commits(spark, out)
    if not commits.where(F.col("batch_id") == batch_id).isEmpty():
        return  # replayed after its commit: what was stored first stays
    attempt = f"a{uuid.uuid4().hex}"
    where = f"batch_id={batch_id}/attempt={attempt}"
    requests = batch.where(F.col("message_type") == REQUEST_TYPE).dropDuplicates(["message_id"])
    if redelivery_horizon:
        commits = commits.where(F.col("committed_at") >= F.current_timestamp() - F.expr(f"INTERVAL {redelivery_horizon}"))
    known = _committed(spark, out, "checked", CHECKED_COLUMNS, commits).select("message_id")
    requests = requests.join(known, "message_id", "left_anti")
    # The batch is checked once and written; rejects and replies are read from that table,
    # so the stream source and the XML checks are not re-run for each output.
    check_requests(requests, customers).select("message_id", "customer_id", "begin_date", "end_date", "reason").write.parquet(
        f"{out}/checked/{where}"
    )
    checked = spark.read.schema(CHECKED_COLUMNS).parquet(f"{out}/checked/{where}")
    accepted = checked.where(F.col("reason").isNull()).select("message_id", "customer_id", "begin_date", "end_date")
    hits = count_orders(accepted, daily, monthly)
    replies = accepted.join(hits, "message_id", "left").withColumn(
        "order_count", F.coalesce(F.col("order_count"), F.lit(0)).cast("long")
    )
    replies = replies.withColumn("reply", reply_document(F.col("customer_id"), F.col("order_count")))
    last = _commits(spark, out).agg(F.max("last_report_id")).first()[0] or 0
    numbered = with_position(replies, [F.col("message_id")], "_n").withColumn("report_id", F.lit(last) + F.col("_n"))
    conform(numbered, REPLY_COLUMNS).write.parquet(f"{out}/replies/{where}")
    last = spark.read.schema(REPLY_COLUMNS).parquet(f"{out}/replies/{where}").agg(F.max("report_id")).first()[0] or last
    commit = spark.range(1).select(F.current_timestamp().alias("committed_at"), F.lit(last).cast("long").alias("last_report_id"))
    commit.coalesce(1).write.parquet(f"{out}/commits/{where}")


def run_report_service(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    orders: DataFrame,
    out: str,
    file_filter: str | None = None,
    redelivery_horizon: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Process every request available under ``source`` and return all replies stored in ``out``.

    Calling it again with the same ``out`` resumes from the checkpoint: only
    new files are read, and no reply is lost or repeated.

    A backlog is taken ``files_per_batch`` files at a time, so each
    micro-batch stays bounded however much has queued up.

    Copies of a message are matched with all results stored so far. With
    ``redelivery_horizon`` (e.g. ``"7 days"``) only those committed within that
    span are read, so a batch's work stays bounded however long the service has
    run; a copy delivered later than that is answered again.
    """
    run = uuid.uuid4().hex
    daily_orders(orders).write.parquet(f"{out}/daily_orders/run={run}")
    daily = spark.read.parquet(f"{out}/daily_orders/run={run}")
    monthly_orders(daily).write.parquet(f"{out}/monthly_orders/run={run}")
    monthly = spark.read.parquet(f"{out}/monthly_orders/run={run}")
    reader = spark.readStream.schema(SCHEMAS["report_requests"]).option("maxFilesPerTrigger", files_per_batch)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    answer = lambda df, batch_id: answer_batch(df, batch_id, customers, daily, monthly, out, redelivery_horizon)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(answer)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_replies(spark, out)


def _commits(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT).parquet(f"{out}/commits")
    except AnalysisException:  # no batch has been committed yet
        return spark.createDataFrame([], _COMMIT)


def _committed(spark: SparkSession, out: str, name: str, columns: str, commits: DataFrame) -> DataFrame:
    """Rows of the stored table ``name``: per committed batch, those of its first committed attempt."""
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    try:
        rows = spark.read.schema(f"{columns}, batch_id bigint, attempt string").parquet(f"{out}/{name}")
    except AnalysisException:  # nothing has been written yet
        return spark.createDataFrame([], columns)
    return rows.join(bounded(chosen), ["batch_id", "attempt"], "left_semi").select(*[c for c, _ in ddl_fields(columns)])


def stored_replies(spark: SparkSession, out: str) -> DataFrame:
    """All replies stored under ``out``, each once."""
    return _committed(spark, out, "replies", REPLY_COLUMNS, _commits(spark, out))


def stored_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The requests that were refused (``message_id`` and ``reason``), each once."""
    checked = _committed(spark, out, "checked", CHECKED_COLUMNS, _commits(spark, out))
    return checked.where(F.col("reason").isNotNull()).select("message_id", "reason")


def report_request_service(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the queued report requests of ``data_dir`` as a stream; every reply stored once."""
    out = out_dir or job_folder(spark, "report_request_service")
    replies = run_report_service(
        spark,
        # A pattern, since the stream takes no path of a single file; it fits a folder of parts as well.
        f"{table_path(data_dir, 'report_requests')[:-1]}[t]",
        read_table(spark, data_dir, "trade_customers"),
        read_table(spark, data_dir, "sales_orders"),
        out,
    )
    return conform(
        replies, "message_id string, customer_id bigint, begin_date date, end_date date, order_count bigint, reply string"
    )
