"""Report request messages: parsing, validation, status and publishing.

A request message has type ``//reports/RequestMessage`` and a body
``<RequestMessage><Sales.Customers CustomerID=… BeginDate=… EndDate=…/></RequestMessage>``.
A request is answered when its body is well-formed with that root and
element, CustomerID is an integer naming a known customer, and both dates
are real dates (ISO, compact or dotted) with the begin not after the end;
otherwise it is rejected with the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_date_text
from tallyspark.functions.semistructured import to_xml_document, xml_is_document
from tallyspark.operators.joins import bounded
from tallyspark.sources.tables import conform, once, read_table
from tallyspark.sources.workspace import job_folder

REQUEST_TYPE = "//reports/RequestMessage"
ROOT = "RequestMessage"


# The request element, read with its attributes; several elements keep document order.
REQUEST_ELEMENTS = "`Sales.Customers` array<struct<_CustomerID: string, _BeginDate: string, _EndDate: string>>"


def parse_requests(messages: DataFrame) -> DataFrame:
    """Add well-formedness, the raw attribute texts and their typed values to request messages.

    Bodies already known to be well-formed are parsed once by ``from_xml``;
    the first ``Sales.Customers`` element in document order supplies the
    attributes, absent attributes giving NULL and empty ones ''.
    """
    body = F.col("body")
    flagged = messages.withColumn(
        "well_formed", F.when(F.col("message_type") == REQUEST_TYPE, xml_is_document(body, ROOT)).otherwise(False)
    )
    elements = F.when(
        F.col("well_formed"), F.from_xml(body, REQUEST_ELEMENTS, {"ignoreSurroundingSpaces": "false"})
    )["Sales.Customers"]
    first = F.try_element_at(elements, F.lit(1))
    parsed = flagged.withColumns(
        {
            "has_element": F.coalesce(F.size(elements) > 0, F.lit(False)),
            "customer_text": first["_CustomerID"],
            "begin_text": first["_BeginDate"],
            "end_text": first["_EndDate"],
        }
    )
    cust = F.col("customer_text")
    return parsed.withColumns(
        {
            "customer_id": F.when(cust.rlike(r"^-?[0-9]+$"), cust.try_cast("bigint")),
            "begin_date": parse_date_text(F.col("begin_text")),
            "end_date": parse_date_text(F.col("end_text")),
        }
    )


def request_reason(known_customer: Column) -> Column:
    """The first failing check of a parsed request, NULL when it is to be answered."""
    malformed = ~F.col("well_formed") | ~F.col("has_element") | F.col("customer_id").isNull()
    bad_date = F.col("begin_date").isNull() | F.col("end_date").isNull()
    return (
        F.when(malformed, F.lit("malformed"))
        .when(bad_date, F.lit("bad_date"))
        .when(F.col("begin_date") > F.col("end_date"), F.lit("begin_after_end"))
        .when(~known_customer, F.lit("unknown_customer"))
    )


def check_requests(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Status ('ignored', 'rejected', 'answered') and reason for each message."""
    known = bounded(customers.select("customer_id").distinct().withColumn("_known", F.lit(True)))
    parsed = parse_requests(messages).join(known, "customer_id", "left")
    reason = request_reason(F.coalesce(F.col("_known"), F.lit(False)))
    is_request = F.col("message_type") == REQUEST_TYPE
    return parsed.withColumns(
        {
            "reason": F.when(is_request, reason),
            "status": F.when(~is_request, F.lit("ignored"))
            .when(reason.isNotNull(), F.lit("rejected"))
            .otherwise(F.lit("answered")),
        }
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return once(read_table(spark, data_dir, "report_requests"), "message_id")


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Begin and end date texts of well-formed requests, read as ISO, compact or dotted dates."""
    parsed = parse_requests(_messages(spark, data_dir)).where(F.col("well_formed") & F.col("has_element"))
    return conform(parsed, "message_id string, begin_text string, begin_date date, end_text string, end_date date")


def report_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct message: answered, rejected with a reason, or ignored."""
    checked = check_requests(_messages(spark, data_dir), read_table(spark, data_dir, "trade_customers"))
    return conform(checked, "message_id string, message_type string, enqueued_at timestamp_ntz, status string, reason string")


def request_body(customer_id: Column, begin: Column, end: Column) -> Column:
    """The XML body of a report request: one element whose attributes are the parameters."""
    element = F.struct(
        customer_id.cast("string").alias("_CustomerID"),
        F.date_format(begin, "yyyy-MM-dd").alias("_BeginDate"),
        F.date_format(end, "yyyy-MM-dd").alias("_EndDate"),
    )
    return to_xml_document(F.struct(element.alias("Sales.Customers")), ROOT)


ENQUEUE_COLUMNS = "message_id string, customer_id bigint, begin_date date, end_date date, body string"
# Inbox rows are queue messages (the report service reads them as such) plus the request parameters.
INBOX_COLUMNS = (
    "message_id string, message_type string, requested_at timestamp_ntz, enqueued_at timestamp_ntz, "
    "requested_by bigint, body string, customer_id bigint, begin_date date, end_date date"
)


def enqueue_requests(requests: DataFrame, customers: DataFrame, inbox: str) -> DataFrame:
    """Publish requests of known customers as XML request messages appended to the ``inbox`` folder.

    ``requests`` holds message_id, customer_id, begin_date, end_date and the
    message's requested_at, enqueued_at and requested_by. The inbox rows are
    queue messages, so the report service can read the inbox as its source.
    """
    known = requests.join(bounded(customers.select("customer_id").distinct()), "customer_id", "left_semi")
    messages = known.withColumns(
        {
            "message_type": F.lit(REQUEST_TYPE),
            "body": request_body(F.col("customer_id"), F.col("begin_date"), F.col("end_date")),
        }
    )
    conform(messages, INBOX_COLUMNS).write.mode("append").parquet(inbox)
    return messages


def report_request_enqueue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-publish the parseable, validly dated requests of known customers to a request inbox."""
    inbox = out_dir or job_folder(spark, "report_request_enqueue")
    parsed = parse_requests(_messages(spark, data_dir)).where(
        F.col("well_formed")
        & F.col("has_element")
        & F.col("customer_id").isNotNull()
        & F.col("begin_date").isNotNull()
        & F.col("end_date").isNotNull()
    )
    enqueue_requests(
        parsed.select(
            "message_id", "customer_id", "begin_date", "end_date", "requested_at", "enqueued_at", "requested_by"
        ),
        read_table(spark, data_dir, "trade_customers"),
        inbox,
    )
    return conform(spark.read.schema(INBOX_COLUMNS).parquet(inbox), ENQUEUE_COLUMNS)
