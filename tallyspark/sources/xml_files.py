"""XML files: write a table as documents under a root element, and read them back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_xml_documents(df: DataFrame, path: str, root: str, row: str) -> None:
    """Write each task's rows as one XML document: ``<root><row>…</row>…</root>``.

    Column names become child elements, structs nest, NULL values omit their element.
    """
    df.write.options(rootTag=root, rowTag=row).xml(path)


def read_xml_rows(spark: SparkSession, path: str, row: str, schema: str) -> DataFrame:
    """Read every ``row`` element of the XML files under ``path`` with an explicit schema.

    Surrounding blanks of text values are kept, so names round-trip exactly.
    """
    return (
        spark.read.schema(schema)
        .options(rowTag=row, ignoreSurroundingSpaces="false", mode="FAILFAST")
        .xml(path)
    )
