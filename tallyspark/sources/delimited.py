"""Headerless delimited text in a wide-character encoding: export and bulk load.

Settings that make a round trip exact, each of which was needed:

* ``UTF-16LE`` with an explicit ``lineSep``: plain ``UTF-16``, or no line
  separator, corrupts or drops rows on read.
* Blanks are written as they are (the writer trims them by default).
* NULL is written as a marker in private-use characters, so it stays apart
  from the empty string.
* Every value is quoted, since one that ends in part of a long separator
  could not be told from it, and the reader runs in multi-line mode.
* Timestamps carry all six fractional digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NULL_MARKER = "\ue000null\ue000"


def _options(sep: str, encoding: str) -> dict[str, str]:
    return {
        "sep": sep,
        "encoding": encoding,
        "lineSep": "\n",
        "header": "false",
        "quote": '"',
        "escape": '"',
        "quoteAll": "true",
        "nullValue": NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "dateFormat": "yyyy-MM-dd",
    }


def export_delimited(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-16LE") -> None:
    """Write ``df`` as headerless delimited text files, one line per row."""
    df.write.options(**_options(sep, encoding)).csv(path)


def import_delimited(
    spark: SparkSession, path: str, schema: str, sep: str = ",", encoding: str = "UTF-16LE"
) -> DataFrame:
    """Load delimited text written by ``export_delimited`` with a declared schema.

    Malformed lines fail the load rather than turning into NULL rows.
    """
    opts = _options(sep, encoding)
    opts.update({"multiLine": "true", "mode": "FAILFAST"})
    return spark.read.schema(schema).options(**opts).csv(path)
