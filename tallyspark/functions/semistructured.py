"""JSON and XML expressions.

JSON is read through Spark's variant type, so each document is parsed once
per row however many paths are read from it. XML values are read with
Spark's XPath and ``from_xml`` expressions. Well-formedness is the one XML
question those expressions cannot answer exactly: they reject some broken
documents, raise errors on others and accept text after the root. It is
answered by a small vectorized helper around the standard library's expat
parser, and every XPath read sits behind that check.
"""

from __future__ import annotations

import sys
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Python workers receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------- JSON


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _framed(text: Column) -> Column:
    """The text as first member of an array of two: anything but one whole document breaks or displaces the second."""
    return F.concat(F.lit("["), text, F.lit(',{"after document":1}]'))


def json_doc(text: Column) -> Column:
    """Parse JSON text once; NULL when the text is not exactly one valid JSON document."""
    both = F.try_parse_json(_framed(text))
    whole = (F.try_variant_get(both, "$[1]['after document']", "int") == 1) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def json_members(text: Column, members: str) -> Column:
    """Members of a JSON object, given as a DDL list, in one parse; NULL when the text is not exactly one valid document."""
    both = F.from_json(_framed(text), f"array<struct<{members}, `after document`: int>>", _STRICT)
    return F.when((F.size(both) == 2) & (F.get(both, 1)["after document"] == 1), F.get(both, 0))


def json_scalar(doc: Column, path: str) -> Column:
    """Text of the scalar at ``path``; NULL when absent, JSON null, an object or an array."""
    node = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(node)
    is_scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return F.when(is_scalar, F.try_variant_get(node, "$", "string"))


def json_text_array(text: Column, member: str) -> Column:
    """An array-of-text member of a JSON object; NULL when absent or the text is invalid."""
    return json_members(text, f"`{member}`: array<string>")[member]


# ---------------------------------------------------------------- XML


def _root_tag(text: str | None) -> str | None:
    """The root element's name, from a pass over the document that keeps nothing else of it."""
    if text is None:
        return None
    names = []
    parser = expat.ParserCreate(namespace_separator="}")

    def first(name: str, _) -> None:
        names.append("{" + name if "}" in name else name)
        parser.StartElementHandler = None

    parser.StartElementHandler = first
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, ValueError):
        return None
    return names[0]


def _root_tags(texts: pd.Series) -> pd.Series:
    return texts.map(_root_tag)


def xml_root_tag(text: Column) -> Column:
    """Root element name of a well-formed XML document, NULL for anything else."""
    return F.pandas_udf(_root_tags, "string")(text)


def xml_is_document(text: Column, root: str) -> Column:
    """True when the text is well-formed XML with the single root element ``root``."""
    return F.coalesce(xml_root_tag(text) == F.lit(root), F.lit(False))


def blank_to_null(c: Column) -> Column:
    """XPath gives '' for a missing node; map empty or all-blank text to NULL."""
    return F.when(F.trim(c) != "", c)


def xml_text(doc: Column, path: str) -> Column:
    """Text of the first node at ``path`` in document order, NULL when absent or empty."""
    return blank_to_null(F.xpath_string(doc, F.lit(path)))


def xml_attr(doc: Column, element_path: str, attribute: str) -> Column:
    """Attribute value as written (entities decoded), NULL only when the attribute is absent."""
    path = f"{element_path}/@{attribute}"
    return F.when(F.xpath_boolean(doc, F.lit(path)), F.xpath_string(doc, F.lit(path)))


def xml_bit(c: Column) -> Column:
    """XML 0/1 flag text as a boolean; NULL for empty or other text."""
    t = F.trim(c)
    return F.when(t == "1", F.lit(True)).when(t == "0", F.lit(False))



def to_xml_document(fields: Column, root: str) -> Column:
    """Serialize a struct as one XML document under ``root``; ``_``-prefixed fields become attributes."""
    return F.to_xml(fields, {"rowTag": root})
