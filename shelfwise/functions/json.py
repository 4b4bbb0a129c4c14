"""Typed access to parsed JSON documents held as Variant values.

Variant access tells an absent key (SQL NULL) from a JSON null (a variant
null), and lets each field be taken only when it has the expected JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_TYPES = ("DOUBLE", "FLOAT")


def at(doc: Column, path: str) -> Column:
    """The value at ``path`` as a variant; NULL when absent."""
    return F.try_variant_get(doc, path, "variant")


def json_type(value: Column) -> Column:
    """Top-level JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, VOID (null), ..."""
    return F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)


def string_at(doc: Column, path: str = "$") -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    value = at(doc, path)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def array_at(doc: Column, path: str) -> Column:
    """The value at ``path`` as array<variant> when it is a JSON array, else NULL."""
    return F.try_variant_get(doc, path, "array<variant>")


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_json_null(value: Column) -> Column:
    return value.isNotNull() & F.is_variant_null(value)


def is_integer(value: Column) -> Column:
    return json_type(value).isin(*INTEGER_TYPES)


def is_number(value: Column) -> Column:
    t = json_type(value)
    return t.isin(*INTEGER_TYPES) | t.isin(*FLOAT_TYPES) | (t == "DECIMAL")


def number_text(value: Column) -> Column:
    """The JSON text of a number, as written in the document."""
    return F.to_json(value)
