"""Typed access to JSON documents held as text, through Spark's VARIANT type.

Planned resource attributes may be missing or have the wrong JSON type (a list
where a string is expected, text where a number is). ``try_variant_get`` would
silently convert such values, so every accessor here first checks the JSON
type with ``schema_of_variant`` and yields NULL on a mismatch. Callers then
treat NULL as "rule fails" with ``coalesce(..., false)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(col: Column | str) -> Column:
    """JSON text to VARIANT; NULL when the text is not JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def node(v: Column, path: str) -> Column:
    """The JSON value at ``path`` (``$.a.b[0]``), NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path``: STRING, BIGINT, BOOLEAN, ARRAY<..>, OBJECT<..>, VOID..."""
    return F.schema_of_variant(node(v, path))


def string_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def nonempty_string_at(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON string of length above 0; never NULL."""
    return F.coalesce(F.length(string_at(v, path)) > 0, F.lit(False))


def string_equals(v: Column, path: str, value: str) -> Column:
    """True when the value at ``path`` is the JSON string ``value``; never NULL."""
    return F.coalesce(string_at(v, path) == F.lit(value), F.lit(False))


def string_in(v: Column, path: str, values: tuple[str, ...]) -> Column:
    """True when the value at ``path`` is a JSON string among ``values``; never NULL."""
    return F.coalesce(string_at(v, path).isin(*values), F.lit(False))


def is_true_at(v: Column, path: str) -> Column:
    """True only for JSON ``true`` (not the text 'true'); never NULL."""
    t = json_type(v, path)
    return F.coalesce((t == "BOOLEAN") & F.try_variant_get(v, path, "boolean"), F.lit(False))


def number_at(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else NULL."""
    t = json_type(v, path)
    is_number = t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, path, "double"))


def is_array_at(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON list."""
    return F.coalesce(json_type(v, path).startswith("ARRAY"), F.lit(False))


def array_at(v: Column, path: str) -> Column:
    """The JSON list at ``path`` as array<variant>, NULL when not a list."""
    return F.when(is_array_at(v, path), F.try_variant_get(v, path, "array<variant>"))


def is_object(v: Column) -> Column:
    """True when the whole document is a JSON object."""
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))
