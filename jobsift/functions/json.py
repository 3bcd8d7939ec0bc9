"""JSON helpers over ``VARIANT`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def parse_strict(body: Column) -> Column:
    """Parse a JSON object or array into a variant; null when the text is blank, invalid, or
    holds anything besides that one value. ``try_parse_json`` stops after the first value, so
    the text is parsed as the only element of an array."""
    t = F.btrim(F.coalesce(body, F.lit("")), F.lit(" \t\r\n"))
    closed = t.rlike(r"(?s)^[\[{].*[\]}]$")
    held = F.when(closed, F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))))
    return F.when(F.try_variant_get(held, "$[1]", "variant").isNull(), F.try_variant_get(held, "$[0]", "variant"))


def vtype(v: Column) -> Column:
    """The variant's type name (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``VOID``...)."""
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.isin(NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def get(v: Column, path: str) -> Column:
    """The variant at ``path``, or null."""
    return F.try_variant_get(v, path, "variant")


def get_text(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as text (numbers as written, without quotes), or null.

    Objects and arrays give their JSON text; JSON null gives null.
    """
    x = get(v, path)
    return F.when(is_object(x) | is_array(x), F.to_json(x)).otherwise(
        F.try_variant_get(x, "$", "string"))


def has_key(v: Column, key: str) -> Column:
    """True when the object ``v`` has ``key``, even with a null value."""
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def truthy(x: Column) -> Column:
    """JSON truthiness: not null, not '', not 0, not false, not an empty list or object."""
    t = vtype(x)
    num = F.try_variant_get(x, "$", "double")
    s = F.try_variant_get(x, "$", "string")
    return (F.when(x.isNull() | (t == "VOID"), F.lit(False))
            .when(is_number(x), F.coalesce(num != 0, F.lit(True)))
            .when(t == "STRING", s != "")
            .when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
            .when(t == "ARRAY<VOID>", F.lit(False))
            .when(t.startswith("ARRAY"), F.coalesce(F.size(F.try_variant_get(x, "$", "array<variant>")) > 0, F.lit(True)))
            .when(t == "OBJECT<>", F.lit(False))
            .otherwise(F.lit(True)))
