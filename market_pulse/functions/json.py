"""JSON shape tests on text columns, evaluated by Spark's JSON parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one_complete_value(text: Column) -> Column:
    # Wrapping the text in brackets turns "one complete JSON value" into
    # "a valid array of length one": trailing content, a second value or a
    # truncated document all fail.
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON object."""
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False)) & _one_complete_value(text)


def is_json_array(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON array."""
    return F.coalesce(F.ltrim(text).startswith("["), F.lit(False)) & _one_complete_value(text)


# Options for typed reads: 'NaN' or 'Infinity' in quotes is text, not a number.
STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


_NUMBER = r"^(BIGINT|DOUBLE|DECIMAL\(.*\))$"


def typed_value(v: Column, typ: str) -> Column:
    """A VARIANT field as ``typ``, or null when its JSON type is wrong.

    STRING takes only JSON strings; BIGINT only integral numbers within 64
    bits (a number written with a fraction or exponent does not qualify);
    DOUBLE any JSON number. Absent fields and JSON null give null.
    """
    kind = F.schema_of_variant(v)
    if typ == "STRING":
        return F.when(kind == "STRING", F.variant_get(v, "$", "string"))
    if typ == "BIGINT":
        return F.when(kind == "BIGINT", F.variant_get(v, "$", "bigint"))
    if typ == "DOUBLE":
        return F.when(kind.rlike(_NUMBER), F.variant_get(v, "$", "double"))
    raise ValueError(f"unsupported type {typ}")
