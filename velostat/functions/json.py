"""JSON access that keeps an absent key apart from an explicit null.

Documents are parsed once into ``VARIANT`` with ``try_parse_json`` (malformed
text gives SQL NULL instead of failing the job).  For a key, ``try_variant_get``
with type ``variant`` is SQL NULL when the key is absent and a variant null
when the JSON says ``null``; that difference drives the feed defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse(body) -> Column:
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def field(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def is_absent(v: Column, path: str) -> Column:
    return field(v, path).isNull()


def stations_list(v: Column) -> Column:
    """``data.stations`` as an array of variants, or NULL when it is not a list."""
    return F.try_variant_get(v, "$.data.stations", "array<variant>")


def long_or_default(v: Column, path: str, default) -> Column:
    """A count or flag: absent gives ``default``, JSON null gives NULL, booleans give 1/0."""
    f = field(v, path)
    return F.when(f.isNull(), F.lit(default)).otherwise(F.try_variant_get(f, "$", "bigint"))


def typed_or_default(v: Column, path: str, type_: str, default) -> Column:
    """A value of ``type_``; absent gives ``default`` (may be NULL), JSON null gives NULL."""
    f = field(v, path)
    d = F.lit(default).cast(type_) if default is not None else F.lit(None).cast(type_)
    return F.when(f.isNull(), d).otherwise(F.try_variant_get(f, "$", type_))


def strict_number(v: Column, path: str) -> Column:
    """A JSON number, or a JSON string holding a decimal number; anything else is NULL."""
    f = field(v, path)
    kind = F.schema_of_variant(f)
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    text = F.try_variant_get(f, "$", "string")
    return (
        F.when(numeric, F.try_variant_get(f, "$", "double"))
        .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def value_or_default(field_value: Column, type_: str, default) -> Column:
    """A field already taken out of an object as a variant: absent (SQL NULL) gives ``default``,
    JSON null gives NULL, anything else is cast to ``type_`` (booleans give 1/0)."""
    d = F.lit(default).cast(type_) if default is not None else F.lit(None).cast(type_)
    return F.when(field_value.isNull(), d).otherwise(F.try_variant_get(field_value, "$", type_))
