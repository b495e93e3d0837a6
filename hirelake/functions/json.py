"""Reading stored JSON payloads with Spark's variant type.

A payload is parsed once into a ``VariantType`` column and every field is
read from that binary form, so a row is never re-parsed per field.  All
reads are *safe*: malformed text, a missing field or a value of another
type gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def parse_json(text: Column) -> Column:
    """Variant of ``text`` when it is one well-formed JSON value and nothing else, else NULL.

    The parser stops after the first value, so the text is parsed between
    the brackets of an array and followed by a closing element.  Whatever
    comes after the value then breaks the array, makes it longer, or ends
    it before that element.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))), "$", "array<variant>")
    alone = F.filter(F.array(items), lambda found: F.size(found) == 2)
    return F.get(F.get(alone, 0), 0)


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is a well-formed JSON object, else NULL.

    Duplicate keys make the text malformed.  The leading-brace test is a
    cheap guard that rejects arrays and scalars without walking them.
    """
    return F.when(text.rlike(r"^[ \t\n\r]*\{"), parse_json(text))


def field(v: Column, name: str) -> Column:
    """The raw variant value of a top-level field (NULL when missing)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(x: Column) -> Column:
    """Type name of a variant value, such as STRING, BIGINT or OBJECT<...>."""
    return F.schema_of_variant(x)


def is_string(x: Column) -> Column:
    return kind(x) == F.lit("STRING")


def is_json_null(x: Column) -> Column:
    """True for a missing value or an explicit JSON null."""
    return x.isNull() | (kind(x) == F.lit("VOID"))


def scalar_text(x: Column) -> Column:
    """Text of a scalar variant; NULL for null, arrays and objects.

    Strings come back exactly as stored, numbers in their canonical
    form, booleans as ``true``/``false``.
    """
    k = kind(x)
    return F.when(~(k.startswith("OBJECT") | k.startswith("ARRAY")),
                  F.try_variant_get(x, "$", "string"))


def string_value(x: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def json_scalar(v: Column, name: str) -> Column:
    """Scalar field of a parsed payload as text (NULL for missing/null/array/object)."""
    return scalar_text(field(v, name))


def json_array(v: Column, name: str) -> Column:
    """Array field as ``array<variant>``; NULL when missing or not an array."""
    return F.try_variant_get(v, f"$.{name}", "array<variant>")


def scalar_items(arr: Column) -> Column:
    """Scalar elements of an ``array<variant>`` as text, in order; others dropped."""
    return F.filter(F.transform(arr, scalar_text), lambda e: e.isNotNull())


def json_string_array(v: Column, name: str) -> Column:
    """Array field as ``array<string>``: scalar elements as text, in order.

    Null, array and object elements are dropped, duplicates and padding
    kept.  A missing, null or non-array field gives ``[]``.
    """
    return F.coalesce(scalar_items(json_array(v, name)), empty_strings())


def string_items(arr: Column) -> Column:
    """Only the JSON-string elements of an ``array<variant>``, as text."""
    return F.filter(F.transform(arr, string_value), lambda e: e.isNotNull())


def json_integer(x: Column) -> Column:
    """A 64-bit integer from a JSON integer or ASCII-digit text, else NULL.

    Fractions, other text and values out of the 64-bit range give NULL.
    """
    k = kind(x)
    text = F.try_variant_get(x, "$", "string")
    from_number = F.when(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                         F.try_variant_get(x, "$", "bigint"))
    from_text = F.when((k == F.lit("STRING")) & text.rlike(r"^[0-9]+\z"),
                       text.try_cast("bigint"))
    return F.coalesce(from_number, from_text)


def json_decimal(x: Column, dtype: str = "decimal(38,9)") -> Column:
    """A decimal from a JSON number or numeric text, else NULL."""
    k = kind(x)
    text = F.try_variant_get(x, "$", "string")
    numeric = k.startswith("DECIMAL") | k.isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                                "DOUBLE", "FLOAT")
    return F.when(numeric | (k == F.lit("STRING")), text.try_cast(dtype))


def json_boolean(x: Column) -> Column:
    """True/false from a JSON boolean or the text true/false in any case."""
    k = kind(x)
    text = F.lower(F.try_variant_get(x, "$", "string"))
    return (F.when((k.isin("BOOLEAN", "STRING")) & (text == F.lit("true")), F.lit(True))
            .when((k.isin("BOOLEAN", "STRING")) & (text == F.lit("false")), F.lit(False)))


def as_json_text(x: Column) -> Column:
    """Compact JSON text of a variant value."""
    return F.to_json(x)
